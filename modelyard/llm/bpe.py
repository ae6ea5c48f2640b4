"""Byte-pair encoding and decoding of DataFrames, matching the output of the ``tokenizers`` library.

Each task reads up to ``BLOCK_BYTES`` of its partition at a time, deduplicates the words and applies the BPE merges
using a single pair occurrence index. This requires no shuffle.

Token ids are packed as ``ID_TYPE`` into one binary value per text. Spark can transfer, hash and store that value
without per-token overhead, and ``numpy.frombuffer`` reads it without a copy.
"""

import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from modelyard.functions.columns import col
from modelyard.llm.documents import (
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    select_id_and_text,
    make_batched_text_udf,
    iter_slices,
    schema_with_doc_id,
)
from modelyard.llm.pair_index import PairIndex
from modelyard.llm.vocabulary import (
    LATIN_LETTERS,
    Vocabulary,
    load_vocabulary,
    broadcast_tokenizer_definition,
)
from modelyard.plans.tasks import map_batches

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 16 * 2**20
# UTF-8 lead bytes of non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Covers every kind of boundary that ``_split_into_chunks`` splits on.
PROBE_TEXT = " It's a  test,\n\nof 12 cuts.And?! (é)\t\tÉé   x.\r\n y, of the end  "


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize every row, including duplicates, and return ``doc_id`` and ``ids``. No special tokens are added.

    Null and empty texts produce no ids. A special token's string inside a text is encoded as that token. Texts and
    words are never truncated, and identical pairs are merged left to right. Other columns are ignored, and empty
    input returns no rows.
    """
    return _encode_documents(
        select_id_and_text(docs, id_column, text_column), tokenizer_path, decoded=False
    )


def decode(
    df: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
) -> DataFrame:
    """Decode every row and return ``doc_id`` and ``text``. Special tokens are kept and unknown ids are skipped.

    Null ids decode to an empty string, and invalid UTF-8 bytes become replacement characters.
    """
    definition = broadcast_tokenizer_definition(df.sparkSession, tokenizer_path)
    decode_udf = make_batched_text_udf(
        df.sparkSession,
        lambda ids: _decode(ids, load_vocabulary(definition.value)),
        "string",
    )
    return df.select(
        col(id_column).alias("doc_id"),
        decode_udf(coalesce(col(ids_column), lit(b""))).alias("text"),
    )


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode and decode in one pass, returning ``doc_id``, ``ids`` and the ``decoded`` text a model would see."""
    return _encode_documents(
        select_id_and_text(docs, id_column, text_column), tokenizer_path, decoded=True
    )


def encoder(
    spark: SparkSession, tokenizer_path: str, block_bytes: int = BLOCK_BYTES
) -> Callable[[pa.Array], Iterator[tuple[slice, pa.Array]]]:
    """Return a function that encodes non-null texts in batches, yielding (row slice, token ids) pairs.

    Intended for operators that consume the ids in the same task. Larger blocks use more memory but run faster,
    since a smaller fraction of their words is distinct.
    """
    definition = broadcast_tokenizer_definition(spark, tokenizer_path)
    return lambda texts: _encode(texts, load_vocabulary(definition.value), block_bytes)


def _encode_documents(
    texts: DataFrame, tokenizer_path: str, decoded: bool
) -> DataFrame:
    definition = broadcast_tokenizer_definition(texts.sparkSession, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(definition.value)
        for row_slice, ids in _encode(batch["text"], vocabulary, BLOCK_BYTES):
            encoded_batch = pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "ids": ids}
            )
            yield (
                encoded_batch.append_column("decoded", _decode(ids, vocabulary))
                if decoded
                else encoded_batch
            )

    return map_batches(
        texts,
        encode_batch,
        schema_with_doc_id(
            texts, "ids binary, decoded string" if decoded else "ids binary"
        ),
    )


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, block_bytes: int
) -> Iterator[tuple[slice, pa.Array]]:
    start = 0
    for block in iter_slices(texts, block_bytes):
        for ids in _encode_block(texts[block], vocabulary):
            yield slice(start, start := start + len(ids)), ids


def _encode_block(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[pa.Array]:
    if not len(to_bytes_and_offsets(texts)[0]):
        yield texts.cast(pa.binary())
        return
    chunks, text_offsets = _deduplicate_chunks(texts, vocabulary)
    word_lists = _pretokenize_chunks(chunks.dictionary, vocabulary)
    words = word_lists.values.dictionary_encode()
    # Arrow's pool retains memory freed by its hash tables. Release it so the pair index arrays can use it.
    pa.default_memory_pool().release_unused()
    chunk_ids = _concat_groups(
        _apply_merges(words.dictionary, vocabulary).take(words.indices),
        word_lists.offsets.to_numpy(),
    )
    start = 0
    for offsets in text_offsets:
        yield _concat_groups(
            chunk_ids.take(chunks.indices[start : start + offsets[-1]]), offsets
        ).cast(pa.binary())
        start += offsets[-1]


def _deduplicate_chunks(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.DictionaryArray, list[np.ndarray]]:
    """Return all chunks in order, dictionary-encoded, and each text's chunk offset within its batch."""
    may_cut = _is_chunking_safe(vocabulary)
    batches = [
        _split_into_chunks(texts[row_slice], vocabulary, may_cut)
        for row_slice in iter_slices(texts)
    ]
    chunks = (
        pa.chunked_array([batch.values for batch in batches])
        .dictionary_encode()
        .combine_chunks()
    )
    return chunks, [batch.offsets.to_numpy().copy() for batch in batches]


def _is_chunking_safe(vocabulary: Vocabulary) -> bool:
    text = PROBE_TEXT.join(["", *vocabulary.added, ""])
    chunks = _split_into_chunks(pa.array([text]), vocabulary, may_cut=True)[0].as_py()
    return [
        word for chunk in chunks for word in vocabulary.words_of(chunk.decode())
    ] == vocabulary.words_of(text)


def _split_into_chunks(
    texts: pa.Array, vocabulary: Vocabulary, may_cut: bool
) -> pa.ListArray:
    """Split texts before a word's leading space, around its leading LF, and between a letter and punctuation.

    Tokenizers split at the same boundaries, so their slower pre-tokenization runs only once per distinct chunk.
    Texts are left whole (``may_cut=False``) for tokenizers that split ``PROBE_TEXT`` differently.
    """
    data, text_offsets = to_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    if may_cut:
        starts_word = np.arange(256) > ord(" ")
        starts_word[
            [
                *UNICODE_SPACE_LEAD_BYTES,
                *(token.encode()[0] for token in vocabulary.added),
            ]
        ] = False
        whitespace_indices = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_indices] = starts_word[data[whitespace_indices + 1]]
        is_boundary[text_offsets - 1] = False
        is_boundary[
            whitespace_indices[
                is_boundary[whitespace_indices]
                & (data[whitespace_indices] == ord("\n"))
            ]
            + 1
        ] = True
        is_punctuation = _build_byte_mask(
            set(string.punctuation) - set("".join(vocabulary.added))
        )
        before_punctuation = np.flatnonzero(is_punctuation.take(data[1:]))
        is_boundary[
            before_punctuation[
                _build_byte_mask(string.ascii_letters)[data[before_punctuation]]
            ]
            + 1
        ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(boundaries, text_offsets),
        from_bytes_and_offsets(data, boundaries),
    )


def _build_byte_mask(characters: Iterable[str]) -> np.ndarray:
    return np.isin(np.arange(256), list(map(ord, characters)))


def _find_single_word_chunks(
    chunks: pa.Array, vocabulary: Vocabulary
) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the letter-only chunks that pre-tokenize to a single word, along with those words.

    A leading space is allowed. Most chunks have this form, and one probe shows how the tokenizer handles them all.
    """
    for letters in (LATIN_LETTERS, LATIN_LETTERS.lower()):
        probe_words = vocabulary.words_of(f" {letters}")
        if probe_words in ([f" {letters}".encode()], [letters.encode()]):
            texts = chunks.view(pa.large_string())
            is_single_word = np.asarray(
                pc.match_substring_regex(texts, rf"\A ?[{letters}]+\z")
            )
            trim_chars = "" if probe_words[0].startswith(b" ") else " "
            return is_single_word, pc.ascii_ltrim(
                texts.filter(is_single_word), trim_chars
            ).view(chunks.type)
    return np.zeros(len(chunks), bool), chunks[:0]


def _pretokenize_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Split each chunk into a list of words."""
    is_single_word, single_words = _find_single_word_chunks(chunks, vocabulary)
    single_word_lists = pa.ListArray.from_arrays(
        np.arange(len(single_words) + 1), single_words
    )
    other_chunks = (
        chunk.decode(errors="replace")
        for chunk in chunks.filter(~is_single_word).to_numpy(zero_copy_only=False)
    )
    other_word_lists = pa.array(
        map(vocabulary.words_of, other_chunks), single_word_lists.type
    )
    indices = (
        np.where(
            is_single_word,
            np.cumsum(is_single_word),
            len(single_word_lists) + np.cumsum(~is_single_word),
        )
        - 1
    )
    return pa.concat_arrays([single_word_lists, other_word_lists]).take(indices)


def _apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Apply the BPE merges and return the token ids of each word."""
    added_ids = vocabulary.added_ids(words)
    boundary_id = vocabulary.merges.border
    is_added = added_ids >= 0
    data, offsets = to_bytes_and_offsets(
        pc.if_else(is_added, pa.scalar(b" ", words.type), words)
    )
    symbols = vocabulary.byte_ids[data]
    last_indices = offsets[1:] - 1
    symbols[last_indices] = np.where(
        is_added, added_ids, vocabulary.last_byte_ids[data[last_indices]]
    )
    symbols = PairIndex(
        np.insert(symbols, offsets, boundary_id), vocabulary.merges
    ).merge_all()
    id_offsets = np.flatnonzero(symbols == boundary_id) - np.arange(len(offsets))
    return from_bytes_and_offsets(
        symbols[symbols != boundary_id].astype(ID_TYPE), id_offsets * ID_TYPE.itemsize
    )


def _concat_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate groups of adjacent binary values without copying them."""
    data, offsets = to_bytes_and_offsets(values)
    return from_bytes_and_offsets(data, offsets[group_offsets])


def _decode(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    data, offsets = to_bytes_and_offsets(ids)
    tokens = vocabulary.shown.take(np.minimum(data.view(ID_TYPE), vocabulary.size))
    offsets = offsets // ID_TYPE.itemsize
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            np.append(0, np.cumsum(np.asarray(tokens.is_valid())))[offsets],
        )
    separator = pa.scalar(vocabulary.separator, tokens.type)
    texts = pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), separator)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )
