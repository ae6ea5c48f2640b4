"""Language identification using rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent 1- to 3-character n-grams of lowercased words, padded with a space on each side.
Each text is assigned the language whose profile has the smallest out-of-place distance to the text's own profile.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, row_number

from modelyard.functions.columns import col
from modelyard.llm.documents import (
    select_id_and_text,
    repartition_if_small,
    make_batched_text_udf,
    iter_slices,
    text_or_empty,
)
from modelyard.plans.sizing import collect_bounded
from modelyard.plans.tasks import map_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# An n-gram is packed into one integer as three 18-bit code points (enough for any letter). The high bits identify its text.
CODE_POINT_BITS = 18
GRAM_BITS = 3 * CODE_POINT_BITS
TEXTS_PER_STEP = 2 ** (63 - GRAM_BITS)
CHARACTERS_PER_STEP = 2**17
SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams per language, most frequent first. Use ``dataclasses.asdict`` for a JSON-serializable form."""

    grams: Mapping[str, Sequence[int]]
    size: int

    def identify(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` for every row, including duplicates, using only its full text.

        The score is 1 - distance / maximum possible distance. Ties are broken by language name.
        The result is ``UNDETERMINED`` with score 0 if the text is null or has no letters, or if there are no profiles.
        Other columns are ignored, and empty input returns no rows.
        """
        predict_udf = make_batched_text_udf(
            docs.sparkSession,
            self._nearest,
            "struct<lang_pred: string, score: double>",
            max_bytes=CHARACTERS_PER_STEP // 2,
            max_rows=TEXTS_PER_STEP,
        )
        predictions = select_id_and_text(docs, id_column, text_column).select(
            "doc_id", predict_udf(F.col("text")).alias("nearest")
        )
        return predictions.select("doc_id", "nearest.*")

    @cached_property
    def _rank_table(self) -> tuple[pa.Array, np.ndarray]:
        """The n-gram vocabulary and its ranks per language. Missing n-grams and an extra last column get a penalty rank."""
        vocabulary = np.unique(
            np.array(
                [gram for grams in self.grams.values() for gram in grams], np.int64
            )
        )
        ranks = np.full(
            (len(self.grams), len(vocabulary) + 1),
            2 * self.size,
            np.min_scalar_type(2 * self.size),
        )
        for row, language in zip(ranks, sorted(self.grams)):
            row[vocabulary.searchsorted(self.grams[language])] = np.arange(
                len(self.grams[language])
            )
        return pa.array(vocabulary), ranks

    def _nearest(self, texts: pa.Array) -> pa.Array:
        text_ids, grams, counts = count_ngrams(texts, np.arange(len(texts)))
        order = np.argsort((text_ids << 40) - counts, kind="stable")
        ranks = (
            np.arange(len(text_ids))
            - text_ids.searchsorted(np.arange(len(texts)))[text_ids]
        )
        in_profile = ranks < self.size
        text_ids = text_ids[in_profile]
        grams = grams[order[in_profile]]
        ranks = ranks[in_profile]

        vocabulary, language_ranks = self._rank_table
        columns = pc.index_in(grams, vocabulary).fill_null(len(vocabulary)).to_numpy()
        max_distance = np.bincount(text_ids, minlength=len(texts)) * self.size
        best_language = np.zeros(len(texts), int)
        min_distance = max_distance + 1.0
        for language_id, row in enumerate(language_ranks, 1):
            distance = np.bincount(
                text_ids,
                np.minimum(np.abs(row[columns] - ranks), self.size),
                len(texts),
            )
            best_language[(distance < min_distance) & (max_distance > 0)] = language_id
            min_distance = np.minimum(min_distance, distance)
        labels = pa.array([UNDETERMINED, *sorted(self.grams)]).take(best_language)
        scores = np.where(
            best_language > 0, 1 - min_distance / np.maximum(max_distance, 1), 0.0
        )
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()


def fit_profiles(
    docs: DataFrame,
    size: int = 400,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageProfiles:
    """Count n-grams across all labelled rows and keep the ``size`` most frequent for each language.

    Ties are broken alphabetically, and duplicate rows count each time. A language whose texts contain no letters gets
    no profile. Counts are pre-aggregated per n-gram before the shuffle, so a dominant language does not cause skew.
    """
    columns = [
        col(language_column).cast("string").alias("language"),
        text_or_empty(text_column).alias("text"),
    ]
    labelled = repartition_if_small(
        docs.select(*columns).filter("language IS NOT NULL")
    )
    partial_counts = map_batches(
        labelled,
        _count_ngrams_by_language,
        "language string, gram bigint, count bigint",
    )
    totals = partial_counts.groupBy("language", "gram").agg(
        F.sum("count").alias("count")
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "gram")
    )
    top_grams = totals.select("language", rank.alias("rank"), "gram").filter(
        F.col("rank") <= size
    )
    grams: dict[str, list[int]] = {}
    for language, _, gram in sorted(
        collect_bounded(top_grams, MAX_LANGUAGES * size, "n-grams in language profiles")
    ):
        grams.setdefault(language, []).append(gram)
    return LanguageProfiles(grams, size)


def gram_text(gram: int) -> str:
    """Decode a packed n-gram into a string."""
    return "".join(
        chr(gram >> shift & (1 << CODE_POINT_BITS) - 1)
        for shift in (2 * CODE_POINT_BITS, CODE_POINT_BITS, 0)
    ).rstrip("\0")


def count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted (group id, n-gram, count) arrays. Each text's group id must be less than ``TEXTS_PER_STEP``."""
    strings = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer(f" {' '.join(strings)}  ".encode("utf-32-le"), "<u4")
    char_group_ids = np.repeat(
        group_ids.astype(np.int16), [len(string) + 1 for string in strings]
    )
    char_group_ids = np.append(char_group_ids[:1], char_group_ids)
    keys = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for start in range(0, len(code_points) - 2, CHARACTERS_PER_STEP):
        letters = (
            _build_lowercase_table()
            .take(code_points[start : start + CHARACTERS_PER_STEP + 2], mode="clip")
            .astype(np.int64)
        )
        chunk_keys, chunk_counts = np.unique(
            _encode_ngram_keys(letters, char_group_ids[start:]), return_counts=True
        )
        if len(keys):
            chunk_keys, inverse = np.unique(
                np.concatenate([keys, chunk_keys]), return_inverse=True
            )
            chunk_counts = np.bincount(
                inverse, np.concatenate([counts, chunk_counts])
            ).astype(np.int64)
        keys, counts = chunk_keys, chunk_counts
    return keys >> GRAM_BITS, keys & (1 << GRAM_BITS) - 1, counts


def _encode_ngram_keys(letters: np.ndarray, char_group_ids: np.ndarray) -> np.ndarray:
    """Encode the n-grams around each letter, skipping the first and last array positions.

    Each letter yields its unigram, the bigram it starts, the trigram centred on it and, at the start of a word, the
    bigram with the leading space.
    """
    positions = np.flatnonzero(letters[1:-1] != SPACE_CODE_POINT) + 1
    prev_char = letters[positions - 1]
    letter = letters[positions]
    next_char = letters[positions + 1]
    group_prefix = char_group_ids[positions].astype(np.int64) << GRAM_BITS
    unigrams = group_prefix | letter << 2 * CODE_POINT_BITS
    left_bigrams = (
        group_prefix | prev_char << 2 * CODE_POINT_BITS | letter << CODE_POINT_BITS
    )
    return np.concatenate(
        [
            unigrams,
            unigrams | next_char << CODE_POINT_BITS,
            left_bigrams | next_char,
            left_bigrams[prev_char == SPACE_CODE_POINT],
        ]
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    return np.array(
        [
            ord(c.lower()[0]) if c.isalpha() else SPACE_CODE_POINT
            for c in map(chr, range(1 << CODE_POINT_BITS))
        ],
        np.int32,
    )


def _count_ngrams_by_language(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    partial_counts = []
    for row_slice in iter_slices(batch["text"], max_rows=TEXTS_PER_STEP):
        languages = batch["language"][row_slice].dictionary_encode()
        language_ids, grams, counts = count_ngrams(
            batch["text"][row_slice], languages.indices.to_numpy()
        )
        partial_counts.append(
            pa.record_batch(
                {
                    "language": languages.dictionary.take(language_ids),
                    "gram": grams,
                    "count": counts,
                }
            )
        )
    groups = pa.Table.from_batches(partial_counts).group_by(
        ["language", "gram"], use_threads=False
    )
    yield from groups.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "count"}
    ).to_batches()
