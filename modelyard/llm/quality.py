"""Text quality filters based on word statistics and compression ratio bands.

The compression ratio of prose depends mostly on its length. Text far below the expected band is repetitive, and text
above it is encoded or random data. Both the full text and each fixed-size chunk are checked against their bands,
which catches documents whose repetitive and random parts average out.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.llm.documents import (
    WHITE_SPACE,
    to_bytes_and_offsets,
    select_id_and_text,
    repartition_if_small,
    make_batched_text_udf,
    text_or_empty,
)

SYMBOLS = b"#*$%&|<>"
# UTF-8 lead bytes barely vary within a script, so prose ratios scale roughly as bytes per character to this power.
WIDTH_EXPONENT = -0.6
ASSESSMENT_SCHEMA = """struct<
    n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint,
    base_failed: boolean, kept: boolean, reason: string,
    ratio: double, repetitive_share: double, incompressible_share: double
>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` holds (bytes, min ratio, max ratio), interpolated linearly in log length.

    The limits assume one byte per character. The lower bounds allow for technical and legal prose, which repeats
    terms and indentation; a homogeneous corpus can use higher ones.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.60, 1.30),
        (256, 0.42, 0.87),
        (1024, 0.33, 0.72),
        (4096, 0.25, 0.65),
        (16384, 0.22, 0.60),
        (65536, 0.19, 0.57),
        (1048576, 0.15, 0.55),
    )
    chunk_bytes: int = 1024
    max_share_out_of_band: float = 0.3

    def limits(
        self, n_bytes: np.ndarray, bytes_per_character: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max compression ratio for each length. Lengths below the first band have no limits."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(n_bytes, 1))
        log_band_lengths = np.log(lengths)
        lower_bounds = (
            np.interp(log_sizes, log_band_lengths, min_ratios, left=0)
            * bytes_per_character**WIDTH_EXPONENT
        )
        return lower_bounds, np.interp(
            log_sizes, log_band_lengths, max_ratios, left=np.inf
        )


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``ASSESSMENT_SCHEMA`` fields for every row, including duplicates, in a single scan.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words covered by a repeated word trigram. ``base_failed`` flags too few words or too
    many repeated words. ``reason`` names the first failed rule and is null when ``kept`` is true. Limits are
    inclusive. Null and empty texts have zero counts and a null ratio, and fail for too few words. Long texts are not
    truncated. Other columns are ignored, and empty input returns no rows.
    """
    assessment = _assessment_column(docs.sparkSession, col("text"), rules).alias(
        "assessment"
    )
    return (
        select_id_and_text(docs, id_column, text_column)
        .select("doc_id", assessment)
        .select("doc_id", "assessment.*")
    )


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    passes_rules = _assessment_column(
        docs.sparkSession, text_or_empty(text_column), rules
    )["kept"]
    return repartition_if_small(docs, id_column).filter(passes_rules)


def _assessment_column(
    spark: SparkSession, text: Column, rules: QualityRules
) -> Column:
    return make_batched_text_udf(
        spark, partial(_assess_texts, rules=rules), ASSESSMENT_SCHEMA
    )(text)


def _assess_texts(texts: pa.Array, rules: QualityRules) -> pa.Array:
    data, offsets = to_bytes_and_offsets(texts)
    sizes = np.diff(offsets)
    n_words, word_chars, n_repeat_words = _word_counts(texts)
    ratio = _compression_ratios(data, offsets[:-1], offsets[1:], rules)
    bytes_per_character = np.maximum(sizes, 1) / np.maximum(
        pc.utf8_length(texts).to_numpy(), 1
    )
    min_ratios, max_ratios = rules.limits(sizes, bytes_per_character)
    repetitive_share, incompressible_share = _out_of_band_fractions(
        data, offsets, bytes_per_character, rules
    )
    too_few_words = n_words < rules.min_words
    too_many_repeats = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    failures = {
        "too_few_words": too_few_words,
        "repeated_words": too_many_repeats,
        "repetitive": ratio < min_ratios,
        "incompressible": ratio > max_ratios,
        "repetitive_chunks": repetitive_share > rules.max_share_out_of_band,
        "incompressible_chunks": incompressible_share > rules.max_share_out_of_band,
    }
    reason = np.select(list(failures.values()), list(failures), "")
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": np.diff(
            np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data]).searchsorted(
                offsets
            )
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": too_few_words | too_many_repeats,
        "kept": reason == "",
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
        "ratio": pa.array(ratio, mask=sizes == 0),
        "repetitive_share": repetitive_share,
        "incompressible_share": incompressible_share,
    }
    return pa.record_batch(fields).to_struct_array()


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as integer codes in ``[0, len(values))``."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = pc.ascii_split_whitespace(texts)
    lengths = pc.utf8_length(tokens.values).to_numpy()
    text_indices = pc.list_parent_indices(tokens).to_numpy()[lengths > 0]
    word_ids = _factorize(tokens.values)[lengths > 0]

    text_bigram_ids = _factorize(
        (text_indices[:-1] * len(lengths) + word_ids[:-1]) * len(lengths) + word_ids[1:]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    text_trigram_ids = _factorize(
        text_bigram_ids[starts] * len(lengths) + word_ids[starts + 2]
    )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(text_trigram_ids)[text_trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return (
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(text_indices, lengths[lengths > 0], len(texts)).astype(np.int64),
        np.bincount(text_indices[is_repeated], minlength=len(texts)),
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.binary_length(pc.ascii_trim(lines.values, WHITE_SPACE)).to_numpy() > 0
    keys = np.sort(
        (
            pc.list_parent_indices(lines).to_numpy() * len(has_word)
            + _factorize(lines.values)
        )[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(has_word), minlength=len(texts)
    )


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, rules: QualityRules
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    view = memoryview(data)
    compressed_sizes = [
        len(compress(view[start:stop]))
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(compressed_sizes) / np.maximum(stops - starts, 1)


def _out_of_band_fractions(
    data: np.ndarray,
    offsets: np.ndarray,
    bytes_per_character: np.ndarray,
    rules: QualityRules,
) -> list[np.ndarray]:
    """Return the fractions of each text's bytes in chunks below and above their compression ratio band."""
    sizes = np.diff(offsets)
    text_indices = np.repeat(np.arange(len(sizes)), -(-sizes // rules.chunk_bytes))
    starts = (
        offsets[text_indices]
        + (np.arange(len(text_indices)) - text_indices.searchsorted(text_indices))
        * rules.chunk_bytes
    )
    stops = np.minimum(starts + rules.chunk_bytes, offsets[text_indices + 1])
    ratios, (min_ratios, max_ratios) = _compression_ratios(
        data, starts, stops, rules
    ), rules.limits(stops - starts, bytes_per_character[text_indices])
    out_of_band_masks = (ratios < min_ratios, ratios > max_ratios)
    return [
        np.bincount(text_indices, (stops - starts) * mask, len(sizes))
        / np.maximum(sizes, 1)
        for mask in out_of_band_masks
    ]
