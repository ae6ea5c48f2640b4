"""Detect and mask credentials using row-level Spark SQL expressions, with no shuffle.

Regular expressions match known secret formats. In addition, every long token is tested for randomness in its inferred
encoding, and tokens indistinguishable from random data are reported with the kind ``random``.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from modelyard.functions.columns import evaluate_once, col
from modelyard.llm.documents import select_id_and_text, text_or_empty
from modelyard.llm.randomness import (
    benjamini_hochberg_cutoff,
    infer_alphabet,
    randomness_p_value,
)

# Credential assignments, cloud access key ids and long hexadecimal strings.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}+",
    "hex": r"[0-9a-f]{32,}+",
}
MIN_ASSIGNED_CHARS = 8
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)
CHUNK_CHARS = 512


@dataclass(frozen=True)
class RandomnessRules:
    """Detection thresholds. Tokens of at least ``min_chars`` are flagged unless the tests reject randomness.

    Among a text's tokens classified as non-random, the expected fraction that is actually random is at most
    ``false_discovery_rate``. The procedure is weighted by length (Genovese, Roeder and Wasserman, 2006): the tests
    have more statistical power on long tokens, so doubling the length divides the p-value threshold by four.
    """

    min_chars: int = 20
    false_discovery_rate: float = 0.05

    def __post_init__(self):
        if self.min_chars < 2:
            raise ValueError("the tests need tokens of at least two characters")


def find_secrets(
    docs: DataFrame,
    rules: RandomnessRules = RandomnessRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of detected secrets for every row, including duplicates.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` (0-based code point offsets). Spans are sorted by
    start, with ties in ``SECRET_KINDS`` order; spans of different kinds may overlap. Null and empty texts have no
    spans, and long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    return select_id_and_text(docs, id_column, text_column).select(
        "doc_id", secret_spans(F.col("text"), rules).alias("spans")
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    rules: RandomnessRules = RandomnessRules(),
    text_column: str = "text",
) -> DataFrame:
    """Replace each detected secret with ``mask``, merging overlapping and adjacent spans.

    All rows are preserved, and null text stays null. Long texts are masked in full. Each text is split into fixed-size
    chunks to extract the gaps between spans without rescanning from the start, using about twice the text's memory.
    """
    text = col(text_column).cast("string")

    def mask_spans(spans: Column) -> Column:
        def rebuild_text(chunks: Column, running_max_ends: Column) -> Column:
            def extract_gap_before(span: Column, i: Column) -> Column:
                previous_end = coalesce(get(running_max_ends, i - 1), lit(0))
                return when(
                    (i == 0) | (span.start > previous_end),
                    _substring_from_chunks(chunks, previous_end, span.start),
                )

            trailing_text = array(substr(text, element_at(running_max_ends, -1) + 1))
            return concat_ws(
                mask, concat(transform(spans, extract_gap_before), trailing_text)
            )

        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
        rebuild_inputs = struct(
            chunks.alias("chunks"), _prefix_scan(spans["end"], greatest).alias("reach")
        )
        return when(
            size(spans) > 0,
            evaluate_once(
                rebuild_inputs, lambda inputs: rebuild_text(inputs.chunks, inputs.reach)
            ),
        ).otherwise(text)

    return docs.withColumn(
        text_column,
        evaluate_once(secret_spans(text_or_empty(text_column), rules), mask_spans),
    )


def secret_spans(text: Column, rules: RandomnessRules) -> Column:
    """Return the sorted spans of the secrets in a non-null text."""
    matches_by_kind = {
        kind: _find_matches(text, pattern) for kind, pattern in PATTERNS.items()
    }
    matches_by_kind["assign"] = F.filter(
        matches_by_kind["assign"],
        lambda match: length(regexp_extract(match.value, PATTERNS["assign"], 2))
        >= MIN_ASSIGNED_CHARS,
    )
    matches_by_kind[RANDOM_KIND] = _find_random_tokens(text, rules)

    def to_sortable_spans(kind: str) -> Column:
        order = lit(SECRET_KINDS.index(kind)).alias("order")
        return transform(
            matches_by_kind[kind],
            lambda span: struct(
                span.start.alias("start"), order, span.end.alias("end")
            ),
        )

    def label_span(span: Column) -> Column:
        return struct(
            lit(list(SECRET_KINDS))[span.order].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return transform(
        sort_array(concat(*map(to_sortable_spans, SECRET_KINDS))), label_span
    )


def _substring_from_chunks(chunks: Column, start: Column, stop: Column) -> Column:
    """Extract the substring ``[start, stop)`` from a text split into fixed-size chunks."""
    first_chunk, last_chunk = (
        floor(offset / CHUNK_CHARS).cast("int") for offset in (start, stop)
    )
    return concat_ws(
        "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
    ).substr(start % CHUNK_CHARS + 1, stop - start)


def _find_random_tokens(text: Column, rules: RandomnessRules) -> Column:
    def add_p_value(match: Column) -> Column:
        def compute_weighted_p_value(token: Column) -> Column:
            def compute_p_value(alphabet: Column) -> Column:
                return when(alphabet.isNotNull(), randomness_p_value(token, alphabet))

            return (
                evaluate_once(infer_alphabet(token), compute_p_value)
                * (length(token) / rules.min_chars) ** 2
            )

        return match.withField(
            "p_value",
            evaluate_once(rtrim(match.value, lit("=")), compute_weighted_p_value),
        )

    def drop_non_random(tokens: Column) -> Column:
        cutoff = benjamini_hochberg_cutoff(
            tokens["p_value"], rules.false_discovery_rate
        )
        return evaluate_once(
            cutoff,
            lambda cutoff: F.filter(tokens, lambda token: token.p_value > cutoff),
        )

    tokens = transform(
        _find_matches(text, f"[A-Za-z0-9+/_-]{{{rules.min_chars},}}+={{0,2}}"),
        add_p_value,
    )
    return evaluate_once(
        F.filter(tokens, lambda token: token.p_value.isNotNull()), drop_non_random
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Matches must be non-empty."""

    def add_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )

        def build_match(value: Column, end: Column) -> Column:
            return struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            )

        return zip_with(
            values, _prefix_scan(segment_lengths, operator.add), build_match
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers. Stride doubling avoids an array copy per element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return evaluate_once(numbers, scan)
