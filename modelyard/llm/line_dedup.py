"""Exact and near-duplicate (edit distance) line removal across a corpus, implemented entirely in Spark SQL."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    least,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from modelyard.functions.columns import evaluate_once
from modelyard.llm.documents import (
    WHITE_SPACE,
    WORD,
    document_key,
    select_id_and_text,
    join_decisions,
)
from modelyard.llm.edit_join import MAX_BUCKET_LINES, match_lines
from modelyard.plans.workspace import materialize_as_parquet


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line-level deduplication.

    A line is removed if it equals an earlier line, or is within ``max_edits`` edits of one and both have at least
    ``min_chars`` characters. Lines are split on LF and trimmed before comparison; blank lines are always kept. They
    are ordered by ``document_key`` and then by position, and an earlier line still matches if it is itself removed.

    ``max_bucket_lines`` affects only how the work is partitioned. A document that loses more than ``max_lost_share``
    of its characters is mostly duplicate content, so ``drop_duplicate_lines`` drops it entirely.
    """

    max_edits: int = 2
    min_chars: int = 20
    max_bucket_lines: int = MAX_BUCKET_LINES
    max_lost_share: float = 1.0


def find_duplicate_lines(
    docs: DataFrame,
    rules: LineDedupConfig = LineDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the zero-based numbers of the removed lines for every row.

    ``copied_lines`` lists exact duplicates and ``similar_lines`` near-duplicates. Null text stays null. Rows with the
    same id and text count as one document and get the same result. Lines and texts are never truncated for comparison.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    return _with_removed_lines(docs, rules, id_column, text_column).select(
        col("row")[id_column].alias("doc_id"),
        col("remaining").alias("text"),
        "copied_lines",
        "similar_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame,
    rules: LineDedupConfig = LineDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines``, and drop documents that lose too much text or all their words.

    A document that loses exactly ``max_lost_share`` is kept, as is one with no removed lines, even if it is empty.
    """
    changed = expr("size(copied_lines) + size(similar_lines) > 0")
    n_chars = length(col("row")[text_column])

    def should_drop(text: Column) -> Column:
        return ~text.rlike(WORD) | (
            n_chars - length(text) > rules.max_lost_share * n_chars
        )

    retained_docs = _with_removed_lines(docs, rules, id_column, text_column).filter(
        ~(changed & evaluate_once(col("remaining"), should_drop))
    )
    return retained_docs.select(
        *[
            (col("remaining") if name == text_column else col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace. ``btrim`` indexes every character, so skip it unless the first or last byte may be whitespace."""
    first_byte, last_byte = (
        line.cast("binary").substr(position, 1) for position in (1, -1)
    )
    return when(least(first_byte, last_byte) > lit(b" "), line).otherwise(
        btrim(line, lit(WHITE_SPACE))
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    keyed = texts.select(document_key("doc_id", "text").alias("key"), "text")
    exploded = keyed.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = exploded.select(
        struct("key", "number").alias("place"), _trim_line(col("line")).alias("line")
    )
    return lines.filter("line != ''")


def _with_removed_lines(
    docs: DataFrame, rules: LineDedupConfig, id_column: str, text_column: str
) -> DataFrame:
    lines = _explode_lines(select_id_and_text(docs, id_column, text_column))
    exact_duplicates, near_duplicates = match_lines(
        lines,
        rules.max_edits,
        rules.min_chars,
        rules.max_bucket_lines,
        every_pair=False,
    )
    duplicates = exact_duplicates.withColumn("copied", lit(True)).union(
        near_duplicates.select("later", lit(False))
    )
    match_conditions = {"copied_lines": col("copied"), "similar_lines": ~col("copied")}
    line_number = col("place.number")
    aggregations = [
        sort_array(collect_set(when(condition, line_number))).alias(name)
        for name, condition in match_conditions.items()
    ]
    removals = materialize_as_parquet(
        duplicates.groupBy(col("place.key").alias("key")).agg(*aggregations)
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), concat(*match_conditions)
        )
        return array_join(
            transform(retained_indices, lambda index: all_lines[index]), "\n"
        )

    text = col("row")[text_column].cast("string")
    deduplicated_text = when(col("copied_lines").isNull(), text).otherwise(
        evaluate_once(split(text, "\n"), rebuild_text)
    )
    return join_decisions(docs, removals, id_column, text_column, "left").select(
        "row",
        deduplicated_text.alias("remaining"),
        *[coalesce(name, array()).alias(name) for name in match_conditions]
    )
