"""Deduplication and indexing of duplicate rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, first, least, lit, sequence, struct

from modelyard.functions.columns import col

COPIES_PER_TASK = 100_000


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, assuming rows with equal keys are identical. Deduplicates map-side before the shuffle.

    Equivalent to ``dropDuplicates``, but packs the row into one struct, which halves the runtime for wide rows.
    """
    deduplicated = df.groupBy(*keys).agg(
        first(struct(*map(col, df.drop(*keys).columns))).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*map(col, df.columns))


def with_duplicate_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a 0-based index within each set of identical rows, giving rows without an ID an order-independent key.

    Duplicates are counted before the shuffle, and heavily duplicated rows are re-expanded across multiple tasks.
    """
    columns = list(map(col, df.columns))
    count = F.col("_copies")
    start = F.col("_start")
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    chunks = row_counts.withColumn(
        "_start", explode(sequence(lit(0), count - 1, lit(COPIES_PER_TASK)))
    )
    rebalanced = chunks.filter(start == 0).union(
        chunks.filter(start > 0).repartition(*columns, start)
    )
    return rebalanced.select(
        *columns,
        explode(sequence(start, least(start + COPIES_PER_TASK, count) - 1)).alias(
            index_col
        ),
    )
