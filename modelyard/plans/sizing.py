"""Size checks for collects and broadcasts, partitioning helpers, and a salted join for skewed keys."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sizes refer to compressed files; a table is several times larger in memory.
BROADCAST_BYTES = 10 * 2**20
MEMORY_PER_FILE_BYTE = 4
BYTES_PER_TASK = 64 * 2**20
ROWS_PER_TASK = 25_000
HOT_KEY_SHARE = 0.001
MAX_SALTS = 4096


class TooLargeError(ValueError):
    """A result that must fit in one process, such as a model's parameters, exceeds its size limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``TooLargeError`` instead of truncating if they exceed ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For stored tables it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_in_memory(n_bytes: int) -> bool:
    """Return whether arrays of this size are small enough to hold on the driver and send to every task."""
    return n_bytes <= MEMORY_PER_FILE_BYTE * BROADCAST_BYTES


def task_count(df: DataFrame) -> int:
    """Return the final stage's task count. This runs upstream shuffles, which a later collect of ``df`` reuses."""
    return df._jdf.queryExecution().toRdd().getNumPartitions()


def core_count(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small input across all cores for costly per-row work. Large inputs already have enough splits."""
    n_cores = core_count(df)
    return (
        df.repartition(n_cores, *keys)
        if estimate_size_bytes(df) < n_cores * BYTES_PER_TASK
        else df
    )


def repartition_if_few_files(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Apply ``repartition_if_small`` unless the table has at least one file per core, which suffices for light work."""
    return (
        repartition_if_small(df, *keys) if len(df.inputFiles()) < core_count(df) else df
    )


def partition_by_row_count(
    df: DataFrame, n_rows: int, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Partition a table for repeated passes, avoiding tiny tasks that are dominated by overhead."""
    n_partitions = max(2, math.ceil(n_rows / rows_per_task))
    return (
        df.repartition(n_partitions)
        if n_partitions < core_count(df)
        else repartition_if_small(df)
    )


def in_fixed_layout(
    df: DataFrame,
    n_rows: int,
    *keys: Column | str,
    rows_per_task: int = ROWS_PER_TASK,
    growth: int = 100,
) -> DataFrame:
    """Partition and sort deterministically, for algorithms like MLlib's whose sampling depends on data layout.

    Up to eight partitions get ``rows_per_task`` rows each; in larger tables partitions grow to ``growth`` times that.
    """
    n_partitions = max(
        2,
        min(8, math.ceil(n_rows / rows_per_task)),
        math.ceil(n_rows / rows_per_task / growth),
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def hot_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return at most 1 / HOT_KEY_SHARE key hashes, covering every key whose frequency exceeds HOT_KEY_SHARE."""
    return (
        rows.select(xxhash64(*keys).alias("hash"))
        .stat.freqItems(["hash"], HOT_KEY_SHARE)
        .first()[0]
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "left",
    hot: Callable[[], list[int]] | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to a ``table`` with few rows per key.

    A small table is broadcast. Otherwise rows with hot keys are salted by the hash of ``salt_columns``,
    and only the table's rows for those keys are replicated per salt. Iterative callers can pass a cached
    ``hot`` callable returning the ``hot_hashes`` to compute them only once. ``table_bytes`` overrides the
    size estimate with a measured size, for when ``table`` is a subset of a stored table.
    """
    if (
        estimate_size_bytes(table) if table_bytes is None else table_bytes
    ) <= BROADCAST_BYTES:
        return rows.join(broadcast(table), list(keys), how)

    is_hot = xxhash64(*keys).isin(hot() if hot else hot_hashes(rows, keys))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(is_hot, min(n_partitions, MAX_SALTS)).otherwise(1)
    salted_rows = rows.withColumn("_salt", pmod(F.hash(*salt_columns), n_salts))
    salted_table = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(salted_table, [*keys, "_salt"], how).drop("_salt")
