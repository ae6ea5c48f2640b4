"""Shared helpers for document operators: column selection, document keys and size-bounded text batches."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from modelyard.functions.columns import col
from modelyard.plans.copies import with_duplicate_index
from modelyard.plans.sizing import (
    BROADCAST_BYTES,
    core_count,
    estimate_size_bytes,
    skew_join,
)
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize_as_parquet

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2**20
# Spark's minimum file split size.
MIN_SPLIT_BYTES = 4 * 2**20
DOCUMENTS_PER_GROUP = 2048
GROUPS_PER_TASK = 16
TASKS_PER_CORE = 4


def text_or_empty(text_column: str) -> Column:
    return coalesce(col(text_column).cast("string"), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null key that identifies documents and sorts them by id (nulls last), then by text hash.

    Rows with the same id and text share a key and are treated as duplicates of one document.
    """
    return struct(
        col(id_column).isNull().alias("unnamed"),
        col(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str, how: str
) -> DataFrame:
    """Join documents, each wrapped in a ``row`` struct, to a materialized table with one row per document ``key``.

    A small table is broadcast to avoid shuffling the texts. Otherwise they are shuffled once, in a regular join so
    that adaptive query execution can split skewed partitions.
    """
    keyed_docs = docs.select(
        document_key(id_column, text_column).alias("key"), struct("*").alias("row")
    )
    return keyed_docs.join(
        (
            broadcast(decisions)
            if estimate_size_bytes(decisions) <= BROADCAST_BYTES
            else decisions
        ),
        "key",
        how,
    )


def repartition_if_small(docs: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table that is too small to give each core an input split. Return larger tables unchanged."""
    cores = core_count(docs)
    return (
        docs.repartition(cores, *map(col, keys))
        if estimate_size_bytes(docs) < cores * MIN_SPLIT_BYTES
        else docs
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the id and text columns as ``doc_id`` and ``text``, replacing null text with an empty string."""
    columns = [col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")]
    return repartition_if_small(docs, id_column).select(*columns)


def partition_into_groups(
    docs: DataFrame, id_column: str, text_column: str, group_size: int
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``text``, globally sorted by those columns, with each group in one partition.

    Groups hold about ``group_size`` rows and depend only on the data, so per-group results are the same for any
    cluster or file layout. Skewed ids with more than ``group_size`` rows are salted across the groups.
    """
    if group_size < 1:
        raise ValueError("a group needs at least one document")
    texts = docs.select(
        col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )
    n_groups, texts = max(1, math.ceil(texts.count() / group_size)), texts.withColumn(
        "draw", xxhash64("doc_id")
    )
    if not (
        hot_keys := materialize_as_parquet(
            texts.groupBy("draw").count().filter(F.col("count") > group_size)
        )
    ).isEmpty():
        unskewed_df, skewed_df = (
            skew_join(texts, hot_keys, ["draw"], ["text"], how)
            for how in ("left_anti", "left_semi")
        )
        salted_df = (
            with_duplicate_index(skewed_df.drop("draw"), "copy_no")
            .withColumn("draw", xxhash64("*"))
            .drop("copy_no")
        )
        texts = unskewed_df.unionByName(salted_df)
    n_partitions = min(
        n_groups,
        max(TASKS_PER_CORE * core_count(docs), math.ceil(n_groups / GROUPS_PER_TASK)),
    )
    grouped_df = texts.select(
        pmod("draw", lit(n_groups)).alias("group"), "doc_id", "text"
    )
    partitioned_df = grouped_df.repartitionById(
        n_partitions, expr(f"int(`group` * {n_partitions} DIV {n_groups})")
    )
    return partitioned_df.sortWithinPartitions(*partitioned_df.columns)


def schema_with_doc_id(docs: DataFrame, other_columns: str) -> StructType:
    """Build a schema with ``doc_id``, typed as in ``docs``, followed by ``other_columns``."""
    return StructType(
        [
            StructField("doc_id", docs.schema["doc_id"].dataType),
            *StructType.fromDDL(other_columns),
        ]
    )


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = 2**14
) -> Iterator[slice]:
    """Yield slices of non-null string or binary values within both limits. An oversized value gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + max_bytes,
                "right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and their start offsets plus the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def make_batched_text_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    result_type: str,
    **limits: int,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to non-null texts in ``iter_slices`` batches to bound memory use."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[row_slice]) for row_slice in iter_slices(texts, **limits)]
        )

    ship_package(spark)
    return arrow_udf(apply_in_batches, result_type)
