"""Ranks, running aggregates and order statistics that never send a whole table or group to one task."""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from modelyard.functions.columns import complex_literal
from modelyard.plans.sizing import task_count
from modelyard.plans.workspace import materialize

HISTOGRAM_BITS = 12


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add one-based row numbers by ``order``, which must have no ties. The result stays sorted and range-partitioned.

    This takes one range shuffle. A row's number is its position within its partition plus the sizes
    of all preceding partitions, so only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_slice").agg(count("*"), F.min(name)).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    for (partition_id, _, first_id), start in zip(
        partition_stats, accumulate((size for _, size, _ in partition_stats), initial=1)
    ):
        offsets[partition_id] = start - first_id
    return partitioned_df.withColumn(
        name, col(name) + complex_literal(offsets, "array<bigint>")[col("_slice")]
    ).drop("_slice")


def running_aggregate(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, str],
    by: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a per-group running aggregate, including the current row, for each ``output: source`` pair in ``values``.

    ``order`` must have no ties within a group, and ``combine`` merges two non-null aggregates. Rows are
    range-partitioned by (group, order), so a large group spans many partitions. Each partition is scanned
    independently, then combined with the group's aggregate from preceding partitions.
    """
    ranged_df = df.repartitionByRange(*by, *order)
    partitioned_df = materialize(
        ranged_df.withColumns(
            {"_group": struct(lit(0), *by), "_slice": spark_partition_id()}
        )
    )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(*[aggregate(source).alias(name) for name, source in values.items()])
        .select(
            "_group",
            "_slice",
            count("*").over(preceding_window).alias("_earlier_slices"),
            struct(
                *[aggregate(name).over(preceding_window).alias(name) for name in values]
            ).alias("_carried"),
        )
        .filter(col("_earlier_slices") > 0)
    )

    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning for the window would put several range partitions into one task.
    repartitioned_df = partitioned_df.repartitionById(
        max(task_count(partitioned_df), 2), "_slice"
    )
    partial_df = repartitioned_df.withColumns(
        {
            name: aggregate(source).over(running_window)
            for name, source in values.items()
        }
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    joined_df = partial_df.join(broadcast(prefix_df), ["_group", "_slice"], "left")
    pairs = {name: (col("_carried")[name], col(name)) for name in values}
    combined = {
        name: coalesce(combine(prefix, current), prefix, current)
        for name, (prefix, current) in pairs.items()
    }
    return joined_df.withColumns(combined).drop(
        "_group", "_slice", "_earlier_slices", "_carried"
    )


def running_sum(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    return running_aggregate(
        df, order, values, by, F.sum, lambda prefix, current: prefix + current
    )


def running_max(
    df: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    return running_aggregate(df, order, values, by, F.max, greatest)


def nth_smallest(
    df: DataFrame, keys: Sequence[Column], get_rank: Callable[[int], int]
) -> tuple[int, ...] | None:
    """Return the keys of the row at one-based rank ``get_rank(row_count)`` in key order, or None if the rank is 0.

    Keys must be non-null integers. No input rows are shuffled: each scan builds a histogram of the candidates with
    about 4,096 buckets and keeps the bucket containing the target row, until few enough remain to sort on the driver.
    """
    names = [f"key_{i}" for i in range(len(keys))]
    candidates_df = df.select(
        *[key.cast("bigint").alias(name) for key, name in zip(keys, names)]
    )
    rank = None
    for name in names:
        agg_exprs = [F.min(name), F.max(name), count("*")]
        low, high, size = candidates_df.agg(*agg_exprs).first()
        rank = get_rank(size) if rank is None else rank
        if rank == 0:
            return None
        while low < high and size > 2**HISTOGRAM_BITS:
            shift = max(0, (high - low).bit_length() - HISTOGRAM_BITS)
            for _, low, high, size in sorted(
                candidates_df.groupBy(shiftright(name, shift)).agg(*agg_exprs).collect()
            ):
                if rank <= size:
                    break
                rank -= size
            candidates_df = candidates_df.filter(col(name).between(low, high))
        if size <= 2**HISTOGRAM_BITS:
            return tuple(sorted(candidates_df.collect())[rank - 1])
    return tuple(candidates_df.first())
