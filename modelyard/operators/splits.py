"""Deterministic splits and shuffles, based on a unique key and independent of row order."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, floor, lit, when

from modelyard.functions.columns import complex_literal
from modelyard.functions.draws import hash_integer, hash_uniform
from modelyard.plans.ordering import nth_smallest, with_row_numbers
from modelyard.plans.workspace import materialize

TRAIN_TEST = {"train": 7, "test": 3}
TRAIN_VALIDATION_TEST = {"train": 7, "validation": 2, "test": 1}


def weighted_split(
    df: DataFrame, key: str, weights: Mapping[str, float], seed: str | int = 42
) -> DataFrame:
    """Add ``split`` by hashing each row's key. Sizes are approximate, and adding rows never reassigns existing ones."""
    if min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError(
            f"split weights must not be negative or all zero: {dict(weights)}"
        )
    bounds = [
        cumulative_weight / sum(weights.values())
        for cumulative_weight in accumulate(weights.values())
    ]
    split = coalesce(
        *[
            when(col("_draw") < bound, name)
            for name, bound in zip(weights, [*bounds[:-1], 1.0])
        ]
    )
    return (
        df.withColumn("_draw", hash_uniform(seed, col(key)))
        .withColumn("split", split)
        .drop("_draw")
    )


def exact_split(
    df: DataFrame, key: str, train_share: float, seed: str | int | None
) -> DataFrame:
    """Add ``split``: 'train' for exactly ``floor(n * train_share)`` rows and 'test' for the rest.

    The training rows are a random sample, or those with the lowest integer keys if ``seed=None``. Only the
    cutoff is computed; the table itself is neither sorted nor shuffled.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie in [0, 1], not {train_share}")
    order_by = [col(key)] if seed is None else [hash_integer(seed, col(key)), col(key)]
    cutoff = nth_smallest(
        df, order_by, lambda n_rows: math.floor(n_rows * Fraction(str(train_share)))
    )
    sort_key = array(*order_by).cast("array<bigint>")
    is_train = (
        lit(False)
        if cutoff is None
        else sort_key <= complex_literal(list(cutoff), "array<bigint>")
    )
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def in_split(name: str) -> Column:
    return col("split") == name


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``excluded_df``, using a left anti join."""
    return df.join(excluded_df.select(key), key, "left_anti")


def take_ordered(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``. Each task emits only its local top ``n``."""
    # Materialize now, or later projections could be pushed between the sort and the limit, forcing a full sort.
    return materialize(df.orderBy(*order_by).limit(n))


def shuffle_into_shards(
    df: DataFrame, key: str, n_shards: int, seed: str | int
) -> DataFrame:
    """Add ``shard`` (0-based) and ``row_no`` (1-based within each shard) in a seeded random order.

    Shards are ranges of a single global ordering, so a large shard spans many tasks. The result is already sorted,
    and writing it partitioned by shard produces part files ordered by ``row_no``.
    """
    hashed = df.withColumn("_draw", hash_uniform(seed, col(key)))
    sharded = hashed.withColumn("shard", floor(col("_draw") * n_shards).cast("int"))
    numbered = with_row_numbers(sharded, ["_draw", key], "row_no").drop("_draw")
    shard_starts = dict(numbered.groupBy("shard").agg(F.min("row_no")).collect())
    offsets = complex_literal(
        [shard_starts.get(shard, 1) - 1 for shard in range(n_shards)], "array<bigint>"
    )
    return numbered.withColumn("row_no", col("row_no") - offsets[col("shard")])
