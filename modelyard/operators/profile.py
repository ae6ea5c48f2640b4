"""Column profiling. Exact profiles are derived from per-column value counts computed in a single scan."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    concat_ws,
    count,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    least,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
    xxhash64,
)

from modelyard.functions.columns import col, split_numeric_columns, sum_where
from modelyard.functions.numbers import round_for_comparison, finite_or_null, ratio
from modelyard.plans.ordering import with_row_numbers, running_sum
from modelyard.plans.sizing import create_local_dataframe
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Approximate quartiles have a relative rank error of at most 1 / accuracy.
QUANTILE_ACCURACY = 1000
VALUE_COUNTS_SCHEMA = "column_name string, number double, text string, n_rows bigint"


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows for each distinct value of each column. Returns ``by, column_name, number, text, n_rows``.

    Numeric columns populate ``number`` and all others ``text``. Nulls, NaN and infinities are counted together in
    a row where both are null.
    """
    numeric, _ = split_numeric_columns(df, columns)

    def to_value_struct(name: str) -> Column:
        number = (
            finite_or_null(col(name).cast("double"))
            if name in numeric
            else lit(None).cast("double")
        )
        text = lit(None) if name in numeric else col(name)
        return struct(number.alias("number"), text.cast("string").alias("text")).alias(
            name
        )

    unpivoted = df.unpivot(
        list(by), [to_value_struct(name) for name in columns], "column_name", "cell"
    )
    return (
        unpivoted.select(*by, "column_name", "cell.*")
        .groupBy(*by, "column_name", "number", "text")
        .agg(count("*").alias("n_rows"))
    )


def _batched_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``value_counts`` for a wide table, pre-aggregating each Arrow batch to avoid one row per cell."""
    numeric, text = split_numeric_columns(df, columns)
    exprs = [finite_or_null(col(name).cast("double")) for name in numeric] + [
        col(name).cast("string") for name in text
    ]
    projected = df.select(*[expr.alias(f"cell_{i}") for i, expr in enumerate(exprs)])
    partial_counts = map_batches(
        projected, partial(_count_batch, numeric + text), VALUE_COUNTS_SCHEMA
    )
    return partial_counts.groupBy("column_name", "number", "text").agg(
        F.sum("n_rows").alias("n_rows")
    )


def _count_batch(
    names: Sequence[str], batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    def count_values(name: str, column: pa.Array) -> pa.RecordBatch:
        values, counts = column.value_counts().flatten()
        arrays = {
            "number": pa.nulls(len(values), pa.float64()),
            "text": pa.nulls(len(values), pa.string()),
        }
        arrays |= (
            {"number": values}
            if values.type == pa.float64()
            else {"text": values.cast(pa.string())}
        )
        return pa.record_batch(
            {"column_name": pa.repeat(name, len(values)), **arrays, "n_rows": counts}
        )

    yield pa.concat_batches(list(map(count_values, names, batch.columns)))


def is_present() -> Column:
    return F.col("number").isNotNull() | F.col("text").isNotNull()


def with_column_stats(counts: DataFrame) -> DataFrame:
    """Add each column's ``n_present, n_missing, mean, min_value, max_value`` to its materialized value counts."""
    n_present = sum_where(is_present(), "n_rows")
    stats = counts.groupBy("column_name").agg(
        n_present.alias("n_present"),
        sum_where(~is_present(), "n_rows").alias("n_missing"),
        ratio(F.sum(F.col("number") * F.col("n_rows")), n_present).alias("mean"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    # Safe to broadcast: one row per profiled column.
    return counts.join(broadcast(stats), "column_name")


def sample_stddev() -> Column:
    """Return the sample standard deviation as an aggregate expression over the output of ``with_column_stats``."""
    deviation = when(F.col("min_value") == F.col("max_value"), 0.0).otherwise(
        F.col("number") - F.col("mean")
    )
    return sqrt(
        ratio(F.sum(deviation * deviation * F.col("n_rows")), F.max("n_present") - 1)
    )


def profile(df: DataFrame, columns: Sequence[str], bins: int = 5) -> DataFrame:
    """Return one row per column with completeness and either moments, exact quartiles and a histogram, or text lengths.

    Quartiles are computed from cumulative counts over the sorted distinct values, so no task holds a whole column.
    """
    counts = materialize(_batched_value_counts(df, columns))
    cumulative_counts = running_sum(
        with_column_stats(counts),
        [asc_nulls_last("number"), "text"],
        {"up_to": "n_rows"},
        by=["column_name"],
    )
    number, length = F.col("number"), F.length("text")

    def value_at(position: Column) -> Column:
        return F.min(when(F.col("up_to") > position, number))

    def quantile(probability: float) -> Column:
        position = probability * (F.col("n_present") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + F.max(position - floor(position)) * (upper - lower)

    scaled = ratio(
        bins * (number - F.col("min_value")), F.col("max_value") - F.col("min_value")
    )
    bin_index = when(
        number.isNotNull(),
        least(floor(round_for_comparison(coalesce(scaled, lit(0.0)))), lit(bins - 1)),
    )
    histogram = concat_ws(
        ",", *[sum_where(F.col("bin_no") == i, "n_rows") for i in range(bins)]
    )
    has_numbers = count("number") > 0
    has_text = count("text") > 0
    stats = (
        cumulative_counts.withColumn("bin_no", bin_index)
        .groupBy("column_name")
        .agg(
            F.max("n_missing").alias("n_missing"),
            ratio(F.max("n_present"), F.sum("n_rows")).alias("complete_rate"),
            F.max("mean").alias("mean"),
            sample_stddev().alias("sd"),
            F.min(number).alias("min_value"),
            *[
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(number).alias("max_value"),
            when(has_numbers, histogram).alias("histogram"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
            when(has_text, sum_where(length == 0, "n_rows")).alias("n_empty"),
            when(has_text, count("text")).alias("n_distinct"),
        )
    )
    all_columns = create_local_dataframe(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna({"n_missing": 0})


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], bins: int
) -> dict[str, list[float]]:
    """Return each non-empty numeric column's ``ceil(k * n / bins)``-th smallest value for k = 1 to bins - 1."""
    counts = materialize(value_counts(df, columns).filter(is_present()))
    cumulative_counts = running_sum(
        with_column_stats(counts), ["number"], {"up_to": "n_rows"}, by=["column_name"]
    )
    edges = [
        F.min(when(F.col("up_to") * bins >= k * F.col("n_present"), F.col("number")))
        for k in range(1, bins)
    ]
    return dict(cumulative_counts.groupBy("column_name").agg(array(*edges)).collect())


def approximate_profile(
    df: DataFrame,
    columns: Sequence[str],
    quantile_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by, column_name, n_values, n_distinct, p25, p50, p75`` via fixed-size sketches. ``n_values`` is exact."""
    numeric, _ = split_numeric_columns(df, columns)

    def build_stats_struct(name: str) -> Column:
        value = finite_or_null(col(name)) if name in numeric else col(name)
        # Hash the values first: the HLL sketch rejects fractional types and ignores empty strings.
        sketch = hll_sketch_agg(
            when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
        )
        quartiles = lit(None)
        if name in quantile_columns:
            quartiles = percentile_approx(
                value, list(QUARTILES.values()), QUANTILE_ACCURACY
            )
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("n_values"),
            hll_sketch_estimate(sketch).alias("n_distinct"),
            quartiles.cast("array<double>").alias("quartiles"),
        )

    aggregated = df.groupBy(*by).agg(
        array(*map(build_stats_struct, columns)).alias("figures")
    )
    quartiles = {name: get("quartiles", i) for i, name in enumerate(QUARTILES)}
    return (
        aggregated.select(*by, inline_outer("figures"))
        .withColumns(quartiles)
        .drop("quartiles")
    )


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, category, level_no, n_rows, share`` per non-null text value, with no cardinality limit."""
    counts = value_counts(df, columns).filter(is_present())
    numbered = with_row_numbers(counts, ["column_name", "text"], "place")
    # Safe to broadcast: one row per requested column.
    totals = numbered.groupBy("column_name").agg(
        F.min("place").alias("first_place"), F.sum("n_rows").alias("total")
    )
    return numbered.join(broadcast(totals), "column_name").select(
        "column_name",
        F.col("text").alias("category"),
        (F.col("place") - F.col("first_place") + 1).cast("int").alias("level_no"),
        "n_rows",
        (F.col("n_rows") / F.col("total")).alias("share"),
    )
