"""Baselines, constraints and drift, after Schelter et al., "Automating Large-Scale Data Quality Verification" (2018).

Baselines and constraints are plain DataFrames. They are computed from training data, persisted, and later
compared with live data, which is aggregated once per group and never joined at the row level.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bool_and,
    broadcast,
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline_outer,
    lit,
    log2,
    octet_length,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from modelyard.functions.columns import (
    col,
    map_lookup,
    split_numeric_columns,
    sum_where,
    total,
)
from modelyard.functions.numbers import round_for_comparison, finite_or_null, ratio
from modelyard.operators.profile import (
    is_present,
    sample_stddev,
    value_counts,
    with_column_stats,
)
from modelyard.plans.copies import deduplicate
from modelyard.plans.folders import Folder
from modelyard.plans.ordering import running_sum
from modelyard.plans.sizing import TooLargeError, skew_join, create_local_dataframe
from modelyard.plans.workspace import materialize_as_parquet, materialize

BINS = 10
FLAGS_PER_WORD = 63
# Allowed values are stored in a single editable file, so their count and size are checked before collecting them.
MAX_ALLOWED_VALUES = 1_000_000
MAX_ALLOWED_BYTES = 64 * 2**20
CONSTRAINTS_FILE = "constraints.json"
CONSTRAINT_SCHEMA = "feature string, dtype string, min_completeness double, non_negative boolean, allowed array<string>"


def _bin_index(bins: int) -> Column:
    """Return the equal-width bin of ``number`` in ``[min_value, max_value]``, clamping outliers to the edge bins."""
    low, high = F.col("min_value"), F.col("max_value")
    scaled = (
        bins * (F.col("number") - low) / when(high > low, high - low).otherwise(1.0)
    )
    return (
        when(scaled < 0, 0)
        .when(scaled >= bins, bins - 1)
        .otherwise(floor(scaled))
        .cast("int")
    )


def compute_baseline_statistics(
    df: DataFrame, features: Sequence[str], bins: int = BINS
) -> DataFrame:
    """Return one row per feature and non-empty bucket, with the feature's summary statistics on every row.

    Text features are bucketed by value. Numeric features are bucketed by bin, with ``lower_edge`` and ``upper_edge``.
    """
    counts = with_column_stats(materialize(value_counts(df, features))).filter(
        is_present()
    )
    stat_columns = ["n_present", "n_missing", "mean", "min_value", "max_value"]
    buckets = counts.groupBy(
        "column_name", "text", _bin_index(bins).alias("bin_no"), *stat_columns
    ).agg(F.sum("n_rows").alias("bucket_count"))
    # Safe to broadcast: one row per feature.
    stddevs = broadcast(counts.groupBy("column_name").agg(sample_stddev().alias("sd")))
    bin_width = (F.col("max_value") - F.col("min_value")) / bins
    return buckets.join(stddevs, "column_name").select(
        F.col("column_name").alias("feature"),
        coalesce("text", F.col("bin_no").cast("string")).alias("bucket"),
        "bucket_count",
        "n_present",
        "n_missing",
        "mean",
        "sd",
        "min_value",
        "max_value",
        (F.col("min_value") + bin_width * F.col("bin_no")).alias("lower_edge"),
        (F.col("min_value") + bin_width * (F.col("bin_no") + 1)).alias("upper_edge"),
    )


def distribution_drift(
    live: DataFrame,
    features: Sequence[str],
    baseline: DataFrame,
    by: Sequence[str],
    threshold: float,
    bins: int = BINS,
) -> DataFrame:
    """Measure each group's drift from the baseline. Returns ``by, feature, n_values, distance, drifted``.

    The distance is the maximum absolute difference in category proportions, or in the CDF over the baseline's bins.
    """
    keys = [*by, "feature"]
    counts = materialize(
        value_counts(live, features, by).withColumnRenamed("column_name", "feature")
    )
    # Safe to broadcast: one row per feature.
    ranges = broadcast(
        baseline.select("feature", "min_value", "max_value").dropDuplicates(["feature"])
    )
    group_sizes = materialize_as_parquet(
        counts.groupBy(*keys).agg(sum_where(is_present(), "n_rows").alias("n_values"))
    )

    def explode_buckets(bin_index: Column, category: Column) -> Column:
        """Expand a bin to itself and all higher bins so that proportions are cumulative. Categories pass through."""
        cumulative_bins = sequence(bin_index, lit(bins - 1)).cast("array<string>")
        return explode(coalesce(cumulative_bins, array(category))).alias("bucket")

    observed = counts.filter(is_present()).join(ranges, "feature")
    observed = observed.select(
        *keys, explode_buckets(_bin_index(bins), F.col("text")), "n_rows"
    )
    baseline_bin = when(F.col("min_value").isNotNull(), F.col("bucket").try_cast("int"))
    share = (F.col("bucket_count") / F.col("n_present")).alias("share")
    shares = baseline.select(
        "feature", explode_buckets(baseline_bin, F.col("bucket")), share
    )
    shares = shares.groupBy("feature", "bucket").agg(
        F.sum("share").alias("share"), lit(1).alias("one")
    )
    ranked = materialize_as_parquet(
        running_sum(shares, [desc("share"), "bucket"], {"rank": "one"}, by=["feature"])
    )

    # Of the baseline buckets missing from a group, only the largest affects the distance. It ranks either first or
    # directly after an observed bucket, so adding just those candidates avoids a cross join of groups and buckets.
    ranks = ranked.select("feature", "bucket", "rank")
    candidates = skew_join(observed, ranks, ["feature", "bucket"], keys).selectExpr(
        *keys,
        "stack(2, rank, if(rank IS NULL, bucket, NULL), n_rows, coalesce(rank, 0) + 1, NULL, 0L)",
    )
    top_buckets = group_sizes.select(*keys, lit(1), lit(None), lit(0))
    buckets = (
        candidates.union(top_buckets)
        .toDF(*keys, "rank", "unseen", "n")
        .groupBy(*keys, "rank", "unseen")
    )
    with_sizes = skew_join(
        buckets.agg(F.sum("n").alias("n")),
        group_sizes,
        keys,
        ["rank", "unseen"],
        "inner",
    )
    joined = skew_join(
        with_sizes,
        ranked.select("feature", "rank", "share"),
        ["feature", "rank"],
        [*keys, "unseen"],
    )
    abs_diff = F.abs(ratio(F.col("n"), F.col("n_values")) - coalesce("share", lit(0.0)))
    distances = joined.groupBy(*keys, "n_values").agg(
        when(count("share") > 0, F.max(abs_diff)).alias("distance")
    )
    return distances.withColumn(
        "drifted", round_for_comparison(F.col("distance")) > threshold
    )


def suggest_constraints(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Infer the strictest constraints ``df`` satisfies: ``feature, dtype, min_completeness, non_negative, allowed``."""
    counts = materialize(value_counts(df, features))
    number = F.col("number")
    dtype = (
        when(count("text") > 0, "string")
        .when(count("number") == 0, "unknown")
        .when(bool_and(number == rint(number)), "integral")
        .otherwise("fractional")
    )
    summaries = counts.groupBy("column_name").agg(
        dtype,
        ratio(sum_where(is_present(), "n_rows"), F.sum("n_rows")),
        F.min(number) >= 0,
        count("text"),
        F.sum(coalesce(octet_length("text"), lit(0))),
    )
    feature_stats = {name: stats for name, *stats in summaries.collect()}
    rows = [
        (name, *feature_stats.get(name, ("unknown", None, None))[:3], None)
        for name in features
    ]
    constraints = create_local_dataframe(df.sparkSession, rows, CONSTRAINT_SCHEMA).drop(
        "allowed"
    )

    n_allowed, n_bytes = (
        sum(stats[i] for stats in feature_stats.values()) for i in (-2, -1)
    )
    if n_allowed > MAX_ALLOWED_VALUES or n_bytes > MAX_ALLOWED_BYTES:
        raise TooLargeError(
            f"{n_allowed:,} allowed values in {n_bytes:,} bytes; leave out the free-text columns"
        )
    values = counts.filter(F.col("text").isNotNull()).groupBy(
        F.col("column_name").alias("feature")
    )
    return constraints.join(
        values.agg(sort_array(collect_list("text")).alias("allowed")), "feature", "left"
    )


def save_constraints(constraints: DataFrame, folder: Folder) -> None:
    """Write the constraints to a JSON file intended for manual editing, with one entry per feature."""
    folder.write_json(CONSTRAINTS_FILE, [row.asDict() for row in constraints.collect()])


def load_constraints(folder: Folder) -> DataFrame:
    """Load the saved constraints. A rule that was removed from an entry, or set to null, is not checked."""
    fields = ("feature", "dtype", "min_completeness", "non_negative", "allowed")
    rows = [
        [entry.get(field) for field in fields]
        for entry in folder.read_json(CONSTRAINTS_FILE)
    ]
    return create_local_dataframe(folder.spark, rows, CONSTRAINT_SCHEMA)


def load_or_suggest_constraints(
    folder: Folder, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Load the saved constraints, including manual edits. If none exist, infer and save them first."""
    if not folder.has(CONSTRAINTS_FILE):
        save_constraints(suggest_constraints(train_df, features), folder)
    return load_constraints(folder)


def build_violation_flags(df: DataFrame, rule: Row) -> dict[str, Column]:
    """Return a boolean column for each rule that applies to a feature, flagging the rows of ``df`` that violate it.

    A feature with no values in the training data (dtype 'unknown') has no observed negatives or categories, so
    any negative number or category is a violation.
    """
    numeric, _ = split_numeric_columns(df, [rule.feature])
    value = (
        finite_or_null(col(rule.feature))
        if numeric
        else col(rule.feature).cast("string")
    )
    is_unknown_dtype = rule.dtype == "unknown"
    flags = {"completeness": value.isNull()}
    if numeric and (rule.non_negative or is_unknown_dtype):
        flags["non_negative"] = value < 0
    if not numeric and (rule.allowed is not None or is_unknown_dtype):
        flags["allowed"] = (
            value.isNotNull()
            & map_lookup(value, dict.fromkeys(rule.allowed or [], 1), "int").isNull()
        )
    if rule.dtype in (("string",) if numeric else ("integral", "fractional")):
        flags["data_type"] = value.isNotNull()
    elif rule.dtype == "integral":
        flags["data_type"] = value != rint(value)
    return flags


def check_constraints(
    df: DataFrame,
    constraints: DataFrame,
    by: Sequence[str] = (),
    key: str | None = None,
) -> DataFrame:
    """Evaluate all rules in one aggregation. Returns ``by, feature, rule_name, n_rows, n_broken, violated``.

    Completeness is violated when the fraction of non-missing values is below the minimum; other rules are
    violated by any failing row. Schema mismatches are reported as ``missing_column`` or ``extra_column``.
    If ``key`` is given, rows are deduplicated on it; flags are bit-packed, so only one bit per rule is shuffled.
    """
    n_rows = count("*")

    def build_result(
        feature: str, rule_name: str, n_violations: Column, violated: Column
    ) -> Column:
        labels = [lit(feature).alias("feature"), lit(rule_name).alias("rule_name")]
        return struct(
            *labels,
            n_violations.alias("n_broken"),
            violated.eqNullSafe(True).alias("violated"),
        )

    rules = {rule.feature: rule for rule in constraints.collect()}
    results = [
        build_result(name, "missing_column", n_rows, n_rows > 0)
        for name in rules
        if name not in df.columns
    ]
    keys, flags = [key] if key else [], []
    for feature in (name for name in df.columns if name not in (*by, *keys)):
        if feature not in rules:
            results.append(build_result(feature, "extra_column", n_rows, n_rows > 0))
            continue
        for rule_name, is_violation in build_violation_flags(
            df, rules[feature]
        ).items():
            word_index, bit_index = divmod(len(flags), FLAGS_PER_WORD)
            flags.append(when(is_violation, 1 << bit_index).otherwise(0).cast("bigint"))
            n_violations = count_if(
                bit_get(f"_flags_{word_index}", lit(bit_index)) == 1
            )
            incomplete = ratio(n_rows - n_violations, n_rows) < lit(
                rules[feature].min_completeness
            )
            violated = incomplete if rule_name == "completeness" else n_violations > 0
            results.append(build_result(feature, rule_name, n_violations, violated))

    bitmasks = [
        total(bits).alias(f"_flags_{i}")
        for i, bits in enumerate(batched(flags, FLAGS_PER_WORD))
    ]
    flagged = df.select(*keys, *by, *bitmasks)
    flagged = deduplicate(flagged, keys) if key else flagged
    aggregated = flagged.groupBy(*by).agg(
        n_rows.alias("n_rows"), array(*results).alias("verdicts")
    )
    exploded = aggregated.select(*by, "n_rows", inline_outer("verdicts"))
    return exploded.select(
        *by, "feature", "rule_name", "n_rows", "n_broken", "violated"
    )


def rank_features(importances: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``feature_rank`` by descending ``importance``, then by name. Expects one row per group and feature."""
    window = Window.partitionBy(*by).orderBy(
        round_for_comparison(F.col("importance")).desc(), "feature"
    )
    return importances.withColumn("feature_rank", row_number().over(window))


def attribution_drift(
    live: DataFrame,
    baseline: DataFrame,
    model_col: str,
    by: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Compare each live feature ranking with the baseline ranking. Returns ``model_col, by, ndcg, drifted``.

    Both inputs contain ``feature, importance`` per model. The metric is normalised discounted cumulative gain
    (NDCG), with the baseline importances as gains; 1 means that the rankings match.
    """
    ideal_ranking = rank_features(baseline, [model_col]).select(
        model_col,
        "feature",
        F.col("importance").alias("gain"),
        F.col("feature_rank").alias("ideal_rank"),
    )

    def compute_dcg(rank_col: str) -> Column:
        return F.sum(F.col("gain") / log2(F.col(rank_col) + 1))

    joined = rank_features(live, [model_col, *by]).join(
        ideal_ranking, [model_col, "feature"]
    )
    ndcg = ratio(compute_dcg("feature_rank"), compute_dcg("ideal_rank"))
    scores = joined.groupBy(model_col, *by).agg(ndcg.alias("ndcg"))
    return scores.withColumn("drifted", (F.col("ndcg") < threshold).eqNullSafe(True))
