"""Bias metrics based on Das et al., "Fairness Measures for Machine Learning in Finance" (2021).

A facet is a sensitive column. For each of its values, group ``d`` is the rows with that value and group ``a``
is all other rows, including null facets. Each gap is the metric for ``a`` minus the metric for ``d``. Rows are
aggregated once and the metrics are derived from those counts, with group ``a`` as the total minus group ``d``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    count_if,
    hypot,
    lit,
    ln,
    struct,
    when,
)

from modelyard.functions.columns import col, require_columns, sum_where, total
from modelyard.functions.numbers import ratio
from modelyard.operators.metrics import (
    CONFUSION_CELLS,
    confusion_flags,
    confusion_rates,
)
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize


def label_bias(df: DataFrame, label: str, facets: Sequence[str]) -> DataFrame:
    """Compute class imbalance and distances between the groups' binary label distributions for each facet value."""
    require_columns(df, [label, *facets])
    facet_cols = [col(name).cast("string").alias(name) for name in facets]
    unpivoted_df = df.filter(col(label).isin(0, 1)).unpivot(
        [col(label)], facet_cols, "facet", "facet_value"
    )
    by_value = unpivoted_df.groupBy("facet", "facet_value")
    counts_df = materialize(
        by_value.agg(count("*").alias("n_d"), F.sum(col(label)).alias("ones"))
    )
    totals_df = counts_df.groupBy("facet").agg(
        F.sum("n_d").alias("n"), F.sum("ones").alias("all_ones")
    )

    n_d, n_a = F.col("n_d"), F.col("n") - F.col("n_d")
    positives_d = F.col("ones")
    positives_a = F.col("all_ones") - F.col("ones")
    probs_d = ratio(n_d - positives_d, n_d), ratio(positives_d, n_d)
    probs_a = ratio(n_a - positives_a, n_a), ratio(positives_a, n_a)
    mixture = [(a + d) / 2 for a, d in zip(probs_a, probs_d)]
    gap = probs_a[1] - probs_d[1]
    # The totals have one row per facet, so they are small enough to broadcast.
    return (
        counts_df.filter(F.col("facet_value").isNotNull())
        .join(broadcast(totals_df), "facet")
        .select(
            "facet",
            "facet_value",
            n_a.alias("n_a"),
            "n_d",
            ratio(n_a - n_d, F.col("n")).alias("class_imbalance"),
            gap.alias("label_gap"),
            _kl_divergence(probs_a, probs_d).alias("kl"),
            (
                (_kl_divergence(probs_a, mixture) + _kl_divergence(probs_d, mixture))
                / 2
            ).alias("js"),
            hypot(gap, gap).alias("l2"),
            F.abs(gap).alias("total_variation"),
            F.abs(gap).alias("largest_gap"),
        )
    )


def _kl_divergence(
    probs: Sequence[Column], reference_probs: Sequence[Column]
) -> Column:
    """Return the Kullback-Leibler divergence in nats, or null where it is infinite."""
    return total(
        when(p == 0, 0.0).otherwise(p * ln(ratio(p, q)))
        for p, q in zip(probs, reference_probs)
    )


def prediction_bias(
    df: DataFrame, actual: Column, predicted: Column, facet: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute bias metrics on binary predictions for each facet value within each ``by`` group."""
    require_columns(df, [facet])
    count_exprs = [
        count_if(flag).alias(name)
        for name, flag in confusion_flags(actual, predicted).items()
    ]
    group_key = struct(lit(0), *by).alias("group")
    counts_df = materialize(
        df.groupBy(group_key, col(facet).alias("facet_value")).agg(*count_exprs)
    )
    totals_df = counts_df.groupBy("group").agg(
        *[F.sum(name).alias(f"all_{name}") for name in CONFUSION_CELLS]
    )

    def compute_group_metrics(
        tp: Column, fp: Column, tn: Column, fn: Column
    ) -> dict[str, Column]:
        size = tp + fp + tn + fn
        return {
            "n": size,
            "accepted": ratio(tp + fp, size),
            "error_ratio": ratio(fn, fp),
            **confusion_rates(tp, fp, tn, fn),
        }

    metrics_d = compute_group_metrics(*[F.col(name) for name in CONFUSION_CELLS])
    metrics_a = compute_group_metrics(
        *[F.col(f"all_{name}") - F.col(name) for name in CONFUSION_CELLS]
    )
    gap_metrics = {
        "accuracy_gap": "accuracy",
        "recall_gap": "recall_score",
        "specificity_gap": "specificity",
        "precision_gap": "precision_score",
        "error_ratio_gap": "error_ratio",
    }
    return skew_join(
        counts_df.filter(F.col("facet_value").isNotNull()),
        totals_df,
        ["group"],
        ["facet_value"],
    ).select(
        *[F.col("group")[name].alias(name) for name in by],
        "facet_value",
        metrics_a["n"].alias("n_a"),
        metrics_d["n"].alias("n_d"),
        (metrics_a["accepted"] - metrics_d["accepted"]).alias("prediction_gap"),
        ratio(metrics_d["accepted"], metrics_a["accepted"]).alias("disparate_impact"),
        *[
            (metrics_a[metric] - metrics_d[metric]).alias(name)
            for name, metric in gap_metrics.items()
        ],
    )


def compute_bias_metrics(
    df: DataFrame, in_group: Column, label: Column, predicted: Column, by: Sequence[str]
) -> DataFrame:
    """Return ``by, n_a, n_d, label_gap, prediction_gap, disparate_impact`` for one group. Labels may be null."""
    in_group_d = in_group.eqNullSafe(True)
    positive_rate_a = avg(when(~in_group_d, predicted))
    positive_rate_d = avg(when(in_group_d, predicted))
    return df.groupBy(*by).agg(
        count_if(~in_group_d).alias("n_a"),
        count_if(in_group_d).alias("n_d"),
        (avg(when(~in_group_d, label)) - avg(when(in_group_d, label))).alias(
            "label_gap"
        ),
        (positive_rate_a - positive_rate_d).alias("prediction_gap"),
        ratio(positive_rate_d, positive_rate_a).alias("disparate_impact"),
    )


def conditional_disparity(
    df: DataFrame, label: str, facet: str, stratum: str
) -> DataFrame:
    """Return ``facet_value, n_d, disparity, n_strata, conditional_disparity`` for each facet value.

    A value's disparity is its share of the negative labels minus its share of the positive labels. Conditional
    disparity is the size-weighted average over the strata that contain both labels. Null is its own stratum.
    """
    require_columns(df, [label, facet, stratum])
    counts_df = materialize(
        df.filter(col(label).isin(0, 1))
        .groupBy(col(facet).alias("facet_value"), struct(col(stratum)).alias("stratum"))
        .agg(
            count_if(col(label) == 0).alias("zeros"),
            count_if(col(label) == 1).alias("ones"),
        )
    )
    strata_df = counts_df.groupBy("stratum").agg(
        F.sum("zeros").alias("stratum_zeros"), F.sum("ones").alias("stratum_ones")
    )
    negatives = F.col("stratum_zeros")
    positives = F.col("stratum_ones")
    has_both_labels = (negatives > 0) & (positives > 0)
    totals = strata_df.agg(
        F.sum(negatives),
        F.sum(positives),
        count_if(has_both_labels),
        sum_where(has_both_labels, negatives + positives),
    ).first()
    total_negatives, total_positives, n_strata, total_weight = (
        lit(value).cast("bigint") for value in totals
    )

    weighted_disparity = (negatives + positives) * (
        ratio(F.col("zeros"), negatives) - ratio(F.col("ones"), positives)
    )
    joined_df = skew_join(
        counts_df.filter(F.col("facet_value").isNotNull()),
        strata_df,
        ["stratum"],
        ["facet_value"],
    )
    return joined_df.groupBy("facet_value").agg(
        F.sum(F.col("zeros") + F.col("ones")).alias("n_d"),
        (
            ratio(F.sum("zeros"), total_negatives)
            - ratio(F.sum("ones"), total_positives)
        ).alias("disparity"),
        n_strata.alias("n_strata"),
        ratio(sum_where(has_both_labels, weighted_disparity), total_weight).alias(
            "conditional_disparity"
        ),
    )
