"""Exact evaluation metrics, overall or per group. A metric whose denominator is zero is null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    var_pop,
    when,
)

from modelyard.functions.columns import sum_where, total
from modelyard.functions.numbers import ratio, squared_error
from modelyard.plans.ordering import running_sum
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet, materialize

# The cells of a binary confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


def confusion_flags(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return a boolean indicator column for each of ``tp, fp, tn, fn``."""
    return {
        name: (actual == y_true) & (predicted == y_pred)
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    }


def confusion_rates(
    tp: Column, fp: Column, tn: Column, fn: Column
) -> dict[str, Column]:
    return {
        "accuracy": ratio(tp + tn, tp + fp + tn + fn),
        "precision_score": ratio(tp, tp + fp),
        "recall_score": ratio(tp, tp + fn),
        "specificity": ratio(tn, tn + fp),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }


def confusion_matrix(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    classes: Sequence = (0, 1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by, actual, predicted, n_rows`` for every pair of classes, including pairs with no rows."""
    cells = [
        struct(
            lit(y_true).alias("actual"),
            lit(y_pred).alias("predicted"),
            count_if((actual == y_true) & (predicted == y_pred)).alias("n_rows"),
        )
        for y_true in classes
        for y_pred in classes
    ]
    return (
        df.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline_outer("cells"))
    )


def classification_report(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    classes: Sequence = (0, 1),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``by, class_name, support, precision_score, recall_score, f1, accuracy`` per class and macro-averaged."""

    def compute_class_metrics(class_label: object) -> dict[str, Column]:
        is_actual = actual == class_label
        is_predicted = predicted == class_label
        tp = count_if(is_actual & is_predicted)
        support = count_if(is_actual)
        n_predicted = count_if(is_predicted)
        return {
            "support": support,
            "precision_score": ratio(tp, n_predicted),
            "recall_score": ratio(tp, support),
            "f1": ratio(2 * tp, support + n_predicted),
        }

    per_class = {
        str(class_label): compute_class_metrics(class_label) for class_label in classes
    }
    sums = {
        name: total(row[name] for row in per_class.values())
        for name in compute_class_metrics(classes[0])
    }
    macro_avg = {
        name: value if name == "support" else value / len(classes)
        for name, value in sums.items()
    }
    rows = [
        struct(
            lit(class_name).alias("class_name"),
            *[value.alias(name) for name, value in row.items()],
        )
        for class_name, row in [*per_class.items(), ("macro", macro_avg)]
    ]
    accuracy = ratio(count_if(actual == predicted), count("*"))
    report_df = df.groupBy(*by).agg(
        array(*rows).alias("rows"), accuracy.alias("accuracy")
    )
    return report_df.select(*by, inline_outer("rows"), "accuracy")


def _count_by_score(
    df: DataFrame, label: Column, score: Column, by: Sequence[str]
) -> DataFrame:
    """Count rows, positives and negatives per distinct score. Rows missing a label or score get a null threshold."""
    is_valid = label.isNotNull() & score.isNotNull()
    return df.groupBy(*by, when(is_valid, score).alias("threshold")).agg(
        count("*").alias("n_rows"),
        count_if(is_valid & (label == 1)).alias("positives"),
        count_if(is_valid & (label == 0)).alias("negatives"),
    )


def roc_curve(df: DataFrame, label: Column, score: Column) -> DataFrame:
    """Return ``threshold, true_positives, false_positives, tpr, fpr`` at every distinct score, without binning."""
    counts_df = materialize(
        _count_by_score(df, label, score, []).filter(col("threshold").isNotNull())
    )
    positives, negatives = counts_df.agg(F.sum("positives"), F.sum("negatives")).first()
    cumulative_cols = {"true_positives": "positives", "false_positives": "negatives"}
    cumulative_df = running_sum(counts_df, [desc("threshold")], cumulative_cols)
    return cumulative_df.select(
        "threshold",
        "true_positives",
        "false_positives",
        ratio(col("true_positives"), lit(positives or 0)).alias("tpr"),
        ratio(col("false_positives"), lit(negatives or 0)).alias("fpr"),
    )


def binary_quality(
    df: DataFrame,
    label: Column,
    score: Column,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``by, n_rows, n_positive, n_negative, auc`` and the confusion counts and rates at ``threshold``.

    ``auc`` is the exact fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. It is computed from cumulative counts without generating the pairs. Rows missing a label or
    score count only towards ``n_rows``.
    """
    counts_df = running_sum(
        _count_by_score(df, label, score, by),
        ["threshold"],
        {"negatives_up_to": "negatives"},
        by,
    )
    negatives_outranked = col("negatives_up_to") - col("negatives") / 2
    predicted_positive = col("threshold") >= threshold
    totals_df = counts_df.groupBy(*by).agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        ratio(
            F.sum(col("positives") * negatives_outranked),
            F.sum("positives").cast("double") * F.sum("negatives"),
        ).alias("auc"),
        sum_where(predicted_positive, "positives").alias("tp"),
        sum_where(predicted_positive, "negatives").alias("fp"),
        sum_where(~predicted_positive, "negatives").alias("tn"),
        sum_where(~predicted_positive, "positives").alias("fn"),
    )
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    return totals_df.withColumns(
        {
            "n_positive": tp + fn,
            "n_negative": tn + fp,
            **confusion_rates(tp, fp, tn, fn),
        }
    )


def area_under_roc(df: DataFrame, label: Column, score: Column) -> float | None:
    return binary_quality(df, label, score).first()["auc"]


def mean_squared_error(
    df: DataFrame, actual: Column, prediction: Column
) -> float | None:
    return df.agg(avg(squared_error(actual, prediction))).first()[0]


def regression_report(
    df: DataFrame, actual: Column, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``by, n_rows, n_judged, mae, mse, rmse, r2`` and the least-squares fit of prediction on actual.

    Metrics use the ``n_judged`` rows where both values are non-null. ``r2``, ``slope`` and ``intercept`` are null
    if the actual value is constant across those rows.
    """
    actual = when(prediction.isNotNull(), actual.cast("double"))
    mse = avg(squared_error(actual, prediction))
    has_variance = F.min(actual) < F.max(actual)
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(actual).alias("n_judged"),
        avg(F.abs(actual - prediction)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        when(has_variance, 1 - ratio(mse, var_pop(actual))).alias("r2"),
        when(has_variance, regr_slope(prediction, actual)).alias("slope"),
        when(has_variance, regr_intercept(prediction, actual)).alias("intercept"),
    )


def generalized_cross_validation(
    mse: float, n_rows: int, n_parameters: float
) -> float | None:
    """Return the training MSE penalised for the effective parameter count, or None unless ``n_rows > n_parameters``."""
    return mse / (1 - n_parameters / n_rows) ** 2 if n_rows > n_parameters else None


def rank_correlation(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Return one row of ``n_used, n_skipped, spearman``, using average ranks for ties. Rows with a null are skipped."""
    x, y = x.cast("double"), y.cast("double")
    is_valid = x.isNotNull() & y.isNotNull()
    pair_counts_df = materialize(
        df.groupBy(when(is_valid, x).alias("x"), when(is_valid, y).alias("y")).count()
    )
    n_used, n_skipped = pair_counts_df.agg(
        *[sum_where(predicate("x"), "count") for predicate in (isnotnull, isnull)]
    ).first()

    ranked_df = pair_counts_df.filter(col("x").isNotNull())
    unpivoted_df = ranked_df.unpivot("count", ["x", "y"], "side", "value")
    tie_counts_df = unpivoted_df.groupBy("side", "value").agg(
        F.sum("count").alias("ties")
    )
    centred_rank = (col("up_to") - (col("ties") + n_used) / 2).alias("rank")
    ranks_df = materialize_as_parquet(
        running_sum(tie_counts_df, ["value"], {"up_to": "ties"}, by=["side"]).select(
            "side", "value", centred_rank
        )
    )
    for join_key, other_col in ("xy", "yx"):
        rank_lookup_df = (
            ranks_df.filter(col("side") == join_key)
            .select("value", "rank")
            .toDF(join_key, f"rank_{join_key}")
        )
        ranked_df = skew_join(ranked_df, rank_lookup_df, [join_key], [other_col])

    def sum_rank_products(left: str, right: str) -> Column:
        return F.sum(col("count") * col(f"rank_{left}") * col(f"rank_{right}"))

    return ranked_df.agg(
        lit(n_used).cast("bigint").alias("n_used"),
        lit(n_skipped).cast("bigint").alias("n_skipped"),
        ratio(
            sum_rank_products("x", "y"),
            sqrt(sum_rank_products("x", "x") * sum_rank_products("y", "y")),
        ).alias("spearman"),
    )
