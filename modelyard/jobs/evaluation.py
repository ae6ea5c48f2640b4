"""Evaluation of captured predictions against delayed ground truth labels."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from modelyard.functions.flags import threshold_label
from modelyard.jobs import inputs
from modelyard.operators import metrics
from modelyard.operators.labels import (
    LabelledPredictions,
    deduplicate_requests,
    has_valid_score,
    get_labelled_predictions,
)
from modelyard.plans.workspace import resolve_output_folder


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_labelled_predictions(
        inputs.read_captured_predictions(spark, data_dir),
        inputs.read_ground_truth(spark, data_dir),
        *columns
    )


def threshold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request's valid score to a binary prediction; scores of 0.5 or higher predict 1."""
    requests_df = deduplicate_requests(
        inputs.read_captured_predictions(spark, data_dir).filter(has_valid_score()),
        "score",
    )
    return requests_df.withColumn("predicted", threshold_label(col("score")))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid score to its ground truth label by request key, never by row position."""
    return _read_labelled_predictions(spark, data_dir).select(
        "request_id", "score", "label"
    )


def attach_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Incrementally load requests and labels into a table, batched by arrival time, and return its current state.

    Each batch is committed separately, so readers see progress and an interruption loses at most one batch.
    """
    table = LabelledPredictions(
        resolve_output_folder(spark, output_dir, "labelled-predictions")
    )
    predictions_df = inputs.read_captured_predictions(spark, data_dir).withColumn(
        "arrived", col("logged_at")
    )
    labels_df = inputs.read_ground_truth(spark, data_dir).withColumn(
        "arrived", col("label_ts")
    )
    arrivals_df = predictions_df.select("arrived").union(labels_df.select("arrived"))
    min_ts, max_ts = arrivals_df.agg(
        unix_micros(F.min("arrived")), unix_micros(F.max("arrived"))
    ).first()
    if min_ts is not None:
        boundaries = [
            min_ts + (max_ts + 1 - min_ts) * index // n_batches
            for index in range(n_batches + 1)
        ]
        for start, end in pairwise(boundaries):
            in_batch = col("arrived").between(
                timestamp_micros(lit(start)), timestamp_micros(lit(end - 1))
            )
            table.load(predictions_df.filter(in_batch), labels_df.filter(in_batch))
    return table.read()


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each endpoint."""
    labelled_df = _read_labelled_predictions(spark, data_dir, "endpoint")
    matrix_df = metrics.confusion_matrix(
        labelled_df, col("label"), threshold_label(col("score")), by=["endpoint"]
    )
    return matrix_df.withColumnRenamed("n_rows", "n_requests")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at each distinct score, pooled across all endpoints."""
    return metrics.roc_curve(
        _read_labelled_predictions(spark, data_dir), col("label"), col("score")
    )


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's ROC AUC for both its scores and its binary predictions."""
    labelled_df = _read_labelled_predictions(spark, data_dir, "variant").filter(
        col("variant").isNotNull()
    )
    # The ROC curve of a binary prediction has a single operating point, so its AUC equals balanced accuracy.
    balanced_accuracy = (col("recall_score") + col("specificity")) / 2
    return metrics.binary_quality(
        labelled_df, col("label"), col("score"), by=["variant"]
    ).select(
        "variant",
        "n_positive",
        "n_negative",
        col("auc").alias("auc_score"),
        balanced_accuracy.alias("auc_predicted"),
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each endpoint's accuracy, plus per-class and macro-averaged precision, recall and F1."""
    labelled_df = _read_labelled_predictions(spark, data_dir, "endpoint")
    return metrics.classification_report(
        labelled_df, col("label"), threshold_label(col("score")), by=["endpoint"]
    )
