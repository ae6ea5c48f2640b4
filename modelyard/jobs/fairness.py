"""Bias reports for training data and live endpoint predictions."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.flags import threshold_label
from modelyard.jobs import inputs
from modelyard.operators import bias
from modelyard.operators.flips import flip_report, compute_neighbor_flips
from modelyard.operators.labels import (
    REQUEST_KEY,
    deduplicate_requests,
    has_valid_score,
    get_labelled_predictions,
)
from modelyard.plans.workspace import (
    materialize_as_parquet,
    discard,
    resolve_output_folder,
)

SENSITIVE_COLUMNS = ("job", "marital", "education")


def pretraining_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute one-vs-rest label bias metrics for each job, marital status and education level."""
    report_df = bias.label_bias(
        inputs.labelled_contacts(spark, data_dir), "label", SENSITIVE_COLUMNS
    )
    return resolve_output_folder(spark, output_dir, "label-bias").write_table(
        "report", report_df
    )


def posttraining_bias(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute prediction bias metrics by marital status for each endpoint."""
    predictions_df = inputs.read_captured_predictions(spark, data_dir)
    labels_df = inputs.read_ground_truth(spark, data_dir)
    labelled_df = get_labelled_predictions(
        predictions_df, labels_df, "endpoint", "features.marital"
    )
    report_df = bias.prediction_bias(
        labelled_df,
        col("label"),
        threshold_label(col("score")),
        "marital",
        by=["endpoint"],
    )
    return resolve_output_folder(spark, output_dir, "prediction-bias").write_table(
        "report", report_df
    )


def conditional_disparity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conditional demographic disparity by marital status, stratified by education."""
    contacts_df = inputs.labelled_contacts(spark, data_dir)
    return bias.conditional_disparity(
        contacts_df, "label", "marital", stratum="education"
    )


def flips_of_singles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metric: str = "cosine",
) -> DataFrame:
    """Run a nearest-neighbour flip test on requests with marital status 'single'.

    Each prediction is compared with the majority vote of its five nearest non-single neighbours at the same endpoint.
    ``metric`` is 'cosine' or 'euclidean'. Writes each endpoint's mean flip to the ``report`` table and the measured
    recall of the neighbour search to ``search.json``.
    """
    folder = resolve_output_folder(spark, output_dir, "flips")
    predictions_df = inputs.read_captured_predictions(spark, data_dir)
    valid_df = predictions_df.filter(
        has_valid_score() & col("features.marital").isNotNull()
    )
    predicted = threshold_label(col("score")).alias("predicted")
    requests_df = materialize_as_parquet(
        deduplicate_requests(valid_df, "endpoint", predicted, "features.*")
    )
    features = [name for name in inputs.CONTACT_FEATURES if name != "marital"]
    is_single = col("marital") == "single"
    flips_df, search_stats = compute_neighbor_flips(
        requests_df,
        REQUEST_KEY,
        "predicted",
        is_single,
        features,
        ["endpoint"],
        metric=metric,
    )
    saved_df = folder.write_table("flips", flips_df)
    discard(requests_df)
    folder.write_table("report", flip_report(saved_df, ["endpoint"]))
    folder.write_json("search.json", asdict(search_stats) | {"metric": metric})
    return saved_df
