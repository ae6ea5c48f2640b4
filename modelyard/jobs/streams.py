"""Streaming jobs over the request, label and log tables.

Each call processes the files that have arrived since the previous call with the same ``output_dir`` and returns
the stored result. To run a stream continuously instead, call ``start`` on the jobs in ``modelyard.streaming``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.periods import utc_hour
from modelyard.jobs import inputs
from modelyard.operators.monitoring import load_or_suggest_constraints
from modelyard.plans.workspace import resolve_output_folder
from modelyard.sources.tables import read_table_stream
from modelyard.streaming.data_monitor import MAX_TIMESTAMP, WindowMonitor
from modelyard.streaming.quality import join_labels, track_quality
from modelyard.streaming.serving import capture_stream, score_stream
from modelyard.streaming.training_logs import track_metrics

CAPTURE_FRACTION = 0.2
MAX_LABEL_DELAY = timedelta(hours=24)


def _stream_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table_stream(spark, data_dir, "captured_predictions")
        .select("*", "features.*")
        .drop("features")
    )


def _stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "ground_truth")


def score_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming request once with the live model."""
    model, requests = inputs.load_live_model(
        spark, data_dir, _stream_requests(spark, data_dir)
    )
    return score_stream(
        requests,
        "request_id",
        model,
        resolve_output_folder(spark, output_dir, "stream-scores"),
    ).catch_up()


def capture_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 20% sample of requests, with all features and the score, partitioned by hour."""
    output = resolve_output_folder(spark, output_dir, "stream-capture")
    captured = capture_stream(
        _stream_requests(spark, data_dir),
        "request_id",
        CAPTURE_FRACTION,
        "capture",
        output,
    ).catch_up()
    hour_start = utc_hour(col("ts")).alias("hour_start")
    return captured.select(
        "request_id", "endpoint", "variant", hour_start, "ts", "age", "job", "score"
    )


def monitor_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    complete_before: datetime | None = None,
) -> DataFrame:
    """Count requests that violate the constraints inferred from the contacts table, per endpoint and hour.

    ``complete_before`` declares that all requests logged before that time have arrived, so windows closed by then are
    published. ``MAX_TIMESTAMP`` publishes all windows, as does a run without ``output_dir``, which cannot be resumed.
    """
    output = resolve_output_folder(spark, output_dir, "stream-monitor")
    constraints = load_or_suggest_constraints(
        output, inputs.contacts(spark, data_dir), inputs.CONTACT_FEATURES
    )
    monitor = WindowMonitor(_stream_requests(spark, data_dir), constraints, output)
    counts = monitor.job.catch_up()
    if complete_before or not output_dir:
        monitor.publish(complete_before or MAX_TIMESTAMP)
    return counts


def match_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join predictions to the labels reported within 24 hours."""
    output = resolve_output_folder(spark, output_dir, "stream-matches")
    return join_labels(
        _stream_requests(spark, data_dir),
        _stream_labels(spark, data_dir),
        MAX_LABEL_DELAY,
        output,
    ).catch_up()


def track_model_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each endpoint's daily confusion matrix as predictions, labels and corrections arrive."""
    output = resolve_output_folder(spark, output_dir, "stream-quality")
    return track_quality(
        _stream_requests(spark, data_dir), _stream_labels(spark, data_dir), output
    ).catch_up()


def track_training_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the training logs and update each metric's latest, minimum and maximum values."""
    output = resolve_output_folder(spark, output_dir, "stream-metrics")
    return track_metrics(
        read_table_stream(spark, data_dir, "training_logs"),
        inputs.LOGGED_METRICS,
        output,
    ).catch_up()
