"""Watermark-based variants of the streaming jobs, for sources with bounded lateness.

They keep their state in Spark's state store and can write to any sink with low latency. The trade-off is that,
unlike the table-backed jobs, they drop records that arrive behind the watermark.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from modelyard.operators.labels import REQUEST_KEY, has_valid_label
from modelyard.streaming.data_monitor import COUNT_COLUMNS, request_count_columns


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(microseconds=1)} microseconds"


def deduplicate_retries(requests: DataFrame, lateness: timedelta) -> DataFrame:
    """Deduplicate requests by ID and ``ts``. A request's state is evicted once the watermark passes its ``ts``."""
    return requests.withWatermark("ts", _format_interval(lateness)).dropDuplicates(
        [REQUEST_KEY, "ts"]
    )


def join_labels_within_delay(
    requests: DataFrame,
    ground_truth: DataFrame,
    max_delay: timedelta,
    lateness: timedelta,
) -> DataFrame:
    """Join each request to every distinct label timestamped from ``ts`` to ``ts + max_delay``."""
    labels = (
        ground_truth.filter(has_valid_label())
        .withWatermark("label_ts", _format_interval(lateness))
        .dropDuplicates()
    )
    in_range = col("label_ts").between(
        col("ts"), col("ts") + expr(f"INTERVAL {_format_interval(max_delay)}")
    )
    keys_match = col(REQUEST_KEY) == col("_labelled")
    renamed_labels = labels.withColumnRenamed(REQUEST_KEY, "_labelled")
    return (
        deduplicate_retries(requests, lateness)
        .join(renamed_labels, keys_match & in_range)
        .drop("_labelled")
    )


def count_violations_by_window(
    requests: DataFrame, constraints: DataFrame, window: timedelta, lateness: timedelta
) -> DataFrame:
    """Count requests and violations per endpoint and window, producing the same rows as ``monitor_stream``.

    In append mode, each window is emitted once, after the watermark passes its end.
    """
    flagged = requests.select(
        REQUEST_KEY, "ts", "endpoint", *request_count_columns(requests, constraints)
    )
    by_window = deduplicate_retries(flagged, lateness).groupBy(
        "endpoint", F.window("ts", _format_interval(window))
    )
    counts = by_window.agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    return counts.select(
        "endpoint", col("window.start").alias("window_start"), *COUNT_COLUMNS
    )
