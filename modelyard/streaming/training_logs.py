"""Stream metrics from the logs of running training jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from modelyard.operators.experiments import METRIC_RECORD_KEY, metric_sort_key, readings
from modelyard.plans.folders import Folder
from modelyard.plans.workspace import materialize
from modelyard.sources.incremental import EventLog, UpsertTable
from modelyard.streaming.runner import StreamJob


def track_metrics(logs: DataFrame, metrics: Sequence[str], folder: Folder) -> StreamJob:
    """Maintain the count, minimum, maximum and latest value per job and metric in the ``summary`` table.

    The latest value follows log order, not arrival order, so a late line is counted without overwriting a newer value.
    """
    stream = readings(logs, metrics)
    processed_log = EventLog(
        folder / "readings", stream.schema, METRIC_RECORD_KEY, "ts"
    )
    summary = UpsertTable(
        folder / "summary",
        """job_id bigint, metric string, n_readings bigint, min_value double, max_value double,
           latest_value double, latest_ts timestamp, latest_place bigint""",
        ["job_id", "metric"],
        [
            F.sum("n_readings").alias("n_readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            max_by("latest_value", "latest_place").alias("latest_value"),
            max_by("latest_ts", "latest_place").alias("latest_ts"),
            F.max("latest_place").alias("latest_place"),
        ],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_records = materialize(processed_log.missing(batch_df))
        updates = new_records.select(
            "job_id",
            "metric",
            lit(1).alias("n_readings"),
            *[
                col("value").alias(name)
                for name in ("min_value", "max_value", "latest_value")
            ],
            col("ts").alias("latest_ts"),
            metric_sort_key().alias("latest_place"),
        )
        # Upsert the summary first, so these records are not filtered out as duplicates if that step is retried.
        summary.upsert(updates, f"batch-{batch_id}")
        processed_log.append_missing(new_records)

    return StreamJob(
        stream, folder, process_batch, lambda: summary.read().drop("latest_place")
    )
