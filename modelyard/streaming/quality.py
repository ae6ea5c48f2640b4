"""Join a stream of predictions with a stream of labels.

Either side may arrive first, with unbounded delay. A watermarked stream-stream join would drop records behind the
watermark, so the join state is persisted in tables instead.
"""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelyard.functions.columns import any_of, sum_where, total
from modelyard.functions.flags import threshold_label
from modelyard.functions.periods import seconds_between, utc_date
from modelyard.operators.labels import (
    REQUEST_KEY,
    LabelledPredictions,
    has_valid_label,
    has_valid_score,
)
from modelyard.operators.metrics import (
    CONFUSION_CELLS,
    confusion_flags,
    confusion_rates,
)
from modelyard.plans.folders import Folder
from modelyard.plans.parallel import run_concurrently
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize
from modelyard.sources.incremental import EventLog, UpsertTable
from modelyard.streaming.runner import StreamJob


def join_labels(
    predictions: DataFrame,
    ground_truth: DataFrame,
    max_delay: timedelta,
    folder: Folder,
) -> StreamJob:
    """Join requests to distinct labels timestamped from ``ts`` to ``ts + max_delay`` and append them to ``matches``.

    Both sides are partitioned by day, and a micro-batch reads only the partitions within ``max_delay`` of its rows.
    """
    requests = predictions.select(REQUEST_KEY, "endpoint", "ts", "score")
    labels = ground_truth.filter(has_valid_label()).select(
        REQUEST_KEY, "label_ts", "label"
    )

    def join_within_delay(labels_df: DataFrame, requests_df: DataFrame) -> DataFrame:
        joined = skew_join(labels_df, requests_df, [REQUEST_KEY], ["label_ts"], "inner")
        with_delay = joined.withColumn(
            "delay_seconds", seconds_between(col("ts"), col("label_ts"))
        )
        return with_delay.filter(
            col("delay_seconds").between(0, max_delay.total_seconds())
        )

    request_log = EventLog(folder / "requests", requests.schema, [REQUEST_KEY], "ts")
    label_log = EventLog(folder / "labels", labels.schema, labels.columns, "label_ts")
    match_schema = join_within_delay(label_log.read([]), request_log.read([])).schema
    match_log = EventLog(folder / "matches", match_schema, labels.columns, "ts")
    day_offsets = range(math.ceil(max_delay / timedelta(days=1)) + 1)

    def read_partitions_in_range(
        log: EventLog, days: set[str], direction: int
    ) -> DataFrame:
        return log.read(
            {
                str(date.fromisoformat(day) + timedelta(direction * n))
                for day in days
                for n in day_offsets
            }
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.distinct())
        new_requests = batch_df.filter(col("ts").isNotNull()).select(*requests.columns)
        new_labels = batch_df.filter(col("label_ts").isNotNull()).select(
            *labels.columns
        )
        stored_requests = read_partitions_in_range(
            request_log, label_log.periods_of(new_labels), direction=-1
        )
        stored_labels = read_partitions_in_range(
            label_log, request_log.periods_of(new_requests), direction=1
        )
        new_label_matches = join_within_delay(
            new_labels, new_requests.unionByName(stored_requests)
        )
        run_concurrently(
            folder.spark,
            lambda: match_log.append(
                new_label_matches.unionByName(
                    join_within_delay(stored_labels, new_requests)
                )
            ),
            lambda: request_log.append(new_requests),
            lambda: label_log.append(new_labels),
        )

    return StreamJob(
        requests.unionByName(labels, allowMissingColumns=True),
        folder,
        process_batch,
        match_log.read,
    )


def track_quality(
    predictions: DataFrame,
    ground_truth: DataFrame,
    folder: Folder,
    threshold: float = 0.5,
) -> StreamJob:
    """Incrementally update ``endpoint, report_date, tp, fp, tn, fn, accuracy`` as predictions and corrections arrive.

    For each affected request, a micro-batch decrements its old confusion matrix cell and increments its new one, so
    only days that changed are upserted into the ``report`` table.
    """
    state = LabelledPredictions(folder / "predictions")
    report = UpsertTable(
        folder / "report",
        "endpoint string, report_date date, "
        + ", ".join(f"{cell} bigint" for cell in CONFUSION_CELLS),
        ["endpoint", "report_date"],
        [F.sum(cell).alias(cell) for cell in CONFUSION_CELLS],
    )
    flags = confusion_flags(col("label"), threshold_label(col("score"), threshold))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(state.table.merged(batch_df))
        before = materialize(state.table.read(only=changes))
        after = state.table.merged(before.unionByName(changes))
        retractions = state.visible(before).withColumn("sign", lit(-1))
        additions = state.visible(after).withColumn("sign", lit(1))
        changelog = retractions.unionByName(additions).filter(has_valid_score())
        by_day = changelog.groupBy("endpoint", utc_date(col("ts")).alias("report_date"))
        deltas = by_day.agg(
            *[sum_where(flag, "sign").alias(cell) for cell, flag in flags.items()]
        )
        # Upsert the report first: retrying that step requires the prediction state from before this batch.
        report.upsert(
            deltas.filter(any_of(col(cell) != 0 for cell in CONFUSION_CELLS)),
            f"batch-{batch_id}",
        )
        state.table.upsert(changes, f"batch-{batch_id}")

    def read_report() -> DataFrame:
        counts = list(map(col, CONFUSION_CELLS))
        return (
            report.read()
            .filter(total(counts) > 0)
            .withColumn("accuracy", confusion_rates(*counts)["accuracy"])
        )

    return StreamJob(
        state.changes(predictions, ground_truth), folder, process_batch, read_report
    )
