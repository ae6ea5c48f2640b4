"""Tests that final streaming results match batch results, regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.jobs.catalog import discover_jobs
from modelyard.jobs.inputs import CONTACT_FEATURES, LOGGED_METRICS, contacts
from modelyard.operators.monitoring import CONSTRAINT_SCHEMA, suggest_constraints
from modelyard.sources.tables import read_table_stream
from modelyard.streaming import watermarked
from modelyard.streaming.data_monitor import MAX_TIMESTAMP, WINDOW_SCHEMA, WindowMonitor
from modelyard.streaming.training_logs import track_metrics
from tests.compare import assert_same_rows, run_sql, load_job_sql

STREAMED_TABLES = (
    "captured_predictions",
    "ground_truth",
    "scoring_requests",
    "training_logs",
)
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if name.startswith("streams.") or name == "splines.serve_requests"
}


def deliver_stream_part(
    source: str, target: Path, part: int, in_logged_order: bool = False
) -> None:
    """Split each streamed table into three parts and write the given part to the target directory."""
    for name in STREAMED_TABLES:
        rows = pq.read_table(f"{source}/{name}.parquet")
        if in_logged_order and "logged_at" in rows.column_names:
            rows = rows.sort_by("logged_at")
        staging_path = target / f"{name}.parquet/.draft"
        staging_path.parent.mkdir(exist_ok=True)
        pq.write_table(
            rows.take(np.array_split(np.arange(len(rows)), 3)[part]), staging_path
        )
        staging_path.rename(staging_path.with_name(f"{part}.parquet"))


def fail_after_write(write_fn):
    def write_and_fail(*args):
        write_fn(*args)
        raise OSError("stopped half way")

    return write_and_fail


@pytest.fixture
def arriving_data(awkward_data, tmp_path):
    """Return a copy of the data directory without the streamed tables."""
    ignore_patterns = [f"{table}.parquet" for table in STREAMED_TABLES]
    return Path(
        shutil.copytree(
            awkward_data,
            tmp_path / "data",
            ignore=shutil.ignore_patterns(*ignore_patterns),
        )
    )


def test_out_of_order_batches_publish_each_complete_window_once(
    spark, awkward_data, arriving_data, folder
):
    def run_job(complete_before=None):
        return JOBS["streams.monitor_requests"](
            spark, str(arriving_data), folder.path_of("output"), complete_before
        )

    for part in (2, 0, 1):
        deliver_stream_part(awkward_data, arriving_data, part)
        run_job()
        assert not folder.has("output/windows")
    for _ in range(2):
        result = run_job(MAX_TIMESTAMP).toArrow()
        assert_same_rows(folder.read_table("output/windows").drop("period"), result)
    assert_same_rows(
        result, run_sql(load_job_sql("streams.monitor_requests"), awkward_data)
    )


def test_ordered_input_publishes_windows_as_they_close(
    spark, awkward_data, arriving_data, folder
):
    constraints = suggest_constraints(contacts(spark, awkward_data), CONTACT_FEATURES)
    for part in range(3):
        deliver_stream_part(awkward_data, arriving_data, part, in_logged_order=True)
        requests = read_table_stream(
            spark, str(arriving_data), "captured_predictions"
        ).select("*", "features.*")
        WindowMonitor(
            requests, constraints, folder / "output", max_disorder=timedelta(0)
        ).job.catch_up()
    closed_windows_sql = f"""FROM ({load_job_sql("streams.monitor_requests")})
        WHERE window_start + INTERVAL 3 HOUR <= (SELECT max(logged_at) FROM captured_predictions)"""
    assert_same_rows(
        folder.read_table("output/windows").drop("period"),
        run_sql(closed_windows_sql, awkward_data),
    )
    assert not (folder / "output/after_publication").names()


def test_running_query_processes_new_files(spark, awkward_data, arriving_data, folder):
    deliver_stream_part(awkward_data, arriving_data, 0)
    job = track_metrics(
        read_table_stream(spark, str(arriving_data), "training_logs", 1),
        LOGGED_METRICS,
        folder / "output",
    )
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert not job.result().isEmpty()
        for part in (1, 2):
            deliver_stream_part(awkward_data, arriving_data, part)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        job.catch_up(),
        run_sql(load_job_sql("streams.track_training_metrics"), awkward_data),
    )


def drain_stream(stream_df, folder):
    writer = stream_df.writeStream.option(
        "checkpointLocation", folder.path_of("checkpoint")
    )
    writer.trigger(availableNow=True).start(folder.path_of("rows")).awaitTermination()
    return folder.read_table("rows")


def test_watermarked_join_matches_batch_result(spark, small_data, folder):
    requests, labels = (
        read_table_stream(spark, small_data, name)
        for name in ("captured_predictions", "ground_truth")
    )
    expected = run_sql(load_job_sql("streams.match_labels"), small_data).drop_columns(
        "delay_seconds"
    )
    matches = watermarked.join_labels_within_delay(
        requests, labels, max_delay=timedelta(hours=24), lateness=timedelta(days=3)
    )
    assert_same_rows(
        drain_stream(matches.select(*expected.column_names), folder), expected
    )


def test_watermarked_windows_are_emitted_on_close(spark, table, folder):
    def make_ts(hour):
        return datetime(2025, 3, 3, hour, tzinfo=UTC)

    rows = [
        (1, make_ts(0), "web", -1),
        (1, make_ts(0), "web", -1),
        (2, make_ts(0), "web", None),
        (3, make_ts(5), "web", 1),
    ]
    requests = folder.write_table(
        "requests",
        table("request_id long, ts timestamp, endpoint string, age int", *rows),
    )
    stream_df = spark.readStream.schema(requests.schema).parquet(
        folder.path_of("requests")
    )
    constraints = table(CONSTRAINT_SCHEMA, ("age", "integral", 1.0, True, None))
    windows = watermarked.count_violations_by_window(
        stream_df, constraints, timedelta(hours=1), timedelta(hours=2)
    )
    assert_same_rows(
        drain_stream(windows, folder),
        table(WINDOW_SCHEMA, ("web", make_ts(0), 2, 1, 1, 0)).toArrow(),
    )
