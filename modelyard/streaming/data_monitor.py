"""Validate streaming requests against data quality constraints in tumbling windows."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.types import StructType

from modelyard.functions.columns import any_of
from modelyard.functions.periods import window_start
from modelyard.operators.labels import REQUEST_KEY
from modelyard.operators.monitoring import build_violation_flags
from modelyard.plans.folders import Folder
from modelyard.plans.workspace import materialize
from modelyard.sources.incremental import EventLog, UpsertTable
from modelyard.streaming.runner import StreamJob

# window_start comes first so stored counts are sorted by time and readers can skip windows outside their range.
WINDOW_KEYS = ("window_start", "endpoint")
# Maps each report column to the rule whose violations it counts.
VIOLATION_RULES = {
    "n_incomplete": "completeness",
    "n_negative": "non_negative",
    "n_unseen": "allowed",
}
COUNT_COLUMNS = ("n_requests", *VIOLATION_RULES)
WINDOW_SCHEMA = "endpoint string, window_start timestamp, " + ", ".join(
    f"{name} bigint" for name in COUNT_COLUMNS
)
PUBLISH_PROGRESS_FILE = "published.json"
MAX_TIMESTAMP = datetime(9999, 12, 30, tzinfo=UTC)


def request_count_columns(requests: DataFrame, constraints: DataFrame) -> list[Column]:
    """Return a 0/1 indicator column for each of ``COUNT_COLUMNS``.

    ``requests`` must have one column per feature. A request counts at most once per rule.
    """
    checks = [
        build_violation_flags(requests, constraint)
        for constraint in constraints.collect()
    ]
    violations = [
        any_of(check[rule] for check in checks if rule in check)
        for rule in VIOLATION_RULES.values()
    ]
    return [
        flag.cast("bigint").alias(name)
        for flag, name in zip([lit(True), *violations], COUNT_COLUMNS)
    ]


class WindowMonitor:
    """Count requests and violations of each rule type per endpoint and event-time (``ts``) window.

    A window closes ``lateness`` after its end, and requests with a ``logged_at`` at or after that time are dropped.
    This depends only on the row, so the result of ``job``, which includes open windows, is independent of batching.

    Each window is written to the ``windows`` table exactly once, when it is complete. Files can arrive out of order,
    so the stream cannot detect completeness: either call ``publish`` once the input is complete up to a given time, or
    set ``max_disorder`` to bound how far out of ``logged_at`` order requests can arrive. Requests that arrive after
    their window is published still count in the result and are recorded in ``after_publication``.
    """

    def __init__(
        self,
        requests: DataFrame,
        constraints: DataFrame,
        folder: Folder,
        window: timedelta = timedelta(hours=1),
        lateness: timedelta = timedelta(hours=2),
        max_disorder: timedelta | None = None,
    ):
        self._folder = folder
        self._open_for = window + lateness
        self._max_disorder = max_disorder
        start = window_start(col("ts"), _to_micros(window)).alias("window_start")
        flagged = requests.select(
            REQUEST_KEY,
            "logged_at",
            "endpoint",
            start,
            *request_count_columns(requests, constraints),
        )
        self._seen, self._after_publication = (
            EventLog(
                folder / name,
                flagged.drop("logged_at").schema,
                [REQUEST_KEY],
                "window_start",
            )
            for name in ("requests", "after_publication")
        )
        sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        self._counts = UpsertTable(folder / "counts", WINDOW_SCHEMA, WINDOW_KEYS, sums)
        self.windows = EventLog(
            folder / "windows",
            StructType.fromDDL(WINDOW_SCHEMA),
            WINDOW_KEYS,
            "window_start",
        )
        columns = self.windows.schema.names
        self.job = StreamJob(
            flagged, folder, self._store, lambda: self._counts.read().select(columns)
        )

    def publish(self, watermark: datetime = MAX_TIMESTAMP) -> None:
        """Publish windows that closed by ``watermark``, reading only those. Omit it to flush all remaining windows."""
        prev_start = self._last_published_start()
        last_start = watermark.astimezone(UTC) - self._open_for
        if prev_start is None or prev_start < last_start:
            closed_df = self._counts.read().filter(col("window_start") <= last_start)
            self.windows.append(
                closed_df.filter(col("window_start") > prev_start)
                if prev_start
                else closed_df
            )
            self._folder.write_json(
                PUBLISH_PROGRESS_FILE, {"last_window_start": last_start.isoformat()}
            )

    def _last_published_start(self) -> datetime | None:
        if not self._folder.has(PUBLISH_PROGRESS_FILE):
            return None
        return datetime.fromisoformat(
            self._folder.read_json(PUBLISH_PROGRESS_FILE)["last_window_start"]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        logged_micros = unix_micros("logged_at")
        on_time_df = batch_df.filter(
            logged_micros < unix_micros("window_start") + _to_micros(self._open_for)
        )
        new_requests = materialize(self._seen.missing(on_time_df))
        # Mark requests as seen last, so they are not filtered out as duplicates if an earlier step is retried.
        self._counts.upsert(new_requests.drop(REQUEST_KEY), f"batch-{batch_id}")
        if last_published := self._last_published_start():
            self._after_publication.append(
                new_requests.filter(col("window_start") <= last_published)
            )
        self._seen.append_missing(new_requests)
        if (
            self._max_disorder is not None
            and (max_micros := batch_df.agg(F.max(logged_micros)).first()[0])
            is not None
        ):
            self.publish(
                datetime.fromtimestamp(0, UTC)
                + timedelta(microseconds=max_micros)
                - self._max_disorder
            )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
