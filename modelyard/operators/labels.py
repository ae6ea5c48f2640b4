"""Join captured requests to their late-arriving ground truth labels.

A request may be delivered more than once, and its label may be duplicated or corrected. The latest 0 or 1
label by ``label_ts`` is used, with timestamp ties resolved to 1. Other label values are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, timestamp_micros, unix_micros

from modelyard.plans.copies import deduplicate
from modelyard.plans.folders import Folder
from modelyard.sources.incremental import UpsertTable

REQUEST_KEY = "request_id"


def has_valid_score() -> Column:
    return col("score").between(0.0, 1.0)


def has_valid_label() -> Column:
    return col("label").isin(0, 1)


def deduplicate_requests(captured_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the given columns and deduplicate by request ID. Only the selected columns are shuffled."""
    return deduplicate(captured_df.select(REQUEST_KEY, *columns), [REQUEST_KEY])


def _encode_label() -> Column:
    """Pack timestamp and label into an integer whose max is the latest label. Unlike a struct, it hash-aggregates."""
    return (unix_micros("label_ts") * 2 + col("label")).alias("outcome")


def _decode_label_columns() -> list[Column]:
    encoded_label = col("outcome")
    return [
        encoded_label.bitwiseAND(1).cast("int").alias("label"),
        timestamp_micros(shiftright(encoded_label, 1)).alias("label_ts"),
    ]


def get_latest_labels(labels_df: DataFrame) -> DataFrame:
    """Return the latest valid label for each labelled request as ``request_id, label, label_ts``."""
    latest_df = (
        labels_df.filter(has_valid_label())
        .groupBy(REQUEST_KEY)
        .agg(F.max(_encode_label()).alias("outcome"))
    )
    return latest_df.select(REQUEST_KEY, *_decode_label_columns())


def attach_labels(
    requests_df: DataFrame, labels_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join labels to deduplicated requests. Both sides are partitioned by request ID, so the join adds no shuffle."""
    return requests_df.join(get_latest_labels(labels_df), REQUEST_KEY, how)


def get_labelled_predictions(
    captured_df: DataFrame, labels_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return ``score``, ``label`` and the given columns for each distinct labelled request with a score in [0, 1]."""
    return attach_labels(
        deduplicate_requests(captured_df.filter(has_valid_score()), "score", *columns),
        labels_df,
        "inner",
    )


class LabelledPredictions:
    """A persistent table of predictions and labels, loaded through idempotent, order-independent upserts.
    A label that arrives before its request is stored but excluded from reads until the request arrives.
    """

    def __init__(self, folder: Folder):
        self.table = UpsertTable(
            folder,
            f"{REQUEST_KEY} bigint, ts timestamp, endpoint string, score double, outcome bigint",
            [REQUEST_KEY],
            [
                F.max(name).alias(name)
                for name in ("ts", "endpoint", "score", "outcome")
            ],
        )

    @staticmethod
    def changes(captured_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Union requests and labels into partial rows to upsert. Supports streaming DataFrames."""
        requests_df = captured_df.select(REQUEST_KEY, "ts", "endpoint", "score")
        encoded_labels_df = labels_df.filter(has_valid_label()).select(
            REQUEST_KEY, _encode_label()
        )
        return requests_df.unionByName(encoded_labels_df, allowMissingColumns=True)

    @staticmethod
    def visible(df: DataFrame) -> DataFrame:
        return df.filter(col("ts").isNotNull()).select(
            REQUEST_KEY, "ts", "endpoint", "score", *_decode_label_columns()
        )

    def load(self, captured_df: DataFrame, labels_df: DataFrame) -> None:
        self.table.upsert(self.changes(captured_df, labels_df))

    def read(self) -> DataFrame:
        """Return ``request_id, ts, endpoint, score, label, label_ts`` for every request loaded so far."""
        return self.visible(self.table.read())
