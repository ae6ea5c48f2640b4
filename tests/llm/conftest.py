import pytest
from pyspark.sql.functions import lit

from modelyard.plans.sizing import create_local_dataframe

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "line",
    "place",
    "ids",
    "kept",
    "fingerprint",
    "spans",
    "remaining",
    "score",
    "_salt",
    "a.b",
)


@pytest.fixture
def documents(spark):
    """Build a documents DataFrame from (doc_id, text) rows, with extra columns to expose name collisions."""

    def make_documents(rows):
        df = create_local_dataframe(spark, list(rows), "doc_id bigint, text string")
        return df.select(
            "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
        )

    return make_documents


@pytest.fixture
def nothing_broadcast(monkeypatch, setting, many_partitions):
    """Disable broadcast joins to force the shuffle joins used for large tables."""
    monkeypatch.setattr("modelyard.plans.sizing.BROADCAST_BYTES", -1)
    monkeypatch.setattr("modelyard.llm.documents.BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
