"""A Spark session tuned for this package's jobs. The jobs also run in any other session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE_PROVIDER,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression doubles the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Matching settings let DataFrame queries and RDD jobs over cached blocks share one Python worker pool.
    "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled": "false",
}
# Over TCP a worker's final write often waits 40 ms for a delayed ACK, which dominates a pass in local mode.
LOCAL_SETTINGS = (
    {"spark.python.unix.domain.socket.enabled": "true"} if os.name == "posix" else {}
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    local_conf = LOCAL_SETTINGS if (master or "").partition("[")[0] == "local" else {}
    builder = SparkSession.builder.appName("modelyard").config(
        map={**SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
