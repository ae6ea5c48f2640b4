"""Helpers for running this package's code inside Spark tasks."""

import gc
import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.plans.workspace import new_folder

SIMPLIFIED_TRACEBACK_KEY = "spark.sql.execution.pyspark.udf.simplifiedTraceback.enabled"
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so it need not be installed on them."""
    with _ship_lock:
        # A package running from an archive was already distributed with --py-files.
        if spark.sparkContext in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(
                set(_PACKAGE_DIR.rglob("*.py")) - set(_PACKAGE_DIR.rglob("*_sql.py"))
            ):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = new_folder(spark, "code")
        name = f"{_PACKAGE_DIR.name}.zip"
        folder.write_bytes(name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / name).uri)
        _shipped_to.add(spark.sparkContext)


def enable_worker_sharing(spark: SparkSession) -> None:
    """Let RDD jobs reuse the Python workers started by DataFrame queries.

    Executors keep one worker pool per environment, and by default the two environments differ in one variable.
    """
    if spark.conf.get(SIMPLIFIED_TRACEBACK_KEY).lower() == "true":
        spark.sparkContext.environment.setdefault("SPARK_SIMPLIFIED_TRACEBACK", "1")


@cache
def freeze_loaded_modules() -> None:
    """Exclude already loaded objects from the garbage collection that a worker runs after every task."""
    gc.freeze()


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    min_rows: int = 1,
    preprocess: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Flat-map ``transform`` over the non-empty Arrow batches of a DataFrame.

    Batches are buffered and concatenated until they reach ``min_rows`` rows or the partition ends. If given,
    ``preprocess`` is applied to each batch before buffering, to reduce its size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(preprocess(batch) if preprocess else batch)
            if sum(map(len, buffer)) >= min_rows:
                yield from transform(
                    pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]
                )
                buffer = []
        if buffer:
            yield from transform(pa.concat_batches(buffer))

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
