"""Shared storage for intermediate results, so they survive executor loss."""

import gc
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from modelyard.plans.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_table_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_scratch_paths: ContextVar[list[str]] = ContextVar("scratch_paths")


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if path is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="modelyard-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def new_folder(spark: SparkSession, prefix: str) -> Folder:
    return get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return ``output_dir`` if given, which lets the job resume, or else a new subfolder of the shared folder."""
    return Folder(spark, output_dir) if output_dir else new_folder(spark, job_name)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, fixing its partitioning and truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate size estimates for joins."""
    path = new_folder(df.sparkSession, "table").path
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_paths[table] = path
    _scratch_paths.get([]).append(path)
    return table


def get_table_path(table: DataFrame) -> str:
    """Return the path of a table created by ``materialize_as_parquet``."""
    return _table_paths[table]


def discard(table: DataFrame) -> None:
    """Delete a ``materialize_as_parquet`` table that is no longer read, such as a previous iteration's result."""
    _delete(table.sparkSession, _table_paths.pop(table))


def delete_checkpoint(rdd: RDD) -> None:
    """Delete this application's checkpoint of an RDD that is no longer read."""
    if path := rdd.getCheckpointFile():
        _delete(SparkSession.active(), path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """On success, delete every table that this thread created with ``materialize_as_parquet`` inside the block."""
    token = _scratch_paths.set(paths := [])
    try:
        yield
    finally:
        _scratch_paths.reset(token)
    for path in paths:
        _delete(spark, path)


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Force garbage collection. Spark only deletes finished queries' shuffle files on GC, which may be infrequent."""
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for the queries that run inside the block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def _delete(spark: SparkSession, managed_path: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(managed_path)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
