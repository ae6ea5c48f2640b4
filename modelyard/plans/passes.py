"""Tree aggregation over a DataFrame: each task summarizes its rows with NumPy, then the summaries are merged.

Model fitting is built on this. Tasks emit only summaries whose size is independent of the row count.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.types import BinaryType, StructField, StructType

from modelyard.plans.sizing import task_count
from modelyard.plans.tasks import (
    freeze_loaded_modules,
    map_batches,
    enable_worker_sharing,
    ship_package,
)
from modelyard.plans.workspace import delete_checkpoint, get_shared_folder

# Maximum number of summaries merged by a single task or the driver.
FAN_IN = 32
# Maximum total bytes of summaries collected at once, unless a single summary is larger.
COLLECTED_BYTES = 128 * 2**20
# Maximum number of elements in a matrix that a task expands from compact rows.
EXPANDED_NUMBERS = 2**22
PACKED = StructType([StructField("packed", BinaryType())])


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of ``lists_to_matrix``."""
    return split_into_lists(matrix.ravel(), len(matrix))


def split_into_lists(values: np.ndarray | pa.Array, n_lists: int) -> pa.Array:
    """Split values into equal-length lists, preserving order."""
    offsets = np.arange(n_lists + 1, dtype=np.int32) * (len(values) // max(n_lists, 1))
    return pa.ListArray.from_arrays(offsets, values)


def chunk_rows(
    matrix: np.ndarray, expanded_width: int, max_rows: float = math.inf
) -> list[np.ndarray]:
    """Split a matrix into chunks that stay small when each row is expanded to ``expanded_width`` elements."""
    n_chunks = math.ceil(
        max(len(matrix) * expanded_width / EXPANDED_NUMBERS, len(matrix) / max_rows)
    )
    return np.array_split(matrix, max(1, min(len(matrix), n_chunks)))


def add_up(left: Sequence, right: Sequence) -> list:
    """Merge two summaries, each a sequence of numbers or arrays, by element-wise addition."""
    return [a + b for a, b in zip(left, right, strict=True)]


def serialize(value: Any) -> bytes:
    return pickle.dumps(value, pickle.HIGHEST_PROTOCOL)


def unpickled(content: bytes) -> Any:
    """Deserialize the output of ``serialize``. Use only on bytes produced by this application's own tasks."""
    return pickle.loads(content)


def _serialize_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"packed": pa.array([serialize(value)], pa.binary())})


def _deserialize_row(row: Row) -> Any:
    return unpickled(row.packed)


def _merge_summaries(merge: Callable, summaries: Iterable) -> list:
    """Return the merged summary as a single-element list, or an empty list if there are no summaries."""
    freeze_loaded_modules()
    summaries = iter(summaries)
    return [reduce(merge, summaries, first) for first in summaries]


def _can_collect(n_tasks: int, summary_bytes: int) -> bool:
    return n_tasks <= 1 or (
        n_tasks <= FAN_IN and n_tasks * summary_bytes <= COLLECTED_BYTES
    )


def merge_all(summaries: RDD, merge: Callable = add_up, summary_bytes: int = 0) -> Any:
    """Merge summaries with a tree reduction. Return None if the RDD is empty."""
    while not _can_collect(n_tasks := summaries.getNumPartitions(), summary_bytes):
        summaries = summaries.mapPartitions(
            partial(_merge_summaries, merge)
        ).repartition(math.ceil(n_tasks / FAN_IN))
    collected = summaries.context.runJob(
        summaries, partial(_merge_summaries, merge), list(range(n_tasks))
    )
    return reduce(merge, collected) if collected else None


def aggregate_batches(
    df: DataFrame,
    summarize: Callable[[pa.RecordBatch], Any],
    merge: Callable = add_up,
    summary_bytes: int = 0,
) -> Any:
    """Summarize each record batch and merge the summaries in one pass. Return None if there are no rows.

    Set ``summary_bytes`` if summaries can be large, so that more are merged on the executors before collection.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(
            _serialize_to_batch,
            _merge_summaries(merge, map(summarize, filter(len, batches))),
        )

    ship_package(df.sparkSession)
    summaries_df = df.mapInArrow(aggregate_partition, PACKED)
    if not _can_collect(task_count(summaries_df), summary_bytes):
        return merge_all(summaries_df.rdd.map(_deserialize_row), merge, summary_bytes)
    collected = [unpickled(row.packed) for row in summaries_df.collect()]
    return reduce(merge, collected) if collected else None


class BlockDataset:
    """A dataset cached as blocks of arrays for iterative algorithms.

    As in MLlib's solvers, blocks are stored in an RDD: a pass gains nothing from the optimizer, and planning hundreds
    of queries would take half the runtime of a small fit. Blocks are checkpointed eagerly, so they can be recovered
    from the shared folder after executor loss. Use as a context manager to release the cache on exit.
    """

    def __init__(
        self,
        rdd: RDD,
        checkpoint: bool = True,
        unpack: Callable[[Any], Any] | None = None,
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ):
        self._stored = rdd.persist(level)
        self._level = level
        if checkpoint:
            rdd.checkpoint()
        # Count in the JVM to populate the cache without the startup cost of a second Python worker per task.
        rdd._jrdd.count()
        self.rdd = rdd.map(unpack) if unpack else rdd

    @classmethod
    def of(
        cls,
        df: DataFrame,
        to_block: Callable[[pa.RecordBatch], Any],
        min_rows: int = 1,
        shrink: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None,
        level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
    ) -> BlockDataset:
        get_shared_folder(df.sparkSession)
        enable_worker_sharing(df.sparkSession)
        serialized_df = map_batches(
            df,
            lambda batch: [_serialize_to_batch(to_block(batch))],
            PACKED,
            min_rows,
            shrink,
        )
        return cls(serialized_df.rdd, unpack=_deserialize_row, level=level)

    def map(
        self, transform: Callable[[Any], Any], checkpoint: bool = True
    ) -> BlockDataset:
        """Transform each block. If the result is not checkpointed, lost blocks are recomputed from this dataset."""
        return BlockDataset(self.rdd.map(transform), checkpoint, level=self._level)

    def fold(
        self,
        summarize: Callable[[Any], Any],
        merge: Callable = add_up,
        summary_bytes: int = 0,
    ) -> Any:
        """Summarize each block and merge the summaries, as in ``aggregate_batches``."""
        return merge_all(self.rdd.map(summarize), merge, summary_bytes)

    def release(self) -> None:
        self._stored.unpersist()

    def discard(self) -> None:
        """Unpersist the blocks and delete their checkpoint. Unlike ``release``, this leaves them unreadable."""
        self.release()
        delete_checkpoint(self._stored)

    def __enter__(self) -> BlockDataset:
        return self

    def __exit__(self, *_) -> None:
        self.release()
