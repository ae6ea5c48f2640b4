"""Read and write a vector column as ``.npy`` shards, for tools that consume NumPy arrays.

Shard ``<name>`` consists of two files: ``<name>.npy``, a float32 matrix with one vector per row, and
``<name>.keys.npy``, the int64 keys of those rows in the same order.
"""

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace, when

from modelyard.functions.vectors import is_valid_vector
from modelyard.plans.folders import Folder
from modelyard.plans.passes import lists_to_matrix, matrix_to_lists
from modelyard.plans.tasks import map_batches
from modelyard.sources.files import read_binary_files, write_binary_files

MATRIX_SUFFIX = ".npy"
KEYS_SUFFIX = ".keys.npy"


def write_tensor_shards(
    df: DataFrame,
    key_col: str,
    vector_col: str,
    dimensions: int,
    folder: Folder,
    rows_per_shard: int = 1000,
) -> DataFrame:
    """Write rows with a non-null key and a valid vector as shards, without a shuffle. Return the rejected rows."""

    def serialize_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for start in range(0, batch.num_rows, rows_per_shard):
            rows = batch.slice(start, rows_per_shard)
            keys = _to_npy_bytes(rows[0].to_numpy())
            matrix = _to_npy_bytes(lists_to_matrix(rows[1]))
            shard = f"shard-{hashlib.sha256(keys + matrix).hexdigest()[:32]}"
            yield pa.record_batch(
                {
                    "path": [shard + MATRIX_SUFFIX, shard + KEYS_SUFFIX],
                    "content": [matrix, keys],
                }
            )

    is_valid = col(key_col).isNotNull() & is_valid_vector(col(vector_col), dimensions)
    valid_df = df.filter(is_valid).select(
        col(key_col).cast("bigint"), col(vector_col).cast("array<float>")
    )
    write_binary_files(
        map_batches(valid_df, serialize_shards, "path string, content binary"), folder
    )
    return df.filter(~is_valid)


def read_tensor_shards(folder: Folder, key_col: str) -> DataFrame:
    """Read all shards into a DataFrame of ``<key_col>, shard, row_no, vector``, where ``row_no`` is zero-based.

    The job fails if a shard contains pickled Python objects, since unpickling them could execute arbitrary code.
    """
    is_keys_file = col("path").endswith(KEYS_SUFFIX)
    files = read_binary_files(folder, [MATRIX_SUFFIX])
    shards = files.groupBy(
        regexp_replace("path", r"(\.keys)?\.npy\z", "").alias("shard")
    ).agg(
        F.max(when(is_keys_file, col("content"))).alias("keys"),
        F.max(when(~is_keys_file, col("content"))).alias("matrix"),
    )

    def deserialize_shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for shard in batch.to_pylist():
            keys, matrix = _load_shard(**shard)
            yield pa.record_batch(
                {
                    key_col: keys,
                    "shard": pa.repeat(shard["shard"], len(keys)),
                    "row_no": np.arange(len(keys), dtype=np.int32),
                    "vector": matrix_to_lists(matrix),
                }
            )

    return map_batches(
        shards,
        deserialize_shards,
        f"`{key_col}` bigint, shard string, row_no int, vector array<float>",
    )


def _to_npy_bytes(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def _load_shard(
    shard: str, keys: bytes | None, matrix: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    if keys is None or matrix is None:
        raise ValueError(
            f"shard {shard} lacks its {'keys' if keys is None else 'matrix'}"
        )
    try:
        key_array, vectors = (
            np.load(io.BytesIO(content), allow_pickle=False)
            for content in (keys, matrix)
        )
    except ValueError as error:
        raise ValueError(f"shard {shard} is refused: {error}") from error
    if vectors.ndim != 2 or key_array.shape != vectors.shape[:1]:
        raise ValueError(
            f"shard {shard} has {key_array.shape} keys for a matrix of shape {vectors.shape}"
        )
    return key_array.astype(np.int64), vectors.astype(np.float32)
