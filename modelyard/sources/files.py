"""File stores backed by a table or a directory tree. Every file format reader accepts either."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from modelyard.functions.columns import any_of, col
from modelyard.functions.text import split_lines
from modelyard.plans.folders import Folder
from modelyard.plans.sizing import skew_join, repartition_if_small
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet, materialize

MANIFEST_TABLE = "manifest"
CONTENTS_DIR = "files"

type Describe = Callable[[Column], Column]


class FileStore(Protocol):
    def files(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        """Return ``file_id, path, content`` for files whose relative path matches the prefix and any suffix."""

    def lines(
        self, prefix: str, suffixes: Sequence[str], infer_layout: Describe | None = None
    ) -> DataFrame:
        """Return ``file_id, path, line_no, line`` for the non-empty UTF-8 lines of the matching files.

        ``line_no`` is 1-based and counts empty lines too. ``infer_layout`` is applied once to each file's first line,
        and its result is added to all of that file's lines as the ``layout`` column.
        """


class ScanResult(NamedTuple):
    """A reader's valid rows, and its rejected rows with a ``reason``."""

    rows: DataFrame
    rejected: DataFrame

    def set_aside_in(self, folder: Folder) -> DataFrame:
        """Write the rejected rows to the folder's ``rejected`` table and return the valid rows."""
        folder.write_table("rejected", self.rejected)
        return self.rows


def split_rejected(
    parsed: DataFrame, valid_columns: Sequence[str], rejected_columns: Sequence[str]
) -> ScanResult:
    """Split rows into valid and rejected by ``reason``, checkpointing first so the input is parsed only once."""
    parsed = materialize(parsed)
    return ScanResult(
        parsed.filter(F.col("reason").isNull()).select(*map(col, valid_columns)),
        parsed.filter(F.col("reason").isNotNull()).select(
            *map(col, rejected_columns), "reason"
        ),
    )


def matches_path_filter(prefix: str, suffixes: Sequence[str]) -> Column:
    return F.col("path").startswith(prefix) & any_of(
        F.col("path").endswith(suffix) for suffix in suffixes
    )


def non_empty_lines(lines: DataFrame, infer_layout: Describe | None) -> DataFrame:
    """Drop empty lines and add the optional ``layout`` of ``FileStore.lines``, for files that span partitions."""
    non_empty = lines.filter(F.col("line") != "")
    if infer_layout is None:
        return non_empty
    layouts = lines.filter(F.col("line_no") == 1).select(
        "file_id", infer_layout(F.col("line")).alias("layout")
    )
    return skew_join(
        non_empty, materialize_as_parquet(layouts), ["file_id"], ["line_no"], "inner"
    )


@dataclass(frozen=True)
class TableStore:
    """A file store backed by a table of ``file_id, path, content`` rows."""

    table: DataFrame

    def files(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        return self.table.filter(matches_path_filter(prefix, suffixes)).select(
            "file_id", "path", "content"
        )

    def lines(
        self, prefix: str, suffixes: Sequence[str], infer_layout: Describe | None = None
    ) -> DataFrame:
        """Read lines in one scan. Each file stays in one task, whose work is bounded by the column value size limit."""
        files = repartition_if_small(self.files(prefix, suffixes), "file_id")
        line_arrays = files.select(
            "file_id",
            "path",
            split_lines(F.col("content").cast("string")).alias("lines"),
        )
        with_layout = (
            line_arrays.withColumn("layout", infer_layout(F.col("lines")[0]))
            if infer_layout
            else line_arrays
        )
        lines = with_layout.select(
            "*", posexplode(expr("coalesce(lines, array())")).alias("place", "line")
        )
        columns = (
            "file_id",
            "path",
            (F.col("place") + 1).alias("line_no"),
            "line",
            *(["layout"] if infer_layout else []),
        )
        return lines.filter(F.col("line") != "").select(*columns)


@dataclass(frozen=True)
class FolderStore:
    """A file store backed by a directory tree. ``file_id`` is the hash of the file's relative path."""

    root: Folder

    def files(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        return self._read("binaryFile", prefix, suffixes).select(
            "file_id", "path", "content"
        )

    def listing(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        """Return ``file_id, uri, length`` for matching files of any size, without opening them."""
        uri = concat(lit(self.root.uri.rstrip("/") + "/"), "path").alias("uri")
        return self._read("binaryFile", prefix, suffixes).select(
            "file_id", uri, "length"
        )

    def lines(
        self, prefix: str, suffixes: Sequence[str], infer_layout: Describe | None = None
    ) -> DataFrame:
        """Read large files in parallel blocks, offsetting line numbers by the line count of the preceding blocks."""
        lines = materialize_as_parquet(
            self._read("text", prefix, suffixes).select(
                "file_id",
                "path",
                "block",
                monotonically_increasing_id().alias("place"),
                regexp_replace("value", r"\r\z", "").alias("line"),
            )
        )
        blocks = lines.groupBy("file_id", "block").agg(
            count("*").alias("size"), F.max("place").alias("last")
        )
        cumulative_lines = F.sum("size").over(
            Window.partitionBy("file_id").orderBy("block")
        )
        offsets = blocks.select(
            "file_id", "block", (cumulative_lines - F.col("last")).alias("shift")
        )
        with_offsets = skew_join(
            lines,
            materialize_as_parquet(offsets),
            ["file_id", "block"],
            ["place"],
            "inner",
        )
        numbered = with_offsets.select(
            "file_id",
            "path",
            (F.col("place") + F.col("shift")).alias("line_no"),
            "line",
        )
        return non_empty_lines(numbered, infer_layout)

    def _read(
        self, file_format: str, prefix: str, suffixes: Sequence[str]
    ) -> DataFrame:
        parent = prefix.rpartition("/")[0]
        scan_root = (
            self.root / parent if parent and self.root.has(parent) else self.root
        )
        reader = self.root.spark.read.format(file_format).options(
            recursiveFileLookup=True,
            pathGlobFilter="*{" + ",".join(suffixes) + "}",
            lineSep="\n",
        )
        full_path = url_decode(
            replace(F.col("_metadata.file_path"), lit("+"), lit("%2B"))
        )
        path = substr(full_path, lit(len(self.root.uri.rstrip("/")) + 2))
        columns = {
            "file_id": xxhash64(path),
            "path": path,
            "block": F.col("_metadata.file_block_start"),
        }
        return (
            reader.load(scan_root.path)
            .withColumns(columns)
            .filter(matches_path_filter(prefix, suffixes))
        )


def task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a ``Folder.uri``, for use inside Python tasks."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def whole_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, via a temporary file that is renamed on success and deleted on failure."""
    file_system, root = task_file_system(folder_uri)
    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(temp_path)
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, f"{root}/{name}")


def write_binary_files(files: DataFrame, folder: Folder) -> None:
    """Write ``path, content`` rows as individual files, directly from the executors.

    A manifest listing the dataset's files is committed last, so files left behind by a failed task
    or an earlier export are never read.
    """
    target_uri = (folder / CONTENTS_DIR).uri

    def write_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        file_system, root = task_file_system(target_uri)
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            file_system.move(temp_path, f"{root}/{path}")
        yield batch.select(["path"])

    (folder / CONTENTS_DIR).write_text(
        "_DATASET", f"The files of this dataset are listed in ../{MANIFEST_TABLE}.\n"
    )
    folder.write_table(
        MANIFEST_TABLE,
        map_batches(files.select("path", "content"), write_batch, "path string"),
    )


def read_binary_files(folder: Folder, suffixes: Sequence[str]) -> DataFrame:
    """Read ``file_id, path, content`` from a dataset written by ``write_binary_files``, or from any plain folder."""
    if not (folder / CONTENTS_DIR).has("_DATASET"):
        return FolderStore(folder).files("", suffixes)
    manifest = folder.spark.read.schema("path string").parquet(
        folder.path_of(MANIFEST_TABLE)
    )
    return (
        FolderStore(folder / CONTENTS_DIR)
        .files("", suffixes)
        .join(manifest, "path", "left_semi")
    )
