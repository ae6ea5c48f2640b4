"""A file store over the text members of zip and tar.gz archives, accepted by every reader in this package.

Archives are opened in parallel and decompressed once. Members are streamed from Python in bounded, line-aligned chunks
that Spark splits into lines, so no member is held in memory. Archives in a folder are not fully loaded either: zip
entries are distributed across tasks that read only their own byte ranges, located via the central directory, and
tar.gz archives are streamed.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import tarfile
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.functions.text import split_lines
from modelyard.plans.folders import Folder
from modelyard.plans.sizing import core_count, skew_join, repartition_if_small
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet, discard
from modelyard.sources.archive_entries import (
    CHUNKS,
    RANGES,
    Cut,
    list_ranges,
    unpack_cells,
    unpack_ranges,
    whole_lines,
)
from modelyard.sources.files import (
    Describe,
    FileStore,
    FolderStore,
    ScanResult,
    non_empty_lines,
    matches_path_filter,
    write_binary_files,
)

ARCHIVE_SUFFIXES = (".zip", ".tar.gz")
BYTES_PER_ARCHIVE = 16 * 2**20
COMPRESSED_BYTES_PER_TASK = 32 * 2**20


@dataclass(frozen=True)
class ArchiveStore:
    """A store of the regular UTF-8 files in archives. Paths are member names; for duplicates, the last entry is kept.

    ``rejected`` holds ``file_id, member, reason`` for directories, links and binary members, and for each archive that
    cannot be read to the end.
    """

    chunks: DataFrame
    rejected: DataFrame

    @classmethod
    def over(
        cls, store: FileStore, prefix: str = "", cut: Cut = whole_lines
    ) -> ArchiveStore:
        """Extract all archives under a prefix to the shared folder. ``cut`` splits each member into chunks of lines."""
        if not isinstance(store, FolderStore):
            return cls.of(store.files(prefix, ARCHIVE_SUFFIXES), cut)
        ranges = materialize_as_parquet(
            map_batches(
                store.listing(prefix, ARCHIVE_SUFFIXES),
                list_ranges,
                from_arrow_schema(RANGES),
            )
        )
        n_ranges, n_bytes = ranges.agg(
            count("*"), F.sum(col("compress_size").cast("double"))
        ).first()
        n_tasks = max(
            1,
            min(
                n_ranges,
                max(
                    core_count(ranges),
                    math.ceil((n_bytes or 0) / COMPRESSED_BYTES_PER_TASK),
                ),
            ),
        )
        partitioned = ranges.repartition(n_tasks).sortWithinPartitions(
            "archive_id", "header_offset"
        )
        archive_store = cls._sorted_out(
            map_batches(
                partitioned, partial(unpack_ranges, cut), from_arrow_schema(CHUNKS)
            )
        )
        discard(ranges)
        return archive_store

    @classmethod
    def of(cls, archives: DataFrame, cut: Cut = whole_lines) -> ArchiveStore:
        """Extract archives held in ``file_id, path, content`` rows to the shared folder."""
        partitioned = repartition_if_small(archives, "file_id")
        return cls._sorted_out(
            map_batches(
                partitioned, partial(unpack_cells, cut), from_arrow_schema(CHUNKS)
            )
        )

    @classmethod
    def _sorted_out(cls, df: DataFrame) -> ArchiveStore:
        df = materialize_as_parquet(df)
        entry_keys = ["archive_id", "entry_no"]
        errors = materialize_as_parquet(df.where("reason IS NOT NULL").drop("text"))
        unreadable = errors.where("entry_no IS NULL")
        chunks = df.where("reason IS NULL")
        for invalid_keys in (
            unreadable.select("archive_id"),
            errors.select(*entry_keys),
        ):
            chunks = skew_join(
                chunks,
                invalid_keys,
                invalid_keys.columns,
                [*entry_keys, "first_line_no"],
                "left_anti",
            )
        rejected = errors.join(unreadable, "archive_id", "left_anti").unionByName(
            unreadable.distinct()
        )
        return cls(
            chunks,
            rejected.selectExpr("archive_id AS file_id", "path AS member", "reason"),
        )

    def member_lines(self) -> DataFrame:
        """Return ``file_id, member, line_no, line`` for all lines, even empty ones. ``file_id`` is the archive's ID."""
        return _explode_lines(self.chunks, "archive_id", "path").toDF(
            "file_id", "member", "line_no", "line"
        )

    def files(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        """Return one row per matching non-empty member. Each member must fit in a single column value."""
        content = array_join(
            sort_array(collect_list(struct("first_line_no", "text")))["text"], ""
        )
        return (
            self._selected(prefix, suffixes)
            .groupBy("file_id", "path")
            .agg(content.cast("binary").alias("content"))
        )

    def lines(
        self, prefix: str, suffixes: Sequence[str], infer_layout: Describe | None = None
    ) -> DataFrame:
        chunks = repartition_if_small(
            self._selected(prefix, suffixes), "file_id", "first_line_no"
        )
        return non_empty_lines(_explode_lines(chunks, "file_id", "path"), infer_layout)

    def _selected(self, prefix: str, suffixes: Sequence[str]) -> DataFrame:
        return self.chunks.where(matches_path_filter(prefix, suffixes)).withColumn(
            "file_id", xxhash64("archive_id", "path")
        )


def read_archives(store: FileStore, prefix: str = "") -> ScanResult:
    """Return the ``member_lines`` and rejects of all archives under a prefix."""
    archive_store = ArchiveStore.over(store, prefix)
    return ScanResult(archive_store.member_lines(), archive_store.rejected)


def write_archives(
    files: DataFrame, folder: Folder, suffixes: Sequence[str] = ARCHIVE_SUFFIXES
) -> None:
    """Write ``path, content`` rows to archives without a shuffle, cycling through the formats in ``suffixes``."""

    def archive_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        n_archives = min(
            len(batch), max(len(suffixes), -(-batch.nbytes // BYTES_PER_ARCHIVE))
        )
        for row_indices, suffix in zip(
            np.array_split(np.arange(len(batch)), n_archives), cycle(suffixes)
        ):
            content = _build_archive(
                zip(
                    *(column.take(row_indices).to_pylist() for column in batch.columns)
                ),
                suffix,
            )
            yield pa.record_batch(
                {
                    "path": [hashlib.sha256(content).hexdigest()[:32] + suffix],
                    "content": [content],
                }
            )

    write_binary_files(
        map_batches(
            files.select("path", "content"),
            archive_batch,
            "path string, content binary",
        ),
        folder,
    )


def _build_archive(members: Iterable[tuple[str, bytes]], suffix: str) -> bytes:
    buffer = io.BytesIO()
    if suffix == ".zip":
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, content in members:
                archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    else:
        with gzip.GzipFile(None, "w", 6, buffer, mtime=0) as gzip_file, tarfile.open(
            None, "w:", gzip_file
        ) as archive:
            for name, content in members:
                entry = tarfile.TarInfo(name)
                entry.size = len(content)
                archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def _explode_lines(chunks: DataFrame, *keys: str) -> DataFrame:
    lines = posexplode(split_lines(regexp_replace("text", r"\r?\n\z", ""))).alias(
        "place", "line"
    )
    line_no = (col("first_line_no") + col("place")).alias("line_no")
    return chunks.select(*keys, "first_line_no", lines).select(*keys, line_no, "line")
