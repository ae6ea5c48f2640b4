"""Folder I/O on any file system accessible to Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.functions.columns import col


@dataclass(frozen=True)
class Folder:
    """Reads and writes named files and datasets within a folder.

    Writing to an existing name overwrites that entry, but a dataset is overwritten only if it was written by this
    class. The folder itself and its other entries are left untouched.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(f"{name!r} does not name a child of {self.path}")
        return f"{self.path.rstrip('/')}/{name}"

    def claim(self, name: str) -> str:
        """Reserve and return a dataset's output path. Raise if it holds data this library did not write."""
        path = self.path_of(name)
        marker = f"_output-{name.replace('/', '-')}"
        if not self.has(marker):
            if self.has(name):
                raise FileExistsError(
                    f"{path} exists and was not written by this library; choose another folder"
                )
            self.write_text(marker, "")
        return path

    @property
    def uri(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._hadoop_path(self.path_of(name)))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        path = self._hadoop_path(self.path)
        if not self._file_system.exists(path):
            return []
        names = (
            status.getPath().getName() for status in self._file_system.listStatus(path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file atomically."""
        target = self._hadoop_path(self.path_of(name))
        temp_path = self._hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, target):
            self._rename_over(temp_path, target)

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def read_bytes(self, name: str) -> bytes:
        stream = self._file_system.open(self._hadoop_path(self.path_of(name)))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode()

    def write_json(self, name: str, document: Any, indent: int | None = 2) -> None:
        self.write_text(
            name, json.dumps(document, indent=indent, ensure_ascii=False) + "\n"
        )

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_text(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back, so downstream steps do not recompute it."""
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by) or None
        )
        return self.read_table(name, df.schema)

    def has_table(self, name: str) -> bool:
        """Return whether ``write_table`` completed successfully for this name."""
        return self.has(f"{name}/_SUCCESS")

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet(self.path_of(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*map(col, schema.names))
        )

    def write_lines(self, name: str, lines_df: DataFrame) -> None:
        """Write a DataFrame with a single string column as plain text files."""
        lines_df.write.mode("overwrite").text(self.claim(name))

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a model and return the path to load it from."""
        model.write().overwrite().save(self.claim(name))
        return self.path_of(name)

    @cached_property
    def _hadoop(self):
        return self.spark._jvm.org.apache.hadoop.fs

    def _hadoop_path(self, path: str):
        return self._hadoop.Path(path)

    @cached_property
    def _file_system(self):
        file_system = self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )
        # Checksum sidecar files would make a local file unreadable after a manual edit.
        return (
            file_system.getRawFileSystem()
            if file_system.getScheme() == "file"
            else file_system
        )

    def _rename_over(self, source, target) -> None:
        """Rename with overwrite. On most distributed file systems, a plain rename fails if the target exists."""
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._file_system.getUri(), self._file_system.getConf()
        )
        context.rename(source, target, options)
