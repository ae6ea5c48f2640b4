"""Tests for file format readers and writers. All file contents, including the corrupt ones, are synthetic."""

import csv
import io
import json
import struct
import tarfile
import zipfile
from pathlib import Path

import numpy as np
import pytest
from google.protobuf import descriptor_pb2, message_factory
from pyspark.errors import PythonException
from pyspark.sql.types import StructType

from modelyard.jobs import formats
from modelyard.jobs.inputs import MEASUREMENTS
from modelyard.sources.archives import (
    ARCHIVE_SUFFIXES,
    ArchiveStore,
    read_archives,
    write_archives,
)
from modelyard.sources.files import FolderStore, TableStore, read_binary_files
from modelyard.sources.json_records import read_json_dataset
from modelyard.sources.libsvm import read_libsvm
from modelyard.sources.tensors import read_tensor_shards, write_tensor_shards
from tests.awkward import FILES
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql, load_job_sql


def write_files(folder, files):
    for path, content in files.items():
        target = Path(folder.path) / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)


@pytest.fixture(params=["table", "folder", "archives"])
def store_of(request, table, folder):
    def build_store(files):
        files = {
            path: content.encode() if isinstance(content, str) else content
            for path, content in files.items()
        }
        df = table(
            "file_id long, path string, content binary",
            *[(n, *file) for n, file in enumerate(files.items())],
        )
        if request.param == "table":
            return TableStore(df)
        if request.param == "archives":
            write_archives(df.coalesce(1), folder)
            return ArchiveStore.of(read_binary_files(folder, ARCHIVE_SUFFIXES))
        write_files(folder / "a root+50%", files)
        return FolderStore(folder / "a root+50%")

    return build_store


def make_zip_bytes(*members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member in members:
            archive.writestr(*member)
    return buffer.getvalue()


def make_tar_bytes(*members):
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w:gz") as archive:
        for name, data in members:
            entry = tarfile.TarInfo(name)
            entry.type, entry.size = (
                (tarfile.SYMTYPE, 0) if data is None else (tarfile.REGTYPE, len(data))
            )
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


def test_line_numbers_are_preserved_across_file_splits(store_of, setting):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    lines = [
        "" if line_no % 5 == 0 else f"line\r{line_no} é" for line_no in range(1, 1001)
    ]
    store = store_of(
        {"in/a b+c%20.txt": "\r\n".join(lines), "in/other.csv": "x", "out/b.txt": "y"}
    )
    lines_df = store.lines("in/", [".txt"]).select("path", "line_no", "line")
    assert sorted(lines_df.collect()) == [
        ("in/a b+c%20.txt", line_no, line)
        for line_no, line in enumerate(lines, 1)
        if line
    ]
    assert store.lines("absent/", [".txt"]).count() == 0


def test_csv_scan_of_files_on_disk_matches_files_table(spark, awkward_data, folder):
    write_files(
        folder / "stored_files", {path: text.encode() for path, text in FILES.items()}
    )
    expected = run_sql(load_job_sql("formats.csv_scan"), awkward_data).drop_columns(
        "file_id"
    )
    assert_same_rows(formats.csv_scan(spark, folder.path).drop("file_id"), expected)


def test_invalid_libsvm_lines_are_rejected_with_reason(store_of):
    valid_df, rejected_df = read_libsvm(
        store_of(FILES).lines("sparse/", [".libsvm"]), 1000
    )
    assert collect_sorted_rows(valid_df.drop("file_id")) == [
        (1, 1.0, [1, 1000], [2.0, -0.01]),
        (2, -0.5, [4], [1.0]),
        (3, 1.0, [], []),
    ]
    expected_counts = {
        "bad_entry": 3,
        "bad_label": 1,
        "index_out_of_range": 2,
        "indices_not_rising": 2,
    }
    assert dict(rejected_df.groupBy("reason").count().collect()) == expected_counts


def test_libsvm_export_round_trips(spark, awkward_data, folder):
    exported_df = formats.libsvm_export(spark, awkward_data, folder.path)
    valid_df, rejected_df = read_libsvm(
        FolderStore(folder / "lines").lines("", [".txt"]),
        len(folder.read_json("features.json")),
    )
    assert rejected_df.isEmpty()
    lines = [
        " ".join(
            [f"{row.label:.0f}", *map("{}:{:.0f}".format, row.indices, row.entries)]
        )
        for row in valid_df.collect()
    ]
    assert sorted(lines) == sorted(row.line for row in exported_df.collect())


def test_malformed_json_records_preserve_raw_text(store_of):
    store = store_of(
        {
            "a.jsonl": '{"n":1}\n\n{"n":',
            "b.json": '[{"n":1,"n":2},[3],"{}"]',
            "c.json": "[{",
        }
    )
    records = read_json_dataset(store, "", StructType.fromDDL("n int"))
    assert collect_sorted_rows(
        records.where("NOT malformed").select("path", "record_no", "n")
    ) == [
        ("a.jsonl", 1, 1),
        ("b.json", 1, 2),
    ]
    assert collect_sorted_rows(
        records.where("malformed").select("record_no", "text")
    ) == [
        (1, "[{"),
        (2, "[3]"),
        (3, '"{}"'),
        (3, '{"n":'),
    ]


@pytest.mark.filterwarnings("ignore:Duplicate name")
@pytest.mark.parametrize("store_of", ["table", "folder"], indirect=True)
def test_read_archives_extracts_lines_and_rejects_invalid_input(store_of):
    members = [
        ("d/a.txt", b"old"),
        ("d/a.txt", b" x\r\n\ny\rz\n"),
        ("empty", b""),
        ("binary", b"ok\n\xff"),
    ]
    intact = {
        "a.zip": make_zip_bytes(*members, ("d/", b"")),
        "a.tar.gz": make_tar_bytes(*members, ("link", None)),
    }
    corrupt = {
        "cut.zip": intact["a.zip"][:-30],
        "cut.tar.gz": intact["a.tar.gz"][:-4],
        "text.zip": b"no archive",
    }
    valid_df, rejected_df = read_archives(store_of(intact | corrupt))
    assert collect_sorted_rows(valid_df.drop("file_id")) == sorted(
        [("d/a.txt", 1, " x"), ("d/a.txt", 2, ""), ("d/a.txt", 3, "y\rz")] * 2
    )
    expected_counts = {
        "not_a_regular_file": 2,
        "not_utf8": 2,
        "replaced_by_later_entry": 2,
        "unreadable_archive": 3,
    }
    assert dict(rejected_df.groupBy("reason").count().collect()) == expected_counts


def test_multi_chunk_archive_member_is_read_fully_or_skipped(table):
    content = "".join(
        f"{line_no} é{'x' * 90}\r\n" for line_no in range(1, 30_001)
    ).encode()
    archive = make_tar_bytes(("long", content), ("spoilt", content + b"\xff"))
    store = ArchiveStore.of(
        table("file_id long, path string, content binary", (1, "a.tar.gz", archive))
    )
    lines_df = store.lines("", [""])
    matching_df = lines_df.where(
        "path = 'long' AND line = line_no || ' é' || repeat('x', 90)"
    )
    assert lines_df.count() == matching_df.count() == 30_000
    assert [row.content for row in store.files("", [""]).collect()] == [content]


def test_tensor_export_limits_shard_size_and_overwrites_previous_export(table, folder):
    vectors = table(
        "id long, v array<float>",
        *[(key, [key, -0.0]) for key in range(30)],
        (30, [1.0]),
        (31, None),
    )
    write_tensor_shards(vectors, "id", "v", 2, folder, rows_per_shard=5)
    assert collect_sorted_rows(
        write_tensor_shards(vectors, "id", "v", 2, folder, rows_per_shard=3).select(
            "id"
        )
    ) == [(30,), (31,)]
    imported = read_tensor_shards(folder, "id").toPandas()
    assert sorted(imported.id) == list(range(30)) and imported.row_no.max() == 2
    assert np.load(f"{folder.path}/files/{imported.shard[0]}.npy").dtype == np.float32


def test_object_dtype_shard_is_rejected(folder):
    np.save(f"{folder.path}/a.npy", np.array([[{}]], object))
    np.save(f"{folder.path}/a.keys.npy", np.array([1]))
    with pytest.raises(PythonException, match="shard a is refused"):
        read_tensor_shards(folder, "id").collect()


def build_record_class():
    """Build the Record message class with the protobuf library, for use as an independent decoder."""
    proto = descriptor_pb2.FieldDescriptorProto
    messages = {
        "Tensor": [
            ("values", 1, proto.TYPE_FLOAT),
            ("keys", 2, proto.TYPE_UINT64),
            ("shape", 3, proto.TYPE_UINT64),
        ],
        "Value": [("tensor", 2, "Tensor")],
        "Entry": [("key", 1, proto.TYPE_STRING), ("value", 2, "Value")],
        "Record": [
            ("features", 1, "Entry"),
            ("label", 2, "Entry"),
            ("uid", 3, proto.TYPE_STRING),
        ],
    }
    file_proto = descriptor_pb2.FileDescriptorProto(name="record.proto")
    for name, fields in messages.items():
        message = file_proto.message_type.add(name=name)
        for field_name, field_number, field_type in fields:
            type_kwargs = (
                {"type_name": field_type}
                if isinstance(field_type, str)
                else {"type": field_type}
            )
            message.field.add(
                name=field_name,
                number=field_number,
                label=proto.LABEL_REPEATED,
                **type_kwargs,
            )
    return message_factory.GetMessages([file_proto])["Record"]
