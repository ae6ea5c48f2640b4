"""Tests for parallel archive writes and range-based archive reads."""

import io
import tarfile
import tracemalloc
import zipfile
import zlib
from functools import partial
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from modelyard.sources import archive_entries
from modelyard.sources.archived_corpus import unpack_corpus, wrapped_tokens
from modelyard.sources.archives import ArchiveStore
from modelyard.sources.files import FolderStore
from modelyard.sources.zip_sink import crc32_combine, write_zip
from tests.compare import collect_sorted_rows


def reference_sequences(text, length):
    tokens = [
        token
        for token in text.translate(str.maketrans("\t\r\n", "   ")).split(" ")
        if token
    ]
    return [" ".join(batch) for batch in batched(tokens, length)]


def read_archive_chunks(path, chunker):
    listing = pa.record_batch(
        {"file_id": [1], "uri": [f"file:{path}"], "length": [path.stat().st_size]}
    )
    for ranges in archive_entries.list_ranges(listing):
        yield from archive_entries.unpack_ranges(chunker, ranges)


@given(st.binary(), st.binary(max_size=3000))
def test_crc32_combine_matches_checksum_of_concatenation(left, right):
    assert crc32_combine(zlib.crc32(left), zlib.crc32(right), len(right)) == zlib.crc32(
        left + right
    )


@given(st.text("aé😀 \t\r\n\x0b\xa0"), st.integers(1, 5), st.integers(1, 9))
def test_tokens_are_preserved_across_read_boundaries(text, length, read_size):
    chunks = [
        chunk.decode()
        for chunk in wrapped_tokens(length, io.BytesIO(text.encode()), read_size)
    ]
    assert [
        line for chunk in chunks for line in chunk.removesuffix("\n").split("\n")
    ] == reference_sequences(text, length)


def test_parallel_write_produces_valid_zip(
    table, folder, tmp_path, many_partitions, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        ("é/big" if n % 5 else "small", -n, None if n % 11 == 0 else "word" * (n % 4))
        for n in range(300)
    ]
    df = table(
        "member string, place int, content string",
        *rows,
        ("empty", 0, None),
        (None, 0, "lost"),
    )
    write_zip(df, ["place"], folder, "all.zip", separator=", ")
    with zipfile.ZipFile(tmp_path / "all.zip") as archive:
        actual = {name: archive.read(name).decode() for name in archive.namelist()}
    texts = {
        name: [
            text
            for member, _, text in rows[::-1]
            if member == name and text is not None
        ]
        for name in actual
    }
    assert actual == {
        name: ", ".join(texts[name]) for name in ("empty", "small", "é/big")
    }

    write_zip(df.limit(0), ["place"], folder, "all.zip")
    assert zipfile.ZipFile(tmp_path / "all.zip").namelist() == []
    (tmp_path / "theirs.zip").write_bytes(b"kept")
    with pytest.raises(FileExistsError):
        write_zip(df, ["place"], folder, "theirs.zip")


def test_zip_members_are_read_in_parallel_and_corruption_rejects_whole_archive(
    folder, tmp_path
):
    for name in ("whole.zip", "spoilt.zip"):
        with zipfile.ZipFile(tmp_path / name, "w") as archive:
            for i, compression in enumerate(
                [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_LZMA] * 4
            ):
                archive.writestr(f"{i}.txt", f"text {i}\n", compression)
    # Corrupt a single member so that only the task reading it sees a checksum mismatch.
    (tmp_path / "spoilt.zip").write_bytes(
        (tmp_path / "spoilt.zip").read_bytes().replace(b"text 9", b"text 8")
    )
    store = ArchiveStore.over(FolderStore(folder))
    assert collect_sorted_rows(store.member_lines().drop("file_id")) == sorted(
        (f"{n}.txt", 1, f"text {n}") for n in range(12)
    )
    assert collect_sorted_rows(store.rejected.drop("file_id")) == [
        (None, "unreadable_archive")
    ]
    assert len(store.chunks.groupBy(spark_partition_id()).count().collect()) > 1


def test_unpack_corpus_writes_training_channel(spark, folder, tmp_path):
    texts = {
        "one line": " ".join(f"w{n}é" for n in range(400_000)),
        "lines": "﻿a\r\n\nb\tc  d\n",
        "blank": " \n",
    }
    (tmp_path / "delivery").mkdir()
    with zipfile.ZipFile(
        tmp_path / "delivery/a.zip", "w", zipfile.ZIP_DEFLATED
    ) as zip_archive:
        with tarfile.open(
            tmp_path / "delivery/b.tar.gz", "w:gz", compresslevel=1
        ) as tar_archive:
            for name, content in [
                *((name, text.encode()) for name, text in texts.items()),
                ("binary", b"a \xff"),
            ]:
                zip_archive.writestr(name, content)
                (entry := tarfile.TarInfo(name)).size = len(content)
                tar_archive.addfile(entry, io.BytesIO(content))
    actual_df = unpack_corpus(folder / "delivery", folder / "output").drop("file_id")
    lines = [
        (name, *line)
        for name, text in texts.items()
        for line in enumerate(reference_sequences(text, 1000), 1)
    ] * 2
    assert collect_sorted_rows(actual_df) == sorted(
        [(*key, line.count(" ") + 1, line) for *key, line in lines], key=str
    )
    written_lines = [
        line
        for part in tmp_path.glob("output/train/part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(written_lines) == sorted(line for *_, line in lines)
    assert (
        collect_sorted_rows(folder.read_table("output/rejected").drop("file_id"))
        == [("binary", "not_utf8")] * 2
    )


def test_peak_memory_is_bounded_for_long_lines(tmp_path):
    with zipfile.ZipFile(
        tmp_path / "a.zip", "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        with archive.open("line", "w") as member:
            member.writelines(b"fifteen-letters " * 2**16 for _ in range(200))
    tracemalloc.start()
    n_bytes = sum(
        batch["text"].nbytes
        for batch in read_archive_chunks(
            tmp_path / "a.zip", partial(wrapped_tokens, 1000)
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_bytes > 200 * 2**20 and peak_bytes < 30 * 2**20


def test_storage_failure_is_not_treated_as_corrupt_archive(tmp_path, monkeypatch):
    class FailingFileSystem:
        def open_input_file(self, path):
            return self

        def size(self):
            return 100

        def read_at(self, n_bytes, offset):
            raise OSError("connection reset")

    monkeypatch.setattr(
        archive_entries, "task_file_system", lambda uri: (FailingFileSystem(), uri)
    )
    for name in ("a.zip", "a.tar.gz"):
        (tmp_path / name).touch()
        with pytest.raises(archive_entries.StorageError):
            list(read_archive_chunks(tmp_path / name, archive_entries.whole_lines))
