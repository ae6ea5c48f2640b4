"""Executor-side archive reading: list zip entries and stream members as bounded, line-aligned chunks."""

import gzip
import io
import lzma
import stat
import struct
import tarfile
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import IO

import pyarrow as pa

from modelyard.sources.files import task_file_system

READ_SIZE = 2**20
UNREADABLE = "unreadable_archive"
REPLACED = "replaced_by_later_entry"
DAMAGE = (
    OSError,
    EOFError,
    ValueError,
    RuntimeError,
    struct.error,
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
)
_ENTRY = {
    "archive_id": pa.int64(),
    "entry_no": pa.int32(),
    "path": pa.string(),
    "reason": pa.string(),
}
CHUNKS = pa.schema(_ENTRY | {"first_line_no": pa.int64(), "text": pa.string()})
# The zip central directory fields needed to read an entry without parsing the directory again.
ZIP_FIELDS = (
    "header_offset",
    "compress_size",
    "file_size",
    "compress_type",
    "CRC",
    "flag_bits",
    "external_attr",
)
RANGES = pa.schema(
    _ENTRY | {"uri": pa.string()} | dict.fromkeys(ZIP_FIELDS, pa.int64())
)
# Zip local file header: the signature, then the lengths of the file name and extra field that follow the header.
LOCAL_HEADER = struct.Struct("<4s22xHH")
LOCAL_SIGNATURE = b"PK\x03\x04"
ENCRYPTED = 1

type Cut = Callable[[IO[bytes]], Iterator[bytes]]


class StorageError(Exception):
    """A storage failure, not a corrupt archive. The task fails and is retried instead of rejecting the archive."""


class _RangeReader(io.RawIOBase):
    """A seekable file backed by byte-range reads on any file system."""

    def __init__(self, uri: str):
        file_system, path = task_file_system(uri)
        self._file = file_system.open_input_file(path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._file.size())[whence]) < 0:
            raise OSError("cannot seek before the start")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._file.size() - self._position)
        try:
            content = (
                self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def whole_lines(stream: IO[bytes]) -> Iterator[bytes]:
    """Split a stream into line-aligned chunks. This ``Cut`` preserves a member's original lines."""
    return iter(lambda: stream.read(READ_SIZE) + stream.readline(), b"")


def unpack_cells(cut: Cut, archives: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Extract archives held in ``file_id, path, content`` rows into ``CHUNKS`` batches."""
    files = zip(
        archives["file_id"].to_pylist(),
        archives["path"].to_pylist(),
        archives["content"],
    )
    rows = (
        _read_archive_rows(cut, archive_id, path, io.BytesIO(content.as_py()))
        for archive_id, path, content in files
    )
    return _rows_to_batches(
        (row for archive_rows in rows for row in archive_rows), CHUNKS
    )


def list_ranges(archives: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """List independently readable ``RANGES`` for ``file_id, uri, length`` rows: one per zip entry or tar archive."""
    return _rows_to_batches(
        (
            row
            for archive in archives.to_pylist()
            for row in _list_archive_ranges(**archive)
        ),
        RANGES,
    )


def unpack_ranges(cut: Cut, ranges: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Extract ``RANGES`` into ``CHUNKS`` batches. Consecutive ranges of the same archive share a file handle."""

    def iter_rows() -> Iterator[dict]:
        for uri, archive_ranges in groupby(
            ranges.to_pylist(), lambda range_row: range_row["uri"]
        ):
            with io.BufferedReader(_RangeReader(uri), READ_SIZE // 4) as file:
                for range_row in archive_ranges:
                    yield from _read_range_rows(cut, file, range_row)

    return _rows_to_batches(iter_rows(), CHUNKS)


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        if (size := size + len(row.get("text", "")) + 100) > 4 * READ_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _list_archive_ranges(file_id: int, uri: str, length: int) -> Iterator[dict]:
    archive = {"archive_id": file_id, "uri": uri}
    if not uri.endswith(".zip"):
        yield archive | {"compress_size": length}
        return
    with io.BufferedReader(_RangeReader(uri)) as file:
        try:
            entries = zipfile.ZipFile(file).infolist()
        except DAMAGE:
            yield archive | {"reason": UNREADABLE}
            return
    latest_by_name = {
        entry.filename: entry_no for entry_no, entry in enumerate(entries)
    }
    for entry_no, entry in enumerate(entries):
        reason = None if latest_by_name[entry.filename] == entry_no else REPLACED
        fields = {name: min(getattr(entry, name), 2**62) for name in ZIP_FIELDS}
        yield archive | fields | {
            "entry_no": entry_no,
            "path": entry.filename,
            "reason": reason,
        }


def _read_range_rows(cut: Cut, file: IO[bytes], range_row: dict) -> Iterator[dict]:
    entry = {name: range_row[name] for name in _ENTRY}
    if entry["reason"]:
        yield entry
    if entry["entry_no"] is not None:
        try:
            yield from (
                entry | {"reason": None} | row
                for row in _read_member_rows(cut, _open_zip_entry(file, range_row))
            )
        except DAMAGE:
            yield {"archive_id": entry["archive_id"], "reason": UNREADABLE}
    elif not entry["reason"]:
        yield from _read_archive_rows(cut, entry["archive_id"], range_row["uri"], file)


def _open_zip_entry(file: IO[bytes], range_row: dict) -> IO[bytes] | None:
    entry = zipfile.ZipInfo(range_row["path"])
    for name in ZIP_FIELDS:
        setattr(entry, name, range_row[name])
    if not _is_regular_file(entry):
        return None
    file.seek(entry.header_offset)
    signature, *lengths = LOCAL_HEADER.unpack(file.read(LOCAL_HEADER.size))
    if signature != LOCAL_SIGNATURE or entry.flag_bits & ENCRYPTED:
        raise zipfile.BadZipFile(
            f"{entry.filename} is encrypted, or not where the directory says"
        )
    file.seek(sum(lengths), io.SEEK_CUR)
    return zipfile.ZipExtFile(file, "r", entry)


def _is_regular_file(entry: zipfile.ZipInfo) -> bool:
    return not entry.is_dir() and stat.S_IFMT(entry.external_attr >> 16) in (
        0,
        stat.S_IFREG,
    )


def _read_archive_rows(
    cut: Cut, archive_id: int, path: str, file: IO[bytes]
) -> Iterator[dict]:
    """Stream chunk rows. A later row with a ``reason`` invalidates the chunks of its entry, or of the whole archive."""
    latest_by_name: dict[str, dict] = {}
    try:
        for entry_no, (name, stream) in enumerate(_iter_members(path, file)):
            if name in latest_by_name:
                yield latest_by_name[name] | {"reason": REPLACED}
            latest_by_name[name] = entry = {
                "archive_id": archive_id,
                "entry_no": entry_no,
                "path": name,
            }
            yield from (entry | row for row in _read_member_rows(cut, stream))
    except DAMAGE:
        yield {"archive_id": archive_id, "reason": UNREADABLE}


def _read_member_rows(cut: Cut, stream: IO[bytes] | None) -> Iterator[dict]:
    if stream is None:
        yield {"reason": "not_a_regular_file"}
        return
    chunks, line_no = cut(stream), 1
    try:
        for chunk in chunks:
            yield {"first_line_no": line_no, "text": chunk.decode()}
            line_no += chunk.count(b"\n")
    except UnicodeDecodeError:
        _drain_stream(stream)
        yield {"reason": "not_utf8"}


def _iter_members(path: str, file: IO[bytes]) -> Iterator[tuple[str, IO[bytes] | None]]:
    """Yield ``(name, stream)`` for each entry. The stream is ``None`` unless the entry is a regular file."""
    if path.endswith(".zip"):
        with zipfile.ZipFile(file) as archive:
            for entry in archive.infolist():
                yield entry.filename, (
                    archive.open(entry) if _is_regular_file(entry) else None
                )
        return
    with (
        gzip.open(file) as decompressed,
        tarfile.open(None, "r:", decompressed, errors="replace") as archive,
    ):
        for entry in archive:
            yield entry.name, archive.extractfile(entry) if entry.isreg() else None
        # The gzip checksum follows the last member, so read to EOF to detect truncation.
        _drain_stream(decompressed)


def _drain_stream(stream: IO[bytes]) -> None:
    while stream.read(READ_SIZE):
        pass
