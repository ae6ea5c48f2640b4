"""Write a DataFrame to a single ZIP archive of any size.

Rows are range-partitioned, sorted and compressed within each partition. Each chunk of rows (a ``Run``) becomes
byte-aligned deflate blocks with no back-references to earlier runs, so runs can be concatenated and their checksums
combined without rereading the data. A file can only have one writer, so a single task then copies the compressed runs
into the archive, holding one in memory at a time.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import IO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from modelyard.plans.folders import Folder
from modelyard.plans.sizing import create_local_dataframe
from modelyard.plans.tasks import map_batches
from modelyard.sources.files import whole_file

RUN_SCHEMA = "member string, deflated binary, size bigint, crc bigint"
BYTES_PER_RUN = 2**22
COMPRESSION_LEVEL = 4
# The bit-reversed CRC-32 polynomial, and the empty final block that terminates a deflate stream.
CRC_POLYNOMIAL = 0xEDB88320
FINAL_BLOCK = b"\x03\x00"
# ZIP header fields: version 4.5, data descriptor and UTF-8 filename flags, deflate, timestamp 1980-01-01 00:00.
ZIP64_VERSION = 45
ENTRY_FORMAT = struct.pack("<5H", ZIP64_VERSION, 0x0808, 8, 0, 0x0021)
ZIP64_SENTINEL = 0xFFFFFFFF


class Run(NamedTuple):
    deflated: bytes
    size: int
    crc: int

    @classmethod
    def of(cls, data: bytes) -> "Run":
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
        return cls(
            compressor.compress(data) + compressor.flush(zlib.Z_FULL_FLUSH),
            len(data),
            zlib.crc32(data),
        )


def write_zip(
    df: DataFrame,
    sort_cols: Sequence[str],
    folder: Folder,
    name: str,
    separator: str = "\n",
) -> None:
    """Write one ZIP entry per ``member``, joining its ``content`` values with ``separator`` in ``sort_cols`` order.

    Null content is skipped, so a member with only nulls is empty. The archive is written atomically.
    """
    folder.claim(name)
    valid_df = df.filter("member IS NOT NULL").withColumn(
        "content", col("content").cast("binary")
    )
    sorted_df = valid_df.repartitionByRange("member", *sort_cols).sortWithinPartitions(
        "member", *sort_cols
    )
    runs = map_batches(
        sorted_df.select("member", "content"),
        partial(_compress, separator.encode()),
        RUN_SCHEMA,
    )
    # Add a sentinel row with a null member so the writer is invoked even when the input is empty.
    runs = runs.union(
        create_local_dataframe(df.sparkSession, [(None,) * 4], RUN_SCHEMA)
    )
    sorted_runs = (
        runs.withColumn("place", monotonically_increasing_id())
        .repartition(1)
        .sortWithinPartitions("place")
    )
    write_archive = partial(_write_file, folder.uri, name, separator.encode())
    sorted_runs.drop("place").mapInArrow(write_archive, "length bigint").collect()


def crc32_combine(left_crc: int, right_crc: int, right_size: int) -> int:
    """Return the CRC-32 of two concatenated byte strings: ``left_crc * x^(8 * right_size) + right_crc`` over GF(2)."""
    power = 1 << 23
    while right_size:
        left_crc = _gf2_multiply(power, left_crc) if right_size & 1 else left_crc
        power = _gf2_multiply(power, power)
        right_size = right_size >> 1
    return left_crc ^ right_crc


def _gf2_multiply(left: int, right: int) -> int:
    product = 0
    for bit in reversed(range(32)):
        product ^= right * (left >> bit & 1)
        right = right >> 1 ^ CRC_POLYNOMIAL * (right & 1)
    return product


def _compress(separator: bytes, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_ids = (
        np.cumsum(pc.binary_length(batch["content"]).fill_null(0).to_numpy())
        // BYTES_PER_RUN
    )
    rows = zip(batch["member"].to_pylist(), run_ids, batch["content"])
    for (member, _), group in groupby(rows, lambda row: row[:2]):
        contents = [content.as_py() for *_, content in group if content.is_valid]
        run = Run.of(separator.join(contents)) if contents else Run(b"", 0, 0)
        yield pa.RecordBatch.from_pylist([{"member": member, **run._asdict()}])


def _write_file(
    uri: str, name: str, separator: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
        if row[0].is_valid
    )
    with whole_file(uri, name) as file:
        members = groupby(rows, lambda row: row[0])
        sep_run = Run.of(separator)
        headers = [
            _write_member(file, member, (Run(*row[1:]) for row in group), sep_run)
            for member, group in members
        ]
        _write_directory(file, headers)
        length = file.tell()
    yield pa.record_batch({"length": [length]})


def _write_member(
    file: IO[bytes], member: str, runs: Iterable[Run], sep_run: Run
) -> bytes:
    """Write one archive member and return its central directory header."""
    name, offset = member.encode(), file.tell()
    file.write(
        b"PK\x03\x04"
        + ENTRY_FORMAT
        + struct.pack("<3I2H", 0, ZIP64_SENTINEL, ZIP64_SENTINEL, len(name), 20)
    )
    file.write(name + struct.pack("<2H2Q", 1, 16, 0, 0))
    start, size, crc = file.tell(), 0, 0
    for index, data_run in enumerate(run for run in runs if run.deflated):
        for run in (sep_run, data_run) if index else (data_run,):
            file.write(run.deflated)
            size = size + run.size
            crc = crc32_combine(crc, run.crc, run.size)
    file.write(FINAL_BLOCK)
    compressed_size = file.tell() - start
    file.write(b"PK\x07\x08" + struct.pack("<I2Q", crc, compressed_size, size))

    fields = struct.pack(
        "<3I5H2I",
        crc,
        ZIP64_SENTINEL,
        ZIP64_SENTINEL,
        len(name),
        28,
        0,
        0,
        0,
        0,
        ZIP64_SENTINEL,
    )
    zip64_extra = struct.pack("<2H3Q", 1, 24, size, compressed_size, offset)
    return (
        b"PK\x01\x02"
        + struct.pack("<H", ZIP64_VERSION)
        + ENTRY_FORMAT
        + fields
        + name
        + zip64_extra
    )


def _write_directory(file: IO[bytes], headers: Sequence[bytes]) -> None:
    start = file.tell()
    end = start + file.write(b"".join(headers))
    directory_fields = len(headers), len(headers), end - start, start
    file.write(
        b"PK\x06\x06"
        + struct.pack(
            "<Q2H2I4Q", 44, ZIP64_VERSION, ZIP64_VERSION, 0, 0, *directory_fields
        )
    )
    file.write(b"PK\x06\x07" + struct.pack("<IQI", 0, end, 1))
    file.write(
        b"PK\x05\x06"
        + struct.pack("<4H2IH", 0, 0, 0xFFFF, 0xFFFF, ZIP64_SENTINEL, ZIP64_SENTINEL, 0)
    )
