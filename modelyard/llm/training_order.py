"""Write token sequences to binary shards in training order.

A keyed permutation assigns each sequence a slot, so shuffling needs no global sort on random numbers and each slot
can be computed independently. Slot ``s`` is stored in shard ``s // sequences_per_shard`` at a fixed stride, so a reader
scans the files sequentially and can resume from any slot with a single seek.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, left, lit, xxhash64

from modelyard.functions.columns import col, complex_literal
from modelyard.llm.bpe import BLOCK_BYTES, ID_TYPE, encoder
from modelyard.llm.documents import (
    DOCUMENTS_PER_GROUP,
    to_bytes_and_offsets,
    partition_into_groups,
    text_or_empty,
)
from modelyard.llm.feistel import permute
from modelyard.llm.vocabulary import vocabulary_size
from modelyard.plans.folders import Folder
from modelyard.plans.tasks import map_batches, ship_package
from modelyard.plans.workspace import (
    materialize_as_parquet,
    discard,
    get_table_path,
    setting,
)
from modelyard.sources.files import task_file_system, whole_file

MANIFEST = "manifest.json"
PROGRESS = "_progress.json"
PRIMER = "_primer.bin"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SEQUENCES = "part int, number bigint, n_tokens bigint, packed binary"
PRIMER_TEXTS = 1000
PRIMER_CHARS = 2000


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot. Written last, as the manifest."""

    n_sequences: int
    sequence_tokens: int
    sequences_per_shard: int
    id_type: str
    end_id: int
    key: str

    @property
    def stride(self) -> int:
        return self.sequence_tokens * np.dtype(self.id_type).itemsize

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def write_training_shards(
    docs: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    key: str = "epoch-0",
    sequence_tokens: int = 1024,
    sequences_per_shard: int = 16384,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_size: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Write the shards, an ``index`` table and the manifest to an empty directory, and return the index.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence_number`` (position before the
    permutation), ``n_tokens`` and ``ids_crc32``. Token IDs are uint16 if the vocabulary fits, otherwise uint32.

    Documents are bucketed by ID into groups of about ``group_size``. Each group is sorted by ID and text, concatenated
    with ``end_id`` after every document, and split into sequences; the last is padded with ``end_id`` past
    ``n_tokens``. The shards are therefore deterministic for given rows and key. A null or empty text yields one token,
    a long text spans multiple sequences, duplicate rows are kept, and empty input produces no shards. Rows with null
    IDs are included, and other columns are ignored.

    Slots depend on the sequence count, so compressed sequences are first checkpointed to shared storage and counted.
    Texts are tokenised only once, even if an executor is lost later. If a run stops before writing its manifest,
    repeating the call on the same documents resumes from the checkpoint.
    """
    if sequence_tokens < 1 or sequences_per_shard < 1:
        raise ValueError("sequence_tokens and sequences_per_shard must be positive")
    spark = docs.sparkSession
    texts = docs.select(col(id_column), text_or_empty(text_column)).toDF(
        "doc_id", "text"
    )
    request = [
        tokenizer_path,
        key,
        sequence_tokens,
        sequences_per_shard,
        end_id,
        group_size,
        _compute_digest(texts),
    ]
    folder = Folder(spark, output_dir)
    id_type = (
        "<u2" if max(vocabulary_size(tokenizer_path) - 1, end_id) < 2**16 else "<u4"
    )
    if checkpoint_path := _find_checkpointed_sequences(folder, request):
        dict_data = spark.sparkContext.broadcast(folder.read_bytes(PRIMER))
        sequences = spark.read.schema(SEQUENCES).parquet(checkpoint_path)
    else:
        encode = encoder(spark, tokenizer_path, 2 * BLOCK_BYTES)
        grouped_df = partition_into_groups(texts, "doc_id", "text", group_size)
        dict_data = spark.sparkContext.broadcast(_primer(texts, encode, id_type))
        with setting(spark, SHUFFLE_CLEANUP, "true"):
            sequences = materialize_as_parquet(
                _build_sequences(
                    grouped_df, encode, dict_data, sequence_tokens, end_id, id_type
                )
            )
        folder.write_bytes(PRIMER, dict_data.value)
        folder.write_json(
            PROGRESS, {"request": request, "sequences": get_table_path(sequences)}
        )

    partition_counts = dict(sequences.groupBy("part").count().collect())
    offsets = np.cumsum(
        [
            0,
            *(
                partition_counts.get(part, 0)
                for part in range(max(partition_counts, default=0) + 1)
            ),
        ]
    ).tolist()
    layout = ShardLayout(
        offsets[-1], sequence_tokens, sequences_per_shard, id_type, end_id, key
    )
    sequence_number = complex_literal(offsets, "array<bigint>")[F.col("part")] + F.col(
        "number"
    )
    numbered_df = sequences.select(
        sequence_number.alias("sequence_number"), "n_tokens", "packed"
    )
    index_df = folder.write_table(
        "index", _write_shards(numbered_df, layout, dict_data, folder.uri)
    )
    folder.write_json(MANIFEST, asdict(layout))
    if not checkpoint_path:
        discard(sequences)
    return index_df


def read_sequences(folder_uri: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at ``first_slot``. Runs in the training process without Spark."""
    file_system, folder = task_file_system(folder_uri)
    with file_system.open_input_stream(f"{folder}/{MANIFEST}") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.n_sequences), layout.sequences_per_shard
    )
    for shard in range(first_shard, layout.n_shards):
        with file_system.open_input_file(f"{folder}/{shard_name(shard)}") as stream:
            stream.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, layout.id_type)


def _compute_digest(texts: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(texts.agg(F.sum(xxhash64("*").cast("decimal(38, 0)"))).first()[0])


def _find_checkpointed_sequences(folder: Folder, request: list) -> str | None:
    """Return the unexpired checkpoint of an incomplete run of this request, if any. Raise on other folder contents."""
    progress = folder.read_json(PROGRESS) if folder.has(PROGRESS) else {}
    if progress.get("request") == request and not folder.has(MANIFEST):
        return (
            progress["sequences"]
            if Folder(folder.spark, progress["sequences"]).has("_SUCCESS")
            else None
        )
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty; choose another folder")
    return None


def _primer(texts: DataFrame, encode: Callable, id_type: str) -> bytes:
    """Sample token IDs to use as a zstd dictionary.

    The dictionary lets a single sequence compress as well as a long stream. It does not affect the output.
    """
    sample_texts = pa.array(
        text
        for (text,) in texts.select(left("text", lit(PRIMER_CHARS))).take(PRIMER_TEXTS)
    )
    chunks = encode(sample_texts.cast(pa.string()))
    return b"".join(
        to_bytes_and_offsets(ids)[0].view(ID_TYPE).astype(id_type).tobytes()
        for _, ids in chunks
    )


def _build_zstd_dictionary(dict_data: Broadcast) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(
        dict_data.value, zstandard.DICT_TYPE_RAWCONTENT
    )


def _build_sequences(
    texts: DataFrame,
    encode: Callable,
    dict_data: Broadcast,
    length: int,
    end_id: int,
    id_type: str,
) -> DataFrame:
    def tokenize_by_group(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in filter(len, batches):
            for row_slice, encoded in encode(batch["text"]):
                data, offsets = to_bytes_and_offsets(encoded)
                delimited = np.insert(
                    data.view(ID_TYPE).astype(id_type),
                    offsets[1:] // ID_TYPE.itemsize,
                    end_id,
                )
                groups, starts = np.unique(
                    batch["group"][row_slice].to_numpy(), return_index=True
                )
                yield from zip(
                    groups.tolist(),
                    np.split(
                        delimited, (offsets[starts] // ID_TYPE.itemsize + starts)[1:]
                    ),
                )

    def pack_sequences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, int]]:
        for _, chunks in groupby(tokenize_by_group(batches), itemgetter(0)):
            remainder = np.empty(0, id_type)
            for _, chunk in chunks:
                tokens = np.concatenate([remainder, chunk])
                full_sequences, remainder = np.split(
                    tokens, [len(tokens) - len(tokens) % length]
                )
                yield full_sequences, length
            if len(remainder):
                yield np.pad(
                    remainder, (0, length - len(remainder)), constant_values=end_id
                ), len(remainder)

    def pack_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        params = zstandard.ZstdCompressionParameters.from_level(5, min_match=4)
        n_emitted = 0
        compress = zstandard.ZstdCompressor(
            dict_data=_build_zstd_dictionary(dict_data), compression_params=params
        ).compress
        for tokens, n_tokens in pack_sequences(batches):
            compressed = pa.array(
                map(compress, tokens.reshape(-1, length)), pa.binary()
            )
            partition_ids = np.full(
                len(compressed), TaskContext.get().partitionId(), np.int32
            )
            row_numbers = n_emitted + np.arange(len(compressed))
            token_counts = np.full(len(compressed), n_tokens)
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "number": row_numbers,
                    "n_tokens": token_counts,
                    "packed": compressed,
                }
            )
            n_emitted += len(compressed)

    ship_package(texts.sparkSession)
    return texts.mapInArrow(pack_and_compress, SEQUENCES)


def _write_shards(
    numbered_df: DataFrame, layout: ShardLayout, dict_data: Broadcast, folder_uri: str
) -> DataFrame:
    """Return the index. Evaluating it writes the shards as a side effect, one range of complete shards per task."""

    def assign_slots(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        slots = permute(
            batch["sequence_number"].to_numpy(), layout.n_sequences, layout.key
        )
        return [batch.add_column(0, "slot", pa.array(slots))]

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
        shards, sizes = np.unique(
            batch["slot"].to_numpy() // layout.sequences_per_shard, return_counts=True
        )
        return zip(shards.tolist(), map(batch.slice, sizes.cumsum() - sizes, sizes))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each shard atomically. Task retries are idempotent because they write identical bytes."""
        decompress = zstandard.ZstdDecompressor(
            _build_zstd_dictionary(dict_data)
        ).decompress
        for shard, chunks in groupby(
            (chunk for batch in batches for chunk in split_by_shard(batch)),
            itemgetter(0),
        ):
            with whole_file(folder_uri, shard_name(shard)) as stream:
                for _, chunk in chunks:
                    sequences = list(map(decompress, chunk["packed"].to_pylist()))
                    stream.write(b"".join(sequences))
                    yield chunk.drop_columns("packed").append_column(
                        "ids_crc32", pa.array(map(zlib.crc32, sequences))
                    )

    base_schema = "slot bigint, sequence_number bigint, n_tokens bigint"
    n_shards = max(layout.n_shards, 1)
    shard_expr = f"slot DIV {layout.sequences_per_shard}"
    n_partitions = min(
        n_shards, int(numbered_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    slotted_df = map_batches(numbered_df, assign_slots, f"{base_schema}, packed binary")
    partitioned_df = slotted_df.repartitionById(
        n_partitions, expr(f"int({shard_expr} * {n_partitions} DIV {n_shards})")
    )
    index_df = partitioned_df.sortWithinPartitions("slot").mapInArrow(
        write_partition, f"{base_schema}, ids_crc32 bigint"
    )
    byte_offset = (F.col("slot") % layout.sequences_per_shard * layout.stride).alias(
        "byte_offset"
    )
    return index_df.select(
        "slot",
        expr(shard_expr).alias("shard"),
        byte_offset,
        "sequence_number",
        "n_tokens",
        "ids_crc32",
    )
