"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming distance search.

Two fingerprints differ in at most ``radius`` bits if and only if some value lies within half that radius of both. Each
distinct fingerprint is therefore exploded into its Hamming ball of variants, and one shuffle on the variant colocates
all linked fingerprints. Fingerprints are deduplicated first, so the number of rows per variant is bounded by the ball
size (65 at radius 2), regardless of how many documents are similar.
"""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from modelyard.functions.columns import evaluate_once, complex_literal
from modelyard.llm.components import component_roots
from modelyard.llm.documents import (
    WORD,
    document_key,
    select_id_and_text,
    join_decisions,
)
from modelyard.plans.copies import deduplicate
from modelyard.plans.sizing import skew_join
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet

BITS = 64
LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row, including duplicates.

    Each connected component of linked fingerprints is identified by its smallest id, which is null only if all its ids
    are null. Null and blank texts have fingerprint 0 and are linked like any other. A text shorter than a shingle forms
    a single shingle, long texts are not truncated, and a bit set in exactly half of the shingle hashes resolves to 0.
    Other columns are ignored, and empty input returns no rows.
    """
    return _assign_components(
        docs, shingle_words, radius, id_column, text_column
    ).select(
        col("key.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per component: the first by ``document_key``, with ties broken arbitrarily."""
    duplicate_groups = _assign_components(
        docs, shingle_words, radius, id_column, text_column
    ).filter("component_size > 1")
    key_counts = duplicate_groups.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize_as_parquet(
        key_counts.filter("NOT leads OR count > 1").drop("count")
    )
    deduplicated_df = join_decisions(
        docs, duplicate_keys, id_column, text_column, "left_anti"
    )
    if not (duplicate_leader_keys := duplicate_keys.filter("leads")).isEmpty():
        leader_rows = join_decisions(
            docs, duplicate_leader_keys, id_column, text_column, "left_semi"
        )
        deduplicated_df = deduplicated_df.union(deduplicate(leader_rows, ["key"]))
    return deduplicated_df.select("row.*")


def compute_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``key`` and ``fingerprint``, the bitwise majority of the XXH64 hashes of ASCII-lowercased shingles."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *[get(words, start + offset) for offset in range(shingle_words)],
                )
            )

        starts = sequence(lit(0), greatest(F.size(words) - shingle_words, lit(0)))
        return when(F.size(words) > 0, transform(starts, hash_shingle_at)).otherwise(
            array(lit(0))
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        return [batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))]

    words = regexp_extract_all(
        translate("text", string.ascii_uppercase, string.ascii_lowercase), lit(WORD), 0
    )
    hashed_df = texts.select(
        document_key("doc_id", "text").alias("key"),
        evaluate_once(words, hash_shingles).alias("hashes"),
    )
    return map_batches(
        hashed_df,
        fingerprint_batch,
        StructType([hashed_df.schema["key"], StructField("fingerprint", LongType())]),
    )


def link_fingerprints(distinct_fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges between distinct fingerprints with the same connected components as all pairs within ``radius``.

    Among fingerprints that share a variant, the one nearest to it is within the radius of every other one that has an
    edge in that group. Linking each to this hub preserves connectivity without generating all pairs.
    """
    if radius < 0:
        raise ValueError("the radius cannot be negative")
    bit_flips = [
        bits
        for size in range((radius + 1) // 2 + 1)
        for bits in combinations(range(BITS), size)
    ]
    masks = (
        np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
        .view(np.int64)
        .tolist()
    )
    fingerprint = col("fingerprint")
    exploded_df = distinct_fingerprints.select(
        fingerprint, explode(complex_literal(masks, "array<bigint>")).alias("mask")
    )
    variants = exploded_df.select(
        fingerprint, fingerprint.bitwiseXOR(col("mask")).alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        bit_count(fingerprint.bitwiseXOR(col("variant"))), fingerprint
    )
    pairs = (
        variants.select(
            fingerprint, first(fingerprint).over(variant_window).alias("hub")
        )
        .filter(fingerprint != col("hub"))
        .distinct()
    )
    return pairs.filter(bit_count(fingerprint.bitwiseXOR(col("hub"))) <= radius)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its component's size and ``leader`` (the smallest key)."""
    fingerprints = materialize_as_parquet(
        compute_fingerprints(
            select_id_and_text(docs, id_column, text_column), shingle_words
        )
    )
    distinct_fingerprints = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("n_rows")
        )
    )
    roots = component_roots(
        link_fingerprints(distinct_fingerprints, radius)
    ).withColumnRenamed("node", "fingerprint")
    membership_df = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    leaders = membership_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n_rows").alias("component_size")
    )
    labelled_df = skew_join(
        membership_df,
        materialize_as_parquet(leaders.filter("component_size > 1")),
        ["root"],
        ["fingerprint"],
        "inner",
    )
    labels = materialize_as_parquet(
        labelled_df.select("fingerprint", "leader", "component_size")
    )
    singleton_defaults = {
        "leader": coalesce("leader", "key"),
        "component_size": coalesce("component_size", lit(1)),
    }
    return skew_join(fingerprints, labels, ["fingerprint"], ["key"]).withColumns(
        singleton_defaults
    )


def _majority_bits(hash_lists: pa.Array) -> pa.Array:
    """Return each list's bitwise majority. Packs eight byte counters per word, summing in chunks to avoid overflow."""
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    sizes = hash_lists.value_lengths().to_numpy().astype(np.int64)
    list_starts = np.cumsum(sizes) - sizes
    chunk_starts = np.union1d(list_starts, np.arange(0, len(hashes), 255))
    bit_counts = np.empty((len(sizes), BITS), np.int64)
    for shift in range(8):
        chunk_counts = (
            np.add.reduceat((hashes >> shift) & LOW_BIT_OF_EACH_BYTE, chunk_starts)
            .view(np.uint8)
            .reshape(-1, 8)
        )
        bit_counts[:, shift::8] = np.add.reduceat(
            chunk_counts, chunk_starts.searchsorted(list_starts), dtype=np.int64
        )
    return pa.array(
        np.packbits(2 * bit_counts > sizes[:, None], bitorder="little").view("<i8")
    )
