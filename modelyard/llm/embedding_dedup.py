"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine verification and connected components.

The pairs within a group are never materialized. Exact duplicates are collapsed first and weighted by their row count.
Each bucket is verified in tiles of bounded size, which emit only a link count and one edge per vector. A pair is
counted in the first hash table in which it collides. In an oversized bucket, vectors within half the threshold angle
of their centroid form a clique: the triangle inequality guarantees that they are all linked, so they are counted
without pairwise comparison.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from modelyard.functions.columns import evaluate_once, col
from modelyard.llm.components import component_roots
from modelyard.llm.hyperplanes import (
    TABLE_BITS,
    SignHash,
    find_similar_pairs,
    label_connected_components,
    rescale_vectors,
)
from modelyard.plans.passes import lists_to_matrix
from modelyard.plans.sizing import skew_join
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet, discard

LINKS = "node bigint, hub bigint, n_links bigint"
# Prevents rounding errors from admitting a vector on the boundary into a clique.
RIM_MARGIN = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate vector detection.

    Vectors are linked when their cosine similarity is at least ``threshold``. ``miss_rate`` is the false negative rate
    at the threshold; more similar pairs are missed far less often. A task compares two blocks of about ``block_rows``
    vectors at a time.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-4
    block_rows: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.block_rows > 0
        ):
            raise ValueError(
                "the threshold must lie in (0, 1], the miss rate in (0, 1), and blocks need rows"
            )


def near_duplicate_vectors(
    embeddings: DataFrame,
    rules: SimilarityConfig = SimilarityConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Group near-duplicate vectors and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    A link requires a cosine similarity at or above the threshold. Vectors are only compared if they have the same
    length and, unless ``label_column`` is None, the same non-null label. Null, empty and zero vectors, and those with
    a null or non-finite element, are never linked.

    ``n_links`` counts the other directly linked rows, including exact duplicates. ``component_id`` is the smallest id
    in the component, and is null only if all its ids are null. Rows with that id are kept. Other columns are ignored,
    and empty input returns no rows.
    """
    label = lit(0) if label_column is None else col(label_column)
    df = embeddings.select(col(id_column), label, col(vector_column)).toDF(
        "vec_id", "label", "vector"
    )
    is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector"))
    content_hash = struct(
        *[
            xxhash64(lit(seed), "label", "vector").alias(f"hash_{seed}")
            for seed in (0, 1)
        ]
    )

    grouped = df.filter(is_valid).groupBy("label", "vector")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first_id"), count("*").alias("n_rows")
    )
    scope = xxhash64("label", size("vector"))
    key_columns = {
        "node": monotonically_increasing_id(),
        "content": content_hash,
        "scope": scope,
    }
    points = materialize_as_parquet(deduplicated.withColumns(key_columns).drop("label"))
    links = _build_links(points, rules)
    components = _build_components(points, links)
    discard(points)
    discard(links)

    # Derive a join key from the id for invalid rows, to avoid skew on a null key.
    fallback_key = struct(
        xxhash64("vec_id").alias("hash_0"), lit(0).cast("bigint").alias("hash_1")
    )
    keyed = df.select(
        "vec_id", when(is_valid, content_hash).otherwise(fallback_key).alias("content")
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(keyed, components, ["content"], ["vec_id"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicate_vectors(
    embeddings: DataFrame,
    rules: SimilarityConfig = SimilarityConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Drop the ids for which ``near_duplicate_vectors`` keeps no row, preserving all input columns.

    Rows that share an id, including a null id, are kept or dropped together. Wide rows are not shuffled as long as the
    set of dropped ids is small.
    """
    flagged = near_duplicate_vectors(
        embeddings, rules, id_column, vector_column, label_column
    )
    by_id = flagged.groupBy(struct("vec_id").alias("key")).agg(
        F.max("kept").alias("kept")
    )
    dropped_ids = materialize_as_parquet(by_id.filter("NOT kept"))
    keyed = embeddings.select(
        struct(col(id_column).alias("vec_id")).alias("key"), struct("*").alias("row")
    )
    return skew_join(
        keyed, dropped_ids, ["key"], [F.col("row")[vector_column]], "left_anti"
    ).select("row.*")


def _is_finite_nonzero(vector: Column) -> Column:
    """Return whether the vector is nonzero and all its elements are finite.

    Nulls sort first and NaNs last, so only the first and last sorted elements need checking.
    """

    def check_bounds(sorted_values: Column) -> Column:
        lowest = get(sorted_values, 0)
        highest = try_element_at(sorted_values, lit(-1))
        return (
            (lowest > -math.inf)
            & (highest < math.inf)
            & ((lowest != 0) | (highest != 0))
        )

    return evaluate_once(sort_array(vector), check_bounds)


def _build_components(points: DataFrame, links: DataFrame) -> DataFrame:
    """Materialize ``content``, ``n_links`` and ``component_id`` for points with an exact duplicate or a link."""
    roots = component_roots(links.select("node", "hub").distinct())
    with_counts = points.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    with_counts = with_counts.withColumn(
        "n_links", coalesce("n_links", lit(0)) + F.col("n_rows") - 1
    ).filter("n_links > 0")
    with_roots = with_counts.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialize_as_parquet(
        with_roots.select("node", "root", "content", "first_id", "n_links")
    )
    component_ids = materialize_as_parquet(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = materialize_as_parquet(
        skew_join(with_roots, component_ids, ["root"], ["node"], "inner").select(
            "content", "n_links", "component_id"
        )
    )
    discard(with_roots)
    discard(component_ids)
    return components


def _build_links(points: DataFrame, rules: SimilarityConfig) -> DataFrame:
    """Materialize the similarity links with the ``LINKS`` schema.

    A node's ``n_links`` values sum to its number of linked rows, and all its hubs belong to its component.
    """
    hashing = SignHash.sized_for(
        points.count(), rules.threshold, rules.miss_rate, rules.seed
    )
    members = _find_colliding_buckets(points, hashing)
    cliques = _assign_cliques(
        points, members.filter(F.col("size") > rules.block_rows), rules.threshold
    )
    assignments = members.join(
        cliques.select("node", "hub", "clique_rows"), "node", "left"
    )
    buckets = _buckets_to_verify(assignments, rules.block_rows)

    tiles = _tiles(
        skew_join(assignments, buckets, ["bucket"], ["node"], "inner").join(
            points, "node"
        )
    )
    verified = tiles.mapInArrow(partial(_verify_tiles, hashing, rules.threshold), LINKS)
    links = materialize_as_parquet(
        verified.union(
            cliques.select("node", "hub", F.col("clique_rows") - F.col("n_rows"))
        )
    )
    for table in (members, cliques, buckets):
        discard(table)
    return links


def _find_colliding_buckets(points: DataFrame, hashing: SignHash) -> DataFrame:
    """Return ``bucket``, ``node`` and ``size`` for buckets with more than one point. Only hashes are shuffled."""

    def hash_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for part in _split_by_vector_length(batch):
            buckets = hashing.buckets(
                rescale_vectors(lists_to_matrix(part["vector"])),
                part["scope"].to_numpy(),
            )
            yield pa.record_batch(
                {
                    "bucket": buckets.ravel(),
                    "node": part["node"].to_numpy().repeat(hashing.n_tables),
                }
            )

    entries = map_batches(
        points.select("node", "scope", "vector"),
        hash_batch,
        "bucket bigint, node bigint",
    )
    sizes = materialize_as_parquet(
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = materialize_as_parquet(
        skew_join(entries, sizes, ["bucket"], ["node"], "inner")
    )
    discard(sizes)
    return members


def _assign_cliques(
    points: DataFrame, oversized_buckets: DataFrame, threshold: float
) -> DataFrame:
    """Return ``node``, ``n_rows``, ``hub`` and ``clique_rows`` for each clique member.

    A point is only considered for the clique of its largest bucket.
    """
    largest_buckets = oversized_buckets.groupBy("node").agg(
        F.max(struct("size", "bucket"))["bucket"].alias("home")
    )
    unit_vectors = materialize_as_parquet(
        points.join(largest_buckets, "node").select(
            "node", "n_rows", "home", _l2_normalize(F.col("vector")).alias("unit")
        )
    )
    # Use fixed-point integers so the sums do not depend on aggregation order.
    sums = (
        unit_vectors.select("home", posexplode("unit"))
        .groupBy("home", "pos")
        .agg(F.sum(floor(F.col("col") * 2**20)))
    )
    sum_vector = sort_array(collect_list(struct("pos", "total")))["total"]
    centroids = materialize_as_parquet(
        sums.toDF("home", "pos", "total")
        .groupBy("home")
        .agg(_l2_normalize(sum_vector).alias("centre"))
    )

    cosine = _sum(zip_with("unit", "centre", lambda x, y: x * y))
    is_near_centroid = cosine >= math.sqrt((1 + threshold) / 2) + RIM_MARGIN
    members = skew_join(unit_vectors, centroids, ["home"], ["node"], "inner").filter(
        is_near_centroid
    )
    totals = materialize_as_parquet(
        members.groupBy("home").agg(
            F.min("node").alias("hub"), F.sum("n_rows").alias("clique_rows")
        )
    )
    cliques = materialize_as_parquet(
        skew_join(members, totals, ["home"], ["node"], "inner").drop(
            "home", "unit", "centre"
        )
    )
    for table in (unit_vectors, centroids, totals):
        discard(table)
    return cliques


def _sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or nulls for a zero vector. Divides by the largest magnitude first to avoid overflow."""

    def divide(values: Column, divisor: Column) -> Column:
        return evaluate_once(
            divisor,
            lambda denominator: transform(values, lambda x: try_divide(x, denominator)),
        )

    values = vector.cast("array<double>")
    scaled = divide(values, greatest(array_max(values), -array_min(values)))
    return evaluate_once(
        scaled, lambda vec: divide(vec, sqrt(_sum(transform(vec, lambda x: x * x))))
    )


def _buckets_to_verify(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Return each ``bucket`` to verify, its largest clique's hub (``core``), and its core and outer block counts.

    Near duplicates collide in most hash tables. Among buckets with identical members, only the one from the first
    table can contain a new pair.
    """
    member_hash = bit_xor(xxhash64("node")).alias("members")
    clique_stats = assignments.groupBy("bucket", "size", "hub").agg(
        count("hub").alias("n_core"), member_hash
    )
    largest_clique = F.max(struct("n_core", "hub")).alias("largest")
    buckets = clique_stats.groupBy("bucket", "size").agg(
        largest_clique, bit_xor("members").alias("members")
    )
    first_bucket = F.min(
        struct(pmod("bucket", lit(2**TABLE_BITS)).alias("table"), "bucket", "largest.*")
    )
    deduplicated = (
        buckets.groupBy("members", "size")
        .agg(first_bucket.alias("first"))
        .select("size", "first.*")
    )
    point_counts = {
        "outer_blocks": F.col("size") - F.col("n_core"),
        "core_blocks": F.col("n_core"),
    }
    block_counts = [
        ceil(n_points / block_rows).alias(name)
        for name, n_points in point_counts.items()
    ]
    return materialize_as_parquet(
        deduplicated.filter("n_core < size").select(
            "bucket", F.col("hub").alias("core"), *block_counts
        )
    )


def _tiles(rows: DataFrame) -> DataFrame:
    """Hash each bucket's points into blocks and co-locate each pair of blocks as a tile, skipping core-core pairs."""
    in_core = coalesce(F.col("hub") == F.col("core"), lit(False))
    n_outer = F.col("outer_blocks")
    block = when(in_core, n_outer + pmod(F.hash("node"), "core_blocks")).otherwise(
        pmod(F.hash("node"), n_outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + F.col("core_blocks")) - 1
    )
    replicated = rows.withColumn("block", block).withColumn(
        "partner", explode(partner_blocks)
    )
    tile = least("block", "partner") * (n_outer + F.col("core_blocks")) + greatest(
        "block", "partner"
    )
    side = signum(F.col("block") - F.col("partner")).cast("tinyint").alias("side")
    columns = (
        "bucket",
        tile.alias("tile"),
        "scope",
        side,
        "node",
        coalesce("hub", "node").alias("hub"),
        "n_rows",
    )
    partitioned = replicated.select(*columns, "vector").repartition("bucket", "tile")
    return partitioned.sortWithinPartitions("bucket", "tile", "scope", "side", "node")


def _split_by_vector_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = batch["vector"].value_lengths().to_numpy()
    return (batch.filter(lengths == length) for length in np.unique(lengths))


def _tile_boundaries(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in ("bucket", "tile", "scope")])
    return np.concatenate(
        [
            [0],
            np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1,
            [len(batch)],
        ]
    )


def _verify_tiles(
    hashing: SignHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``LINKS`` batches for sorted tiles. Each batch's last tile is buffered, as it may continue in the next."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_boundaries(batch)[-2]
        yield from (
            _tile_links(hashing, threshold, part)
            for part in _split_by_vector_length(batch[:last_tile_start])
        )
        pending = [batch[last_tile_start:]]
    yield from (_tile_links(hashing, threshold, batch) for batch in pending)


def _tile_links(
    hashing: SignHash, threshold: float, tiles: pa.RecordBatch
) -> pa.RecordBatch:
    buckets, sides, nodes, hubs = (
        tiles[name].to_numpy() for name in ("bucket", "side", "node", "hub")
    )
    n_rows = tiles["n_rows"].to_numpy()
    vectors = rescale_vectors(lists_to_matrix(tiles["vector"]))
    signatures = np.ascontiguousarray(hashing.signatures(vectors).T)
    n_links = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for start, end in pairwise(_tile_boundaries(tiles).tolist()):
        # A tile of two different blocks has sides -1 and 1; a block paired with itself has side 0.
        tile = slice(start, end)
        right_start = sides[start:end].searchsorted(0)
        left, right = find_similar_pairs(
            vectors[tile][: right_start or None], vectors[tile][right_start:], threshold
        )
        right = right + right_start
        is_new = (left < right) & (sides[tile][left] == -sides[tile][right])
        left, right = left[is_new], right[is_new]
        for dedup_key in (hubs, *signatures[: buckets[start] % 2**TABLE_BITS]):
            if not len(left):
                break
            is_new = dedup_key[tile][left] != dedup_key[tile][right]
            left, right = left[is_new], right[is_new]
        np.add.at(n_links[tile], left, n_rows[tile][right])
        np.add.at(n_links[tile], right, n_rows[tile][left])
        roots[tile] = start + label_connected_components(end - start, left, right)
    return pa.record_batch(
        {"node": nodes, "hub": nodes[roots], "n_links": n_links}
    ).filter(n_links > 0)
