"""Merkle tree manifest for a dataset: a root hash that covers every row, and an inclusion proof for each row.

Every row is a leaf. Each source's leaves are sorted by id and hashed in groups of ``fan_out`` until one subroot remains.
The subroots are sorted by source and hashed the same way into the root. A parent is the SHA-256 of its children's
hex-encoded digests. Nodes are stored as an adjacency list, which a recursive CTE traverses from every leaf to the root.

Texts are hashed during the scan and never shuffled. To avoid skew, leaves are numbered by a range sort, which spreads a
large source over many tasks, and nodes near the root are salted, so no single task handles every path through them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    first,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    overlay,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from modelyard.functions.columns import col
from modelyard.plans.folders import Folder
from modelyard.plans.ordering import with_row_numbers
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import (
    materialize_as_parquet,
    discard,
    resolve_output_folder,
    setting,
)

DIGEST_BYTES = 32
# A node's id is position * LEVELS + level. Levels above the subroots are numbered from TOP_LEVEL.
LEVELS = 128
TOP_LEVEL = 64
LEAVES_PER_BAND = 128
SALTS_PER_PARTITION = 16
RECURSION_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
NODE_COLUMNS = (
    "node",
    "parent",
    "slot",
    "tree",
    "first_leaf",
    "last_leaf",
    "digest",
    "children",
    "doc_id",
)

# Each iteration substitutes the running digest into its slot among the parent's children and hashes the result. Spark
# shuffles all rows on every iteration, so siblings are accumulated only for the first leaf of each sibling group, whose
# ``steps`` is not null. The other leaves in the group share the same siblings at every higher level.
PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb(leaf_no, salt, parent, slot, folded, siblings, steps) MAX RECURSION LEVEL {LEVELS} AS (
        SELECT leaf_no, salt, parent, slot, folded, siblings, steps FROM {{leaves}}
        UNION ALL
        SELECT /*+ MERGE(node) */
            climb.leaf_no, climb.salt, node.parent, node.slot,
            unhex(sha2(lower(hex(overlay(node.children, climb.folded, climb.slot * {DIGEST_BYTES} + 1))), 256)),
            concat(climb.siblings, overlay(node.children, X'', climb.slot * {DIGEST_BYTES} + 1, {DIGEST_BYTES})),
            array_append(
                climb.steps,
                named_struct('slot', climb.slot, 'n_siblings', int(length(node.children) DIV {DIGEST_BYTES} - 1))
            )
        FROM climb JOIN {{nodes}} AS node ON climb.parent = node.node AND climb.salt = node.salt
    )
    SELECT leaf_no, folded, siblings, steps FROM climb WHERE parent IS NULL
"""


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, the columns that order the leaves, and the number of children per node."""

    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    source_column: str = "source"
    fan_out: int = 16

    def __post_init__(self) -> None:
        if self.fan_out < 2 or not self.columns:
            raise ValueError(
                "a node needs at least two children, and a leaf at least one column"
            )
        object.__setattr__(self, "columns", tuple(self.columns))

    def leaf(self) -> Column:
        """Return the row's hex digest. Each value is encoded as ``<byte length>:<text>``, or as ``-`` if null."""
        values = [col(name).cast("string") for name in self.columns]
        fields = [
            coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
            for value in values
        ]
        return sha2(concat(*fields), 256)

    def leaves(self, docs: DataFrame) -> DataFrame:
        hashed = docs.select(
            col(self.source_column).cast("string"),
            col(self.id_column),
            unhex(self.leaf()),
        )
        return hashed.toDF("source", "doc_id", "digest")


@dataclass(frozen=True)
class Manifest:
    """A stored Merkle tree. ``nodes`` has one row per leaf or internal node, and ``sources`` has one per subroot."""

    layout: ManifestLayout
    root: str | None
    nodes: DataFrame
    sources: DataFrame

    @classmethod
    def load(cls, folder: Folder) -> Manifest:
        metadata = folder.read_json("manifest.json")
        return cls(
            ManifestLayout(**metadata["layout"]),
            metadata["root"],
            folder.read_table("nodes"),
            folder.read_table("sources"),
        )

    def audit(self, docs: DataFrame) -> DataFrame:
        """Run ``prove`` against the current rows, matching them to leaves by source and id with null-safe equality.

        A leaf is verified if at least one row still has its digest. Otherwise the root is recomputed from the smallest
        digest with the same source and id, and ``folded_root`` is null if there is none. Use ``unrecorded`` to find
        rows that are missing from the manifest.
        """
        current_leaves = materialize_as_parquet(self.layout.leaves(docs).distinct())
        join_key = struct("source", "doc_id").alias("key")
        missing_leaves = (
            self._leaves()
            .select(join_key, "digest")
            .distinct()
            .join(current_leaves, "digest", "left_anti")
        )
        claims = missing_leaves.join(
            current_leaves.groupBy(join_key).agg(F.min("digest").alias("claimed")),
            "key",
            "left",
        )
        audited = self.prove(
            claims.select(
                _hex("digest").alias("leaf"), _hex("claimed").alias("claimed")
            )
        )
        discard(current_leaves)
        return audited

    def unrecorded(self, docs: DataFrame) -> DataFrame:
        """Return ``source``, ``doc_id`` and ``leaf`` for distinct rows added or changed since the manifest was built."""
        recorded_digests = (
            self.nodes.filter("children IS NULL").select("digest").distinct()
        )
        new_leaves = (
            self.layout.leaves(docs)
            .distinct()
            .join(recorded_digests, "digest", "left_anti")
        )
        return new_leaves.select("source", "doc_id", _hex("digest").alias("leaf"))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return ``source, doc_id, change, n_gained, n_lost`` for each (source, id) key whose rows differ.

        Keys are compared with null-safe equality. ``change`` is 'added', 'removed' or 'changed'. The counts are row
        counts, so an extra duplicate is also a change. A row that moves between sources is reported as removed from
        one and added to the other. No text is read, and sources with the same subroot in both manifests are skipped.
        Either manifest may be empty.
        """
        if self.layout != previous.layout:
            raise ValueError("only manifests of the same layout can be compared")

        def get_changed_source_leaves(
            manifest: Manifest, other: Manifest, is_new: bool
        ) -> DataFrame:
            join_key = struct("source", "subroot").alias("state")
            changed_sources = materialize_as_parquet(
                manifest.sources.select("*", join_key).join(
                    other.sources.select(join_key), "state", "left_anti"
                )
            )
            leaves = skew_join(
                manifest.nodes.filter("children IS NULL"),
                changed_sources,
                ["tree"],
                ["node"],
                "inner",
            )
            return leaves.select(
                "source", "doc_id", "digest", lit(is_new).alias("is_new")
            )

        combined_leaves = get_changed_source_leaves(self, previous, True).union(
            get_changed_source_leaves(previous, self, False)
        )
        current_count = count_if("is_new").alias("now")
        previous_count = count_if(~F.col("is_new")).alias("before")
        digest_counts = combined_leaves.groupBy("source", "doc_id", "digest").agg(
            current_count, previous_count
        )
        changes = digest_counts.groupBy("source", "doc_id").agg(
            when(F.sum("before") == 0, "added")
            .when(F.sum("now") == 0, "removed")
            .otherwise("changed"),
            expr("sum(greatest(now - before, 0))"),
            expr("sum(greatest(before - now, 0))"),
        )
        return changes.toDF("source", "doc_id", "change", "n_gained", "n_lost").filter(
            "n_gained + n_lost > 0"
        )

    def prove(self, claims: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, source, leaf, subroot, root, proof, steps, folded_root, verified`` for every leaf.

        Digests are hex-encoded. ``proof`` holds the sibling digests from leaf to root, left to right, and ``steps``
        holds each level's slot and sibling count. Use ``compute_root_from_proof`` to verify them without Spark.

        ``claims`` maps a ``leaf`` to a ``claimed`` digest to hash in its place, or to null for a deleted row. If a leaf
        has several claims, the smallest is used. Leaves without a claim use their own digest, and claims for unknown
        leaves are ignored.
        """
        leaves = self.nodes.filter("children IS NULL").withColumn(
            "folded", F.col("digest")
        )
        if claims is None:
            proof_paths = self._climb(leaves)
        else:
            claim = struct(unhex(F.min("claimed")).alias("digest")).alias("claim")
            claims = materialize_as_parquet(
                claims.groupBy(unhex("leaf").alias("digest")).agg(claim)
            )
            initial_digest = when(F.col("claim").isNull(), F.col("digest")).otherwise(
                F.col("claim.digest")
            )
            proof_paths = self._climb(
                skew_join(leaves, claims, ["digest"], ["node"]).withColumn(
                    "folded", initial_digest
                )
            )
            discard(claims)

        # Derive each proof from that of the group's first leaf: remove this leaf's digest and prepend the first leaf's.
        sibling_window = Window.partitionBy(
            F.col("leaf_no") - self._place_in_run()
        ).orderBy("leaf_no")
        position = self._place_in_run()
        first_in_group = first(struct("digest", "siblings", "steps")).over(
            sibling_window
        )
        other_siblings = overlay(
            "first.siblings", lit(b""), (position - 1) * DIGEST_BYTES + 1, DIGEST_BYTES
        )
        steps = transform(
            "first.steps",
            lambda step, level: when(level > 0, step).otherwise(
                _with_current_slot(step)
            ),
        )
        root = lit(self.root).cast("string")
        joined = self._leaves().join(
            proof_paths.hint("merge"), F.col("first_leaf") == F.col("leaf_no")
        )
        return joined.withColumn("first", first_in_group).select(
            "doc_id",
            "source",
            _hex("digest").alias("leaf"),
            "subroot",
            root.alias("root"),
            _hex(
                when(position > 0, concat("first.digest", other_siblings)).otherwise(
                    F.col("siblings")
                )
            ).alias("proof"),
            steps.alias("steps"),
            _hex("folded").alias("folded_root"),
            _hex("folded").eqNullSafe(root).alias("verified"),
        )

    def _leaves(self) -> DataFrame:
        return skew_join(
            self.nodes.filter("children IS NULL"),
            self.sources,
            ["tree"],
            ["node"],
            "inner",
        )

    def _place_in_run(self) -> Column:
        return ((F.col("first_leaf") - F.col("tree")) % self.layout.fan_out).cast("int")

    def _climb(self, leaves: DataFrame) -> DataFrame:
        """Run ``PROOF_PATH_SQL`` and materialize the result.

        Leaves are salted by band, and each internal node is replicated across the salts of all bands in its subtree.
        """
        spark = leaves.sparkSession
        n_salts = SALTS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        first_band, last_band = (
            expr(f"{name} DIV {LEAVES_PER_BAND}")
            for name in ("first_leaf", "last_leaf")
        )
        bands = explode(
            sequence(first_band, least(last_band, first_band + n_salts - 1))
        ).alias("band")
        internal_nodes = self.nodes.filter("children IS NOT NULL").select(
            "node", "parent", "slot", "children", bands
        )

        is_first_in_group = self._place_in_run() == 0
        anchor_columns = {
            "leaf_no": F.col("first_leaf"),
            "salt": first_band % n_salts,
            "siblings": when(is_first_in_group, lit(b"")),
            "steps": when(
                is_first_in_group,
                array().cast("array<struct<slot int, n_siblings int>>"),
            ),
        }
        # Spark fails recursive CTEs at a million rows. Disable the limit, as this one ends after one iteration per level.
        with setting(spark, RECURSION_ROW_LIMIT, "-1"):
            salted_nodes = internal_nodes.withColumn("salt", F.col("band") % n_salts)
            return materialize_as_parquet(
                spark.sql(
                    PROOF_PATH_SQL,
                    leaves=leaves.withColumns(anchor_columns),
                    nodes=salted_nodes,
                )
            )


def build_manifest(
    docs: DataFrame,
    layout: ManifestLayout = ManifestLayout(),
    output_dir: str | None = None,
) -> Manifest:
    """Build a Merkle tree over all rows and write it to ``output_dir``, where ``Manifest.load`` can read it back.

    A null source is treated as a separate source and sorts first; the rest sort by their UTF-8 bytes. Null ids sort
    first, and ties on id are broken by digest. Each duplicate row gets its own leaf. Null and empty values hash
    differently, and long texts are hashed in full. A single leaf is its own subroot, and a single subroot is the root.
    Columns outside the layout are ignored. Empty input produces no nodes and a root of None.
    """
    folder = resolve_output_folder(docs.sparkSession, output_dir, "manifest")
    # Without a unique tiebreaker, all duplicates of a row would land in the same range partition.
    hashed = materialize_as_parquet(
        layout.leaves(docs).withColumn("copy", monotonically_increasing_id())
    )
    numbered = with_row_numbers(
        hashed, ["source", "doc_id", "digest", "copy"], "first_leaf"
    )
    numbered = numbered.withColumn("key", struct("source"))
    trees = materialize_as_parquet(
        numbered.groupBy("key").agg(
            F.min("first_leaf").alias("tree"), count("*").alias("width")
        )
    )
    n_trees, max_width = trees.agg(count("*"), F.max("width")).first()

    leaf_no = F.col("first_leaf")
    leaf_columns = {
        "node": leaf_no * LEVELS,
        "place": leaf_no - F.col("tree"),
        "last_leaf": leaf_no,
    }
    leaves = skew_join(numbered, trees, ["key"], ["first_leaf"], "inner").withColumns(
        leaf_columns | {"children": _null("binary")}
    )
    lower_levels = list(_levels(leaves, 0, max_width or 0, layout.fan_out))
    subroots = _union_levels(lower_levels).filter("width = 1")
    ranked_subroots = with_row_numbers(subroots, ["tree"], "place")
    upper_leaves = ranked_subroots.withColumns(
        {"place": F.col("place") - 1, "width": lit(n_trees).cast("bigint")}
    )
    upper_levels = list(_levels(upper_leaves, TOP_LEVEL, n_trees, layout.fan_out))

    folder.write_table(
        "nodes",
        _union_levels(
            [_union_levels(lower_levels).filter("width > 1"), *upper_levels]
        ).select(*NODE_COLUMNS),
    )
    sources = trees.join(
        ranked_subroots.select("tree", _hex("digest").alias("subroot")), "tree"
    )
    folder.write_table(
        "sources",
        sources.select(
            "key.source", "tree", F.col("width").alias("n_leaves"), "subroot"
        ),
    )
    root = upper_levels[-1].agg(F.max(_hex("digest"))).first()[0]
    folder.write_json(
        "manifest.json", {"root": root, "n_sources": n_trees, "layout": asdict(layout)}
    )
    for table in (hashed, trees, *lower_levels[1:], *upper_levels[1:]):
        discard(table)
    return Manifest.load(folder)


def compute_root_from_proof(
    leaf: str, proof: str, steps: Iterable[tuple[int, int]]
) -> str:
    """Recompute the root from a row's digest and proof, so a single row can be verified against the published root."""
    hex_length = 2 * DIGEST_BYTES
    for slot, n_siblings in steps:
        siblings = proof[: n_siblings * hex_length]
        proof = proof[n_siblings * hex_length :]
        leaf = hashlib.sha256(
            (
                siblings[: slot * hex_length] + leaf + siblings[slot * hex_length :]
            ).encode()
        ).hexdigest()
    return leaf


def _levels(
    nodes: DataFrame, level: int, max_width: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield the input nodes and then each materialized level above them, all with ``parent`` and ``slot`` columns.

    ``place`` is a node's index among the ``width`` nodes at its level of its tree. A level's only node has no parent.
    """
    tree = F.col("tree") if level < TOP_LEVEL else lit(0).cast("bigint")
    parent_position = expr(f"place DIV {fan_out}")
    has_parent = F.col("width") > 1

    def with_parent_columns(df: DataFrame) -> DataFrame:
        parent = (tree + parent_position) * LEVELS + level + 1
        slot = (F.col("place") % fan_out).cast("int")
        return df.withColumns(
            {"parent": when(has_parent, parent), "slot": when(has_parent, slot)}
        )

    yield (nodes := with_parent_columns(nodes))
    while max_width > 1:
        level, max_width = level + 1, -(-max_width // fan_out)
        parent_width = expr(f"(width + {fan_out - 1}) DIV {fan_out}")
        group_keys = (
            F.col("parent").alias("node"),
            tree.alias("tree"),
            parent_position.alias("place"),
            parent_width.alias("width"),
        )
        child_digests = sort_array(collect_list(struct("slot", "digest")))["digest"]
        parents = (
            nodes.filter(has_parent)
            .groupBy(*group_keys)
            .agg(
                F.min("first_leaf").alias("first_leaf"),
                F.max("last_leaf").alias("last_leaf"),
                aggregate(
                    child_digests, lit(b""), lambda acc, digest: concat(acc, digest)
                ).alias("children"),
            )
        )
        yield (
            nodes := materialize_as_parquet(
                with_parent_columns(
                    parents.withColumn("digest", unhex(sha2(_hex("children"), 256)))
                )
            )
        )


def _union_levels(levels: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), levels)


def _with_current_slot(step: Column) -> Column:
    return step.withField("slot", F.col("slot"))


def _hex(digests: Column | str) -> Column:
    return lower(F.hex(digests))


def _null(data_type: str) -> Column:
    return lit(None).cast(data_type)
