"""Exact edit-distance self-join of lines, using segment partitioning (Li, Deng, Wang and Feng, 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains one of them unchanged
at a nearby offset. Segments are indexed by line length and segment number. Each line probes the indexes for its own
and slightly shorter lengths with the few substrings that could match a segment.

Templated lines produce oversized buckets. The shared segment cannot distinguish lines within a bucket, so it is removed
and the remainder is partitioned recursively until the buckets are small. This loses no pairs. Splitting replicates
lines, so it stops once its cumulative cost exceeds that of comparing the buckets at their cheapest level.

No split can separate near duplicates of the same line, but deduplication needs only one earlier match per line. Each
line in a busy bucket (one with many comparisons per line) is first compared with the bucket's earliest line, and
comparisons between two already resolved lines are skipped.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    concat,
    count,
    count_if,
    encode,
    explode,
    expr,
    greatest,
    inline,
    least,
    left,
    lit,
    pmod,
    posexplode,
    reverse,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
)

from modelyard.functions.columns import evaluate_once, complex_literal, sum_where
from modelyard.llm.edit_distance import common_prefix_length, within_edits
from modelyard.plans import sizing
from modelyard.plans.sizing import estimate_size_bytes, hot_hashes, skew_join
from modelyard.plans.workspace import materialize_as_parquet, discard

MAX_BUCKET_LINES = 1000
LINES_PER_REST_CHARACTER = 8
COMPARISONS_PER_BLOCK = 20_000
# Approximate cost, in comparisons, of splitting a line one more level.
COMPARISONS_PER_CUT = 8
BUSY_COMPARISONS_PER_LINE = 2
# Bitmap filter size in 64-bit words, which results in a 16 MB broadcast.
FILTER_WORDS = 2**20
MEMBER_COLUMNS = ("line", "place", "bucket", "indexed", "probing", "rest", "gap")
PROBES = "array<struct<gap: int, segment: int, shift: int, bit: bigint>>"


class LineMatches(NamedTuple):
    """Exact and near-duplicate matches between lines.

    ``copies`` holds the position (``place``) of every exact duplicate after the first occurrence. ``meetings`` holds
    the first positions (``earlier`` and ``later``) of each pair of distinct texts within the edit distance, once per
    shared bucket.

    Aggregate ``meetings`` directly where possible to avoid shuffling the pairs.
    """

    copies: DataFrame
    meetings: DataFrame

    @property
    def similar(self) -> DataFrame:
        """The distinct pairs in ``meetings``."""
        return self.meetings.distinct()


def match_lines(
    lines: DataFrame,
    max_edits: int,
    min_chars: int = 0,
    max_bucket_lines: int = MAX_BUCKET_LINES,
    every_pair: bool = True,
) -> LineMatches:
    """Find exact and near duplicates among rows with a non-null ``line`` and a sortable ``place``.

    Lines shorter than ``min_chars`` only match exact duplicates. If ``every_pair`` is False, ``meetings`` contains at
    least one pair for each line with an earlier match, rather than all pairs.

    The first scan reduces each line to a 128-bit content hash and its bucket hashes. Only these are shuffled, and exact
    duplicates do not probe the index. A second scan fetches the few lines that share a bucket with another line.
    """
    hash_columns = {
        "line_hash": xxhash64("line"),
        "check_hash": xxhash64(lit(1), "line"),
    }
    hashed = lines.withColumns(hash_columns)
    buckets = _probe_bucket_hashes(col("line"), max_edits, min_chars).alias("buckets")
    signatures = materialize_as_parquet(hashed.select("place", *hash_columns, buckets))

    counts = signatures.groupBy(*hash_columns).agg(
        F.min("place").alias("first"), count("*").alias("n_copies")
    )
    flagged = skew_join(
        signatures,
        materialize_as_parquet(counts.filter("n_copies > 1").drop("n_copies")),
        list(hash_columns),
        ["place"],
    )
    hits = _find_colliding_lines(
        signatures, flagged.filter("first IS NULL OR place = first"), max_edits
    )
    find_hot_keys = partial(hot_hashes, signatures, ["line_hash"])
    prefiltered = _prefilter_by_bitmap(
        hashed.select("line_hash", "line", "place"), hits
    )
    fetched = skew_join(
        prefiltered, hits, ["line_hash"], ["place"], "inner", find_hot_keys
    )
    candidates = materialize_as_parquet(
        fetched.groupBy("line", "hits").agg(F.min("place").alias("place"))
    )
    pairs = reduce(
        DataFrame.union,
        _generate_pairs(candidates, max_edits, max_bucket_lines, every_pair),
    )
    return LineMatches(flagged.filter("place != first").select("place"), pairs)


def _prefilter_by_bitmap(lines: DataFrame, hits: DataFrame) -> DataFrame:
    """If ``hits`` is too large to broadcast, use a bounded bitmap to drop most unmatched lines before the shuffle."""
    if estimate_size_bytes(hits) <= sizing.BROADCAST_BYTES:
        return lines
    word = pmod(shiftright("line_hash", 6), lit(FILTER_WORDS))
    bit = expr("shiftleft(1L, int(line_hash & 63))")
    bitmap = broadcast(hits.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits")))
    return lines.join(
        bitmap, (word == col("word")) & (col("bits").bitwiseAND(bit) != 0), "left_semi"
    )


def _generate_pairs(
    candidates: DataFrame, max_edits: int, max_bucket_lines: int, every_pair: bool
) -> Iterator[DataFrame]:
    """Yield DataFrames of matching pairs per split level, comparing each bucket's ``probing`` and ``indexed`` lines."""
    initial_columns = {
        "bucket": lit(0),
        "rest": col("line"),
        "indexed": lit(True),
        "probing": lit(True),
    }
    probes = _split_into_sub_buckets(
        candidates.withColumns(initial_columns), max_edits
    ).filter("(bit & hits) != 0")
    members = materialize_as_parquet(probes.select(*MEMBER_COLUMNS))
    cheapest_level = None
    split_cost = 0
    while True:
        level = _Level.of(members, max_edits, max_bucket_lines)
        if level.n_busy and not every_pair:
            yield _verified_pairs(level.members.filter("NOT busy"), max_edits)
            resolved_pairs, members = _resolve_against_earliest(
                level.members.filter("busy"), max_edits
            )
            yield resolved_pairs
            level = _Level.of(members, max_edits, max_bucket_lines)
        yield _verified_pairs(level.members.filter("NOT crowded"), max_edits)
        if not level.n_crowded:
            return
        cheapest_level = min(
            cheapest_level or level, level, key=lambda x: x.crowded_comparisons
        )
        if (
            split_cost := split_cost + COMPARISONS_PER_CUT * level.n_crowded
        ) > cheapest_level.crowded_comparisons:
            yield _verified_pairs(cheapest_level.members.filter("crowded"), max_edits)
            return
        members = _split_oversized_buckets(level.members.filter("crowded"), max_edits)


class _Level(NamedTuple):
    """Members and bucket statistics for one split level, with busy and oversized (``crowded``) bucket totals."""

    members: DataFrame
    n_busy: int
    n_crowded: int
    crowded_comparisons: float

    @classmethod
    def of(cls, members: DataFrame, max_edits: int, max_bucket_lines: int) -> "_Level":
        sizes = materialize_as_parquet(
            _bucket_sizes(members, max_edits, max_bucket_lines)
        )
        is_busy = col("busy")
        is_oversized = col("crowded")
        totals = (
            sum_where(is_busy, "n_members"),
            sum_where(is_oversized, "n_members"),
            sum_where(is_oversized, "comparisons"),
        )
        return cls(
            skew_join(members, sizes, ["bucket"], ["place"], "inner"),
            *sizes.agg(*totals).first(),
        )


def _resolve_against_earliest(
    members: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Compare lines with their bucket's earliest line, and return the matches and the members left to compare.

    Each bucket is split in two: unresolved probing lines against all indexed lines, and resolved probing lines against
    unresolved indexed lines. Only these comparisons can still identify a new duplicate.
    """
    current, first = col("own"), col("first")
    members = members.select(
        *MEMBER_COLUMNS, struct("place", "line", "gap").alias("own")
    )
    earliest = materialize_as_parquet(
        members.groupBy("bucket").agg(F.min(current).alias("first"))
    )
    members = skew_join(members, earliest, ["bucket"], ["place"], "inner")
    shorter = when(current.gap < first.gap, current.line).otherwise(first.line)
    longer = when(current.gap < first.gap, first.line).otherwise(current.line)
    pairs = members.filter(current.line != first.line).select(
        first.place, current.place, shorter, longer
    )
    pairs = (
        pairs.toDF("earlier", "place", "shorter", "longer")
        .repartition(_comparison_partition_count(members), "place")
        .distinct()
    )
    length_diff = F.length("longer") - F.length("shorter")
    match = when(
        within_edits(col("shorter"), col("longer"), length_diff, max_edits),
        col("earlier"),
    )
    resolved = materialize_as_parquet(
        pairs.groupBy("place").agg(F.min(match).alias("earlier"))
    ).filter("earlier IS NOT NULL")

    is_unresolved = col("earlier").isNull() & (current.line != first.line)
    replicated = skew_join(members, resolved, ["place"], ["bucket"]).withColumn(
        "open_half", explode(lit([True, False]))
    )
    role_columns = {
        "bucket": xxhash64("bucket", "open_half"),
        "indexed": col("indexed") & (col("open_half") | is_unresolved),
        "probing": col("probing") & (col("open_half") == is_unresolved),
    }
    remaining = materialize_as_parquet(
        replicated.withColumns(role_columns)
        .filter("indexed OR probing")
        .select(*MEMBER_COLUMNS)
    )
    return resolved.select("earlier", col("place").alias("later")), remaining


def _build_probes(max_edits: int) -> list[dict[str, int]]:
    """List the possible offsets of each segment in a line ``gap`` characters longer, with a line's own segments first.

    At least one unchanged segment is preceded by no more edits than segments, and followed by no more edits than
    segments. This bounds the shifts to probe.
    """
    positions = [
        (gap, segment, shift)
        for gap in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(gap - shift) <= max_edits - segment
    ]
    positions.sort(key=lambda position: (position[0], abs(position[2])))
    return [
        {"gap": gap, "segment": segment, "shift": shift, "bit": 1 << (i % 63)}
        for i, (gap, segment, shift) in enumerate(positions)
    ]


def _probe_bounds(
    length: Column, gap: Column, segment: Column, shift: Column, max_edits: int
) -> tuple[Column, ...]:
    """Return a probe's start and stop offsets in a string of the given length, and whether they are in bounds."""
    boundaries = (
        i.cast("bigint") * (length - gap) / (max_edits + 1)
        for i in (segment, segment + 1)
    )
    start, stop = (boundary.cast("int") + shift for boundary in boundaries)
    return start, stop, (length >= gap) & (start >= 0) & (stop <= length)


def _probe_bucket_hashes(line: Column, max_edits: int, min_chars: int) -> Column:
    """Return one bucket hash per probe.

    Substrings are sliced from UTF-32 because each UTF-8 slice would scan the line from the start. The probes run in a
    loop because one expression per probe generates code too large for the JVM to compile.
    """

    def hash_probes(encoded: Column) -> Column:
        length = shiftright(F.length(encoded), 2)

        def hash_probe(probe: Column) -> Column:
            start, stop, _ = _probe_bounds(
                length, probe.gap, probe.segment, probe.shift, max_edits
            )
            return xxhash64(
                length - probe.gap,
                probe.segment,
                encoded.substr(4 * start + 1, 4 * (stop - start)),
            )

        return when(
            length >= min_chars,
            transform(complex_literal(_build_probes(max_edits), PROBES), hash_probe),
        )

    return evaluate_once(encode(line, "UTF-32"), hash_probes)


def _split_into_sub_buckets(df: DataFrame, max_edits: int) -> DataFrame:
    """Explode rows by probe, hash each probed substring into a sub-bucket, and remove it from ``rest``."""
    probes = df.withColumn("length", F.length("rest")).select(
        "*", inline(complex_literal(_build_probes(max_edits), PROBES))
    )
    start, stop, in_bounds = _probe_bounds(
        *map(col, ["length", "gap", "segment", "shift"]), max_edits
    )
    rest = col("rest")
    return probes.filter(in_bounds).withColumns(
        {
            "bucket": xxhash64(
                "bucket",
                expr("length - gap"),
                "segment",
                rest.substr(start + 1, stop - start),
            ),
            "rest": concat(left(rest, start), substr(rest, stop + 1)),
            "indexed": expr("indexed AND gap = 0 AND shift = 0"),
        }
    )


def _find_colliding_lines(
    signatures: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``line_hash`` of each line that shares a bucket, with a bitmask of its matching probes as ``hits``.

    Exact duplicates do not affect the index, so it is built without the join that selects ``first_occurrences``.
    """
    segments = signatures.select(
        "line_hash", explode(F.slice("buckets", 1, max_edits + 1)).alias("bucket")
    )
    only_line = when(
        F.min("line_hash") == F.max("line_hash"), F.min("line_hash")
    ).alias("only_line")
    index = materialize_as_parquet(segments.groupBy("bucket").agg(only_line))

    probes = first_occurrences.select(
        "line_hash", posexplode("buckets").alias("number", "bucket")
    )
    collisions = probes.join(index, "bucket").filter("NOT line_hash <=> only_line")
    both_sides = collisions.withColumn(
        "probe", complex_literal(_build_probes(max_edits), PROBES)[col("number")]
    ).selectExpr(
        "stack(2, line_hash, probe.bit, only_line, shiftleft(1L, probe.segment)) AS (line_hash, bit)"
    )
    hits = materialize_as_parquet(
        both_sides.dropna().groupBy("line_hash").agg(bit_or("bit").alias("hits"))
    )
    discard(index)
    return hits


def _bucket_sizes(
    members: DataFrame, max_edits: int, max_bucket_lines: int
) -> DataFrame:
    """Return statistics for buckets with candidate pairs, flagging those that are cheaper to split than to verify.

    Short remainders (``rest``) need few further splits, so splitting pays off at smaller bucket sizes. The number of
    remainders too short to split is bounded by the alphabet.
    """
    n_indexed = count_if("indexed")
    n_probing = count_if("probing")
    n_members = count("*")
    comparisons = n_indexed.cast("double") * n_probing - count_if(
        expr("indexed AND probing")
    )
    rest_length = F.max(F.length("rest") - col("gap"))
    size_limit = least(
        LINES_PER_REST_CHARACTER * rest_length.cast("bigint"), lit(max_bucket_lines)
    )
    is_oversized = (least(n_indexed, n_probing) > size_limit) & (
        rest_length > max_edits
    )
    indexed_blocks = ceil(n_indexed / COMPARISONS_PER_BLOCK)
    probing_blocks = least(
        ceil(try_divide(comparisons, indexed_blocks) / COMPARISONS_PER_BLOCK), n_probing
    )
    sizes = members.groupBy("bucket").agg(
        n_members.alias("n_members"),
        comparisons.alias("comparisons"),
        indexed_blocks.alias("indexed_blocks"),
        probing_blocks.alias("probing_blocks"),
        (is_oversized | (comparisons > BUSY_COMPARISONS_PER_LINE * n_members)).alias(
            "busy"
        ),
        is_oversized.alias("crowded"),
    )
    return sizes.filter("comparisons > 0")


def _split_oversized_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Strip each oversized bucket's common prefix and suffix from ``rest``, then split the bucket into sub-buckets."""
    rest = col("rest")
    prefix_length = common_prefix_length(F.min(rest), F.max(rest))
    suffix_length = least(
        common_prefix_length(F.min(reverse(rest)), F.max(reverse(rest))),
        F.min(F.length(rest)) - prefix_length,
    )
    affix_lengths = materialize_as_parquet(
        members.groupBy("bucket").agg(
            prefix_length.alias("head"), suffix_length.alias("tail")
        )
    )
    trimmed_rest = rest.substr(
        col("head") + 1, F.length(rest) - col("head") - col("tail")
    )
    trimmed = skew_join(members, affix_lengths, ["bucket"], ["place"], "inner").select(
        "line",
        "place",
        "bucket",
        "indexed",
        "probing",
        trimmed_rest.alias("rest"),
        col("gap").alias("known_gap"),
    )
    sub_buckets = _split_into_sub_buckets(trimmed, max_edits).filter(
        "gap = known_gap AND (indexed OR probing)"
    )
    return materialize_as_parquet(sub_buckets.select(*MEMBER_COLUMNS).distinct())


def _comparison_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count so AQE does not coalesce the small but CPU-heavy comparison partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _verified_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    """Compare each bucket's probing and indexed lines in blocks of similar cost, and return the matching pairs."""
    join_keys = ["bucket", "indexed_block", "probing_block"]
    n_partitions = _comparison_partition_count(members)

    def build_join_side(
        role: str, other_role: str, *columns: Column | str
    ) -> DataFrame:
        block = pmod(xxhash64("line"), f"{role}_blocks").alias(f"{role}_block")
        other_blocks = explode(sequence(lit(0), col(f"{other_role}_blocks") - 1)).alias(
            f"{other_role}_block"
        )
        return (
            members.filter(role)
            .select("bucket", block, other_blocks, *columns)
            .repartition(n_partitions, *join_keys)
        )

    other_columns = [
        col(name).alias(f"other_{name}") for name in ("line", "place", "probing")
    ]
    probing = build_join_side("probing", "indexed", "line", "place", "gap", "indexed")
    candidate_pairs = probing.join(
        build_join_side("indexed", "probing", *other_columns), join_keys
    )
    is_canonical_pair = expr(
        "IF(indexed AND other_probing, other_line < line, other_line != line)"
    )
    is_match = within_edits(col("other_line"), col("line"), col("gap"), max_edits)
    position_columns = ["place", "other_place"]
    return candidate_pairs.filter(is_canonical_pair & is_match).select(
        least(*position_columns).alias("earlier"),
        greatest(*position_columns).alias("later"),
    )
