"""Point-in-time filtering of web captures against blocklists and allowlists, as of each page's fetch time.

List history is a change log with columns ``list_name``, ``effect`` ('block' or 'allow'), ``pattern``, ``action`` ('add'
or 'remove') and ``dated``. A pattern is a domain, which also matches subdomains, with an optional path, which also
matches subpaths: ``example.com`` or ``example.com/forum``. Schemes, credentials, ports, queries, fragments and
empty path segments are ignored, and hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    asc_nulls_first,
    coalesce,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    lower,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    when,
)

from modelyard.functions.columns import col
from modelyard.plans.ordering import running_aggregate, running_max
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet

URL_PATTERN = r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
RULE_COLUMNS = ["pattern", "list_name", "effect"]
VERDICT_COLUMNS = [
    "blocked",
    "n_active_rules",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return each rule's disjoint ``[valid_from, valid_to)`` intervals, with a null ``valid_to`` if still active.

    Adding an active rule or removing an inactive one is a no-op, and a removal overrides an addition with the same
    timestamp. Entries with a null field, an unknown effect or action, or no host are ignored.
    """
    is_valid = F.col("effect").isin("block", "allow") & F.col("action").isin(
        "add", "remove"
    )
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    changes = (
        entries.filter(is_valid & (size(labels) > 0))
        .select(
            _build_pattern(labels, segments).alias("pattern"),
            "list_name",
            "effect",
            "action",
            "dated",
        )
        .dropna()
        .groupBy(*RULE_COLUMNS, F.col("dated").cast("timestamp").alias("at"))
        .agg(
            F.max(
                when(F.col("action") == "remove", F.col("dated").cast("timestamp"))
            ).alias("removed_at")
        )
    )
    with_valid_to = running_aggregate(
        changes, [desc("at")], {"valid_to": "removed_at"}, RULE_COLUMNS, F.min, least
    )
    intervals = (
        with_valid_to.filter("removed_at IS NULL")
        .groupBy(*RULE_COLUMNS, "valid_to")
        .agg(F.min("at").alias("valid_from"))
    )
    return intervals.select(*RULE_COLUMNS, "valid_from", "valid_to")


def evaluate_captures(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Return ``page_id``, ``url``, ``fetched_at`` and ``VERDICT_COLUMNS`` for every row, including duplicates.

    Among matching rules active at fetch time, the longest host takes precedence, then the longest path. Ties prefer
    allow rules, then the first list by name. If no rule matches, ``blocked`` is false and the rule columns are null.
    The same applies if the URL is null or has no host, or if the timestamp is null. URLs are never truncated.
    Other columns are ignored, and empty input returns no rows.
    """
    column_mapping = {
        "page_id": id_column,
        "url": url_column,
        "fetched_at": time_column,
    }
    capture_columns = [
        F.col("row")[name].alias(alias) for alias, name in column_mapping.items()
    ]
    return _with_verdicts(captures, entries, url_column, time_column, id_column).select(
        *capture_columns, *VERDICT_COLUMNS
    )


def drop_blocked(
    captures: DataFrame,
    entries: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    time_column: str = "fetched_at",
) -> DataFrame:
    """Drop the rows that ``evaluate_captures`` marks as blocked and return the rest unchanged."""
    return (
        _with_verdicts(captures, entries, url_column, time_column, id_column)
        .filter("NOT blocked")
        .select("row.*")
    )


def _host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, URL_PATTERN, 2), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _with_verdicts(
    captures: DataFrame,
    entries: DataFrame,
    url_column: str,
    time_column: str,
    id_column: str,
) -> DataFrame:
    keyed_df = captures.select(
        col(url_column).cast("string").alias("url"),
        col(time_column).cast("timestamp").alias("at"),
        col(id_column).alias("id"),
        struct("*").alias("row"),
    )
    intervals = materialize_as_parquet(build_validity_intervals(entries))
    active_matches = _as_of_join(
        _join_matching_rules(
            keyed_df.select("url", "at").dropna().distinct(), intervals
        ),
        intervals,
    )
    precedence = struct(-F.col("n_labels"), -F.col("n_segments"), "effect", "list_name")
    effective_rule = min_by(
        struct(*RULE_COLUMNS, "valid_from", "valid_to"), precedence
    ).alias("deciding")
    verdicts = active_matches.groupBy("url", "at").agg(
        count("*").alias("n_active_rules"), effective_rule
    )
    joined_df = skew_join(
        keyed_df,
        materialize_as_parquet(
            verdicts.select("url", "at", "n_active_rules", "deciding.*")
        ),
        ["url", "at"],
        ["id"],
    )
    return joined_df.withColumns(
        {
            "blocked": F.col("effect").eqNullSafe("block"),
            "n_active_rules": coalesce("n_active_rules", lit(0)),
        }
    )


def _join_matching_rules(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to all matching rules, ignoring time. Candidate patterns are capped at the maximum rule depth."""
    rules = materialize_as_parquet(intervals.select(*RULE_COLUMNS).distinct())
    max_depths = rules.agg(
        *[
            F.max(size(split_fn(F.col("pattern"))))
            for split_fn in (_host_labels, _path_segments)
        ]
    ).first()
    max_labels, max_segments = (lit(depth or 0) for depth in max_depths)
    labels = F.col("labels")
    segments = F.col("segments")
    exploded_df = (
        fetches.withColumns(
            {
                "labels": _host_labels(F.col("url")),
                "segments": _path_segments(F.col("url")),
            }
        )
        .withColumn(
            "n_labels", explode(sequence(lit(0), least(size(labels), max_labels)))
        )
        .filter("n_labels > 0")
        .withColumn(
            "n_segments", explode(sequence(lit(0), least(size(segments), max_segments)))
        )
    )
    pattern = _build_pattern(
        F.slice(labels, -F.col("n_labels"), "n_labels"),
        F.slice(segments, 1, "n_segments"),
    )
    candidates = exploded_df.select(
        "url", "at", "n_labels", "n_segments", pattern.alias("pattern")
    )
    return skew_join(candidates, rules, ["pattern"], ["url", "at"], "inner")


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the matches whose rule was active at fetch time, with the rule's validity interval.

    Interval starts and matches are unioned into one timeline per rule, and the latest interval is forward-filled. The
    timeline is range-partitioned, so hot hosts and long histories cause neither task skew nor row explosion.
    """
    starts = intervals.select(
        *RULE_COLUMNS,
        F.col("valid_from").alias("at"),
        struct("valid_from", "valid_to").alias("begun")
    )
    timeline = starts.unionByName(matches, allowMissingColumns=True)
    filled_df = running_max(
        timeline, ["at", asc_nulls_first("url")], {"latest": "begun"}, RULE_COLUMNS
    )
    is_active = "url IS NOT NULL AND latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
    return filled_df.filter(is_active).select(*matches.columns, "latest.*")
