"""Tests for URL blocklists and allowlists. All sites and lists are fictional."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import lit

from modelyard.llm.__main__ import main
from modelyard.llm.url_lists import (
    drop_blocked,
    evaluate_captures,
    build_validity_intervals,
)

ENTRY_SCHEMA = (
    "list_name string, effect string, pattern string, action string, dated timestamp"
)
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(offset):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def test_builds_disjoint_validity_intervals(table):
    history = [
        ("remove", 0),
        ("add", 1),
        ("add", 1),
        ("add", 2),
        ("remove", 4),
        ("add", 6),
        ("remove", 6),
        ("add", 8),
    ]
    rows = [
        ("spam", "block", "HTTP://Bad.example./x/", action, day(offset))
        for action, offset in history
    ]
    invalid_rows = [(*rows[1][:i], None, *rows[1][i + 1 :]) for i in range(5)]
    invalid_rows += [
        ("spam", "block", "/path", "add", day(0)),
        ("spam", "warn", "a.example", "add", day(0)),
    ]
    intervals = (
        build_validity_intervals(table(ENTRY_SCHEMA, *rows, *invalid_rows))
        .orderBy("valid_from")
        .toArrow()
        .to_pylist()
    )
    assert [
        (row["pattern"], row["valid_from"], row["valid_to"]) for row in intervals
    ] == [
        ("bad.example/x", day(1), day(4)),
        ("bad.example/x", day(8), None),
    ]


def test_block_decisions_match_history_replay(table, nothing_broadcast):
    rng = random.Random(0)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    url_lists = [("spam", "block"), ("malware", "block"), ("reviewed", "allow")]
    entries = [
        (
            *rng.choice(url_lists),
            rng.choice(hosts) + rng.choice(paths),
            action,
            day(rng.randrange(30)),
        )
        for action in ["add", "remove"] * 100
    ]
    fetches = [
        (rng.choice(hosts), rng.choice(paths), day(rng.randrange(-1, 31)))
        for _ in range(400)
    ]

    def reference_decision(host, path, fetched_at):
        latest_actions = {
            entry[:3]: entry[3]
            for entry in sorted(entries, key=lambda entry: entry[:2:-1])
            if entry[4] <= fetched_at
        }
        matches = [
            (-len(pattern.split("/")[0]), -len(pattern), effect, list_name, pattern)
            for (list_name, effect, pattern), action in latest_actions.items()
            if action == "add" and f".{pattern}/" in f".{host}{path}/"
        ]
        *_, effect, list_name, pattern = min(matches, default=(None, None, None))
        return effect == "block", len(matches), list_name, pattern

    rows = [
        (page_id, f"https://{host}{path}?q=/x", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]
    actual = sorted(
        evaluate_captures(
            table(CAPTURE_SCHEMA, *rows), table(ENTRY_SCHEMA, *entries)
        ).collect()
    )
    assert [row[3:7] for row in actual] == [
        reference_decision(*fetch) for fetch in fetches
    ]


def test_keeps_malformed_captures_and_blocks_obfuscated_hosts(table):
    entries_df = table(
        ENTRY_SCHEMA,
        ("spam", "block", "bad.example", "add", day(0)),
        ("spam", "block", "[::1]", "add", day(0)),
    )
    blocked_urls = [
        " HTTPS://user:pw@WWW.Bad.Example.:8080",
        "bad.example#a",
        "//bad.example//",
        "http://[::1]:80/",
    ]
    blocked_urls.append("http://" + "a." * 5000 + "bad.example" + "/b" * 5000)
    allowed_urls = [
        None,
        "",
        "http://",
        "http://notbad.example",
        "http://bad.example@good.example/bad.example",
    ]
    rows = [(1, url, day(0)) for url in blocked_urls] + [
        (None, url, day(0)) for url in allowed_urls * 2
    ]
    rows.append((2, blocked_urls[1], None))
    captures_df = table(CAPTURE_SCHEMA, *rows).withColumns(
        {"blocked": lit("own"), "at": lit(1), "row": lit(2)}
    )
    filtered_df = drop_blocked(captures_df, entries_df)
    assert sorted(filtered_df.collect(), key=str) == sorted(
        captures_df.filter("NOT page_id <=> 1").collect(), key=str
    )


def test_handles_empty_lists_and_empty_captures(table):
    assert (
        drop_blocked(
            table(CAPTURE_SCHEMA, (1, "a.example", day(0))), table(ENTRY_SCHEMA)
        ).count()
        == 1
    )
    assert (
        evaluate_captures(
            table(CAPTURE_SCHEMA),
            table(ENTRY_SCHEMA, ("spam", "block", "a.example", "add", day(0))),
        ).count()
        == 0
    )


def test_cli_evaluates_stored_captures(table, folder):
    folder.write_table(
        "captures.parquet",
        table(CAPTURE_SCHEMA, (1, "a.example", day(0)), (2, "a.example", day(1))),
    )
    folder.write_table(
        "url_entries.parquet",
        table(ENTRY_SCHEMA, ("spam", "block", "a.example", "add", day(1))),
    )
    main(["filtered_captures", folder.path, folder.path_of("out")])
    assert dict(
        folder.read_table("out/result").select("page_id", "blocked").collect()
    ) == {1: False, 2: True}
