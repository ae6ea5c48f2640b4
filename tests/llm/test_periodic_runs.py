import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from modelyard.llm.periodic_runs import (
    RunThresholds,
    analyse_texts,
    collapse_runs,
    find_runs,
    most_repeated_run,
)
from modelyard.llm.suffix_index import ABSENT, SuffixArray, WaveletTree
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, words_of


def reference_runs(words, rules=RunThresholds()):
    """Return (start, length, period) for every run by trying each period at each word position."""
    min_periods = {}
    for period in range(1, len(words) // rules.min_repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(rules.min_words, rules.min_repeats * period):
                    min_periods.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_analysis(text, rules=RunThresholds()):
    words = words_of(text)
    runs = reference_runs(words, rules)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def make_nested_repeats(rng, depth):
    """Generate nested repeats over a small vocabulary, each truncated at random positions."""
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = pattern * rng.choice([1, 3, 4, 5, 40 // len(pattern) + 2])
    return repeated[rng.randrange(len(pattern)) :][
        : rng.randint(len(repeated) // 2 + 1, len(repeated))
    ][:400]


@given(st.lists(st.integers(1, 3), max_size=60))
@settings(deadline=None)
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    assert SuffixArray(np.array(symbols)).suffixes.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize("size", [0, 1, 63, 64, 200])
def test_range_successors_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = rng.integers(0, 300, size)
    lower_bounds = rng.integers(0, 600, 500)
    ranges = np.sort(rng.integers(0, size + 1, (2, 500)), axis=0)
    subarrays = [values[low:high] for low, high in ranges.T]
    expected = [
        min(subarray[subarray >= bound], default=ABSENT)
        for subarray, bound in zip(subarrays, lower_bounds)
    ]
    assert WaveletTree(values).successors(ranges, lower_bounds).tolist() == expected


@pytest.mark.parametrize(
    "rules",
    [
        RunThresholds(),
        RunThresholds(1),
        RunThresholds(10),
        RunThresholds(22),
        RunThresholds(46, 4),
    ],
)
def test_nested_repeats_match_brute_force(rules):
    rng = random.Random(rules.min_words)
    texts = [
        " ".join(
            word
            for _ in range(rng.randint(1, 3))
            for word in make_nested_repeats(rng, 3)
        )
        for _ in range(600)
    ]
    actual = analyse_texts(rules, pa.array(texts)).to_pylist()
    actual = [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in actual
    ]
    assert actual == [reference_analysis(text, rules) for text in texts]
    assert sum(len(runs) > 1 for _, runs, _ in actual) > 20


def test_finds_three_repeats_of_self_similar_patterns_at_every_alignment():
    patterns = [
        ["a"] * n_before + ["b"] + ["a"] * n_after
        for n_before in range(0, 36, 5)
        for n_after in range(7, 34, 4)
    ]
    texts = [
        " ".join(["a"] * offset + pattern * 3 + ["c"] * (offset % 3))
        for pattern in patterns
        for offset in range(9)
    ]
    actual = analyse_texts(RunThresholds(), pa.array(texts)).field("runs").to_pylist()
    assert [[tuple(run.values()) for run in runs] for runs in actual] == [
        reference_runs(text.split()) for text in texts
    ]


def test_find_runs_returns_one_result_per_input_row(documents):
    repetitive_text = "intro\tword " + "click here now\n" * 9 + "click off"
    texts = [
        *EDGE_CASE_TEXTS,
        repetitive_text,
        repetitive_text,
        "x " * 23,
        "x " * 24,
        "é ü " * 30,
        generate_prose(1, 300),
        f"{generate_prose(2, 40)} " * 3,
    ]
    rows = [*enumerate(texts), (None, repetitive_text), (0, "y " * 30), (0, "y " * 30)]
    actual = [
        (*row[:2], list(map(tuple, row.runs)), row.collapsed)
        for row in find_runs(documents(rows)).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, *reference_analysis(text)) for doc_id, text in rows), key=str
    )
    assert (None, 31, [(2, 28, 3)], "intro word click here now off") in actual


def test_long_text_is_searched_without_truncation(documents):
    pattern = " ".join(f"w{i}" for i in range(70_001))
    (row,) = find_runs(
        documents([(1, f"start {pattern} {pattern} {pattern} " + "ha " * 100_000)])
    ).collect()
    assert list(map(tuple, row.runs)) == [(1, 210_003, 70_001), (210_004, 100_000, 1)]
    assert row.collapsed == f"start {pattern} ha"


def test_most_repeated_run_breaks_ties_by_earliest_start(documents):
    rows = [(1, "a b c " * 8 + "d e " * 12 + "f g h i " * 12), (2, "plain")]
    top_runs = (
        find_runs(documents(rows))
        .orderBy("doc_id")
        .select(most_repeated_run(col("runs")))
        .collect()
    )
    assert [run and tuple(run) for (run,) in top_runs] == [(24, 24, 2), None]


def test_collapsing_changes_only_texts_with_runs(documents):
    docs = documents(
        [(1, "keep\n\nthis  layout"), (2, None), (3, "go\n" * 30 + "home")]
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns
    assert [row.text for row in collapsed_df.orderBy("doc_id").collect()] == [
        "keep\n\nthis  layout",
        None,
        "go home",
    ]


def test_handles_empty_input_and_rejects_invalid_thresholds(documents):
    assert (
        find_runs(documents([])).collect()
        == collapse_runs(documents([])).collect()
        == []
    )
    with pytest.raises(ValueError):
        RunThresholds(min_repeats=2)
