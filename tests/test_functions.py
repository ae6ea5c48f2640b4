import csv
import json
from datetime import UTC, date, datetime
from math import inf, nan

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from modelyard.functions import periods
from modelyard.functions.columns import map_lookup
from modelyard.functions.draws import hash_uniform, hash_uniform_scalar
from modelyard.functions.flags import flag_equals, flag_in, threshold_label
from modelyard.functions.numbers import parse_decimal, parse_integer
from modelyard.functions.text import format_csv_text, split_quoted, tokens
from modelyard.functions.vectors import (
    is_nonzero_vector,
    is_valid_vector,
    sparse_vector,
)
from modelyard.plans.sizing import create_local_dataframe

few_examples = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=HealthCheck,
)


@pytest.fixture
def x(spark):
    """Return the input column that ``evaluate`` populates."""
    return col("x")


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate the expression for each value. Coalescing makes Spark run it in a task instead of the optimizer."""
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"x {data_type}"
    ).coalesce(1)
    return [row[0] for row in df.select(expression).collect()]


def test_hash_uniform_matches_python_implementation(spark, x):
    assert hash_uniform_scalar(42, 0) == 0.66052864654921
    assert evaluate(spark, hash_uniform(42, x), [0, -7], "long") == [
        hash_uniform_scalar(42, 0),
        hash_uniform_scalar(42, -7),
    ]


def test_flag_values_and_null_handling(spark, x):
    assert evaluate(spark, flag_equals(x, 999), [999, 1, None], "int") == [1, 0, None]
    assert evaluate(spark, flag_in(x, ["a"]), ["a", "A", None]) == [1, 0, 0]
    assert evaluate(spark, threshold_label(x), [0.5, 0.4999, None], "double") == [
        1,
        0,
        None,
    ]


def test_numbers_are_parsed_strictly(spark, x):
    assert evaluate(spark, parse_decimal(x), ["+1.", "-.5", "3E-2"]) == [
        1.0,
        -0.5,
        0.03,
    ]
    assert not any(
        evaluate(
            spark,
            parse_decimal(x),
            [" 1", "1\n", "1d", "NaN", "inf", "1e999", "0x1", ".", "", "\u0661"],
        )
    )
    assert evaluate(spark, parse_integer(x), ["-07", "2147483648", "2.0", "+1"]) == [
        -7,
        None,
        None,
        None,
    ]


def test_periods_use_utc_including_pre_epoch_timestamps(spark, x):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999999, UTC),
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 5, 30, tzinfo=UTC),
    ]
    assert evaluate(spark, periods.utc_week(x), timestamps, "timestamp") == [
        date(2025, 3, 3),
        date(2025, 3, 10),
        date(1969, 12, 29),
    ]
    assert evaluate(
        spark, periods.format_hour_partition(x), timestamps, "timestamp"
    ) == [
        "2025-03-09-23",
        "2025-03-10-00",
        "1969-12-31-05",
    ]


def test_map_lookup_handles_large_mapping(spark, x):
    mapping = {f"é{i}": i for i in range(5000)} | {"": -1}
    assert evaluate(
        spark, map_lookup(x, mapping, "int"), [*mapping, "other", None]
    ) == [*mapping.values(), None, None]


def test_tokens_preserve_non_breaking_spaces(spark, x):
    assert evaluate(spark, tokens(x), [" a\u00a0b\tC.\r\n", None]) == [
        ["a\u00a0b", "C."],
        [],
    ]


@few_examples
@given(st.lists(st.text('a;" ', min_size=1, max_size=9), min_size=60, max_size=60))
def test_split_quoted_matches_csv_module(spark, x, lines):
    def parse_csv_line(line):
        rows = list(csv.reader([line + "\n", "next\n"], delimiter=";"))
        return rows[0] if rows[1:] == [["next"]] else None

    assert evaluate(spark, split_quoted(x, ";"), lines) == list(
        map(parse_csv_line, lines)
    )


def test_split_quoted_handles_very_long_line(spark, x):
    line = ",".join(['"a""b"'] * 20_000) + ',"' + 'x""' * 20_000 + '"'
    assert evaluate(spark, split_quoted(x, ","), [line]) == [
        ['a"b'] * 20_000 + ['x"' * 20_000]
    ]


@few_examples
@given(st.lists(st.text('a,"\r\n ', max_size=6), min_size=40, max_size=40))
def test_csv_text_round_trips(spark, x, values):
    assert (
        next(csv.reader([",".join(evaluate(spark, format_csv_text(x), values))]))
        == values
    )


def test_vector_validation(spark, x):
    vectors = [
        [1.0, 0.0],
        [0.0, -0.0],
        [1.0],
        [1.0, None],
        [1.0, nan],
        [-inf, 1.0],
        None,
    ]
    assert evaluate(spark, is_valid_vector(x, 2), vectors, "array<float>") == [
        True,
        True,
        *[False] * 5,
    ]
    assert evaluate(spark, is_nonzero_vector(x, 2), vectors, "array<float>") == [
        True,
        *[False] * 6,
    ]


def test_sparse_vectors_are_built_in_the_jvm(spark, x):
    vectors = evaluate(
        spark,
        sparse_vector(4, x, transform(x, lambda index: index / 3)),
        [[1, 3], []],
        "array<int>",
    )
    assert [list(vector.toArray()) for vector in vectors] == [
        [0, 1 / 3, 0, 1],
        [0, 0, 0, 0],
    ]
