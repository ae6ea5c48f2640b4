"""Helpers for comparing Spark results with independent reference results from DuckDB and pandas."""

import importlib
import importlib.util
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from modelyard.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats within the tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or _is_close(
            row, expected_row, tolerance
        ), f"got {row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding differences do not misalign the comparison."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [str(row[i]) for i in sort_indices])


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, tuple | list) and isinstance(right, tuple | list):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def load_job_sql(job_name: str) -> str | None:
    """Return the job's SQL from its companion `_sql` module, or None if it has none."""
    module, _, function = job_name.partition(".")
    sql_module = f"modelyard.jobs.{module}_sql"
    return (
        getattr(importlib.import_module(sql_module), function.upper(), None)
        if importlib.util.find_spec(sql_module)
        else None
    )


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def rank_auc(labels: Sequence, scores: Sequence) -> float:
    is_positive = np.asarray(labels, bool)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)
