"""Fit one linear regression per group, such as a caller or shop, in a single aggregation.

Each task partially aggregates its rows into per-group means and covariances before the shuffle, so skewed groups add
no extra cost. The groups are then solved in batches, and the models are returned as a DataFrame.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.numbers import all_finite
from modelyard.models.forms import LinearForm
from modelyard.models.linear import LinearModel
from modelyard.models.moments import Moments
from modelyard.models.store import ENTRY_SCHEMA, make_store_entry
from modelyard.plans.passes import lists_to_matrix
from modelyard.plans.tasks import map_batches

FIT_SCHEMA = f"{ENTRY_SCHEMA}, n_rows bigint, mse double"


def fit_linear_by(
    df: DataFrame, by: str, target: str, features: Sequence[str], penalty: float = 0.0
) -> DataFrame:
    """Fit the equivalent of ``fit_linear`` for each non-null value of ``by`` with at least one all-finite row.

    Returns one ``FIT_SCHEMA`` row per group, ready for a ``ModelStore``. Features must be numeric and limited to a few
    dozen, since each pair needs its own aggregate. A single-row group predicts that row's target.
    """
    numeric_cols, text_cols = split_numeric_columns(df, [target, *features])
    if text_cols:
        raise ValueError(f"code these columns as numbers first: {text_cols}")
    doubles = [col(name).cast("double") for name in numeric_cols]
    covariances = array(
        *[covar_pop(*pair) for pair in combinations_with_replacement(doubles, 2)]
    )
    grouped = df.where(all_finite(numeric_cols) & col(by).isNotNull()).groupBy(
        col(by).cast("string")
    )
    stats_df = grouped.agg(count("*"), array(*map(avg, doubles)), covariances)
    solve = partial(
        _solve_groups,
        numeric_cols[1:],
        penalty,
        to_arrow_schema(StructType.fromDDL(FIT_SCHEMA)),
    )
    return map_batches(
        stats_df.toDF("route", "n_rows", "means", "covariances"), solve, FIT_SCHEMA
    )


def _solve_groups(
    features: Sequence[str], penalty: float, schema: pa.Schema, groups: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    width = 1 + len(features)
    terms = [(name, None) for name in features]
    upper = np.triu_indices(width)
    packed_indices = np.empty((width, width), np.intp)
    packed_indices[upper] = packed_indices.T[upper] = np.arange(len(upper[0]))

    def fit_group(
        route: str, n_rows: int, means: np.ndarray, covariances: np.ndarray
    ) -> dict:
        moments = Moments(n_rows, means, covariances[packed_indices])
        solution = moments.least_squares(0, range(1, width), penalty)
        mse = moments.squared_error(0, range(1, width), *solution)
        model = LinearModel(LinearForm.of(terms, *solution), n_rows, mse)
        return dict(zip(schema.names, [*make_store_entry(route, model), n_rows, mse]))

    metadata = (groups[name].to_pylist() for name in ("route", "n_rows"))
    stats = (lists_to_matrix(groups[name]) for name in ("means", "covariances"))
    yield pa.RecordBatch.from_pylist(list(map(fit_group, *metadata, *stats)), schema)
