"""Fit one logistic regression per group, such as an endpoint or shop, sharing each pass over the data.

Each block of rows computes partial sums of the loss, gradient and Hessian for its groups. These are aggregated by
group, and each group takes its own Newton step. Large groups span many blocks and small ones share a block, so the
number of Spark jobs depends on the slowest fit rather than the number of groups. Models are returned as a DataFrame.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    ceil,
    coalesce,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.numbers import finite_or_null
from modelyard.models.forms import LinearForm
from modelyard.models.logistic import (
    MAX_NEWTON_PARAMETERS,
    MAX_NEWTON_PASSES,
    NEGLIGIBLE_GAIN,
    LogisticModel,
    fit_logistic,
)
from modelyard.models.moments import solve_symmetric
from modelyard.models.store import ENTRY_SCHEMA, make_store_entry
from modelyard.plans.exchange import Block, Exchange
from modelyard.plans.ordering import with_row_numbers
from modelyard.plans.passes import chunk_rows
from modelyard.plans.sizing import skew_join, create_local_dataframe
from modelyard.plans.tasks import map_batches
from modelyard.plans.workspace import materialize_as_parquet, discard

FIT_SCHEMA = f"{ENTRY_SCHEMA}, n_rows bigint, converged boolean, passes int"
CLASSES = ["0", "1"]
# Groups are padded to match the widest group in their tier. Tier widths double starting from this value.
NARROWEST_TIER = 128
MIN_ROWS_PER_PIECE = 2000
# Offsets into a group's state vector: three status fields, then the weights, then the last Newton step.
CONVERGED, PASSES, BEST_LOSS, FIRST_WEIGHT = range(4)


def fit_logistic_by(
    df: DataFrame,
    by: str,
    label: str,
    features: Sequence[str],
    penalty: float,
    key: str,
) -> DataFrame:
    """Fit the equivalent of ``fit_logistic`` for each non-null value of ``by`` that has both labels, 0 and 1.

    Returns one ``FIT_SCHEMA`` row per group, ready for a ``ModelStore``. Each model uses only the levels seen in its
    group. ``key`` uniquely identifies rows. Groups with too many levels for Newton's method are fitted individually
    with MLlib. The input is scanned several times, so pass a materialised DataFrame.
    """
    numeric, text = split_numeric_columns(df, features)
    train_df = df.where(col(label).isin(0, 1) & col(by).isNotNull()).withColumn(
        "_route", col(by).cast("string")
    )
    pairs = train_df.select(
        "_route", explode(_field_level_pairs(text)).alias("cell")
    ).where("cell.level IS NOT NULL")
    levels = materialize_as_parquet(pairs.distinct())
    label_stats = train_df.groupBy("_route").agg(
        count("*").alias("n_rows"), avg(col(label)).alias("share")
    )
    groups = label_stats.where("0 < share AND share < 1").join(
        levels.groupBy("_route").count(), "_route", "left"
    )
    groups = materialize_as_parquet(
        groups.withColumn("width", coalesce("count", lit(0)) + 1 + len(numeric))
    )

    tier = when(
        F.col("width") <= MAX_NEWTON_PARAMETERS,
        ceil(log2(greatest("width", lit(NARROWEST_TIER)))),
    )
    fits = [create_local_dataframe(df.sparkSession, [], FIT_SCHEMA)]
    for tier_id, *tier_sizes in (
        groups.groupBy(tier).agg(count("*"), F.sum("n_rows"), F.max("width")).collect()
    ):
        tier_df = groups.where(tier.eqNullSafe(tier_id)).select("_route", "n_rows")
        if tier_id is None:
            fits += [
                _fit_single_group(train_df, *group, label, features, penalty)
                for group in tier_df.toLocalIterator()
            ]
        else:
            grouped = tier_df.join(levels, "_route", "left").groupBy(*tier_df.columns)
            feature_spaces = with_row_numbers(
                grouped.agg(sort_array(collect_list("cell")).alias("_levels")),
                ["_route"],
                "_no",
            )
            fits.append(
                _fit_groups_batched(
                    train_df,
                    feature_spaces,
                    *tier_sizes,
                    label,
                    numeric,
                    text,
                    penalty,
                    key,
                )
            )
    discard(levels)
    discard(groups)
    return reduce(DataFrame.union, fits)


def _field_level_pairs(text: Sequence[str]) -> Column:
    pairs = [
        struct(lit(index), col(name).cast("string")) for index, name in enumerate(text)
    ]
    return array(*pairs).cast("array<struct<field int, level string>>")


def _fit_single_group(
    df: DataFrame,
    route: str,
    n_rows: int,
    label: str,
    features: Sequence[str],
    penalty: float,
) -> DataFrame:
    model = fit_logistic(df.where(F.col("_route") == route), label, features, penalty)
    fit_row = *make_store_entry(route, model), n_rows, model.converged, model.passes
    return materialize_as_parquet(
        create_local_dataframe(df.sparkSession, [fit_row], FIT_SCHEMA)
    )


def _fit_groups_batched(
    df: DataFrame,
    feature_spaces: DataFrame,
    n_groups: int,
    n_rows: int,
    width: int,
    label: str,
    numeric: Sequence[str],
    text: Sequence[str],
    penalty: float,
    key: str,
) -> DataFrame:
    # Salt large groups into buckets with enough rows that each bucket's Hessian is no larger than its data.
    n_buckets = ceil(F.col("n_rows") / max(MIN_ROWS_PER_PIECE, width**2 // 8)).alias(
        "_pieces"
    )
    lookup_df = materialize_as_parquet(
        feature_spaces.select("_route", "_no", "_levels", n_buckets)
    )
    numeric_values = [
        coalesce(finite_or_null(col(name).cast("double")), lit(0.0)) for name in numeric
    ]
    encoded_df = skew_join(df, lookup_df, ["_route"], [col(key)], "inner").select(
        (F.col("_no") - 1).alias("group"),
        pmod(F.hash(col(key)), "_pieces").alias("piece"),
        array(lit(1.0), *numeric_values).alias("numbers"),
        transform(
            _field_level_pairs(text),
            lambda pair: array_position("_levels", pair).cast("smallint"),
        ).alias("levels"),
        col(label).cast("double").alias("label"),
    )
    sizes = {"group": n_groups}, len(numeric) + len(text) + 4, (width + 1) ** 2
    with Exchange.over(encoded_df, n_rows, *sizes, keys=["group", "piece"]) as exchange:
        exchange.start(
            "group",
            lambda ids: np.tile([0, 0, np.inf, *[0] * (2 * width)], (len(ids), 1)),
        )
        state_slice, n_active = slice(FIRST_WEIGHT + width), n_groups
        while n_active:
            _, (n_active,) = exchange.sweep(
                {"group": state_slice},
                _loss_terms,
                "group",
                partial(_newton_steps, penalty),
            )
        solved_df = exchange.table("group", state_slice).join(
            feature_spaces, F.col("id") == F.col("_no") - 1
        )
        build_rows = partial(
            _build_fit_rows,
            numeric,
            text,
            to_arrow_schema(StructType.fromDDL(FIT_SCHEMA)),
        )
        fits_df = materialize_as_parquet(map_batches(solved_df, build_rows, FIT_SCHEMA))
    discard(lookup_df)
    return fits_df


def _is_active(states: np.ndarray) -> np.ndarray:
    return (states[:, CONVERGED] == 0) & (states[:, PASSES] < MAX_NEWTON_PASSES)


def _loss_terms(block: Block, states: np.ndarray) -> tuple[np.ndarray, list]:
    """Compute the row count and the summed log loss, gradient and Hessian of each active group."""
    width = states.shape[1] - FIRST_WEIGHT
    n_numeric = block["numbers"].shape[1]
    sums = np.zeros((len(states), 2 + width + width**2))
    order = np.argsort(block["group"], kind="stable")
    rows_by_group = np.split(order, np.bincount(block["group"]).cumsum())
    for group in np.flatnonzero(_is_active(states[:-1])):
        for rows in chunk_rows(rows_by_group[group], width):
            # Level index 0 means null. Its indicator is written to the last numeric column, which is then overwritten.
            inputs = np.zeros((len(rows), width))
            np.put_along_axis(
                inputs,
                block["levels"][rows].astype(np.intp) + n_numeric - 1,
                1.0,
                axis=1,
            )
            inputs[:, :n_numeric], labels = block["numbers"][rows], block["label"][rows]
            log_odds = inputs @ states[group, FIRST_WEIGHT:]
            probs = (1 + np.tanh(log_odds / 2)) / 2
            loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            hessian = (inputs.T * (probs * (1 - probs))) @ inputs
            sums[group] += np.concatenate(
                [[len(rows), loss], (probs - labels) @ inputs, hessian.ravel()]
            )
    return sums, []


def _newton_steps(
    penalty: float, states: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, list]:
    """Take a Newton step for each active group, or backtrack by halving the last step if it increased the loss."""
    states, width = states.copy(), (states.shape[1] - FIRST_WEIGHT) // 2
    ridge = 2 * penalty * (np.arange(width) > 0)
    for group in np.flatnonzero(_is_active(states)):
        state = states[group]
        means = sums[group, 1:] / sums[group, 0]
        weights, step = state[FIRST_WEIGHT:].reshape(2, width)
        loss = means[0] + ridge @ weights**2 / 2
        gradient = means[1 : 1 + width] + ridge * weights
        state[PASSES] += 1
        if loss <= state[BEST_LOSS] + NEGLIGIBLE_GAIN:
            step[:] = solve_symmetric(
                means[1 + width :].reshape(width, width) + np.diag(ridge), gradient
            )
            weights -= step
            state[BEST_LOSS], state[CONVERGED] = loss, gradient @ step < NEGLIGIBLE_GAIN
        else:
            step /= 2
            weights += step
    return states, [int(_is_active(states).sum())]


def _build_fit_rows(
    numeric: Sequence[str],
    text: Sequence[str],
    schema: pa.Schema,
    solved: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    def build_row(group: dict) -> dict:
        state = np.array(group["values"])
        terms = [(name, None) for name in numeric] + [
            (text[pair["field"]], pair["level"]) for pair in group["_levels"]
        ]
        form = LinearForm.of(
            terms, state[FIRST_WEIGHT], state[FIRST_WEIGHT + 1 :][: len(terms)]
        )
        model = LogisticModel(
            CLASSES, [form], bool(state[CONVERGED]), int(state[PASSES])
        )
        fit_row = (
            *make_store_entry(group["_route"], model),
            group["n_rows"],
            model.converged,
            model.passes,
        )
        return dict(zip(schema.names, fit_row))

    yield pa.RecordBatch.from_pylist(list(map(build_row, solved.to_pylist())), schema)
