"""A custom algorithm for ``CustomEstimator``: smoothed target means over a grid of binned features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, lit, struct, try_divide, when

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.models.base import NoRowsError, training_log
from modelyard.operators.metrics import regression_report
from modelyard.operators.splits import in_split
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet


def train_cell_means(
    rows: DataFrame,
    target: str,
    features: Sequence[str],
    resolution: float,
    smoothing: float,
) -> dict:
    """Fit on the train ``split``, then log training and validation errors, using all other rows for validation."""
    by_cell = rows.filter(in_split("train")).groupBy(_cell(rows, features, resolution))
    cell_stats = materialize_as_parquet(
        by_cell.agg(
            F.sum(col(target)).alias("_sum"), F.count(col(target)).alias("_count")
        )
    )
    state = {
        "cells": cell_stats,
        "overall": cell_stats.agg(try_divide(F.sum("_sum"), F.sum("_count"))).first()[
            0
        ],
    }
    if state["overall"] is None:
        raise NoRowsError("no training rows")

    split = when(in_split("train"), "train").otherwise("validation")
    scored_df = predict_cell_means(
        rows.withColumn("split", split), state, features, resolution, smoothing
    )
    for metrics in sorted(
        regression_report(
            scored_df, col(target), F.col("prediction"), ["split"]
        ).collect()
    ):
        training_log.info(
            "%s mse: %.9f mae: %.9f", metrics.split, metrics.mse, metrics.mae
        )
    return state


def predict_cell_means(
    rows: DataFrame,
    state: dict,
    features: Sequence[str],
    resolution: float,
    smoothing: float,
    **_
) -> DataFrame:
    """Add ``prediction``: the cell mean shrunk towards the global mean, with ``smoothing`` as the pseudocount."""
    joined_df = skew_join(
        rows.select("*", _cell(rows, features, resolution)),
        state["cells"],
        ["_cell"],
        rows.columns,
    )
    total, count = (coalesce(name, lit(0)) for name in ("_sum", "_count"))
    prediction = (total + smoothing * state["overall"]) / (count + smoothing)
    return joined_df.select(*map(col, rows.columns), prediction.alias("prediction"))


def _cell(rows: DataFrame, features: Sequence[str], resolution: float) -> Column:
    """Build the cell key: ``resolution`` bins per unit for numeric features, and exact values for categorical ones."""
    numeric_columns, _ = split_numeric_columns(rows, features)
    bins = [
        (floor(resolution * col(name)) if name in numeric_columns else col(name)).alias(
            name
        )
        for name in features
    ]
    return struct(*bins).alias("_cell")
