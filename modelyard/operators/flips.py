"""Flip test: estimate whether a group member would receive a different prediction outside the group.

Each member's prediction is compared with the majority vote of its nearest neighbours outside the group, based on Black,
Yeom and Fredrikson, "FlipTest" (2020). Unlike a gap between rates, this compares similar rows and needs no labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_if,
    lit,
    size,
    sort_array,
    when,
)

from modelyard.functions.columns import col, split_numeric_columns
from modelyard.functions.numbers import finite_or_null
from modelyard.models.distances import Distance
from modelyard.models.features import find_levels, fit_standardizer, level_index
from modelyard.models.neighbor_index import NeighborSearchResult, approximate_neighbors
from modelyard.plans.parallel import run_concurrently


def compute_neighbor_flips(
    df: DataFrame,
    key: str,
    predicted: str,
    in_group: Column,
    features: Sequence[str],
    by: Sequence[str] = (),
    k: int = 5,
    metric: str = "cosine",
    recall: float = 0.95,
) -> NeighborSearchResult:
    """Compute ``key, by, predicted, neighbor_ids, neighbor_predicted, flip`` for each row in the group.

    A row's neighbours are ``k`` rows outside the group with the same ``by`` values, listed in ascending key order.
    Their vote is 1 if at least half predict 1, and ``flip`` is that vote minus the row's own 0/1 prediction; both are
    null if there are no neighbours. Numeric features are standardised over all rows, with missing values imputed as 0.
    Categorical features are treated as one-hot encoded, with null as its own level. Rows where ``in_group`` is null
    are excluded. ``df`` should be materialized.
    """
    eligible_df, (numeric_cols, categorical_cols) = df.filter(
        in_group.isNotNull()
    ), split_numeric_columns(df, features)
    eligible_df = eligible_df.withColumns(
        {"_in_group": in_group}
        | {name: finite_or_null(col(name)) for name in numeric_cols}
    )
    standardizer, levels = run_concurrently(
        df.sparkSession,
        lambda: fit_standardizer(eligible_df, numeric_cols),
        lambda: find_levels(eligible_df, categorical_cols),
    )
    imputed_cols = [coalesce(col(name), lit(0.0)) for name in numeric_cols]
    vector = array(
        *imputed_cols, *[level_index(*item) for item in levels.items()]
    ).cast("array<double>")
    passthrough_cols = list(map(col, [key, *by, predicted]))
    in_group_df, out_group_df = (
        standardizer.transform(eligible_df)
        .filter(F.col("_in_group") == is_member)
        .select(*passthrough_cols, vector.alias("vector"))
        for is_member in (True, False)
    )
    distance = Distance(
        metric, [len(feature_levels) + 1 for feature_levels in levels.values()]
    )
    neighbors_df, search_coverage = approximate_neighbors(
        out_group_df, in_group_df, key, k, distance, by, [predicted], recall
    )

    neighbors = F.col("neighbors")
    positive_votes = size(
        F.filter(neighbors, lambda neighbor: neighbor[predicted] == 1)
    )
    majority_vote = when(
        size(neighbors) > 0, (2 * positive_votes >= size(neighbors)).cast("int")
    )
    flip_cols = majority_vote.alias("neighbor_predicted"), (
        majority_vote - col(predicted)
    ).alias("flip")
    return NeighborSearchResult(
        neighbors_df.select(
            *passthrough_cols,
            sort_array(neighbors[key]).alias("neighbor_ids"),
            *flip_cols
        ),
        search_coverage,
    )


def flip_report(flips_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate flips. A positive ``mean_flip`` means similar non-members are predicted 1 more often than members."""
    return flips_df.groupBy(*map(col, by)).agg(
        count("*").alias("n_rows"),
        count("flip").alias("n_compared"),
        count_if(F.col("flip") > 0).alias("n_disfavoured"),
        count_if(F.col("flip") < 0).alias("n_favoured"),
        avg("flip").alias("mean_flip"),
    )
