"""Train and predict functions for a ``CustomEstimator`` baseline that scores each row with its group's mean label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet


def train_group_rates(frame: DataFrame, label: str, groups: Sequence[str], **_) -> dict:
    """Compute per-group label sums and counts, plus the overall mean. Null is treated as a regular group key."""
    grouped = frame.groupBy(struct(*groups).alias("_group"))
    totals_df = grouped.agg(F.sum(label).alias("total"), count(label).alias("size"))
    rates_df = materialize_as_parquet(totals_df.filter(col("size") > 0))
    return {
        "rates": rates_df,
        "overall": rates_df.agg(F.sum("total") / F.sum("size")).first()[0],
    }


def predict_group_rates(
    frame: DataFrame, state: dict, key: str, groups: Sequence[str], **_
) -> DataFrame:
    """Add the group's mean label as ``score``, falling back to the overall mean for unseen groups."""
    rates_df = state["rates"].select(
        "_group", (col("total") / col("size")).alias("score")
    )
    scored_df = skew_join(
        frame.withColumn("_group", struct(*groups)), rates_df, ["_group"], [key]
    )
    return scored_df.withColumn("score", coalesce("score", lit(state["overall"]))).drop(
        "_group"
    )
