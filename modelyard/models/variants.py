"""Externally trained logistic models, stored as rows of a table.

Each row has ``variant, endpoint, traffic_weight, intercept`` and ``terms``. A term contributes its weight times a
numeric feature, or its weight when a string feature equals the term's category. Duplicate terms are summed; nulls and
terms for unknown features contribute nothing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    broadcast,
    coalesce,
    explode_outer,
    greatest,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    transform,
    try_element_at,
)

from modelyard.functions.columns import (
    col,
    complex_literal,
    split_numeric_columns,
    total,
)
from modelyard.functions.draws import hash_uniform
from modelyard.functions.flags import threshold_label
from modelyard.functions.numbers import round_for_comparison, logistic
from modelyard.models.base import FittedModel
from modelyard.models.forms import LinearForm
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet


@dataclass(eq=False)
class Scorecard(FittedModel):
    """Adds ``probability``, the sigmoid of a linear form, and ``predicted``, which is 1 when that is at least 0.5."""

    form: LinearForm

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = df.withColumn("probability", logistic(self.form.value()))
        return scored_df.withColumn(
            "predicted", threshold_label(round_for_comparison(F.col("probability")))
        )

    def log_odds_parts(
        self, baseline: Mapping[str, object]
    ) -> tuple[Column, list[Column]]:
        """Return the baseline log-odds and each feature's delta from the baseline.

        These let ``shapley.explain`` score every coalition with a single lookup per feature.
        """
        form = self.form
        deltas = [
            form.contribution(name, col(name))
            - form.contribution_of(name, baseline[name])
            for name in baseline
        ]
        other_contributions = [
            form.contribution(name, col(name))
            for name in [*form.slopes, *form.offsets]
            if name not in baseline
        ]
        baseline_log_odds = form.intercept + sum(
            form.contribution_of(*item) for item in baseline.items()
        )
        return total(other_contributions) + baseline_log_odds, deltas


class VariantModels:
    """A table of models, with each model's terms aggregated into one slope and one category map per feature."""

    def __init__(self, variants_df: DataFrame, features: Sequence[str]):
        self.features = list(features)
        # Sort so that the floating-point sums do not depend on the order of the terms.
        terms = sort_array(F.filter("terms", lambda term: term["weight"].isNotNull()))
        terms_by_feature = transform(
            complex_literal(self.features, "array<string>"),
            lambda name: F.filter(terms, lambda term: term["feature"] == name),
        )
        compiled_df = variants_df.withColumn("terms", terms_by_feature).withColumns(
            {
                "_slopes": transform("terms", _sum_weights),
                "_offsets": transform("terms", _weights_by_category),
            }
        )
        self.table = compiled_df.withColumnRenamed("intercept", "_intercept").drop(
            "terms"
        )

    def scorecard(
        self, variant: str, numeric_columns: Sequence[str]
    ) -> Scorecard | None:
        """Build the scorecard for ``variant``, given which features are numeric. Return None if it is not found."""
        model_row = (
            self.table.filter(F.col("variant") == variant)
            .select("_intercept", "_slopes", "_offsets")
            .first()
        )
        if model_row is None:
            return None
        intercept, slopes, offsets = model_row
        return Scorecard(
            LinearForm(
                intercept,
                {
                    name: slope
                    for name, slope in zip(self.features, slopes)
                    if name in numeric_columns
                },
                {
                    name: weights
                    for name, weights in zip(self.features, offsets)
                    if name not in numeric_columns
                },
            )
        )

    def attach(self, df: DataFrame, key: str, how: str = "left") -> DataFrame:
        """Join each row to its model on ``variant``, for use with ``contribution``."""
        return skew_join(
            df,
            self.table.select("variant", "_intercept", "_slopes", "_offsets"),
            ["variant"],
            [key],
            how,
        )

    def score(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``probability`` using the model for each row's ``variant``; null if no model matches."""
        total_contribution = total(
            self.contribution(df, name, col(name)) for name in self.features
        )
        scored_df = self.attach(df, key).withColumn(
            "probability", logistic(total_contribution + F.col("_intercept"))
        )
        return scored_df.drop("_intercept", "_slopes", "_offsets")

    def contribution(self, df: DataFrame, name: str, value: Column) -> Column:
        """Return the contribution of feature ``name`` of ``df``, at ``value``, to the joined model's log-odds."""
        numeric_columns, _ = split_numeric_columns(df, [name])
        feature_index = lit(self.features.index(name))
        return (
            _feature_contribution(feature_index, number=value)
            if numeric_columns
            else _feature_contribution(feature_index, text=value)
        )

    def attributions(
        self, df: DataFrame, key: str, baseline: Mapping[str, object]
    ) -> DataFrame:
        """Replace each feature with its Shapley value on the log-odds scale. Rows without a model are dropped."""
        shapley_values = {
            name: self.contribution(df, name, col(name))
            - self.contribution(df, name, lit(baseline[name]))
            for name in self.features
        }
        return (
            self.attach(df, key, "inner")
            .withColumns(shapley_values)
            .select(*map(col, df.columns))
        )

    def importances(
        self, counts_df: DataFrame, baseline: Mapping[str, object]
    ) -> DataFrame:
        """Return each model's mean absolute log-odds attribution over a dataset as ``variant, feature, importance``.

        Each attribution depends on a single feature, so the dataset's ``value_counts`` are sufficient. This avoids
        scoring every row once per model.
        """
        column_name = F.col("column_name")
        n_rows = F.col("n_rows")
        numeric_baselines = {
            key: value
            for key, value in baseline.items()
            if isinstance(value, int | float)
        }
        text_baselines = {
            key: value for key, value in baseline.items() if isinstance(value, str)
        }
        baseline_number = coalesce(
            try_element_at(
                complex_literal(numeric_baselines, "map<string,double>"), column_name
            ),
            lit(0.0),
        )
        baseline_text = try_element_at(
            complex_literal(text_baselines, "map<string,string>"), column_name
        )

        counts_df = materialize_as_parquet(counts_df)
        mean_abs_deviation = F.sum(
            F.abs(coalesce("number", lit(0.0)) - baseline_number) * n_rows
        ) / F.sum(n_rows)
        # Small enough to broadcast: one row per feature.
        totals_df = broadcast(
            counts_df.groupBy(column_name).agg(
                F.sum(n_rows).alias("total"), mean_abs_deviation.alias("distance")
            )
        )
        features = posexplode(complex_literal(self.features, "array<string>")).alias(
            "place", "column_name"
        )
        offsets = F.col("_offsets")[F.col("place")]
        terms_df = self.table.select("*", features).select(
            "variant",
            column_name,
            F.abs(F.col("_slopes")[F.col("place")]).alias("steepness"),
            coalesce(try_element_at(offsets, baseline_text), lit(0.0)).alias(
                "at_baseline"
            ),
            explode_outer(offsets).alias("text", "offset"),
        )
        # Categories without a term contribute nothing, so counts are only needed for those that have one.
        joined_df = terms_df.join(counts_df, ["column_name", "text"], "left").join(
            totals_df, "column_name", "left"
        )
        default_attribution = F.abs("at_baseline")
        term_attribution = F.abs(F.col("offset") - F.col("at_baseline"))
        correction = coalesce(
            F.sum((term_attribution - default_attribution) * n_rows / F.col("total")),
            lit(0.0),
        )
        importance = greatest(
            F.max(F.col("steepness") * F.col("distance") + default_attribution)
            + correction,
            lit(0.0),
        )
        return joined_df.groupBy("variant", column_name.alias("feature")).agg(
            importance.alias("importance")
        )

    def live_variants(self) -> DataFrame:
        return self.table.filter(F.col("traffic_weight") > 0).select(
            "variant", "endpoint", "traffic_weight"
        )

    def route(self, df: DataFrame, key: str, seed: str | int) -> DataFrame:
        """Sample a ``variant`` of each row's ``endpoint`` by traffic weight. Rows with no live variant are dropped."""
        endpoint_window = Window.partitionBy("endpoint")
        weights_df = self.live_variants().select(
            "variant",
            "endpoint",
            F.col("traffic_weight").alias("_weight"),
            F.sum("traffic_weight")
            .over(endpoint_window.orderBy("variant"))
            .alias("_up_to"),
            F.sum("traffic_weight").over(endpoint_window).alias("_total"),
        )
        draws_df = df.drop("variant").withColumn(
            "_draw", hash_uniform(seed, F.col(key))
        )
        scaled_draw = F.col("_draw") * F.col("_total")
        is_selected = (F.col("_up_to") - F.col("_weight") <= scaled_draw) & (
            scaled_draw < F.col("_up_to")
        )
        candidates_df = skew_join(draws_df, weights_df, ["endpoint"], [key], "inner")
        return candidates_df.filter(is_selected).drop(
            "_draw", "_weight", "_up_to", "_total"
        )


def _sum_weights(terms: Column) -> Column:
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term["weight"])


def _weights_by_category(terms: Column) -> Column:
    categories = array_distinct(array_compact(terms["category"]))
    weights = transform(
        categories,
        lambda category: _sum_weights(
            F.filter(terms, lambda term: term["category"] == category)
        ),
    )
    return map_from_arrays(categories, weights)


def _feature_contribution(
    feature_index: Column, number: Column | None = None, text: Column | None = None
) -> Column:
    """Return the log-odds contribution of the feature at ``feature_index``, given its numeric or string value."""
    candidates = []
    if number is not None:
        candidates.append(F.col("_slopes")[feature_index] * number)
    if text is not None:
        candidates.append(
            try_element_at(F.col("_offsets")[feature_index], text.cast("string"))
        )
    return coalesce(*candidates, lit(0.0))
