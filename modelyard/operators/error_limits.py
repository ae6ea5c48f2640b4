"""Regression monitoring: check daily errors against a limit derived from each model's baseline period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, sqrt

from modelyard.functions.numbers import round_for_comparison, is_finite
from modelyard.operators.metrics import regression_report


def compute_daily_errors(
    df: DataFrame, actual: Column, prediction: Column, model_col: str, day_col: str
) -> DataFrame:
    """Compute ``n_labelled, mae, mse, rmse, r2`` per model and day from rows with a finite actual and prediction."""
    report_df = regression_report(
        df.filter(is_finite(actual) & is_finite(prediction)),
        actual,
        prediction,
        [model_col, day_col],
    )
    return report_df.select(
        model_col,
        day_col,
        col("n_judged").alias("n_labelled"),
        "mae",
        "mse",
        "rmse",
        "r2",
    )


def compute_error_limits(
    daily_df: DataFrame, model_col: str, day_col: str, baseline_days: int, factor: float
) -> DataFrame:
    """Compute ``baseline_rmse, max_rmse`` over all rows in each model's first ``baseline_days`` calendar days."""
    age_days = datediff(day_col, F.min(day_col).over(Window.partitionBy(model_col)))
    rmse = sqrt(F.sum(col("mse") * col("n_labelled")) / F.sum("n_labelled"))
    baseline_df = daily_df.withColumn("_age", age_days).filter(
        col("_age") < baseline_days
    )
    return baseline_df.groupBy(model_col).agg(
        rmse.alias("baseline_rmse"), (factor * rmse).alias("max_rmse")
    )


def check_errors(
    daily_df: DataFrame, limits_df: DataFrame, model_col: str
) -> DataFrame:
    """Add ``baseline_rmse`` and ``violated``. An RMSE that equals its limit, or has no limit, is not a violation."""
    violated = (round_for_comparison(col("rmse") - col("max_rmse")) > 0).eqNullSafe(
        True
    )
    return daily_df.join(limits_df, model_col, "left").select(
        *daily_df.columns, "baseline_rmse", violated.alias("violated")
    )
