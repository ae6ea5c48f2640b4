"""Analytics for training jobs: hyperparameters, logged metrics and tuning runs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    coalesce,
    col,
    concat,
    desc,
    inline,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    row_number,
    shiftleft,
    stddev_samp,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import DataType, StructType

from modelyard.functions.columns import any_of
from modelyard.functions.json_values import json_as, json_string, parse_object
from modelyard.functions.numbers import parse_decimal, parse_integer
from modelyard.functions.periods import seconds_between, whole_minutes_between
from modelyard.plans.ordering import running_max
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize

# A metric reading is a lower-case name, a colon and a number, such as "mse: 3e-04" or "validation-auc:0.79".
METRIC_PATTERN = r"(?<![a-z-])([a-z-]++): ?(-?[0-9]+(?:\.[0-9]+)?(?:e[-+]?[0-9]+)?)"
METRIC_RECORD_KEY = ("job_id", "line_no", "place")
BOOLEAN_LITERALS = {"TRUE": True, "FALSE": False}


def extract_metrics(logs_df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return ``job_id, line_no, metric, match_no, ts, metric_value`` for each match of each named pattern.

    A pattern's first group captures the value, which is null if it is not numeric. Patterns are applied as
    given, so one that does not match exponents parses ``3e-04`` as 3. Repeated log lines are deduplicated.
    """

    def extract_matches(metric: str, pattern: str) -> Column:
        return transform(
            regexp_extract_all("message", lit(pattern), 1),
            lambda text, index: struct(
                lit(metric).alias("metric"),
                (index + 1).alias("match_no"),
                parse_decimal(text).alias("metric_value"),
            ),
        )

    all_matches = concat(
        *[extract_matches(metric, pattern) for metric, pattern in patterns.items()]
    )
    matches_df = logs_df.select("job_id", "line_no", "ts", inline(all_matches))
    return matches_df.select(
        "job_id", "line_no", "metric", "match_no", "ts", "metric_value"
    ).distinct()


def readings(logs_df: DataFrame, metrics: Sequence[str] | None = None) -> DataFrame:
    """Parse metric readings into ``job_id, line_no, place, ts, metric, value``, optionally filtered to ``metrics``.

    Supports streaming DataFrames. Repeated log lines are not deduplicated.
    """
    matches = posexplode(regexp_extract_all("message", lit(METRIC_PATTERN), 0)).alias(
        "place", "reading"
    )
    parsed_df = logs_df.select("job_id", "line_no", "ts", matches).select(
        *METRIC_RECORD_KEY,
        "ts",
        substring_index("reading", ":", 1).alias("metric"),
        substring_index("reading", ":", -1).cast("double").alias("value"),
    )
    return (
        parsed_df
        if metrics is None
        else parsed_df.filter(col("metric").isin(list(metrics)))
    )


def metric_sort_key() -> Column:
    """Pack the line number and the position within the line into one sortable integer."""
    return shiftleft(col("line_no").cast("bigint"), 32) + col("place")


def summarize_metrics(logs_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Aggregate readings into ``job_id, metric, n_readings, min_value, max_value, mean_value, sd, final_value``."""
    return (
        readings(logs_df, metrics)
        .distinct()
        .groupBy("job_id", "metric")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("sd"),
            max_by("value", metric_sort_key()).alias("final_value"),
        )
    )


def aggregate_metrics_by_minute(
    jobs_df: DataFrame, logs_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Return ``job_id, metric, elapsed_minute, n_readings, mean_value``, with minutes counted from the job's start."""
    start_times_df = jobs_df.select("job_id", "started_at")
    joined_df = skew_join(
        readings(logs_df, metrics).distinct(),
        start_times_df,
        ["job_id"],
        ["line_no"],
        "inner",
    )
    elapsed_minute = whole_minutes_between(col("started_at"), col("ts")).alias(
        "elapsed_minute"
    )
    by_minute = joined_df.groupBy("job_id", "metric", elapsed_minute)
    return by_minute.agg(
        F.count("*").alias("n_readings"), avg("value").alias("mean_value")
    )


def parse_hyperparameters(jobs_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``hyperparameters`` JSON object into a ``readable`` flag and one typed column per schema field.

    Training services pass most hyperparameters as strings, so numbers may be quoted or unquoted, and "TRUE" and
    "FALSE" are booleans. Unparseable values and missing keys become null.
    """

    def parse_value(value: Column, data_type: DataType) -> Column:
        text = json_string(value)
        parsed_by_type = {
            "string": text,
            "int": parse_integer(text),
            "double": parse_decimal(text),
            "boolean": coalesce(
                *[
                    when(text == literal, flag)
                    for literal, flag in BOOLEAN_LITERALS.items()
                ]
            ),
        }
        return coalesce(
            parsed_by_type[data_type.simpleString()], json_as(value, data_type)
        )

    parsed_df = jobs_df.withColumn(
        "_settings", parse_object(col("hyperparameters"), schema.names)
    )
    typed_cols = {
        field.name: parse_value(col("_settings")[field.name], field.dataType)
        for field in schema
    }
    return parsed_df.withColumns(
        {"readable": col("_settings").isNotNull(), **typed_cols}
    ).drop("_settings")


def with_objectives(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Add ``objective`` (the last value of the job's objective metric) and ``merit`` (signed so higher is better)."""
    by_job_metric = readings(logs_df).groupBy(
        "job_id", col("metric").alias("objective_metric")
    )
    objectives_df = by_job_metric.agg(
        max_by("value", metric_sort_key()).alias("objective")
    )
    signed_objective = when(
        col("objective_type") == "Minimize", -col("objective")
    ).otherwise(col("objective"))
    return jobs_df.join(
        objectives_df, ["job_id", "objective_metric"], "left"
    ).withColumn("merit", signed_objective)


def _is_trial() -> Column:
    return col("tuning_id").isNotNull()


def _is_completed() -> Column:
    return col("status") == "Completed"


def compute_tuning_progress(jobs_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Return the trials of all tuning runs with their ``objective``, ``elapsed_seconds`` and ``best_so_far``.

    ``best_so_far`` is the objective of the run's best completed trial that started no later than this one.
    """
    trials_df = with_objectives(jobs_df.filter(_is_trial()), logs_df)
    # Invert the start time and job ID so that the running max breaks ties in favour of the earlier trial.
    rank_key = struct(
        "merit",
        bitwise_not(unix_micros("started_at")),
        bitwise_not("job_id"),
        "objective",
    )
    candidates_df = trials_df.withColumn(
        "standing", when(_is_completed() & col("objective").isNotNull(), rank_key)
    )
    running_best_df = running_max(
        candidates_df,
        ["started_at", "job_id"],
        {"leader": "standing"},
        by=["tuning_id"],
    )
    progress_cols = {
        "elapsed_seconds": seconds_between(col("started_at"), col("ended_at")),
        "best_so_far": col("leader.objective"),
    }
    return running_best_df.withColumns(progress_cols).drop(
        "merit", "standing", "leader"
    )


def best_trials(jobs_df: DataFrame, logs_df: DataFrame, count: int) -> DataFrame:
    """Return each run's top completed trials as ``tuning_id, trial_rank, job_id, objective``; ties go to the lower ID."""
    candidates_df = with_objectives(
        jobs_df.filter(_is_trial() & _is_completed()), logs_df
    ).filter(col("objective").isNotNull())
    rank = row_number().over(
        Window.partitionBy("tuning_id").orderBy(desc("merit"), "job_id")
    )
    # Spark applies the rank limit within each task before the shuffle, so a large run does not overload one task.
    ranked_df = candidates_df.select(
        "tuning_id", rank.alias("trial_rank"), "job_id", "objective"
    )
    return ranked_df.filter(col("trial_rank") <= count)


def warm_start_history(jobs_df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``tuning_id, job_id, origin, repeats_job_id`` for each run that was warm-started from other runs.

    Each run includes its own trials and its parents' completed trials. A run's own trial is a 'repeat' if its
    parsed hyperparameters equal those of an inherited trial, regardless of their JSON formatting.
    """
    hyperparameters = when(
        any_of(col(name).isNotNull() for name in schema.names), struct(*schema.names)
    )
    parsed_df = parse_hyperparameters(jobs_df.filter(_is_trial()), schema)
    trials_df = materialize(
        parsed_df.select(
            "tuning_id",
            "parent_tuning_id",
            "job_id",
            "status",
            hyperparameters.alias("settings"),
        )
    )

    warm_started_df = trials_df.filter(col("parent_tuning_id") != col("tuning_id"))
    lineage_df = warm_started_df.select("tuning_id", "parent_tuning_id").distinct()
    completed_df = trials_df.filter(_is_completed()).select(
        col("tuning_id").alias("parent_tuning_id"), "job_id", "settings"
    )
    inherited_df = skew_join(
        completed_df, lineage_df, ["parent_tuning_id"], ["job_id"], "inner"
    )
    inherited_configs_df = inherited_df.groupBy("tuning_id", "settings").agg(
        F.min("job_id").alias("repeats_job_id")
    )

    child_trials_df = skew_join(
        trials_df,
        lineage_df.select("tuning_id").distinct(),
        ["tuning_id"],
        ["job_id"],
        "inner",
    )
    origin = when(col("repeats_job_id").isNull(), "new").otherwise("repeat")
    joined_df = skew_join(
        child_trials_df, inherited_configs_df, ["tuning_id", "settings"], ["job_id"]
    )
    return joined_df.select(
        "tuning_id", "job_id", origin.alias("origin"), "repeats_job_id"
    ).unionByName(
        inherited_df.select("tuning_id", "job_id", lit("parent").alias("origin")),
        allowMissingColumns=True,
    )
