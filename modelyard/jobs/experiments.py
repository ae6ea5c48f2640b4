"""Analytics for historical training jobs, logs and tuning runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from modelyard.jobs.inputs import LOGGED_METRICS
from modelyard.operators import experiments
from modelyard.sources.tables import read_table

# Metric extraction regexes, as defined by the job owners.
METRIC_PATTERNS = {
    "mse": r"mse: ([0-9\.]+)",
    "gcv": r"gcv: ([0-9\.]+)",
    "validation-auc": r"validation-auc:([0-9\.]+)",
}
# Hyperparameter schemas: one with the types used in training, one with numbers as doubles for comparing trials.
TRAINING_SETTINGS = """
    target string, degree int, thresh double, prune boolean,
    num_round int, eta double, min_child_weight double, alpha double, max_depth int
"""
TUNED_SETTINGS = "thresh double, prune boolean, eta double, min_child_weight double, alpha double, max_depth double"


def _read_training_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_jobs")


def _read_training_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_logs")


def extract_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract metric values from log lines using the job owners' regex patterns."""
    return experiments.extract_metrics(
        _read_training_logs(spark, data_dir), METRIC_PATTERNS
    )


def typed_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job's hyperparameters into typed columns and flag validation errors that would prevent training."""
    schema = StructType.fromDDL(TRAINING_SETTINGS)
    is_missing_target = (col("algorithm") == "spline") & col("target").isNull()
    validation_error = when(~col("readable"), "bad_json").when(
        is_missing_target, "missing_target"
    )
    parsed_df = experiments.parse_hyperparameters(
        _read_training_jobs(spark, data_dir), schema
    )
    return parsed_df.select("job_id", *schema.names, validation_error.alias("problem"))


def tuning_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each trial with its hyperparameters, objective value and the best value so far in its tuning run."""
    schema = StructType.fromDDL(TUNED_SETTINGS)
    progress_df = experiments.compute_tuning_progress(
        _read_training_jobs(spark, data_dir), _read_training_logs(spark, data_dir)
    )
    trials_df = experiments.parse_hyperparameters(progress_df, schema)
    return trials_df.select(
        "job_id",
        "tuning_id",
        "status",
        *schema.names,
        "objective",
        "elapsed_seconds",
        "best_so_far",
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three completed trials per tuning run; the first is the deployment candidate."""
    return experiments.best_trials(
        _read_training_jobs(spark, data_dir),
        _read_training_logs(spark, data_dir),
        count=3,
    )


def training_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each job's metrics into a time series by elapsed minute."""
    return experiments.aggregate_metrics_by_minute(
        _read_training_jobs(spark, data_dir),
        _read_training_logs(spark, data_dir),
        LOGGED_METRICS,
    )


def experiment_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per job and metric for comparing jobs within an experiment."""
    summaries_df = experiments.summarize_metrics(
        _read_training_logs(spark, data_dir), LOGGED_METRICS
    )
    jobs_df = (
        _read_training_jobs(spark, data_dir).select("job_id", "experiment").dropna()
    )
    return summaries_df.join(jobs_df, "job_id").select(
        "job_id", "metric", "experiment", *summaries_df.columns[2:]
    )


def warm_start_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each warm-started run with its parents' trials and flag repeated hyperparameter configurations."""
    schema = StructType.fromDDL(f"degree double, {TUNED_SETTINGS}")
    return experiments.warm_start_history(_read_training_jobs(spark, data_dir), schema)
