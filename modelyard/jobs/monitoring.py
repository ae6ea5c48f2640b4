"""Baselines from the training data, and scheduled checks of live traffic against them.

The monitors write one report per day or week. A rerun overwrites the reports for the periods it covers, which
picks up late-arriving requests and corrected labels. A scheduled run passes ``since`` to read incrementally
from the start of that date's week, leaving older reports unchanged. Baselines are computed from the contacts
on the first run and loaded from the output folder on later runs.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when
from pyspark.sql.types import StructType

from modelyard.functions.flags import threshold_label
from modelyard.functions.numbers import round_for_comparison
from modelyard.functions.periods import utc_date, utc_week
from modelyard.jobs import inputs
from modelyard.jobs.explanations import global_importance
from modelyard.jobs.inputs import CONTACT_FEATURES
from modelyard.operators import monitoring, shapley
from modelyard.operators.bias import compute_bias_metrics
from modelyard.operators.error_limits import (
    check_errors,
    compute_daily_errors,
    compute_error_limits,
)
from modelyard.operators.labels import (
    attach_labels,
    deduplicate_requests,
    has_valid_score,
    get_labelled_predictions,
)
from modelyard.operators.metrics import binary_quality
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.workspace import materialize, resolve_output_folder
from modelyard.sources.incremental import write_period_reports
from modelyard.sources.payloads import JSON, schema_breaches
from modelyard.sources.tables import PLANT_FEATURE_SCHEMA

MAX_DRIFT_DISTANCE = 0.1
MIN_AUC = 0.8
BASELINE_DAYS = 7
MAX_RMSE_RISE = 1.1
MAX_GAP_CHANGE = 0.05
MIN_NDCG = 0.9
WATCHED_MARITAL_STATUS = "single"


def _read_traffic(spark: SparkSession, data_dir: str, since: date | None) -> DataFrame:
    requests = inputs.read_captured_predictions(spark, data_dir)
    if since is None:
        return requests
    return requests.filter(
        col("ts") >= datetime.combine(since - timedelta(since.weekday()), time(), UTC)
    )


def baseline_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save baseline counts, moments and histogram bins for every training feature."""
    statistics = monitoring.compute_baseline_statistics(
        inputs.contacts(spark, data_dir), CONTACT_FEATURES
    )
    saved_statistics = resolve_output_folder(spark, output_dir, "baseline").write_table(
        "statistics", statistics
    )
    return saved_statistics.drop("lower_edge", "upper_edge")


def suggest_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer type, completeness, sign and allowed-value constraints from the contacts and save them for editing."""
    output = resolve_output_folder(spark, output_dir, "constraints")
    features_df = inputs.contacts(spark, data_dir).drop("contact_id", "y")
    monitoring.save_constraints(
        monitoring.suggest_constraints(features_df, features_df.columns), output
    )
    return monitoring.load_constraints(output)


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Return constraint violations per endpoint and day. The saved reports also include the checks that passed."""
    output = resolve_output_folder(spark, output_dir, "data-quality")
    constraints = monitoring.load_or_suggest_constraints(
        output, inputs.contacts(spark, data_dir), CONTACT_FEATURES
    )
    day = utc_date(col("ts")).alias("report_date")
    requests = _read_traffic(spark, data_dir, since).select(
        "request_id", "endpoint", day, "features.*"
    )
    checks = monitoring.check_constraints(
        requests, constraints, by=["endpoint", "report_date"], key="request_id"
    )
    reports = write_period_reports(
        checks.withColumnRenamed("n_rows", "n_requests"),
        output,
        "reports",
        "report_date",
    )
    return reports.filter("violated").drop("violated")


def payload_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing columns, extra columns and type mismatches per day in the spline endpoint's JSON requests."""
    requests = inputs.read_raw_requests(
        spark, data_dir, inputs.SPLINE_ENDPOINT, content_type=JSON
    )
    dated_requests = repartition_if_small(requests, "invocation_id").withColumn(
        "report_date", utc_date(col("ts"))
    )
    violations = schema_breaches(
        dated_requests,
        ["invocation_id", "report_date"],
        StructType.fromDDL(PLANT_FEATURE_SCHEMA),
    )
    return violations.groupBy("report_date", "column_name", "rule_name").agg(
        F.sum("n_rows").alias("n_rows"), count("*").alias("n_requests")
    )


def distribution_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Measure each feature's weekly distribution drift from the saved baseline, computing the baseline if missing."""
    output = resolve_output_folder(spark, output_dir, "data-drift")
    if not output.has_table("statistics"):
        baseline_statistics(spark, data_dir, output.path)
    week = utc_week(col("ts")).alias("week_start")
    requests = deduplicate_requests(
        _read_traffic(spark, data_dir, since), "endpoint", week, "features.*"
    )
    drift = monitoring.distribution_drift(
        requests,
        CONTACT_FEATURES,
        output.read_table("statistics"),
        ["endpoint", "week_start"],
        MAX_DRIFT_DISTANCE,
    )
    return write_period_reports(drift, output, "reports", "week_start")


def model_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Evaluate predictions per endpoint and day against the available ground truth, and flag low AUC."""
    day = utc_date(col("ts")).alias("report_date")
    score = when(has_valid_score(), col("score")).alias("score")
    predictions = deduplicate_requests(
        _read_traffic(spark, data_dir, since), "endpoint", day, score
    )
    requests = attach_labels(predictions, inputs.read_ground_truth(spark, data_dir))
    report = binary_quality(
        requests, col("label"), col("score"), by=["endpoint", "report_date"]
    ).select(
        "endpoint",
        "report_date",
        col("n_rows").alias("n_requests"),
        (col("n_positive") + col("n_negative")).alias("n_labelled"),
        "accuracy",
        "precision_score",
        "recall_score",
        "f1",
        "auc",
        (round_for_comparison(col("auc")) < MIN_AUC).eqNullSafe(True).alias("violated"),
    )
    return write_period_reports(
        report,
        resolve_output_folder(spark, output_dir, "model-quality"),
        "reports",
        "report_date",
    )


def regression_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily regression metrics on the scores and flag RMSE over 10% above the endpoint's first-week baseline.

    Late-arriving labels can also change the baseline week, so the thresholds are recomputed on every run.
    """
    output = resolve_output_folder(spark, output_dir, "regression-quality")
    day = utc_date(col("ts")).alias("report_date")
    labelled = get_labelled_predictions(
        inputs.read_captured_predictions(spark, data_dir),
        inputs.read_ground_truth(spark, data_dir),
        "endpoint",
        day,
    )
    daily_errors = materialize(
        compute_daily_errors(
            labelled, col("label"), col("score"), "endpoint", "report_date"
        )
    )
    limits = output.write_table(
        "limits",
        compute_error_limits(
            daily_errors, "endpoint", "report_date", BASELINE_DAYS, MAX_RMSE_RISE
        ),
    )
    return write_period_reports(
        check_errors(daily_errors, limits, "endpoint"), output, "reports", "report_date"
    )


def bias_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Flag weeks in which an endpoint's prediction gap for marital status "single" drifts from its first-week value."""
    output = resolve_output_folder(spark, output_dir, "bias-drift")
    week = utc_week(col("ts")).alias("week_start")
    in_protected_group = (col("features.marital") == WATCHED_MARITAL_STATUS).alias(
        "watched"
    )
    scored = _read_traffic(spark, data_dir, since).filter(has_valid_score())
    requests = deduplicate_requests(
        scored,
        "endpoint",
        week,
        in_protected_group,
        threshold_label(col("score")).alias("predicted"),
    )
    labelled = attach_labels(requests, inputs.read_ground_truth(spark, data_dir))
    weekly_metrics = materialize(
        compute_bias_metrics(
            labelled,
            col("watched"),
            col("label"),
            col("predicted"),
            by=["endpoint", "week_start"],
        )
    )

    all_metrics = weekly_metrics
    if since is not None and output.has("reports"):
        historical_metrics = output.read_table("reports", weekly_metrics.schema).join(
            weekly_metrics, ["endpoint", "week_start"], "left_anti"
        )
        all_metrics = weekly_metrics.unionByName(historical_metrics)
    baselines = all_metrics.groupBy("endpoint").agg(
        min_by("prediction_gap", "week_start").alias("baseline_gap")
    )
    ranges = output.write_table(
        "baseline_ranges", baselines.withColumn("allowed_change", lit(MAX_GAP_CHANGE))
    )
    gap_change = round_for_comparison(
        F.abs(col("prediction_gap") - col("baseline_gap"))
    )
    report = weekly_metrics.join(ranges, "endpoint").withColumn(
        "violated", (gap_change > col("allowed_change")).eqNullSafe(True)
    )
    return write_period_reports(
        report.drop("allowed_change"), output, "reports", "week_start"
    )


def attribution_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Flag weeks in which a variant's feature importance ranking drifts from its training baseline."""
    output = resolve_output_folder(spark, output_dir, "attribution-drift")
    has_baseline = output.has_table("importances")
    baseline = (
        output.read_table("importances")
        if has_baseline
        else global_importance(spark, data_dir, output.path)
    )
    week = utc_week(col("ts")).alias("week_start")
    requests = deduplicate_requests(
        _read_traffic(spark, data_dir, since), "variant", week, "features.*"
    )
    attributions = inputs.load_variant_models(spark, data_dir).attributions(
        requests, "request_id", inputs.BASELINE_CONTACT
    )
    live_importance = shapley.global_importance(
        attributions, CONTACT_FEATURES, by=["variant", "week_start"]
    )
    report = monitoring.attribution_drift(
        live_importance, baseline, "variant", ["week_start", "n_rows"], MIN_NDCG
    )
    return write_period_reports(
        report.withColumnRenamed("n_rows", "n_requests"),
        output,
        "reports",
        "week_start",
    )
