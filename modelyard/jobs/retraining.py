"""Jobs that train new models on traffic captured from the live models."""

from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    struct,
    unix_seconds,
    when,
)

from modelyard.functions.flags import flag_equals
from modelyard.jobs import inputs
from modelyard.jobs.marketing import LOGISTIC_FEATURES, LOGISTIC_PENALTY
from modelyard.models.base import save_and_reload
from modelyard.models.boosting import BoostingData, BoostingSettings
from modelyard.models.features import FeatureSpace
from modelyard.models.grouped_linear import fit_linear_by
from modelyard.models.grouped_logistic import fit_logistic_by
from modelyard.models.store import ModelStore
from modelyard.models.wide_linear import fit_wide_linear
from modelyard.models.wide_logistic import fit_wide_logistic
from modelyard.operators.labels import (
    REQUEST_KEY,
    attach_labels,
    deduplicate_requests,
    has_valid_score,
    get_labelled_predictions,
)
from modelyard.operators.metrics import binary_quality
from modelyard.plans.parallel import run_concurrently
from modelyard.plans.workspace import resolve_output_folder

CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)
TRAFFIC_IDENTIFIERS = ("caller_id", "source_ip", "variant")
# Shrinks each level's coefficient towards 0, equivalent to adding ten requests that need no correction.
TRAFFIC_PENALTY = 10.0
# Corresponds to a prior that each level shifts the log-odds by about 0.5.
RECALIBRATION_PENALTY = 2.0
# Shrinks a caller's slope by half when its score variance equals this value.
CALLER_PENALTY = 0.05
# Lower bound applied to p and 1 - p to avoid log(0).
MIN_PROBABILITY = 1e-6
WEEK = timedelta(weeks=1)
DEMAND_FEATURES = ("last_week", "week_before", "idle_hours", "endpoint")
DEMAND_BOOSTING = BoostingSettings(
    "tweedie", num_round=60, max_depth=4, eta=0.4, min_improvement=0.002
)


def retrain_from_capture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit a logistic model per endpoint on pre-cutoff data and compare it with the live model on later traffic.

    Training excludes requests and labels that arrived at or after the cutoff. All endpoints share the same passes over
    the data. Models are saved to the ``models`` store, keyed by endpoint, and the ``fits`` table records convergence.
    """
    output = resolve_output_folder(spark, output_dir, "retraining")
    captured = inputs.read_captured_predictions(spark, data_dir)
    ground_truth = inputs.read_ground_truth(spark, data_dir)
    never_contacted = flag_equals(col("features.pdays"), inputs.NEVER_CONTACTED).alias(
        "no_previous_contact"
    )
    columns = "endpoint", "features.*", never_contacted

    train_requests = deduplicate_requests(
        captured.filter((col("ts") < cutoff) & (col("logged_at") < cutoff)), *columns
    )
    pre_cutoff = attach_labels(
        train_requests, ground_truth.filter(col("label_ts") < cutoff), "inner"
    )
    post_cutoff = get_labelled_predictions(
        captured.filter(col("ts") >= cutoff), ground_truth, *columns
    )
    train, test = run_concurrently(
        spark,
        lambda: output.write_table("train", pre_cutoff),
        lambda: output.write_table("test", post_cutoff),
    )
    fits = fit_logistic_by(
        train, "endpoint", "label", LOGISTIC_FEATURES, LOGISTIC_PENALTY, REQUEST_KEY
    )
    store = ModelStore(output / "models").write({}, fits)
    output.write_table(
        "fits",
        fits.select(col("route").alias("endpoint"), "n_rows", "converged", "passes"),
    )

    train_counts = train.groupBy("endpoint").agg(count("*").alias("n_train"))
    endpoints = (
        captured.select("endpoint").distinct().join(train_counts, "endpoint", "left")
    )
    comparison = endpoints.join(
        _compute_quality_metrics(store.score(test, "endpoint", REQUEST_KEY)),
        "endpoint",
        "left",
    )
    return output.write_table("comparison", comparison.fillna(0, ["n_train", "n_test"]))


def _compute_quality_metrics(scored: DataFrame) -> DataFrame:
    unpivoted = scored.selectExpr(
        "endpoint",
        "label",
        "stack(2, 'live', score, 'new', prediction) AS (model, score)",
    )
    metrics = binary_quality(
        unpivoted, col("label"), col("score"), ["endpoint", "model"]
    )
    aucs = [
        F.max(when(col("model") == name, col("auc"))).alias(f"{name}_auc")
        for name in ("live", "new")
    ]
    return metrics.groupBy("endpoint").agg(F.max("n_rows").alias("n_test"), *aucs)


@inputs.handle_empty_training_data("term string, n_rows bigint, coefficient double")
def traffic_effects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate caller, source IP and variant effects on the label with one ridge model, controlling for the live score.

    Every level gets a coefficient, regardless of frequency. The saved model scores raw requests, and ``fit.json``
    records convergence.
    """
    output = resolve_output_folder(spark, output_dir, "traffic-effects")
    labelled = get_labelled_predictions(
        inputs.read_captured_predictions(spark, data_dir),
        inputs.read_ground_truth(spark, data_dir),
        *TRAFFIC_IDENTIFIERS,
    )
    fitted = fit_wide_linear(
        labelled, "label", ["score"], TRAFFIC_IDENTIFIERS, TRAFFIC_PENALTY
    )
    model = save_and_reload(fitted, output)
    output.write_json(
        "fit.json",
        asdict(model.solution) | {"n_levels": model.levels.n_levels, "mse": model.mse},
    )
    return model.term_table(spark).select("term", "n_rows", "coefficient")


@inputs.handle_empty_training_data(
    "request_id bigint, label int, score double, recalibrated double"
)
def recalibrate_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Recalibrate the live score's log-odds by caller, source IP and variant, and evaluate on post-cutoff traffic.

    Fits one logistic regression on pre-cutoff data. Returns the labelled post-cutoff requests with both probabilities
    and writes their mean log losses to ``fit.json``. The result is empty if there are no pre-cutoff labels.
    """
    output = resolve_output_folder(spark, output_dir, "recalibration")
    captured = inputs.read_captured_predictions(spark, data_dir)
    ground_truth = inputs.read_ground_truth(spark, data_dir)
    log_odds = _log_probability(col("score")) - _log_probability(1 - col("score"))
    train = _get_labelled_predictions_before(
        captured, ground_truth, cutoff, *TRAFFIC_IDENTIFIERS
    ).withColumn("log_odds", log_odds)
    test = get_labelled_predictions(
        captured.filter(col("ts") >= cutoff), ground_truth, *TRAFFIC_IDENTIFIERS
    )

    fitted = fit_wide_logistic(
        train, "label", ["log_odds"], TRAFFIC_IDENTIFIERS, RECALIBRATION_PENALTY
    )
    model = save_and_reload(fitted, output)
    recalibrated = (col("prediction") if "1" in model.classes else lit(0.0)).alias(
        "recalibrated"
    )
    scored = model.transform(test.withColumn("log_odds", log_odds))
    scores = output.write_table(
        "scores", scored.select(REQUEST_KEY, "label", "score", recalibrated)
    )
    losses = [
        _log_loss(col(name)).alias(f"{name}_log_loss")
        for name in ("score", "recalibrated")
    ]
    report = {
        "converged": model.converged,
        "passes": model.passes,
        "n_levels": model.levels.n_levels,
    }
    output.write_json("fit.json", report | scores.agg(*losses).first().asDict())
    return scores


def caller_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Regress the residual on the live score per caller, save the models and apply them to post-cutoff requests.

    ``correction`` is an additive adjustment to the score. It is null for callers with no labels before the cutoff.
    """
    output = resolve_output_folder(spark, output_dir, "caller-corrections")
    captured = inputs.read_captured_predictions(spark, data_dir)
    train = _get_labelled_predictions_before(
        captured, inputs.read_ground_truth(spark, data_dir), cutoff, "caller_id"
    )
    residuals = train.withColumn("error", col("label") - col("score"))
    fits = fit_linear_by(residuals, "caller_id", "error", ["score"], CALLER_PENALTY)
    post_cutoff = deduplicate_requests(
        captured.filter((col("ts") >= cutoff) & has_valid_score()), "caller_id", "score"
    )
    scored = (
        ModelStore(output / "models")
        .write({}, fits)
        .score(post_cutoff, "caller_id", REQUEST_KEY)
    )
    return scored.select(*post_cutoff.columns, col("prediction").alias("correction"))


@inputs.handle_empty_training_data(
    "caller_id bigint, endpoint string, last_week bigint, forecast double, next_week bigint"
)
def forecast_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Forecast request counts per recently active caller and endpoint for the week starting at the cutoff.

    Trains boosted trees with Tweedie loss on the same windows shifted back one week, using only requests logged before
    the cutoff. ``next_week`` is the actual request count. Requests with a null caller are grouped as a single caller.
    """
    output = resolve_output_folder(spark, output_dir, "demand")
    keys = ["caller_id", "endpoint"]
    recent = inputs.read_captured_predictions(spark, data_dir).filter(
        col("ts").between(cutoff - 3 * WEEK, cutoff + WEEK)
    )
    requests = output.write_table(
        "requests", deduplicate_requests(recent, *keys, "ts", "logged_at")
    )
    pre_cutoff = requests.filter(col("logged_at") < cutoff)
    train = output.write_table(
        "train", _count_weekly_requests(pre_cutoff, keys, cutoff - WEEK)
    )
    feature_space = FeatureSpace.of(train, DEMAND_FEATURES)
    with BoostingData(
        train, None, col("next_week"), struct(*keys), feature_space
    ) as data:
        fitted = data.fit(DEMAND_BOOSTING, output / "rounds" if output_dir else None)
    scored = save_and_reload(fitted, output).transform(
        _count_weekly_requests(requests, keys, cutoff)
    )
    return scored.select(
        *keys, "last_week", col("prediction").alias("forecast"), "next_week"
    )


def _count_weekly_requests(
    requests: DataFrame, keys: list[str], as_of: datetime
) -> DataFrame:
    """Count requests per key in each of the two weeks before ``as_of`` and in the week after.

    The two historical counts include only requests logged before ``as_of``. Keys where both are zero are dropped.
    """
    ts = col("ts")
    is_available = greatest("ts", "logged_at") < as_of

    def in_week(offset: int) -> Column:
        return (ts >= as_of + offset * WEEK) & (ts < as_of + (offset + 1) * WEEK)

    counts = requests.groupBy(*keys).agg(
        count_if(is_available & in_week(-1)).alias("last_week"),
        count_if(is_available & in_week(-2)).alias("week_before"),
        (
            (as_of.timestamp() - unix_seconds(F.max(when(is_available, ts)))) / 3600
        ).alias("idle_hours"),
        count_if(in_week(0)).alias("next_week"),
    )
    return counts.filter("last_week + week_before > 0")


def _get_labelled_predictions_before(
    captured: DataFrame, ground_truth: DataFrame, cutoff: datetime, *columns: str
) -> DataFrame:
    pre_cutoff = captured.filter((col("ts") < cutoff) & (col("logged_at") < cutoff))
    return get_labelled_predictions(
        pre_cutoff, ground_truth.filter(col("label_ts") < cutoff), *columns
    )


def _log_probability(probability: Column) -> Column:
    return log(greatest(probability, lit(MIN_PROBABILITY)))


def _log_loss(probability: Column) -> Column:
    return -avg(
        _log_probability(
            when(col("label") == 1, probability).otherwise(1 - probability)
        )
    )
