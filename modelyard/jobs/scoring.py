"""Batch scoring jobs that apply saved models to tables, files and replayed traffic."""

import json
from dataclasses import asdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from modelyard.functions.flags import threshold_label
from modelyard.functions.numbers import round_for_comparison
from modelyard.jobs import inputs
from modelyard.jobs.inputs import CONTACT_FEATURES, CONTACT_NUMBERS
from modelyard.models.custom import score_with_stored_model
from modelyard.operators.batch_transform import transform_files
from modelyard.operators.labels import attach_labels, deduplicate_requests
from modelyard.operators.metrics import regression_report
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.workspace import resolve_output_folder
from modelyard.sources.json_records import read_json_lines, parse_json_records


def score_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every contact with the live model in the scan stage, without a shuffle or a Python worker."""
    model, contacts = inputs.load_live_model(
        spark, data_dir, inputs.contacts(spark, data_dir)
    )
    return model.transform(contacts).select(
        "contact_id", "y", "probability", "predicted"
    )


def batch_transform_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every JSON Lines file of contact records with the live model, writing one output per input."""
    model, records = inputs.load_live_model(
        spark,
        data_dir,
        read_json_lines(inputs.stored_files(spark, data_dir), "records/"),
    )
    fields = [
        StructField(name, DoubleType() if name in CONTACT_NUMBERS else StringType())
        for name in CONTACT_FEATURES
    ]

    def score_records(df: DataFrame) -> DataFrame:
        scored = model.transform(parse_json_records(df, StructType(fields)))
        return scored.withColumnRenamed("probability", "prediction")

    return transform_files(
        records,
        score_records,
        resolve_output_folder(spark, output_dir, "transformed-files"),
    ).select(
        "file_id",
        col("record_no").alias("line_no"),
        when(col("malformed"), "rejected").otherwise("scored").alias("status"),
        col("prediction").alias("probability"),
    )


def _predict_with_pandas(model: dict, batch: pd.DataFrame) -> pd.Series:
    log_odds = pd.Series(model["intercept"], batch.index, float)
    for name, slope in model["slopes"].items():
        log_odds += slope * batch[name].astype(float).fillna(0)
    for name, offsets in model["offsets"].items():
        log_odds += batch[name].map(offsets).astype(float).fillna(0)
    return np.exp(-np.logaddexp(0, -log_odds))


def external_model_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all contacts from a model file using the framework-agnostic ``load`` and ``predict`` interface."""
    output = resolve_output_folder(spark, output_dir, "external-scores")
    model, contacts = inputs.load_live_model(
        spark,
        data_dir,
        repartition_if_small(inputs.contacts(spark, data_dir), "contact_id"),
    )
    output.write_json("model.json", asdict(model.form))
    scored = score_with_stored_model(
        contacts,
        (output / "model.json").uri,
        json.loads,
        _predict_with_pandas,
        CONTACT_FEATURES,
        "probability",
    )
    predicted = threshold_label(round_for_comparison(col("probability"))).alias(
        "predicted"
    )
    return output.write_table(
        "scores", scored.select("contact_id", "y", "probability", predicted)
    )


def multi_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each captured request with the next release of the variant that served it."""
    requests = inputs.read_captured_predictions(spark, data_dir).select(
        "request_id", "variant", "features.*"
    )
    # Score before deduplicating so the shuffle moves a single score instead of all feature columns.
    scored = inputs.load_variant_models(spark, data_dir).score(requests, "request_id")
    scores = deduplicate_requests(scored, "variant", "probability")
    status = when(col("probability").isNull(), "no_model").otherwise("scored")
    return scores.select("request_id", "variant", status.alias("status"), "probability")


def variant_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay captured traffic across each endpoint's variants by traffic weight and compare their error metrics."""
    models = inputs.load_variant_models(spark, data_dir)
    requests = inputs.read_captured_predictions(spark, data_dir).select(
        "request_id", "endpoint", "features.*"
    )
    replayed = models.score(
        models.route(requests, "request_id", seed="variant"), "request_id"
    )
    labelled = attach_labels(
        deduplicate_requests(replayed, "variant", "probability"),
        inputs.read_ground_truth(spark, data_dir),
    )
    metrics = regression_report(
        labelled, col("label"), col("probability"), by=["variant"]
    )
    return (
        models.live_variants()
        .join(metrics, "variant", "left")
        .select(
            "variant",
            "endpoint",
            coalesce("n_rows", lit(0)).alias("n_requests"),
            coalesce("n_judged", lit(0)).alias("n_labelled"),
            "mae",
            "mse",
            "rmse",
        )
    )
