"""Jobs that model pairs: word similarity ratings, and callers with their source IP addresses."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from modelyard.functions.columns import all_of
from modelyard.functions.draws import hash_uniform
from modelyard.functions.flags import threshold_label
from modelyard.functions.numbers import is_finite
from modelyard.jobs import inputs
from modelyard.models.base import NoRowsError, save_and_reload
from modelyard.models.interactions import InteractionSettings, fit_interactions
from modelyard.models.pairs import (
    fit_factorization_machine,
    fit_pair_anomaly,
    fit_pair_embeddings,
)
from modelyard.operators.labels import deduplicate_requests
from modelyard.operators.metrics import regression_report
from modelyard.operators.splits import TRAIN_TEST, in_split, weighted_split
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.workspace import materialize_as_parquet, resolve_output_folder
from modelyard.sources.tables import read_table

# Word pairs rated at or above this threshold are labelled similar.
SIMILARITY_THRESHOLD = 5
WORD_PAIR_COLUMNS = ("word_a", "word_b")
# Fraction of the vocabulary available for training when evaluating on unseen words.
TRAIN_WORD_FRACTION = 0.85


def _split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "rated_pairs")
    valid_ratings = ratings.dropna(subset=["word_a", "word_b"]).filter(
        is_finite(col("rating"))
    )
    return weighted_split(valid_ratings, "rating_id", TRAIN_TEST)


def factorization_machines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a factorization machine to predict whether two words are rated as similar."""
    ratings = _split_ratings(spark, data_dir).withColumn(
        "label", threshold_label(col("rating"), SIMILARITY_THRESHOLD)
    )
    fitted = fit_factorization_machine(
        ratings.filter(in_split("train")), "word_a", "word_b", "label"
    )
    output = resolve_output_folder(spark, output_dir, "factorization-machine")
    model = save_and_reload(fitted, output)
    output.write_json("fit.json", asdict(model.convergence))
    return model.transform(ratings).select("rating_id", "split", "label", "score")


def rate_unseen_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict word-pair ratings using stored word vectors as side features, so unseen words can also be scored.

    The test split contains every rating involving a held-out word. Missing or incomplete vectors count as all zeros.
    """
    is_train_pair = all_of(
        hash_uniform(42, col(word_col)) < TRAIN_WORD_FRACTION
        for word_col in WORD_PAIR_COLUMNS
    )
    ratings = repartition_if_small(_split_ratings(spark, data_dir), "rating_id")
    ratings = ratings.withColumn(
        "split", when(is_train_pair, "train").otherwise("test")
    )
    vectors = materialize_as_parquet(
        inputs.read_valid_vectors(spark, data_dir).select("word", "vector")
    )
    side_features = dict.fromkeys(WORD_PAIR_COLUMNS, vectors)
    output = resolve_output_folder(spark, output_dir, "rating-model")
    train_df = ratings.filter(in_split("train"))
    try:
        fitted = fit_interactions(
            train_df,
            "rating",
            WORD_PAIR_COLUMNS,
            InteractionSettings("squared"),
            side_features,
        )
        output.write_json("fit.json", asdict(fitted.minimum))
        scored = save_and_reload(fitted, output).transform(ratings)
    except NoRowsError:
        scored = ratings.withColumn("prediction", lit(None).cast("double"))
    return scored.select(
        "rating_id", "split", col("rating").alias("actual"), "prediction"
    )


def pair_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn left and right word embeddings whose dot products predict ratings, and report the test error."""
    output = resolve_output_folder(spark, output_dir, "pair-embeddings")
    ratings = _split_ratings(spark, data_dir)
    model = save_and_reload(
        fit_pair_embeddings(
            ratings.filter(in_split("train")), "word_a", "word_b", "rating"
        ),
        output,
    )
    output.write_json("fit.json", asdict(model.convergence))
    report = regression_report(
        model.transform(ratings.filter(in_split("test"))),
        col("rating"),
        col("prediction"),
    )
    output.write_json("test_report.json", report.first().asDict())
    left, right = (
        table.withColumn("side", lit(side)) for side, table in model.vectors.items()
    )
    return left.unionByName(right).select(
        "side",
        col("name").alias("word"),
        col("n_rows").alias("n_ratings"),
        col("vector").cast("array<float>"),
    )


def entity_address_anomaly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute an anomaly score for each observed (caller, source IP) pair from co-occurrence patterns."""
    unique_requests = deduplicate_requests(
        inputs.read_captured_predictions(spark, data_dir), "caller_id", "source_ip"
    )
    requests = materialize_as_parquet(unique_requests.dropna().drop("request_id"))
    fitted = fit_pair_anomaly(requests, "caller_id", "source_ip")
    model = save_and_reload(
        fitted, resolve_output_folder(spark, output_dir, "address-anomalies")
    )
    return model.transform(
        requests.groupBy("caller_id", "source_ip").agg(count("*").alias("n_requests"))
    )
