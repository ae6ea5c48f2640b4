"""Jobs that profile raw tables and prepare them for training."""

from pyspark.sql import DataFrame, SparkSession

from modelyard.jobs import inputs
from modelyard.models.base import save_and_reload
from modelyard.models.features import FeatureSpace, fit_dummy_encoder
from modelyard.operators import splits
from modelyard.operators.labels import deduplicate_requests
from modelyard.operators.profile import (
    approximate_profile,
    category_frequencies,
    profile,
)
from modelyard.plans.workspace import resolve_output_folder

N_SHARDS = 16
LEAKAGE_COLUMNS = (
    "duration",
    "emp_var_rate",
    "cons_price_idx",
    "cons_conf_idx",
    "euribor3m",
    "nr_employed",
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every contact column except the ID."""
    contacts = inputs.contacts(spark, data_dir).drop("contact_id")
    return profile(contacts, contacts.columns)


def profile_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate summary statistics for each endpoint's captured traffic using sketches."""
    captured = inputs.read_captured_predictions(spark, data_dir)
    requests = deduplicate_requests(
        captured, "endpoint", "score", "caller_id", "source_ip", "features.*"
    )
    columns = ["score", "caller_id", "source_ip", *inputs.CONTACT_FEATURES]
    return approximate_profile(
        requests, columns, ["score", *inputs.CONTACT_NUMBERS], by=["endpoint"]
    )


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical contact column with their frequencies."""
    return category_frequencies(
        inputs.contacts(spark, data_dir), [*inputs.CONTACT_TEXTS, "y"]
    )


def flag_never_contacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the contacts whose ``pdays`` is the sentinel value for "never contacted"."""
    flagged = inputs.with_contact_flags(inputs.contacts(spark, data_dir))
    return flagged.select("contact_id", "pdays", "no_previous_contact")


def flag_not_working(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the contacts who are students, retired or unemployed."""
    return inputs.with_contact_flags(inputs.contacts(spark, data_dir)).select(
        "contact_id", "job", "not_working"
    )


def drop_leaking_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the contact columns that are unknown before a call is made, to prevent data leakage."""
    return inputs.contacts(spark, data_dir).drop(*LEAKAGE_COLUMNS)


def label_and_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled contact as a label and a dense feature array for training, one-hot encoding categories."""
    feature_space = FeatureSpace.of(
        inputs.contacts(spark, data_dir), inputs.CONTACT_FEATURES
    )
    return inputs.labelled_contacts(spark, data_dir).select(
        "contact_id", "label", feature_space.dense().alias("features")
    )


def dummy_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a one-hot encoder on the contacts and apply the saved encoder to live traffic, counting unseen categories."""
    fitted = fit_dummy_encoder(inputs.contacts(spark, data_dir), inputs.CONTACT_TEXTS)
    encoder = save_and_reload(
        fitted, resolve_output_folder(spark, output_dir, "dummy-coder")
    )
    requests = inputs.read_captured_predictions(spark, data_dir).select(
        "request_id", "features.*"
    )
    return deduplicate_requests(
        requests,
        encoder.flag_text().alias("flags"),
        encoder.unseen_count().alias("n_unseen"),
    )


def weighted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contact independently to train, validation or test with 70/20/10 weights."""
    contact_ids = inputs.contacts(spark, data_dir).select("contact_id")
    return splits.weighted_split(
        contact_ids, "contact_id", splits.TRAIN_VALIDATION_TEST
    )


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 70% of the contacts to the training split."""
    return splits.exact_split(
        inputs.contacts(spark, data_dir).select("contact_id"),
        "contact_id",
        0.7,
        seed="exact",
    )


def holdout_complement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the contacts that the exact split did not assign to training."""
    train_ids = exact_split(spark, data_dir).filter(splits.in_split("train"))
    return splits.exclude_keys(
        inputs.contacts(spark, data_dir), train_ids, "contact_id"
    )


def shuffle_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle the contacts deterministically into 16 shards and write them partitioned by shard."""
    shuffled = splits.shuffle_into_shards(
        inputs.contacts(spark, data_dir), "contact_id", N_SHARDS, seed="shuffle"
    )
    output = resolve_output_folder(spark, output_dir, "shards")
    shards = output.write_table(
        "shards",
        shuffled.sortWithinPartitions("shard", "row_no"),
        partition_by=["shard"],
    )
    return shards.select("contact_id", "shard", "row_no")
