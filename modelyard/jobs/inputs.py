"""What the jobs agree on about their input tables: features, labels, usable rows and the live model."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelyard.functions.flags import binary_label, flag_equals, flag_in
from modelyard.functions.numbers import all_finite
from modelyard.functions.vectors import is_valid_vector
from modelyard.models.base import NoRowsError
from modelyard.models.forms import LinearForm
from modelyard.models.variants import Scorecard, VariantModels
from modelyard.plans.copies import deduplicate
from modelyard.plans.folders import Folder
from modelyard.plans.sizing import create_local_dataframe
from modelyard.sources.files import FileStore, FolderStore, TableStore
from modelyard.sources.tables import read_table, read_table_stream

type Job = Callable[..., DataFrame]

CONTACT_FEATURES = (
    "age",
    "job",
    "marital",
    "education",
    "credit_default",
    "housing",
    "loan",
    "contact",
    "contact_month",
    "day_of_week",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
)
CONTACT_NUMBERS = ("age", "campaign", "pdays", "previous")
CONTACT_TEXTS = tuple(name for name in CONTACT_FEATURES if name not in CONTACT_NUMBERS)
CONTACT_FLAGS = ("no_previous_contact", "not_working")
# The value of pdays for somebody who was never called before, and the jobs that count as not working.
NEVER_CONTACTED = 999
NOT_WORKING = ("student", "retired", "unemployed")
# Explanations compare each contact with this one, whose text features are all unknown.
BASELINE_CONTACT = dict.fromkeys(CONTACT_FEATURES) | {
    "age": 40,
    "campaign": 2,
    "pdays": NEVER_CONTACTED,
    "previous": 0,
}
LIVE_VARIANT = "deposit-web-a"

PLANT_TARGET = "sepal_length"
PLANT_NUMBERS = ("sepal_width", "petal_length", "petal_width")
PLANT_FEATURES = (*PLANT_NUMBERS, "species")
MEASUREMENTS = (PLANT_TARGET, *PLANT_NUMBERS)

DIMENSIONS = 100
SPLINE_ENDPOINT = "flower-spline"
VECTOR_ENDPOINT = "word-vectors"
LOGGED_METRICS = ("mse", "gcv", "train-auc", "validation-auc")


def handle_empty_training_data(
    schema: str, answers_for: Job | None = None
) -> Callable[[Job], Job]:
    """Let a job that fits a model return an empty table, instead of failing, when there is nothing to fit on.

    A job that owes an answer to each row of ``answers_for(spark, data_dir)`` still fails if there are such rows.
    """

    def decorate(job: Job) -> Job:
        @functools.wraps(job)
        def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
            try:
                return job(spark, data_dir, *args, **kwargs)
            except NoRowsError as error:
                if answers_for and not answers_for(spark, data_dir).isEmpty():
                    raise
                logging.getLogger(job.__module__).warning(
                    "%s has no result: %s", job.__name__, error
                )
                return create_local_dataframe(spark, [], schema)

        return run

    return decorate


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_contacts")


def with_label(rows: DataFrame) -> DataFrame:
    """Add ``label``: 1 if the contact accepted the offer, 0 if not, and null for any other spelling of ``y``."""
    return rows.withColumn("label", binary_label(col("y"), "yes", "no"))


def labelled_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(contacts(spark, data_dir).filter(col("y").isin("yes", "no")))


def with_contact_flags(rows: DataFrame) -> DataFrame:
    flags = flag_equals(col("pdays"), NEVER_CONTACTED), flag_in(col("job"), NOT_WORKING)
    return rows.withColumns(dict(zip(CONTACT_FLAGS, flags)))


def plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flower_measurements")


def read_measured_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The specimens whose four measurements are all finite."""
    return plants(spark, data_dir).filter(all_finite(MEASUREMENTS))


def read_labelled_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fully measured specimens of a known species."""
    return read_measured_plants(spark, data_dir).filter(col("species").isNotNull())


def read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors").filter(
        is_valid_vector(col("vector"), DIMENSIONS)
    )


def read_captured_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "captured_predictions")


def read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ground_truth")


def read_raw_requests(
    spark: SparkSession, data_dir: str, endpoint: str, content_type: str | None = None
) -> DataFrame:
    """One endpoint's logged calls, or only those of one content type, without retries."""
    calls = read_table(spark, data_dir, "scoring_requests").filter(
        col("endpoint") == endpoint
    )
    if content_type is not None:
        calls = calls.filter(col("content_type") == content_type)
    return deduplicate(calls.drop("endpoint"), ["invocation_id"])


def stream_plant_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream of calls that ask for a sepal length."""
    return read_table_stream(spark, data_dir, "scoring_requests").filter(
        col("endpoint") == SPLINE_ENDPOINT
    )


def stored_files(spark: SparkSession, data_dir: str) -> FileStore:
    """The real files below the folder ``stored_files`` if there is one, and else the table of that name."""
    if Folder(spark, data_dir).has("stored_files"):
        return FolderStore(Folder(spark, data_dir) / "stored_files")
    return TableStore(read_table(spark, data_dir, "stored_files"))


def load_variant_models(spark: SparkSession, data_dir: str) -> VariantModels:
    return VariantModels(
        read_table(spark, data_dir, "model_variants"), CONTACT_FEATURES
    )


def load_live_model(
    spark: SparkSession, data_dir: str, rows: DataFrame
) -> tuple[Scorecard, DataFrame]:
    """The live variant and the rows that it scores: all of them, or none while no such variant is deployed."""
    model = load_variant_models(spark, data_dir).scorecard(
        LIVE_VARIANT, CONTACT_NUMBERS
    )
    return (
        (model, rows)
        if model
        else (Scorecard(LinearForm(0.0, {}, {})), rows.filter(lit(False)))
    )
