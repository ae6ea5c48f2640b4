"""Input tables for the built-in jobs. Each is a file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

CONTACT_FEATURE_SCHEMA = """
    age int, job string, marital string, education string, credit_default string, housing string, loan string,
    contact string, contact_month string, day_of_week string, campaign int, pdays int, previous int, poutcome string
"""
CALL_SCHEMA = """
    age int, job string, marital string, education string, credit_default string, housing string, loan string,
    contact string, contact_month string, day_of_week string, duration int, campaign int, pdays int, previous int,
    poutcome string, emp_var_rate double, cons_price_idx double, cons_conf_idx double, euribor3m double,
    nr_employed double, y string
"""
PLANT_FEATURE_SCHEMA = (
    "sepal_width double, petal_length double, petal_width double, species string"
)
PLANT_SCHEMA = f"sepal_length double, {PLANT_FEATURE_SCHEMA}"

SCHEMAS = {
    "campaign_contacts": f"contact_id bigint, {CALL_SCHEMA}",
    "flower_measurements": f"specimen_id bigint, {PLANT_SCHEMA}",
    "corpus_lines": "line_id bigint, text string",
    "word_vectors": "word_id bigint, word string, vector array<float>",
    "rated_pairs": "rating_id bigint, word_a string, word_b string, rating double",
    "captured_predictions": f"""
        request_id bigint, ts timestamp, logged_at timestamp, endpoint string, variant string, caller_id bigint,
        source_ip string, features struct<{CONTACT_FEATURE_SCHEMA}>, score double
    """,
    "ground_truth": "request_id bigint, label_ts timestamp, label int",
    "model_variants": """
        variant string, endpoint string, traffic_weight int, intercept double,
        terms array<struct<feature string, category string, weight double>>
    """,
    "scoring_requests": "invocation_id bigint, ts timestamp, endpoint string, content_type string, body string",
    "training_jobs": """
        job_id bigint, tuning_id bigint, parent_tuning_id bigint, experiment string, algorithm string,
        objective_metric string, objective_type string, hyperparameters string, status string,
        started_at timestamp, ended_at timestamp
    """,
    "training_logs": "job_id bigint, line_no int, ts timestamp, message string",
    "stored_files": "file_id bigint, path string, modified_at timestamp, content binary",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the table as a file stream, oldest files first. A large backlog is split across several micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream source requires a directory or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
