"""Jobs that read and write the file formats and request payloads used in training and serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    size,
    transform,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from modelyard.functions.numbers import finite_or_null, is_finite
from modelyard.functions.text import format_csv_number
from modelyard.jobs import inputs
from modelyard.models.features import FeatureSpace
from modelyard.operators.splits import TRAIN_VALIDATION_TEST, weighted_split
from modelyard.plans.parallel import run_concurrently
from modelyard.plans.sizing import repartition_if_small
from modelyard.plans.workspace import materialize_as_parquet, resolve_output_folder
from modelyard.sources.archives import (
    ARCHIVE_SUFFIXES,
    ArchiveStore,
    read_archives,
    write_archives,
)
from modelyard.sources.channels import (
    read_channel,
    read_channels,
    read_label_first,
    write_channels,
    write_label_first,
)
from modelyard.sources.corpus import token_sequences
from modelyard.sources.delimited import infer_columns, read_delimited, stack_by_name
from modelyard.sources.files import read_binary_files
from modelyard.sources.json_records import read_json_dataset, write_json_lines
from modelyard.sources.libsvm import (
    format_libsvm_entries,
    format_libsvm_line,
    read_libsvm,
)
from modelyard.sources.payloads import (
    encode_requests,
    expand_requests,
    parse_table_requests,
)
from modelyard.sources.records import read_records, write_records
from modelyard.sources.tables import (
    CALL_SCHEMA,
    CONTACT_FEATURE_SCHEMA,
    PLANT_FEATURE_SCHEMA,
    PLANT_SCHEMA,
    read_table,
)
from modelyard.sources.tensors import read_tensor_shards, write_tensor_shards
from modelyard.sources.vector_text import read_vector_text

# The column name that identifies a header row in uploaded call files, and their aliases for two schema columns.
CALL_HEADER_MARKER = "age"
CALL_ALIASES = {"default": "credit_default", "month": "contact_month"}
SPARSE_FEATURES = 1000
ROWS_PER_REQUEST = 100


def _read_uploaded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    store = inputs.stored_files(spark, data_dir)
    schema = StructType.fromDDL(CALL_SCHEMA)
    return read_delimited(store, "marketing/", schema, CALL_HEADER_MARKER, CALL_ALIASES)


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded call files of any CSV dialect into one typed table, stored with the raw text of malformed lines."""
    output = resolve_output_folder(spark, output_dir, "calls")
    return output.write_table("calls", _read_uploaded_calls(spark, data_dir)).drop(
        "raw_line"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the delimiter, column names and column types of each uploaded call file."""
    return infer_columns(
        inputs.stored_files(spark, data_dir), "marketing/", CALL_HEADER_MARKER
    )


def archive_table_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the uploaded call files, read the archives directly into one table and profile each column."""
    output = resolve_output_folder(spark, output_dir, "archived-calls")
    write_archives(
        inputs.stored_files(spark, data_dir).files("marketing/", [".csv"]),
        output / "archives",
    )
    store = ArchiveStore.of(read_binary_files(output / "archives", ARCHIVE_SUFFIXES))
    scan, profile_df = stack_by_name(store, "marketing/", CALL_HEADER_MARKER)
    run_concurrently(
        spark,
        lambda: output.write_table("calls", scan.set_aside_in(output)),
        lambda: output.write_table("unreadable", store.rejected),
    )
    return profile_df.drop("column_no")


def all_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the contacts table with the well-formed rows of the uploaded call files, keeping duplicates."""
    columns = StructType.fromDDL(CALL_SCHEMA).names
    uploaded_df = _read_uploaded_calls(spark, data_dir).filter(~col("malformed"))
    return (
        inputs.contacts(spark, data_dir)
        .select(*columns)
        .union(uploaded_df.select(*columns))
    )


def channel_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each split of the contacts to its own CSV folder in one pass, and read them back unchanged."""
    output = resolve_output_folder(spark, output_dir, "contact-channels")
    df = weighted_split(
        repartition_if_small(inputs.contacts(spark, data_dir), "contact_id"),
        "contact_id",
        TRAIN_VALIDATION_TEST,
    )
    write_channels(df, output, "channels")
    return read_channel(output, "channels", df.schema)


def label_first_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the plants as a headerless CSV channel with sepal length first, and read it back as training input."""
    output = resolve_output_folder(spark, output_dir, "label-first")
    line = concat_ws(
        ",",
        *[format_csv_number(finite_or_null(col(name))) for name in inputs.MEASUREMENTS]
    )
    plants_df = inputs.plants(spark, data_dir).filter(
        is_finite(col(inputs.PLANT_TARGET))
    )
    lines_df = plants_df.select(lit("train").alias("split"), line.alias("line"))
    write_label_first(lines_df, output, ["train"], inputs.PLANT_NUMBERS)
    features = [
        col("features")[index].alias(name)
        for index, name in enumerate(output.read_json("features.json"))
    ]
    return read_label_first(output, "train").select("label", *features)


def channel_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the plant files of all channels by column position."""
    scan = read_channels(
        inputs.stored_files(spark, data_dir),
        "flowers/",
        StructType.fromDDL(PLANT_SCHEMA),
    )
    return scan.set_aside_in(resolve_output_folder(spark, output_dir, "channels"))


def archive_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the text files in all archives, returning one row per line."""
    scan = read_archives(inputs.stored_files(spark, data_dir))
    lines_df = scan.set_aside_in(resolve_output_folder(spark, output_dir, "archives"))
    return lines_df.withColumn("line_no", col("line_no").cast("int"))


def text_corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the corpus into sequences of at most 1,000 tokens."""
    sequences_df = token_sequences(
        read_table(spark, data_dir, "corpus_lines"), ["line_id"], "text"
    )
    return sequences_df.select(
        "line_id",
        "sequence_no",
        size("tokens").alias("n_tokens"),
        array_join("tokens", " ").alias("tokens"),
    )


def word_vectors_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read word vector text files."""
    scan = read_vector_text(
        inputs.stored_files(spark, data_dir).lines("vectors/", [".txt"]),
        inputs.DIMENSIONS,
    )
    return scan.set_aside_in(resolve_output_folder(spark, output_dir, "vector-files"))


def json_dataset_io(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine JSON and JSON Lines contacts into one JSON Lines dataset, and return it with the malformed records."""
    output = resolve_output_folder(spark, output_dir, "json-records")
    schema = StructType.fromDDL(CONTACT_FEATURE_SCHEMA)
    parsed_df = read_json_dataset(
        inputs.stored_files(spark, data_dir), "records/", schema
    )
    df = materialize_as_parquet(
        parsed_df.withColumn("text", when(col("malformed"), col("text")))
    )
    metadata_cols = ["file_id", "record_no", "malformed"]
    valid_df = write_json_lines(
        df.filter(~col("malformed")).select(*metadata_cols, *schema.names),
        output,
        "dataset",
    )
    rejected_df = output.write_table(
        "rejected", df.filter("malformed").select(*metadata_cols, "path", "text")
    )
    return valid_df.unionByName(
        rejected_df.select(*metadata_cols), allowMissingColumns=True
    )


def libsvm_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read and validate the LIBSVM files."""
    scan = read_libsvm(
        inputs.stored_files(spark, data_dir).lines("sparse/", [".libsvm"]),
        SPARSE_FEATURES,
    )
    return scan.set_aside_in(resolve_output_folder(spark, output_dir, "sparse-files"))


def libsvm_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the labelled contacts and export them in LIBSVM format, with an index-to-feature mapping."""
    output = resolve_output_folder(spark, output_dir, "sparse-contacts")
    feature_space = FeatureSpace.of(
        inputs.contacts(spark, data_dir), inputs.CONTACT_FEATURES
    )
    entries = format_libsvm_entries(
        (index + 1, value) for index, value in feature_space.sparse_pairs()
    )
    df = repartition_if_small(
        inputs.labelled_contacts(spark, data_dir), "contact_id"
    ).withColumn("entries", entries)
    line = format_libsvm_line(col("label"), col("entries"))
    lines_df = df.select(
        "contact_id", size("entries").alias("n_entries"), line.alias("line")
    )
    exported_df = output.write_table("contacts", lines_df)
    output.write_lines("lines", exported_df.select("line"))
    output.write_json("features.json", dict(enumerate(feature_space.names, start=1)))
    return exported_df


def libsvm_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the valid LIBSVM lines as one dataset, and read it back with Spark's strict built-in reader."""
    output = resolve_output_folder(spark, output_dir, "sparse-dataset")
    entries = zip_with(
        "indices", "entries", lambda index, value: concat_ws(":", index, value)
    )
    output.write_lines(
        "lines",
        libsvm_scan(spark, data_dir, output.path).select(
            format_libsvm_line(col("label"), entries)
        ),
    )
    libsvm_df = spark.read.format("libsvm").load(
        output.path_of("lines"), numFeatures=SPARSE_FEATURES
    )
    vector = unwrap_udt("features")
    indices = transform(vector["indices"], lambda index: index + 1)
    return libsvm_df.select(
        "label", indices.alias("indices"), vector["values"].alias("entries")
    )


def tensor_shard_io(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the word vectors as ``.npy`` shards and read them back."""
    output = resolve_output_folder(spark, output_dir, "tensor-shards")
    vectors_df = read_table(spark, data_dir, "word_vectors")
    rejected_df = write_tensor_shards(
        vectors_df, "word_id", "vector", inputs.DIMENSIONS, output / "shards"
    )
    output.write_table("rejected", rejected_df)
    return read_tensor_shards(output / "shards", "word_id")


def record_dataset_io(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the labelled contacts, export them as binary record files and read them back."""
    output = resolve_output_folder(spark, output_dir, "record-files")
    feature_space = FeatureSpace.of(
        inputs.contacts(spark, data_dir), inputs.CONTACT_FEATURES
    )
    df = repartition_if_small(inputs.labelled_contacts(spark, data_dir), "contact_id")
    records_df = df.select(
        col("contact_id").alias("uid"), "label", feature_space.dense().alias("features")
    )
    write_records(records_df, output / "records")
    output.write_json("features.json", feature_space.names)
    return read_records(output / "records").select(
        col("uid").cast("bigint").alias("contact_id"),
        col("label").cast("int"),
        "features",
    )


def decode_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the spline endpoint's raw CSV and JSON requests into typed rows."""
    raw_df = repartition_if_small(
        inputs.read_raw_requests(spark, data_dir, inputs.SPLINE_ENDPOINT),
        "invocation_id",
    )
    scan = expand_requests(
        parse_table_requests(raw_df, StructType.fromDDL(PLANT_FEATURE_SCHEMA)),
        ["invocation_id"],
    )
    return scan.set_aside_in(
        resolve_output_folder(spark, output_dir, "decoded-requests")
    )


def encode_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the contact features into CSV and JSON request bodies in batches of 100 rows."""
    return encode_requests(
        inputs.contacts(spark, data_dir),
        "contact_id",
        inputs.CONTACT_FEATURES,
        ROWS_PER_REQUEST,
    )
