"""JSON and JSON Lines datasets, read with a fixed schema and no coercion between JSON types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    posexplode,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from modelyard.functions.json_values import (
    json_as,
    json_items,
    parse_json,
    parse_object,
)
from modelyard.functions.text import is_blank
from modelyard.plans.folders import Folder
from modelyard.plans.sizing import repartition_if_small
from modelyard.sources.files import FileStore

RAW_ELEMENTS_TYPE = ArrayType(StringType())
STRING_LITERAL_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def read_json_lines(store: FileStore, prefix: str) -> DataFrame:
    """Return ``file_id, path, record_no, text`` for each non-blank line of the ``.jsonl`` files, numbered by line."""
    lines = store.lines(prefix, [".jsonl"]).filter(~is_blank(col("line")))
    return lines.withColumnsRenamed({"line_no": "record_no", "line": "text"})


def read_json_array_elements(store: FileStore, prefix: str) -> DataFrame:
    """Return ``file_id, path, record_no, text, malformed`` for each top-level array element in the ``.json`` files.

    A file that is not a valid array produces one malformed record containing its full text.
    """
    content = col("content").cast("string")
    # Parsed string elements lose their quotes and could be mistaken for objects. Mask string literals to detect them.
    masked_content = regexp_replace(content, STRING_LITERAL_PATTERN, '""')
    files = repartition_if_small(store.files(prefix, [".json"]), "file_id").withColumns(
        {
            "texts": parse_json(content, RAW_ELEMENTS_TYPE),
            "outlines": parse_json(masked_content, RAW_ELEMENTS_TYPE),
        }
    )

    def build_element(text: Column, index: Column) -> Column:
        is_string = get("outlines", index).eqNullSafe("")
        json_text = when(is_string | text.isNull(), json_items(text)).otherwise(text)
        return struct(json_text.alias("text"), is_string.alias("malformed"))

    elements = transform("texts", build_element)
    fallback = array(struct(content.alias("text"), lit(True).alias("malformed")))
    exploded = files.select(
        "file_id",
        "path",
        posexplode(coalesce(elements, fallback)).alias("place", "element"),
    )
    return exploded.select(
        "file_id", "path", (col("place") + 1).alias("record_no"), "element.*"
    )


def parse_json_records(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in ``text``, adding the schema's columns and a ``malformed`` flag.

    A missing key or mismatched JSON type makes only that column null. Extra keys are ignored.
    """
    should_parse = (
        ~col("malformed").eqNullSafe(True)
        if "malformed" in records.columns
        else lit(True)
    )
    parsed = records.withColumn(
        "_object", when(should_parse, parse_object(col("text"), schema.names))
    )
    values = {
        field.name: json_as(col("_object")[field.name], field.dataType)
        for field in schema
    }
    return parsed.withColumns({"malformed": col("_object").isNull(), **values}).drop(
        "_object"
    )


def read_json_dataset(store: FileStore, prefix: str, schema: StructType) -> DataFrame:
    """Read the records of all ``.jsonl`` and ``.json`` files under a prefix, including malformed ones."""
    records = read_json_lines(store, prefix).unionByName(
        read_json_array_elements(store, prefix), allowMissingColumns=True
    )
    return parse_json_records(records, schema)


def write_json_lines(df: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Write a DataFrame as JSON Lines and read it back with the same schema."""
    df.write.json(folder.claim(name), mode="overwrite")
    return folder.spark.read.schema(df.schema).json(
        folder.path_of(name), mode="FAILFAST"
    )
