"""Sparse datasets in LIBSVM format: ``label index:value ...`` lines with 1-based indices.

Spark's built-in reader fails on the first malformed line and does not report a row's source file or line number.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    concat_ws,
    exists,
    get,
    length,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from modelyard.functions.numbers import parse_decimal, parse_integer
from modelyard.functions.text import split_on_spaces
from modelyard.sources.files import ScanResult, split_rejected


def read_libsvm(lines: DataFrame, n_features: int) -> ScanResult:
    """Parse each valid line into ``file_id, line_no, label, indices, entries``, dropping zero entries."""
    tokenized = lines.withColumn("fields", split_on_spaces(col("line"))).withColumns(
        {
            "label": parse_decimal(get("fields", 0)),
            "pairs": transform(F.slice("fields", 2, size("fields")), _parse_pair),
        }
    )
    indices = col("pairs.index")
    reason = (
        when(col("label").isNull(), "bad_label")
        .when(
            exists(
                "pairs", lambda pair: pair["index"].isNull() | pair["value"].isNull()
            ),
            "bad_entry",
        )
        .when(
            (array_min(indices) < 1) | (array_max(indices) > n_features),
            "index_out_of_range",
        )
        .when(sort_array(array_distinct(indices)) != indices, "indices_not_rising")
    )
    validated = tokenized.withColumns(
        {
            "reason": reason,
            "non_zero": F.filter("pairs", lambda pair: pair["value"] != 0),
        }
    )
    parsed = validated.select(
        "file_id",
        "line_no",
        "label",
        col("non_zero.index").alias("indices"),
        col("non_zero.value").alias("entries"),
        when(col("reason").isNotNull(), col("line")).alias("line"),
        "reason",
    )
    return split_rejected(
        parsed,
        ["file_id", "line_no", "label", "indices", "entries"],
        ["file_id", "line_no", "line"],
    )


def _parse_pair(field: Column) -> Column:
    index = substring_index(field, ":", 1)
    value = substr(field, length(index) + 2)
    return struct(
        parse_integer(index).alias("index"), parse_decimal(value).alias("value")
    )


def format_libsvm_entries(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Format pairs, given in ascending index order, as ``index:value`` strings. Zeros and nulls are omitted."""
    entries = [when(value != 0, concat_ws(":", index, value)) for index, value in pairs]
    return array_compact(array(*entries))


def format_libsvm_line(label: Column, entries: Column) -> Column:
    return concat_ws(" ", label.cast("string"), entries)
