"""Helpers for composing column expressions."""

import json
import operator
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    crc32,
    from_json,
    lit,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

ENTRIES_PER_BUCKET = 8


def col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def disambiguate_column_names(names: Iterable[str]) -> list[str]:
    """Add a suffix such as ``~2`` to repeated names, ignoring case as Spark does when resolving columns."""
    unique_names, name_counts = [], Counter()
    for name in names:
        name_counts[name.lower()] += 1
        unique_names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}~{name_counts[name.lower()]}"
        )
    return unique_names


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal that is sent to the JVM in a single call, regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def map_lookup(
    lookup_key: Column, mapping: Mapping[str, object], value_type: str
) -> Column:
    """Look up a string key in ``mapping``, returning null if it is missing.

    Spark scans map literals linearly, so large maps are split into small hash buckets by CRC32.
    """
    if len(mapping) <= 4 * ENTRIES_PER_BUCKET:
        return try_element_at(
            complex_literal(dict(mapping), f"map<string,{value_type}>"), lookup_key
        )
    buckets = [{} for _ in range(len(mapping) // ENTRIES_PER_BUCKET)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    bucket_index = (crc32(lookup_key.cast("binary")) % len(buckets)).cast("int")
    return try_element_at(
        complex_literal(buckets, f"array<map<string,{value_type}>>")[bucket_index],
        lookup_key,
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def total(columns: Iterable[Column]) -> Column:
    return reduce(operator.add, columns, lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Return true if any condition is true. The result is never null."""
    return coalesce(reduce(operator.or_, conditions, lit(False)), lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing_columns = [name for name in names if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"the table has no column {', '.join(map(repr, missing_columns))}; it has {df.columns}"
        )


def split_numeric_columns(
    df: DataFrame, names: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split column names into numeric and non-numeric lists, preserving order."""
    require_columns(df, names)
    numeric_columns = [
        name for name in names if isinstance(df.schema[name].dataType, NumericType)
    ]
    return numeric_columns, [name for name in names if name not in numeric_columns]
