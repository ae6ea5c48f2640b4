"""Expressions for numeric arrays."""

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    expr,
    from_json,
    lit,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector has exactly ``dimensions`` elements, all finite. The result is never null."""
    # This also catches null elements: array_contains returns null if there is no match and the array contains a null.
    no_missing_values = ~array_contains(vector, lit(math.nan).cast("float"))
    is_finite = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return coalesce(
        (F.size(vector) == dimensions) & no_missing_values & is_finite, lit(False)
    )


def is_nonzero_vector(vector: Column, dimensions: int) -> Column:
    """Check that the vector is valid and nonzero, so that cosine similarity is defined."""
    return is_valid_vector(vector, dimensions) & (
        (array_min(vector) != 0) | (array_max(vector) != 0)
    )


def dot(left: str, right: str, indices: range) -> Column:
    """Compute the dot product of two named array columns over the given indices, in double precision.

    The sum is unrolled so Spark can use codegen, whereas ``zip_with`` and ``aggregate`` are interpreted.
    """
    return expr(
        " + ".join(
            f"double(`{left}`[{index}]) * `{right}`[{index}]" for index in indices
        )
    )


def fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash, which is a much cheaper sort or join key than the vector itself."""
    return struct(xxhash64(vector), xxhash64(lit(1), vector))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a ``pyspark.ml`` sparse vector from ascending zero-based indices, without a Python worker."""
    fields = [
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    ]
    vector_json = to_json(struct(struct(*fields).alias("vector")))
    return from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]
