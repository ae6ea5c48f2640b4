"""0/1 indicator features and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when


def flag_equals(value: Column, sentinel: object) -> Column:
    """Return 1 if the value equals the sentinel, otherwise 0. Nulls are preserved."""
    return (value == sentinel).cast("int")


def flag_in(value: Column, members: Sequence[object]) -> Column:
    """Return 1 if the value is in ``members``, otherwise 0. Nulls map to 0."""
    return when(value.isin(list(members)), 1).otherwise(0)


def threshold_label(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0. Nulls are preserved."""
    return (score >= threshold).cast("int")


def binary_label(value: Column, positive: object, negative: object) -> Column:
    """Map ``positive`` to 1, ``negative`` to 0 and any other value to null."""
    return when(value == positive, 1).when(value == negative, 0)
