"""Strict numeric parsing and arithmetic that return null instead of raising errors."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, try_divide, when

from modelyard.functions.columns import all_of, col

DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
INTEGER_PATTERN = r"-?+[0-9]++"

# Round to this many decimals before comparing, so floating-point summation order cannot change the outcome.
COMPARISON_DECIMALS = 9


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(names: Iterable[str]) -> Column:
    return all_of(is_finite(col(name)) for name in names)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, or return null. A plain cast would also accept padding, ``1d`` and ``NaN``."""
    return when(matches(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer, or return null."""
    return when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator)


def round_for_comparison(value: Column) -> Column:
    return F.round(value, COMPARISON_DECIMALS)


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def squared_error(actual: Column, prediction: Column) -> Column:
    return (actual - prediction) * (actual - prediction)
