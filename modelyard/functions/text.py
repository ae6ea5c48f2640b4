"""Expressions for splitting and quoting text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

# Strings treated as null in delimited text.
NULL_MARKERS = ("", "NA")

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(text, r"\r?\n")


def tokens(text: Column) -> Column:
    """Tokenize text on spaces, tabs, CR and LF. Null text returns an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"[^ \t\r\n]+"), 0)


def split_on_spaces(line: Column) -> Column:
    """Split a line on spaces, dropping empty fields."""
    return array_remove(split(line, " "), "")


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)


def split_quoted(line: Column, separator: str) -> Column:
    """Split a delimited line and unquote its fields, or return null if a quote is unterminated.

    A quote is special only at the start of a field. Within a quoted field, quotes are escaped by doubling.
    """
    sep_pattern = re.escape(separator)
    field_pattern = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^{sep_pattern}]*+'
    terminated_line = concat(line, lit(separator))
    fields = regexp_extract_all(
        terminated_line, lit(rf"\G({field_pattern}){sep_pattern}"), 1
    )
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern}{sep_pattern})++\z"),
        transform(fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    content = regexp_extract(field, rf'\A"({_QUOTED_CONTENT})"', 1)
    unquoted = concat(
        replace(content, lit('""'), lit('"')), substr(field, length(content) + 3)
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def format_csv_number(value: Column) -> Column:
    """Format a number as a CSV field. Null becomes an empty field."""
    return coalesce(value.cast("string"), lit(""))


def format_csv_text(value: Column) -> Column:
    """Format text as a CSV field, quoting only when needed. Empty strings are quoted to distinguish them from null."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return (
        when(value.isNull(), "")
        .when((value == "") | value.rlike(r'[,"\r\n]'), quoted)
        .otherwise(value)
    )
