"""Statistical tests that distinguish random tokens from words and identifiers, built as column expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    length,
    lit,
    ltrim,
    octet_length,
    pi,
    position,
    regexp_count,
    replace,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from modelyard.functions.columns import evaluate_once, total

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
CHARACTER_CLASSES = ("[A-Z]", "[a-z]", "[^A-Za-z]")
# Numbers and single words are never treated as keys, regardless of encoding.
NUMBER_OR_WORD = r"\A(?:[0-9]++|[A-Z]++|[A-Z]?[a-z]++)\z"


def infer_alphabet(token: Column) -> Column:
    """Return the smallest ``ENCODINGS`` alphabet covering the token, or null if none does or it is a number or word."""
    candidates = [
        when(ltrim(token, lit(alphabet)) == "", alphabet)
        for alphabet in ENCODINGS.values()
    ]
    return when(~token.rlike(NUMBER_OR_WORD), coalesce(*candidates))


def run_randomness_tests(token: Column, alphabet: Column) -> dict[str, Column]:
    """Return each test's p-value under the null hypothesis that the token's characters are uniform and independent."""
    n = length(token).cast("double")
    alphabet_size = length(alphabet).cast("double")

    def count_occurrences(symbol: Column) -> Column:
        return octet_length(token) - octet_length(replace(token, symbol))

    def chi_squared_term(observed: Column, expected: Column) -> Column:
        return when(expected > 0, (observed - expected) ** 2 / expected).otherwise(0.0)

    def sum_adjacent_products(values: Column) -> Column:
        products = transform(
            F.slice(values, 2, size(values)), lambda value, i: value * values[i]
        )
        return aggregate(products, lit(0.0), lambda acc, product: acc + product)

    sum_squared_counts = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + count_occurrences(symbol) ** 2,
    )
    class_counts = [
        (regexp_count(token, pattern), regexp_count(alphabet, pattern))
        for pattern in map(lit, CHARACTER_CLASSES)
    ]
    class_statistic = total(
        chi_squared_term(observed, n * class_size / alphabet_size)
        for observed, class_size in class_counts
    )
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (alphabet_size + 1) / 2,
    )
    # Adjacent characters on the same side of the alphabet's midpoint continue a run (+1); others start a new one (-1).
    runs_statistic = evaluate_once(
        transform(centred, lambda value: signum(value)), sum_adjacent_products
    )
    serial_statistic = evaluate_once(centred, sum_adjacent_products) / (
        (alphabet_size**2 - 1) / 12
    )
    return {
        "symbols": _chi_squared_tail(
            sum_squared_counts * alphabet_size / n - n, alphabet_size - 1
        ),
        "classes": _chi_squared_tail(
            class_statistic,
            total(signum(class_size) for _, class_size in class_counts) - 1,
        ),
        "runs": 2 * _normal_tail(F.abs(runs_statistic) / sqrt(n - 1)),
        "serial": 2 * _normal_tail(F.abs(serial_statistic) / sqrt(n - 1)),
    }


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Combine the tests' p-values using Simes' method, which remains valid although the tests are correlated."""
    p_values = run_randomness_tests(token, alphabet).values()
    sorted_p_values = sort_array(array(*p_values))
    return array_min(
        transform(sorted_p_values, lambda p_value, i: p_value * len(p_values) / (i + 1))
    )


def benjamini_hochberg_cutoff(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value that Benjamini-Hochberg rejects at false discovery rate ``fdr``, or -1 if none."""

    def find_cutoff(sorted_p_values: Column) -> Column:
        return array_max(
            F.filter(
                sorted_p_values,
                lambda p_value, i: p_value <= fdr * (i + 1) / size(sorted_p_values),
            )
        )

    return coalesce(evaluate_once(sort_array(p_values), find_cutoff), lit(-1.0))


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) following Börjesson and Sundberg (1979), with a relative error below 0.3%."""

    def approximate_tail(z: Column) -> Column:
        upper_tail = (
            exp(-z * z / 2)
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
            / sqrt(2 * pi())
        )
        return when(z >= 0, upper_tail).otherwise(1 - upper_tail)

    return evaluate_once(z, approximate_tail)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail probability using the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )
