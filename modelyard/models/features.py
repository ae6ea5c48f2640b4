"""Fitted feature transformers (one-hot encoding, imputation and scaling) and the feature space used by models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    concat,
    count,
    lit,
    octet_length,
    posexplode,
    repeat,
    stddev_pop,
    struct,
    substr,
    when,
)

from modelyard.functions.columns import (
    col,
    disambiguate_column_names,
    map_lookup,
    split_numeric_columns,
    total,
)
from modelyard.functions.numbers import finite_or_null
from modelyard.functions.text import null_if_missing
from modelyard.functions.vectors import sparse_vector
from modelyard.models.base import FittedModel
from modelyard.plans.sizing import TooLargeError, collect_bounded

# Every level becomes a model parameter, so their count and size are checked before collecting them to the driver.
MAX_LEVELS = 1_000_000
MAX_LEVEL_BYTES = 64 * 2**20
# Columns with at most this many levels use a lookup of precomputed one-hot strings.
MAX_INLINE_LEVELS = 32


def find_levels(
    frame: DataFrame, columns: Sequence[str], limit: int | None = None
) -> dict[str, list[str]]:
    """Return each column's distinct non-null values in code point order. Raise if the total exceeds ``limit``."""
    levels: dict[str, list[str]] = {name: [] for name in columns}
    if columns:
        values_df = frame.select(
            posexplode(array(*[col(name).cast("string") for name in columns]))
        )
        levels_df = values_df.distinct().dropna().toDF("place", "level")
        for col_index, level in sorted(_collect_levels(levels_df, limit or MAX_LEVELS)):
            levels[columns[col_index]].append(level)
    return levels


def _collect_levels(levels_df: DataFrame, limit: int) -> list[tuple[int, str]]:
    """Collect levels to the driver, fetching long values only after checking the total size against the limit."""
    size = octet_length("level")
    preview_df = levels_df.select(
        "place", when(size <= MAX_LEVEL_BYTES // MAX_LEVELS, F.col("level")), size
    )
    rows = collect_bounded(preview_df, limit, "levels to dummy-code")
    if sum(n_bytes for *_, n_bytes in rows) > MAX_LEVEL_BYTES:
        raise TooLargeError(
            f"more than {MAX_LEVEL_BYTES:,} bytes of levels to dummy-code"
        )
    return (
        levels_df.collect()
        if any(level is None for _, level, _ in rows)
        else [row[:2] for row in rows]
    )


def level_index(name: str, levels: Sequence[str]) -> Column:
    """Return the 1-based index of the column's value in ``levels``, or 0 for null and unseen values."""
    index_by_level = {level: index for index, level in enumerate(levels, start=1)}
    return coalesce(map_lookup(col(name).cast("string"), index_by_level, "int"), lit(0))


def level_indices(values: pa.ChunkedArray, levels: Sequence[str]) -> np.ndarray:
    """Compute ``level_index`` for an Arrow column inside a task."""
    return (
        pc.index_in(values.cast(pa.string()), pa.array(levels, pa.string()))
        .fill_null(-1)
        .to_numpy()
        + 1
    )


def to_finite_doubles(values: pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to doubles, replacing null and infinite values with NaN."""
    doubles = values.cast(pa.float64(), safe=False).to_numpy()
    return np.where(np.isfinite(doubles), doubles, np.nan)


def level_indicator(name: str, level: str) -> Column:
    return col(name).cast("string").eqNullSafe(level).cast("int")


@dataclass(eq=False)
class DummyEncoder(FittedModel):
    """Replaces each text column with one ``<column>_<level>`` indicator per fitted level. No level is dropped, and
    null and unseen values are encoded as all zeros."""

    levels: dict[str, list[str]]

    def _transform(self, frame: DataFrame) -> DataFrame:
        passthrough_cols = [
            col(name) for name in frame.columns if name not in self.levels
        ]
        indicators = [
            level_indicator(name, level)
            for name, levels in self.levels.items()
            for level in levels
        ]
        return frame.select(
            *passthrough_cols,
            *[expr.alias(name) for expr, name in zip(indicators, self.flag_names)],
        )

    @property
    def flag_names(self) -> list[str]:
        return disambiguate_column_names(
            f"{column}_{level}"
            for column, levels in self.levels.items()
            for level in levels
        )

    def flag_text(self, separator: str = "") -> Column:
        """Concatenate all indicators into a string, using one expression per column regardless of cardinality."""
        zero = lit(separator + "0")
        one = lit(separator + "1")

        def encode_column(name: str, levels: list[str]) -> Column:
            if 0 < len(levels) <= MAX_INLINE_LEVELS:
                lookup = {
                    value: "".join(f"{separator}{level == value:d}" for level in levels)
                    for value in levels
                }
                return coalesce(
                    map_lookup(col(name).cast("string"), lookup, "string"),
                    repeat(zero, len(levels)),
                )
            index = level_index(name, levels)
            indicator = when(index > 0, one).otherwise("")
            return concat(
                repeat(zero, index - 1), indicator, repeat(zero, len(levels) - index)
            )

        encoded = concat(
            lit(""),
            *[encode_column(name, levels) for name, levels in self.levels.items()],
        )
        return substr(encoded, lit(len(separator) + 1))

    def unseen_count(self) -> Column:
        """Count the non-null values in each row that were not seen during fitting."""
        unseen = [
            col(name).isNotNull() & (level_index(name, levels) == 0)
            for name, levels in self.levels.items()
        ]
        return total(flag.cast("int") for flag in unseen)


def fit_dummy_encoder(frame: DataFrame, columns: Sequence[str]) -> DummyEncoder:
    return DummyEncoder(find_levels(frame, columns))


@dataclass(eq=False)
class MissingTextNormalizer(FittedModel):
    """Replaces missing-value markers with null in the given text columns, so that they match no level."""

    columns: list[str]

    def _transform(self, frame: DataFrame) -> DataFrame:
        return frame.withColumns(
            {name: null_if_missing(col(name)) for name in self.columns}
        )


@dataclass(eq=False)
class MeanImputer(FittedModel):
    """Replaces null, NaN and infinite values with the column's fitted mean."""

    means: dict[str, float]

    def _transform(self, frame: DataFrame) -> DataFrame:
        imputed = {
            name: coalesce(finite_or_null(col(name)), lit(mean))
            for name, mean in self.means.items()
        }
        return frame.withColumns(imputed)


def fit_imputer(frame: DataFrame, columns: Sequence[str]) -> MeanImputer:
    """Fit a mean imputer. Columns with no finite values are imputed with 0."""

    def stable_mean(value: Column) -> Column:
        # Rounding error in the average would give a constant column non-zero variance after imputation.
        return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))

    means = frame.agg(
        count("*"), *[stable_mean(finite_or_null(col(name))) for name in columns]
    ).first()[1:]
    return MeanImputer({name: mean or 0.0 for name, mean in zip(columns, means)})


@dataclass(eq=False)
class Standardizer(FittedModel):
    """Centres columns and divides them by their population standard deviation. Constant columns become 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    def _transform(self, frame: DataFrame) -> DataFrame:
        scaled = {
            name: (col(name) - self.means[name]) / stddev if stddev else lit(0.0)
            for name, stddev in self.deviations.items()
        }
        return frame.withColumns(scaled)


def fit_standardizer(frame: DataFrame, columns: Sequence[str]) -> Standardizer:
    moments = [struct(avg(col(name)), stddev_pop(col(name))) for name in columns]
    stats = frame.agg(count("*"), *moments).first()[1:]
    return Standardizer(
        {name: mean or 0.0 for name, (mean, _) in zip(columns, stats)},
        {name: stddev or 0.0 for name, (_, stddev) in zip(columns, stats)},
    )


@dataclass(frozen=True)
class FeatureSpace:
    """A model's ordered input features: the numeric columns, then one indicator per level of each text column.

    Rows are sent to tasks index-encoded, with one level index per text column, and are only one-hot encoded there.
    """

    numeric: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def of(cls, frame: DataFrame, columns: Sequence[str]) -> FeatureSpace:
        numeric_cols, text_cols = split_numeric_columns(frame, columns)
        return cls(numeric_cols, find_levels(frame, text_cols))

    @property
    def parts(self) -> list[tuple[str, str | None]]:
        """The (column, level) pair of each feature. The level is None for numeric columns."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return [*((name, None) for name in self.numeric), *indicators]

    @property
    def names(self) -> list[str]:
        return [
            name if level is None else f"{name}_{level}" for name, level in self.parts
        ]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(map(len, self.levels.values()))

    def feature(self, index: int) -> Column:
        name, level = self.parts[index]
        return col(name) if level is None else level_indicator(name, level)

    def coded(self) -> Column:
        """Return the index-encoded row as an array of doubles, with null for missing numeric values."""
        numeric = [finite_or_null(col(name).cast("double")) for name in self.numeric]
        return array(
            *numeric, *[level_index(*item) for item in self.levels.items()]
        ).cast("array<double>")

    def coded_rows(self, table: pa.Table) -> np.ndarray:
        """Compute ``coded`` for an Arrow table inside a task, with NaN for missing numeric values."""
        numeric = [to_finite_doubles(table[name]) for name in self.numeric]
        indices = [
            level_indices(table[name], levels) for name, levels in self.levels.items()
        ]
        return np.column_stack([*numeric, *indices]).astype(np.float64)

    def expand(self, encoded: np.ndarray) -> np.ndarray:
        """Expand index-encoded rows into a feature matrix by one-hot encoding the level indices."""
        n_numeric = len(self.numeric)
        sizes = map(len, self.levels.values())
        indicators = [
            encoded[:, [index]] == np.arange(1, size + 1)
            for index, size in enumerate(sizes, start=n_numeric)
        ]
        return np.hstack([encoded[:, :n_numeric], *indicators])

    def dense(self) -> Column:
        """Return all features as a dense array of doubles, with null for missing numeric values."""

        def encode_column(name: str, levels: list[str]) -> Column:
            index = level_index(name, levels)
            zero = lit(0.0)
            indicator = array_repeat(lit(1.0), (index > 0).cast("int"))
            return concat(
                array_repeat(zero, index - 1),
                indicator,
                array_repeat(zero, len(levels) - index),
            )

        numeric = array(*[finite_or_null(col(name)) for name in self.numeric]).cast(
            "array<double>"
        )
        return concat(numeric, *[encode_column(*item) for item in self.levels.items()])

    def sparse_pairs(self) -> list[tuple[Column, Column]]:
        """Return one (zero-based index, value) pair per column in ascending index order. Values may be 0 or null."""
        offsets = accumulate(map(len, self.levels.values()), initial=len(self.numeric))
        indices = [level_index(*item) for item in self.levels.items()]
        indicators = [
            (index + (offset - 1), (index > 0).cast("int"))
            for index, offset in zip(indices, offsets)
        ]
        return [
            *(
                (lit(index), finite_or_null(col(name)))
                for index, name in enumerate(self.numeric)
            ),
            *indicators,
        ]


@dataclass(eq=False)
class Vectorizer(FittedModel):
    """Adds the sparse ``features`` vector that MLlib estimators expect. Missing numeric values become 0."""

    space: FeatureSpace

    def _transform(self, frame: DataFrame) -> DataFrame:
        pairs = [
            struct(index.alias("index"), value.cast("double").alias("value"))
            for index, value in self.space.sparse_pairs()
        ]
        pairs_df = frame.withColumn(
            "features", F.filter(array(*pairs), lambda pair: pair["value"] != 0)
        )
        vector = sparse_vector(
            self.space.width, F.col("features.index"), F.col("features.value")
        )
        return pairs_df.withColumn("features", vector)
