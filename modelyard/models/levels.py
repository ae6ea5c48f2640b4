"""A lookup table of categorical levels, for models that learn per-level parameters of high-cardinality columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, octet_length, posexplode

from modelyard.functions.columns import col, complex_literal
from modelyard.plans.ordering import with_row_numbers
from modelyard.plans.sizing import skew_join
from modelyard.plans.workspace import materialize_as_parquet


@dataclass(frozen=True)
class LevelTable:
    """The distinct levels of a set of categorical columns.

    ``table`` has the columns ``field`` (an index into ``columns``), ``level``, ``n_rows`` and ``id``. Ids start at 0
    and are ordered by field, then by level in code point order. ``counts`` and ``text_bytes`` give each field's size,
    so that a low-cardinality field can be broadcast even if another is too large.
    """

    columns: list[str]
    counts: list[int]
    text_bytes: list[int]
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], weight: Column | None = None
    ) -> LevelTable:
        """Build the table from the columns' distinct non-null values, cast to strings.

        Row counts are weighted by ``weight``, if given, and partially aggregated within each task.
        """
        values = array(*[col(name).cast("string") for name in columns]).cast(
            "array<string>"
        )
        exploded_df = df.select(
            posexplode(values), lit(1) if weight is None else weight
        ).toDF("field", "level", "n")
        counts_df = (
            exploded_df.dropna()
            .groupBy("field", "level")
            .agg(F.sum("n").alias("n_rows"))
        )
        return cls.sized(
            columns,
            with_row_numbers(counts_df, ["field", "level"], "id").withColumn(
                "id", F.col("id") - 1
            ),
        )

    @classmethod
    def sized(cls, columns: Sequence[str], table: DataFrame) -> LevelTable:
        """Wrap a materialized table with one row per ``field`` and ``level``, computing each field's size."""
        counts = [0] * len(columns)
        text_bytes = [0] * len(columns)
        for field, *sizes in (
            table.groupBy("field")
            .agg(F.count("*"), F.sum(octet_length("level")))
            .collect()
        ):
            counts[field], text_bytes[field] = sizes
        return cls(list(columns), counts, text_bytes, table)

    @property
    def n_levels(self) -> int:
        return sum(self.counts)

    def counted_ids(self, ids_col: str) -> list[tuple[Column, int]]:
        """Return each field's element of the id array column, paired with the field's cardinality."""
        return [
            (F.col(ids_col)[field], count) for field, count in enumerate(self.counts)
        ]

    def with_values(self, values_df: DataFrame) -> LevelTable:
        """Return a copy with ``values_df`` (columns ``id`` and ``values``) joined to the table and materialized."""
        return replace(
            self, table=materialize_as_parquet(self.table.join(values_df, "id"))
        )

    def named(self) -> DataFrame:
        """Return the table with each level's source column name in ``column``."""
        return self.table.withColumn(
            "column", complex_literal(self.columns, "array<string>")[F.col("field")]
        )

    def attach(
        self, df: DataFrame, source_col: str, output_col: str, values_per_level: int = 1
    ) -> DataFrame:
        """Look up ``source_col`` for each categorical column and add the results as the array ``output_col``.

        Null and unseen levels give null elements.
        """
        lookup_cols = [f"_found_{field}" for field in range(len(self.columns))]
        salt_cols = [col(column) for column, dtype in df.dtypes if "map<" not in dtype]
        for field, column in enumerate(self.columns):
            lookup_df = (
                self.table.filter(F.col("field") == field)
                .select("level", source_col)
                .toDF("_level", lookup_cols[field])
            )
            n_bytes = self.text_bytes[field] + 8 * values_per_level * self.counts[field]
            keyed_df = df.withColumn("_level", col(column).cast("string"))
            df = skew_join(
                keyed_df, lookup_df, ["_level"], salt_cols, table_bytes=n_bytes
            ).drop("_level")
        dtype = self.table.schema[source_col].dataType.simpleString()
        return df.withColumn(
            output_col, array(*lookup_cols).cast(f"array<{dtype}>")
        ).drop(*lookup_cols)
