"""Schema inference for input channels with no declared columns, as a fitted stage saved with the downstream model."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, length, lit, posexplode, size, split, when

from modelyard.functions.columns import disambiguate_column_names
from modelyard.functions.numbers import parse_decimal
from modelyard.functions.text import NULL_MARKERS
from modelyard.models.base import FittedModel, NoRowsError
from modelyard.plans.workspace import materialize_as_parquet
from modelyard.sources.files import FileStore

MISSING_MARKERS = (*NULL_MARKERS, "?")


@dataclass(eq=False)
class LineParser(FittedModel):
    """Parses the CSV ``line`` column into 'number' or 'text' columns. Input without ``line`` is returned unchanged."""

    kinds: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        if "line" not in df.columns:
            return df

        def parse_field(index: int, col_type: str) -> Column:
            field = get("_fields", index)
            return (
                parse_decimal(field)
                if col_type == "number"
                else when(~field.isin(*MISSING_MARKERS), field)
            )

        columns = {
            name: parse_field(index, col_type)
            for index, (name, col_type) in enumerate(self.kinds.items())
        }
        return (
            df.withColumn("_fields", split("line", ","))
            .drop("line")
            .withColumns(columns)
            .drop("_fields")
        )


def infer_channel(store: FileStore, prefix: str) -> tuple[LineParser, DataFrame]:
    """Infer a parser for the CSV files under ``prefix`` and return it with the data lines matching its field count.

    Column names come from the header of the first non-empty file by path, lowercased and with dots replaced by
    underscores. A column is numeric if all of its non-missing values parse as numbers.
    """
    first_path = (
        store.files(prefix, [".csv"])
        .filter(length("content") > 0)
        .agg(F.min("path"))
        .first()[0]
    )
    lines_df = materialize_as_parquet(store.lines(prefix, [".csv"]))
    header = lines_df.filter(
        (col("path") == lit(first_path)) & (col("line_no") == 1)
    ).first()
    if header is None:
        raise NoRowsError(f"no header in the files below {prefix}")
    names = disambiguate_column_names(header.line.lower().replace(".", "_").split(","))
    fields = split("line", ",")

    data_df = lines_df.filter(
        (col("line_no") > 1) & (size(fields) == len(names))
    ).select("line")
    fields_df = data_df.select(posexplode(fields).alias("place", "field"))
    non_numeric_df = fields_df.filter(
        ~col("field").isin(*MISSING_MARKERS) & parse_decimal(col("field")).isNull()
    )
    text_indices = {i for (i,) in non_numeric_df.select("place").distinct().collect()}
    return (
        LineParser(
            {
                name: "text" if i in text_indices else "number"
                for i, name in enumerate(names)
            }
        ),
        data_df,
    )
