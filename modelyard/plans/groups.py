"""Cogroup per-group data, such as a model, with the rows of arbitrarily large groups."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.columns import col
from modelyard.plans.sizing import skew_join
from modelyard.plans.tasks import ship_package
from modelyard.plans.workspace import materialize_as_parquet

ROWS_PER_PIECE = 20_000


def apply_to_group_chunks(
    df: DataFrame,
    shared_df: DataFrame,
    key: str,
    salt_columns: Sequence[Column | str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    min_chunk_rows: int = 0,
) -> DataFrame:
    """Apply ``func(chunk, shared_rows)`` to each chunk of rows sharing a non-null ``key`` and union the results.

    Large groups are salted by the hash of ``salt_columns`` into chunks of about ``ROWS_PER_PIECE`` rows, and each chunk
    gets a copy of only its group's shared rows. Nothing that grows with the group count is broadcast without a size check.
    Chunks are never empty but may have no shared rows. With many shared rows, raise ``min_chunk_rows`` for larger chunks.
    """
    n_chunks_agg = (
        ceil(count("*") / max(ROWS_PER_PIECE, min_chunk_rows))
        .cast("int")
        .alias("_pieces")
    )
    large_groups_df = materialize_as_parquet(
        df.groupBy(key).agg(n_chunks_agg).where("_pieces > 1")
    )
    n_chunks = coalesce("_pieces", lit(1))
    salted_df = skew_join(df, large_groups_df, [key], salt_columns).withColumn(
        "_piece", pmod(F.hash(*salt_columns), n_chunks)
    )
    replicated_df = shared_df.join(large_groups_df, key, "left").withColumn(
        "_piece", explode(sequence(lit(0), n_chunks - 1))
    )

    def process_chunk(chunk: pa.Table, shared_rows: pa.Table) -> pa.Table:
        tables = pa.table(chunk.columns[1:], data_columns), pa.table(
            shared_rows.columns[1:], shared_columns
        )
        result = func(*tables) if len(chunk) else ()
        # Input timestamps use the session time zone, but output timestamps must be in UTC.
        return result.cast(arrow_schema) if len(result) else arrow_schema.empty_table()

    def group_by_chunk(side_df: DataFrame, names: list[str]) -> GroupedData:
        """Group by key and chunk using aliases, since cogroup rejects dotted names and columns shared by both sides."""
        aliased_df = side_df.select(
            "_piece", *[col(name).alias(f"column_{i}") for i, name in enumerate(names)]
        )
        return aliased_df.groupBy(f"column_{names.index(key)}", "_piece")

    data_columns = df.columns
    shared_columns = shared_df.columns
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    ship_package(df.sparkSession)
    return (
        group_by_chunk(salted_df, data_columns)
        .cogroup(group_by_chunk(replicated_df, shared_columns))
        .applyInArrow(process_chunk, schema)
    )
