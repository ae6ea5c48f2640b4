"""Store models by route name and score each row with the model for its route.

The store is a table with one row per model, so it can hold a model per customer or per shop. Linear, logistic, spline
and tree models are serialized inline. Input rows are grouped with their model's entry and scored on the executors, so
the plan is the same for three models as for a million, and none is collected to the driver. A model that is itself a
table, or that only Spark can apply, is saved in a separate folder and scores its rows in its own branch of the plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit
from pyspark.sql.types import StructType

from modelyard.functions.columns import col
from modelyard.models.base import FittedModel, serialize_to_json, deserialize_from_json
from modelyard.plans.folders import Folder
from modelyard.plans.groups import apply_to_group_chunks
from modelyard.plans.sizing import create_local_dataframe
from modelyard.plans.workspace import materialize_as_parquet

ENTRY_SCHEMA = "route string, kind string, document string, saved_as string"
ENTRY_COLUMNS = ("route", "kind", "document", "saved_as")
RESULT_SCHEMA = "model_kind string, prediction double"
BRANCHES_PER_PLAN = 16


@dataclass(frozen=True)
class ModelStore:
    folder: Folder

    @property
    def entries(self) -> DataFrame:
        """One row per model, with either the serialized model in ``document`` or its folder name in ``saved_as``."""
        return self.folder.read_table("entries", StructType.fromDDL(ENTRY_SCHEMA))

    def write(
        self, models: Mapping[str, FittedModel], fitted_df: DataFrame | None = None
    ) -> ModelStore:
        """Overwrite the store with ``models``. ``fitted_df`` holds additional entries from a bulk fit."""
        rows = [
            (
                make_store_entry(route, model)
                if hasattr(model, "predict_rows")
                else self._save_apart(index, route, model)
            )
            for index, (route, model) in enumerate(models.items())
        ]
        entries_df = create_local_dataframe(self.folder.spark, rows, ENTRY_SCHEMA)
        if fitted_df is not None:
            entries_df = entries_df.union(
                fitted_df.where(~F.col("route").isin(*models)).select(*ENTRY_COLUMNS)
            )
        self.folder.write_table("entries", entries_df)
        return self

    def load(self, route: str) -> FittedModel:
        entry = self.entries.where(F.col("route") == route).first()
        if entry is None:
            raise LookupError(f"{self.folder.path} has no model named {route!r}")
        if entry.saved_as:
            return FittedModel.load(self.folder.path_of(entry.saved_as))
        return deserialize_from_json(entry.document)

    def score(self, df: DataFrame, route_column: str, key: str) -> DataFrame:
        """Add ``model_kind`` and ``prediction``; both are null where the route is null or matches no model.

        Routes are compared as strings. ``key`` identifies rows, so that a skewed route can be split across tasks.
        """
        df = df.drop(*StructType.fromDDL(RESULT_SCHEMA).names)
        routed_df = df.withColumn(
            "_route", concat_ws(":", lit(""), col(route_column).cast("string"))
        )
        models_df = self.entries.select(
            concat(lit(":"), "route").alias("_route"), "kind", "document", "saved_as"
        )
        schema = StructType(
            [*df.schema, *StructType.fromDDL(f"{RESULT_SCHEMA}, _saved_as string")]
        )
        scored_df = apply_to_group_chunks(
            routed_df, models_df, "_route", [col(key)], _score_batch, schema
        )
        external_models_df = self.entries.where("saved_as IS NOT NULL")
        return (
            scored_df.drop("_saved_as")
            if external_models_df.isEmpty()
            else self._score_apart(materialize_as_parquet(scored_df))
        )

    def _save_apart(self, index: int, route: str, model: FittedModel) -> tuple:
        self.folder.save_model(folder_name := f"saved/{index}", model)
        return route, model.kind, None, folder_name

    def _score_apart(self, rows: DataFrame) -> DataFrame:
        """Add predictions from separately saved models. Rows are clustered by route, so each branch skips most data."""

        def score_with_model(name: str) -> DataFrame:
            input_df = rows.where(F.col("_saved_as") == name).drop("prediction")
            scored_df = FittedModel.load(self.folder.path_of(name)).transform(input_df)
            return scored_df.withColumn(
                "prediction", F.col("prediction").cast("double")
            ).select(*map(col, rows.columns))

        folder_names = (
            name
            for (name,) in rows.select("_saved_as")
            .dropna()
            .distinct()
            .toLocalIterator()
        )
        scored_dfs = [
            materialize_as_parquet(
                reduce(DataFrame.union, map(score_with_model, batch))
            )
            for batch in batched(folder_names, BRANCHES_PER_PLAN)
        ]
        return reduce(
            DataFrame.union, scored_dfs, rows.where("_saved_as IS NULL")
        ).drop("_saved_as")


def make_store_entry(route: str, model: FittedModel) -> tuple:
    """Build the ``ENTRY_SCHEMA`` row for a model that implements ``predict_rows``. Safe to call inside a task."""
    return route, model.kind, serialize_to_json(model), None


def _score_batch(rows: pa.Table, entries: pa.Table) -> pa.Table:
    entry, rows = entries.to_pylist()[0] if len(entries) else {}, rows.drop_columns(
        "_route"
    )
    predictions = pa.nulls(len(rows), pa.float64())
    if entry.get("document"):
        predictions = pa.array(
            deserialize_from_json(entry["document"]).predict_rows(rows),
            from_pandas=True,
        )
    kind, saved_as = (
        pa.repeat(pa.scalar(entry.get(name), pa.string()), len(rows))
        for name in ("kind", "saved_as")
    )
    column_names = [*rows.column_names, "model_kind", "prediction", "_saved_as"]
    return pa.table([*rows.columns, kind, predictions, saved_as], column_names)
