"""Extension points for user-defined algorithms and models from other frameworks."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pandas as pd
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf, struct

from modelyard.functions.columns import col
from modelyard.models.base import FittedModel
from modelyard.plans.tasks import ship_package
from modelyard.sources.files import task_file_system


@dataclass(eq=False)
class CustomModel(FittedModel):
    state: Any
    predict: Callable[..., DataFrame]
    settings: dict[str, Any]

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.predict(df, self.state, **self.settings)


class CustomEstimator(Estimator):
    """Wraps train and predict functions as a ``pyspark.ml`` estimator whose model can be saved and chained.

    ``train(df, **settings)`` returns the fitted state: arbitrarily nested JSON values and DataFrames.
    ``predict(df, state, **settings)`` returns the scored DataFrame and must be importable for the model to be saved.
    Omit ``predict`` if ``train`` already returns a model, as every ``fit_*`` function in this package does.
    """

    def __init__(
        self,
        train: Callable[..., Any],
        predict: Callable[..., DataFrame] | None = None,
        **settings: Any,
    ):
        super().__init__()
        self.train = train
        self.predict = predict
        self.settings = settings

    def with_settings(self, overrides: Mapping[str, Any]) -> "CustomEstimator":
        return CustomEstimator(
            self.train, self.predict, **{**self.settings, **overrides}
        )

    def _fit(self, dataset: DataFrame) -> Transformer:
        state = self.train(dataset, **self.settings)
        return (
            state
            if self.predict is None
            else CustomModel(state, self.predict, self.settings)
        )


def score_with_stored_model[M](
    df: DataFrame,
    model_uri: str,
    load: Callable[[bytes], M],
    predict: Callable[[M, pd.DataFrame], Sequence],
    features: Sequence[str],
    output_column: str,
    output_type: str = "double",
) -> DataFrame:
    """Add ``output_column`` with predictions from a model file of any format.

    Each task reads the file and calls ``load`` once. ``predict`` then receives the model and batches of the
    feature columns, and returns one value per row.
    """

    @pandas_udf(output_type)
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        file_system, path = task_file_system(model_uri)
        with file_system.open_input_file(path) as stream:
            model = load(stream.read())
        for batch in batches:
            yield pd.Series(predict(model, batch))

    ship_package(df.sparkSession)
    return df.withColumn(output_column, score(struct(*map(col, features))))
