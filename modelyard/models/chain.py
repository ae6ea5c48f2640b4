"""Compose multiple fitted stages into a single model."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from modelyard.models.base import FittedModel


@dataclass(eq=False)
class Chain(FittedModel):
    """Applies its stages in order. Unlike a ``PipelineModel``, it saves and loads without starting Spark jobs."""

    stages: list[Transformer]

    def _transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


def fit_chain(df: DataFrame, *fit_fns: Callable[[DataFrame], Transformer]) -> Chain:
    """Fit each stage on the output of the stages before it."""
    chain = Chain([])
    for fit_fn in fit_fns:
        chain.stages.append(fit_fn(chain.transform(df)))
    return chain
