"""Tests for resuming boosting from checkpointed rounds and for boosting on count targets."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from modelyard.jobs import retraining

SCHEMA = "id bigint, a double, b double, label double"


def test_demand_forecasts_are_finite_and_positive_on_edge_case_data(
    spark, awkward_data
):
    forecasts = retraining.forecast_demand(spark, awkward_data).toPandas().forecast
    assert np.isfinite(forecasts).all() and (forecasts > 0).all()
