"""Tests for boosting on CSV lines and packed flags without expanding them."""

import numpy as np
import pyarrow as pa
import pytest
from modelyard.operators import profile


def test_batched_value_counts_match_per_cell_counts(table):
    rows = (
        ("a", 0.0, True, 1),
        (None, -0.0, None, 1),
        ("", np.nan, True, None),
        ("a", None, False, 2),
    )
    df = table("text string, `x.y` double, flag boolean, number int", *rows)
    per_cell_counts = profile.value_counts(df, df.columns)
    batched_counts = profile._batched_value_counts(df, df.columns)
    assert set(batched_counts.collect()) == set(per_cell_counts.collect())
