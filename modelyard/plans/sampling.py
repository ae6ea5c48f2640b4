"""Small uniform samples for choosing bin edges, knots and cell boundaries. Model fitting still uses every row."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from modelyard.plans.copies import deduplicate
from modelyard.plans.passes import lists_to_matrix


def sample_rows(
    df: DataFrame, n_rows: int, values: Column, key: Column, sample_size: int
) -> np.ndarray:
    """Sample up to ``sample_size`` rows of an array column as a randomly ordered matrix. ``df`` must have ``n_rows`` > 0 rows.

    Selects the rows with the lowest key hashes, so the result is independent of partitioning. Rows are deduplicated
    by key. A filter on the hash limits the scan output to roughly the sample size.
    """
    hashed_df = df.select(values.alias("values"), xxhash64(key).alias("draw"))
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 10) / n_rows
    while True:
        candidates_df = (
            hashed_df
            if fraction >= 1
            else hashed_df.filter(col("draw") < int((fraction - 0.5) * 2**64))
        )
        sample = (
            deduplicate(candidates_df, ["draw"])
            .orderBy("draw")
            .limit(sample_size)
            .toArrow()
        )
        if fraction >= 1 or len(sample) == sample_size:
            return lists_to_matrix(sample["values"])
        fraction *= 2 * sample_size / max(len(sample), 1)
