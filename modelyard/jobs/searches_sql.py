"""DuckDB reference queries for custom estimator tuning and the best model's predictions."""

from modelyard.jobs.formats_sql import DECODE_PAYLOADS
from modelyard.jobs.inputs import PLANT_NUMBERS
from modelyard.jobs.inputs_sql import MEASURED_PLANTS_CTE

_CELL = (
    "["
    + ", ".join(f"floor(resolution * {name}) + 0.0" for name in PLANT_NUMBERS)
    + "] AS cell"
)
_PREDICTION = """(coalesce(total, 0) + smoothing * (SELECT avg(sepal_length) FROM plants WHERE trains))
    / (coalesce(n, 0) + smoothing)"""

_TRIALS_CTE = f"""{MEASURED_PLANTS_CTE},
plants AS (
    SELECT *, row_number() OVER (ORDER BY specimen_id) <= 7 * count(*) OVER () // 10 AS trains
    FROM measured WHERE species IS NOT NULL),
settings AS (
    SELECT (i + 1)::INT AS trial, [0.5, 1, 2][i // 3 + 1]::DOUBLE AS resolution,
           [0.01, 0.1, 1][i % 3 + 1]::DOUBLE AS smoothing
    FROM range(9) AS numbers(i)),
placed AS (SELECT *, {_CELL} FROM plants, settings),
cells AS (SELECT trial, species, cell, sum(sepal_length) AS total, count(*) AS n FROM placed WHERE trains GROUP BY ALL),
errors AS (
    SELECT trial, round(avg(miss ** 2), 9) AS mse, round(avg(abs(miss)), 9) AS mae
    FROM (SELECT trial, sepal_length - {_PREDICTION} AS miss
          FROM placed LEFT JOIN cells USING (trial, species, cell) WHERE NOT trains)
    GROUP BY ALL),
trials AS (
    SELECT *, mse IS NOT NULL AND row_number() OVER (ORDER BY mse, trial) = 1 AS is_best
    FROM settings LEFT JOIN errors USING (trial))"""

CUSTOM_ESTIMATOR_TUNE = f"WITH {_TRIALS_CTE} FROM trials"

TUNE_AND_DEPLOY = f"""
WITH {_TRIALS_CTE},
accepted AS (
    SELECT * REPLACE (nullif(nullif(species, ''), 'NA') AS species) FROM ({DECODE_PAYLOADS})
    QUALIFY bool_and({" + ".join(PLANT_NUMBERS)} IS NOT NULL) OVER (PARTITION BY invocation_id))
SELECT invocation_id, row_no, resolution, smoothing, {_PREDICTION} AS prediction
FROM (SELECT *, {_CELL} FROM accepted, trials WHERE is_best) LEFT JOIN cells USING (trial, species, cell)
"""
