"""DuckDB reference queries for the spline jobs that have closed-form results."""

from modelyard.jobs.inputs import MEASUREMENTS, PLANT_NUMBERS
from modelyard.jobs.inputs_sql import MEASURED_PLANTS_CTE, cells

PREPARE_CHANNEL = f"""
SELECT specimen_id, if(row_number() OVER (ORDER BY specimen_id) <= 7 * count(*) OVER () // 10, 'train', 'test')
       AS split,
       {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in MEASUREMENTS)},
       coalesce(array_to_string([(level IS NOT DISTINCT FROM species)::INT FOR level IN levels], ','), '')
           AS species_flags
FROM flower_measurements, (SELECT list_sort(list_distinct(list(species))) AS levels FROM flower_measurements)
"""

HINGE_KNOT_GCV = f"""
WITH {MEASURED_PLANTS_CTE},
cells AS ({cells("measured", "sepal_length AS y", PLANT_NUMBERS, ())}),
knots AS (
    SELECT feature, decile::INT AS decile, sorted[(decile * len(sorted) + 9) // 10] AS knot
    FROM (SELECT feature, list(number ORDER BY number) AS sorted FROM cells GROUP BY feature),
         range(1, 10) AS deciles(decile)),
moments AS (
    SELECT feature, decile, knot, count(*) AS n, var_pop(y) AS yy, var_pop(a) AS aa, var_pop(b) AS bb,
           covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS yb
    FROM (SELECT *, greatest(0, number - knot) AS a, greatest(0, knot - number) AS b FROM cells
          JOIN knots USING (feature))
    GROUP BY ALL)
SELECT feature, decile, knot,
       yy - coalesce((bb * ay * ay - 2 * ab * ay * yb + aa * yb * yb) / nullif(aa * bb - ab * ab, 0),
                     ay * ay / nullif(aa, 0), yb * yb / nullif(bb, 0), 0) AS mse,
       if(n > 5, mse / (1 - 5 / n) ** 2, NULL) AS gcv
FROM moments
"""
