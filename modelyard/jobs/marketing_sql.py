"""DuckDB SQL equivalents of the marketing jobs that need no iterative training."""

from modelyard.jobs.inputs_sql import (
    ONE_HOT_FLAGS,
    LABELLED_CTE,
    LEVELS_CTE,
    NOT_WORKING,
    three_way_split,
)

PREPARE_CHANNELS = f"""
WITH {LABELLED_CTE}, {LEVELS_CTE}
SELECT contact_id, {three_way_split("contact_id")} AS split, label,
       array_to_string([coalesce(x::VARCHAR, '') FOR x IN numbers], ',') AS line
FROM (SELECT *, [label, age, campaign, pdays, previous, (pdays = 999)::INT, {NOT_WORKING}] || {ONE_HOT_FLAGS} AS numbers
      FROM labelled, levels)
"""

CUSTOM_ESTIMATOR = f"""
WITH {LABELLED_CTE},
scored AS (
    SELECT contact_id, split, label,
           coalesce(avg(label) FILTER (split = 'train') OVER (PARTITION BY pdays = 999, {NOT_WORKING}, poutcome),
                    avg(label) FILTER (split = 'train') OVER ()) AS score
    FROM (SELECT *, {three_way_split("contact_id")} AS split FROM labelled))
SELECT *, (score >= 0.5)::INT AS predicted FROM scored
"""
