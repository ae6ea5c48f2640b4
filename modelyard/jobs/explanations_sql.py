"""DuckDB reference queries for exact attributions and global feature importance."""

from modelyard.jobs.explanations import EXACT_SHAPLEY_FEATURES
from modelyard.jobs.inputs import CONTACT_FEATURES
from modelyard.jobs.inputs_sql import (
    TERM_CONTRIBUTION,
    BASELINE_CONTRIBUTION,
    TERMS_CTE,
    cells,
)

EXACT_ATTRIBUTIONS = f"""
WITH {TERMS_CTE},
added AS (
    SELECT contact_id, feature, 1 << (list_position({list(EXACT_SHAPLEY_FEATURES)}, feature) - 1) AS flag,
           any_value(intercept) AS intercept, sum({TERM_CONTRIBUTION}) AS own, sum({BASELINE_CONTRIBUTION}) AS at_baseline
    FROM ({cells("campaign_contacts", "contact_id, 'deposit-web-a' AS variant")})
    JOIN model_variants USING (variant) LEFT JOIN terms USING (variant, feature) GROUP BY contact_id, feature),
worths AS (
    SELECT contact_id, coalition,
           1 / (1 + exp(-any_value(intercept) - sum(if(coalition & flag = 0, at_baseline, own)))) AS worth
    FROM added, range(32) AS coalitions(coalition) GROUP BY ALL)
SELECT added.contact_id, feature,
       sum((joined.worth - alone.worth)
           * factorial(bit_count(alone.coalition)) * factorial(4 - bit_count(alone.coalition)) / 120) AS attribution
FROM added JOIN worths AS alone USING (contact_id)
JOIN worths AS joined ON joined.contact_id = added.contact_id AND joined.coalition = alone.coalition + flag
WHERE alone.coalition & flag = 0 GROUP BY ALL
"""

GLOBAL_IMPORTANCE = f"""
WITH {TERMS_CTE},
attributions AS (
    SELECT variant, feature, contact_id, sum({TERM_CONTRIBUTION} - {BASELINE_CONTRIBUTION}) AS attribution
    FROM ({cells("campaign_contacts", "contact_id")}) JOIN terms USING (feature) GROUP BY ALL)
SELECT variant, feature, coalesce(avg(abs(attribution)), 0) AS importance,
       row_number() OVER (PARTITION BY variant ORDER BY round(importance, 9) DESC, feature)::INT AS feature_rank
FROM (SELECT variant, unnest({list(CONTACT_FEATURES)}) AS feature FROM model_variants)
LEFT JOIN attributions USING (variant, feature) GROUP BY variant, feature
"""
