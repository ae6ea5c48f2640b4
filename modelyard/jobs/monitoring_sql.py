"""DuckDB SQL equivalents of the monitoring baselines and reports."""

from modelyard.jobs.evaluation_sql import area_under_curve
from modelyard.jobs.explanations_sql import GLOBAL_IMPORTANCE
from modelyard.jobs.inputs import CONTACT_NUMBERS, PLANT_FEATURES
from modelyard.jobs.inputs_sql import (
    TERM_CONTRIBUTION,
    BASELINE_CONTRIBUTION,
    JSON_TABLES_CTE,
    LABELLED_PREDICTIONS_CTE,
    REQUESTS_CTE,
    TERMS_CTE,
    cells,
)
from modelyard.jobs.preparation import LEAKAGE_COLUMNS

TRAINING_CELLS_CTE = f"training AS ({cells('campaign_contacts', 'contact_id')})"

# One row per request and feature, with a violation flag for each constraint.
CHECKED_CELLS_CTE = f"""{REQUESTS_CTE}, {TRAINING_CELLS_CTE},
rules AS (
    SELECT feature, avg((number IS NULL AND category IS NULL)::INT) AS null_share, min(number) < 0 AS has_negatives,
           list(DISTINCT category) AS seen
    FROM training GROUP BY feature),
checked AS (
    SELECT *, number IS NULL AND category IS NULL AS incomplete, number < 0 AND has_negatives IS NOT TRUE AS negative,
           category IS NOT NULL AND list_contains(seen, category) IS NOT TRUE AS unseen
    FROM ({cells("requests", "request_id, endpoint, report_date, ts, logged_at")}) LEFT JOIN rules USING (feature))"""

BASELINE_STATISTICS = f"""
WITH {TRAINING_CELLS_CTE},
figures AS (
    SELECT feature, count(number) + count(category) AS n_present, count(*) - n_present AS n_missing,
           avg(number) AS mean,
           stddev_samp(number) AS sd, min(number) AS min_value, max(number) AS max_value
    FROM training GROUP BY feature)
SELECT feature,
       coalesce(category, least(9,
           10 * (number - min_value)::BIGINT // greatest(1, max_value - min_value)::BIGINT)::VARCHAR) AS bucket,
       count(*) AS bucket_count, n_present, n_missing, mean, sd, min_value, max_value
FROM training JOIN figures USING (feature) WHERE number IS NOT NULL OR category IS NOT NULL GROUP BY ALL
"""

SUGGEST_CONSTRAINTS = f"""
SELECT feature,
       CASE WHEN count(category) > 0 THEN 'string' WHEN count(number) = 0 THEN 'unknown'
            WHEN bool_and(number = floor(number)) THEN 'integral' ELSE 'fractional' END AS dtype,
       (count(number) + count(category)) / count(*) AS min_completeness, min(number) >= 0 AS non_negative,
       list(DISTINCT category ORDER BY category) FILTER (category IS NOT NULL) AS allowed
FROM (SELECT * REPLACE (if(isfinite(number), number, NULL) AS number)
      FROM ({cells("campaign_contacts", "contact_id", CONTACT_NUMBERS + LEAKAGE_COLUMNS)}))
GROUP BY feature
"""

CONSTRAINT_VIOLATIONS = f"""
WITH {CHECKED_CELLS_CTE},
counts AS (
    SELECT endpoint, report_date, feature, count(*) AS n_requests,
           [if(avg(incomplete::INT) > any_value(null_share), count(*) FILTER (incomplete), 0),
            count(*) FILTER (negative), count(*) FILTER (unseen)] AS broken
    FROM checked GROUP BY endpoint, report_date, feature)
FROM (SELECT endpoint, report_date, feature, unnest(['completeness', 'non_negative', 'allowed']) AS rule_name,
      n_requests,
             unnest(broken) AS n_broken
      FROM counts)
WHERE n_broken > 0
"""

PAYLOAD_SCHEMA_VIOLATIONS = f"""
WITH {JSON_TABLES_CTE},
fields AS (
    SELECT *, unnest(list_distinct(json_keys(record) || {list(PLANT_FEATURES)})) AS column_name
    FROM (SELECT invocation_id, ts, unnest(records) AS record FROM json_tables)),
breaches AS (
    SELECT invocation_id, ts, column_name, CASE
        WHEN column_name NOT IN {PLANT_FEATURES} THEN 'extra_column'
        WHEN NOT list_contains(json_keys(record), column_name) THEN 'missing_column'
        WHEN NOT list_contains(if(column_name = 'species', ['NULL', 'VARCHAR'],
            ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE']),
                               json_type(record, '$.' || column_name)) THEN 'wrong_type' END AS rule_name
    FROM fields
    UNION ALL SELECT invocation_id, ts, '', 'unreadable' FROM json_tables WHERE records IS NULL)
SELECT timezone('UTC', ts)::DATE AS report_date, column_name, rule_name, count(*) AS n_rows,
       count(DISTINCT invocation_id) AS n_requests
FROM breaches WHERE rule_name IS NOT NULL GROUP BY ALL
"""

_BIN = "greatest(0, least(9, floor(10 * (number - low) / greatest(1, high - low))))::INT::VARCHAR"

DISTRIBUTION_DRIFT = f"""
WITH {REQUESTS_CTE}, {TRAINING_CELLS_CTE},
ranges AS (SELECT feature, min(number) AS low, max(number) AS high FROM training GROUP BY feature),
tallies AS (
    SELECT endpoint, week_start, feature, low, count(bucket) AS n, histogram(bucket) AS tally
    FROM (SELECT *, if(number IS NULL, category, {_BIN}) AS bucket
          FROM (({cells("requests", "endpoint, week_start")}) UNION ALL BY NAME FROM training)
          LEFT JOIN ranges USING (feature))
    GROUP BY ALL),
gaps AS (
    SELECT live.*, [coalesce(live.tally[bucket], 0) / live.n - coalesce(base.tally[bucket], 0) / base.n
                    FOR bucket IN list_sort(list_distinct(map_keys(live.tally) || map_keys(base.tally)))] AS gap
    FROM (FROM tallies WHERE endpoint IS NOT NULL) AS live
    LEFT JOIN (FROM tallies WHERE endpoint IS NULL) AS base USING (feature))
SELECT endpoint, week_start, feature, n AS n_values,
       list_max([abs(if(low IS NULL, gap[i], list_sum(gap[:i]))) FOR i IN range(1, len(gap) + 1)]) AS distance,
       round(distance, 9) > 0.1 AS drifted
FROM gaps
"""

MODEL_QUALITY = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT endpoint, report_date, n_requests, coalesce(n, 0) AS n_labelled, accuracy, precision_score, recall_score, f1,
       area AS auc, coalesce(round(area, 9) < 0.8, false) AS violated
FROM (SELECT endpoint, report_date, count(*) AS n_requests FROM requests GROUP BY ALL)
LEFT JOIN (SELECT endpoint, report_date, count(*) AS n, avg((label = predicted)::INT) AS accuracy,
                  avg(label) FILTER (predicted = 1) AS precision_score,
                  avg(predicted) FILTER (label = 1) AS recall_score,
                  2 * sum(label * predicted) / nullif(sum(label + predicted), 0) AS f1
           FROM judged GROUP BY ALL) USING (endpoint, report_date)
LEFT JOIN ({area_under_curve("endpoint, report_date", "score")}) USING (endpoint, report_date)
"""

REGRESSION_QUALITY = f"""
WITH {LABELLED_PREDICTIONS_CTE},
baselines AS (
    SELECT endpoint, sqrt(avg((label - score) ** 2)) AS baseline_rmse
    FROM (FROM judged QUALIFY report_date < min(report_date) OVER (PARTITION BY endpoint) + 7) GROUP BY ALL)
SELECT *, round(rmse - 1.1 * baseline_rmse, 9) > 0 AS violated
FROM (SELECT endpoint, report_date, count(*) AS n_labelled, avg(abs(label - score)) AS mae,
             avg((label - score) ** 2) AS mse, sqrt(mse) AS rmse, 1 - mse / nullif(var_pop(label), 0) AS r2
      FROM judged GROUP BY endpoint, report_date)
JOIN baselines USING (endpoint)
"""

BIAS_DRIFT = f"""
WITH {REQUESTS_CTE},
weekly AS (
    SELECT endpoint, week_start, count(*) FILTER (NOT d) AS n_a, count(*) FILTER (d) AS n_d,
           avg(label) FILTER (NOT d) - avg(label) FILTER (d) AS label_gap,
           avg(predicted) FILTER (NOT d) - avg(predicted) FILTER (d) AS prediction_gap,
           avg(predicted) FILTER (d) / nullif(avg(predicted) FILTER (NOT d), 0) AS disparate_impact
    FROM (SELECT *, marital IS NOT DISTINCT FROM 'single' AS d, (score >= 0.5)::INT AS predicted
          FROM requests WHERE score BETWEEN 0 AND 1)
    GROUP BY ALL)
SELECT *, first_value(prediction_gap) OVER (PARTITION BY endpoint ORDER BY week_start) AS baseline_gap,
       coalesce(round(abs(prediction_gap - baseline_gap), 9) > 0.05, false) AS violated
FROM weekly
"""

ATTRIBUTION_DRIFT = f"""
WITH {TERMS_CTE}, {REQUESTS_CTE},
attributions AS (
    SELECT variant, week_start, feature, request_id, sum({TERM_CONTRIBUTION} - {BASELINE_CONTRIBUTION}) AS attribution
    FROM ({cells("requests", "request_id, variant, week_start")}) LEFT JOIN terms USING (variant, feature)
    GROUP BY ALL),
live AS (
    SELECT variant, week_start, feature, count(*) AS n_requests,
           row_number() OVER (PARTITION BY variant, week_start ORDER BY round(avg(abs(attribution)), 9) DESC, feature)
               AS live_rank
    FROM attributions GROUP BY variant, week_start, feature)
SELECT variant, week_start, n_requests,
       sum(importance / log2(live_rank + 1)) / nullif(sum(importance / log2(feature_rank + 1)), 0) AS ndcg,
       coalesce(ndcg < 0.9, false) AS drifted
FROM live JOIN ({GLOBAL_IMPORTANCE}) USING (variant, feature) GROUP BY variant, week_start, n_requests
"""
