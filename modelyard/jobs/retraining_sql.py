"""DuckDB reference queries for the retraining jobs."""

CALLER_CORRECTIONS = """
WITH scored AS (SELECT DISTINCT ON (request_id) * FROM captured_predictions WHERE score BETWEEN 0 AND 1),
known AS (
    FROM ground_truth WHERE label IN (0, 1) AND timezone('UTC', label_ts) < TIMESTAMP '2025-03-24'
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY label_ts DESC, label DESC) = 1),
lines AS (
    SELECT caller_id, avg(label - score) AS mean_error, avg(score) AS mean_score,
           covar_pop(label - score, score) / (var_pop(score) + 0.05) AS slope
    FROM scored JOIN known USING (request_id)
    WHERE timezone('UTC', greatest(ts, logged_at)) < TIMESTAMP '2025-03-24' GROUP BY caller_id)
SELECT request_id, caller_id, score, mean_error + slope * (score - mean_score) AS correction
FROM scored LEFT JOIN lines USING (caller_id) WHERE timezone('UTC', ts) >= TIMESTAMP '2025-03-24'
"""
