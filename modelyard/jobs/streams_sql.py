"""DuckDB reference queries for each streaming job's expected output once all input has arrived."""

from modelyard.jobs.inputs_sql import (
    LABELLED_PREDICTIONS_CTE,
    METRIC_VALUES_CTE,
    REQUESTS_CTE,
    TERMS_CTE,
    draw,
    probabilities,
)
from modelyard.jobs.monitoring_sql import CHECKED_CELLS_CTE

_HOUR = "timezone('UTC', date_trunc('hour', timezone('UTC', ts)))"

SCORE_REQUESTS = f"""
WITH {TERMS_CTE}, {REQUESTS_CTE}, routed AS (SELECT * REPLACE ('deposit-web-a' AS variant) FROM requests)
SELECT request_id, ts, probability, (round(probability, 9) >= 0.5)::INT AS predicted
FROM ({probabilities("routed", "request_id, ts")})
"""

CAPTURE_REQUESTS = f"""
WITH {REQUESTS_CTE}
SELECT request_id, endpoint, variant, {_HOUR} AS hour_start, ts, age, job, score
FROM requests WHERE {draw("capture", "request_id")} < 0.2
"""

MONITOR_REQUESTS = f"""
WITH {CHECKED_CELLS_CTE}
SELECT endpoint, {_HOUR} AS window_start, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (incomplete) AS n_incomplete,
       count(DISTINCT request_id) FILTER (negative) AS n_negative,
       count(DISTINCT request_id) FILTER (unseen) AS n_unseen
FROM checked WHERE logged_at < {_HOUR} + INTERVAL 3 HOUR GROUP BY ALL
"""

MATCH_LABELS = """
SELECT DISTINCT request_id, label_ts, label, endpoint, ts, score,
       (epoch_us(label_ts) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM ground_truth JOIN (SELECT DISTINCT request_id, endpoint, ts, score FROM captured_predictions) USING (request_id)
WHERE label IN (0, 1) AND label_ts BETWEEN ts AND ts + INTERVAL 24 HOUR
"""

TRACK_MODEL_QUALITY = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT endpoint, report_date, count(*) FILTER (label = 1 AND predicted = 1) AS tp,
       count(*) FILTER (label < predicted) AS fp,
       count(*) FILTER (label = 0 AND predicted = 0) AS tn, count(*) FILTER (label > predicted) AS fn,
       avg((label = predicted)::INT) AS accuracy
FROM judged GROUP BY ALL
"""

TRACK_TRAINING_METRICS = f"""
WITH {METRIC_VALUES_CTE}
SELECT job_id, metric, count(*) AS n_readings, min(reading) AS min_value, max(reading) AS max_value,
       last(reading ORDER BY line_no, place) AS latest_value, last(ts ORDER BY line_no, place) AS latest_ts
FROM known_readings GROUP BY ALL
"""
