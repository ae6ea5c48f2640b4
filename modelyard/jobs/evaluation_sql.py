"""DuckDB reference queries for the evaluation jobs."""

from modelyard.jobs.inputs_sql import LABELLED_PREDICTIONS_CTE, REQUESTS_CTE


def area_under_curve(group: str, score: str) -> str:
    """Build SQL for per-group AUC (``area``) over ``judged``, using the Mann-Whitney statistic with average ranks."""
    return f"""
    SELECT {group}, (sum(place * label) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0)
           AS area
    FROM (SELECT *, (rank() OVER own + count(*) OVER own) / 2 AS place
          FROM judged WINDOW own AS (PARTITION BY {group} ORDER BY {score}))
    GROUP BY ALL"""


THRESHOLD_SCORES = """
SELECT DISTINCT request_id, score, (score >= 0.5)::INT AS predicted FROM captured_predictions
WHERE score BETWEEN 0 AND 1
"""

ATTACH_PREDICTIONS = (
    f"WITH {LABELLED_PREDICTIONS_CTE} SELECT request_id, score, label FROM judged"
)

ATTACH_LABELS = f"WITH {REQUESTS_CTE} SELECT request_id, ts, endpoint, score, label, label_ts FROM requests"

CONFUSION_MATRIX = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT endpoint, cell.actual, cell.predicted,
       count(*) FILTER (label = cell.actual AND judged.predicted = cell.predicted) AS n_requests
FROM judged, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(actual, predicted) GROUP BY ALL
"""

ROC_CURVE = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT DISTINCT score AS threshold, (sum(label) OVER falling)::BIGINT AS true_positives,
       (sum(1 - label) OVER falling)::BIGINT AS false_positives,
       true_positives / nullif(sum(label) OVER (), 0) AS tpr, false_positives / nullif(sum(1 - label) OVER (), 0) AS fpr
FROM judged WINDOW falling AS (ORDER BY score DESC)
"""

AUC = f"""
WITH {LABELLED_PREDICTIONS_CTE}
SELECT variant, n_positive, n_negative, on_scores.area AS auc_score, on_predictions.area AS auc_predicted
FROM (SELECT variant, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative FROM judged
      GROUP BY ALL)
JOIN ({area_under_curve("variant", "score")}) AS on_scores USING (variant)
JOIN ({area_under_curve("variant", "predicted")}) AS on_predictions USING (variant)
"""

CLASSIFICATION_REPORT = f"""
WITH {LABELLED_PREDICTIONS_CTE},
counts AS (
    SELECT endpoint, class, count(*) FILTER (label = class) AS support, count(*) FILTER (predicted = class) AS claimed,
           count(*) FILTER (label = class AND predicted = class) AS hits, avg((label = predicted)::INT) AS accuracy
    FROM judged, range(2) AS classes(class) GROUP BY ALL),
per_class AS (
    SELECT endpoint, class::VARCHAR AS class_name, support, hits / nullif(claimed, 0) AS precision_score,
           hits / nullif(support, 0) AS recall_score, 2 * hits / nullif(support + claimed, 0) AS f1, accuracy
    FROM counts)
FROM per_class
UNION ALL
SELECT endpoint, 'macro', a.support + b.support, (a.precision_score + b.precision_score) / 2,
       (a.recall_score + b.recall_score) / 2, (a.f1 + b.f1) / 2, a.accuracy
FROM per_class AS a JOIN per_class AS b USING (endpoint) WHERE a.class_name < b.class_name
"""
