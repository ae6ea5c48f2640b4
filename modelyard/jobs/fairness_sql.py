"""The bias reports in DuckDB SQL."""

from modelyard.jobs.fairness import SENSITIVE_COLUMNS
from modelyard.jobs.inputs_sql import LABELLED_PREDICTIONS_CTE, LABELLED_CTE, cells


def _divergence(p: str, q: str) -> str:
    """Build SQL for the KL divergence between Bernoulli distributions with positive rates ``p`` and ``q``."""
    outcomes = (p, q), (f"1 - {p}", f"1 - {q}")
    return " + ".join(
        f"if({a} = 0, 0, ({a}) * ln(nullif({a}, 0) / nullif({b}, 0)))"
        for a, b in outcomes
    )


PRETRAINING_BIAS = f"""
WITH {LABELLED_CTE}, cells AS ({cells("labelled", "label", (), SENSITIVE_COLUMNS)}),
sides AS (
    SELECT feature AS facet, facet_value, count(*) FILTER (category IS DISTINCT FROM facet_value) AS n_a,
           count(*) FILTER (category = facet_value) AS n_d,
           avg(label) FILTER (category IS DISTINCT FROM facet_value) AS qa,
           avg(label) FILTER (category = facet_value) AS qd, (qa + qd) / 2 AS middle
    FROM cells JOIN (SELECT DISTINCT feature, category AS facet_value FROM cells WHERE category IS NOT NULL)
        USING (feature)
    GROUP BY feature, facet_value)
SELECT facet, facet_value, n_a, n_d, (n_a - n_d) / (n_a + n_d) AS class_imbalance, qa - qd AS label_gap,
       {_divergence("qa", "qd")} AS kl, ({_divergence("qa", "middle")} + {_divergence("qd", "middle")}) / 2 AS js,
       sqrt(2 * (qa - qd) ** 2) AS l2, abs(qa - qd) AS total_variation, abs(qa - qd) AS largest_gap
FROM sides
"""

POSTTRAINING_BIAS = f"""
WITH {LABELLED_PREDICTIONS_CTE},
sides AS (
    SELECT endpoint, facet_value, marital IS NOT DISTINCT FROM facet_value AS chosen, count(*) AS n,
           avg(predicted) AS accepted,
           avg((label = predicted)::INT) AS accuracy, avg(predicted) FILTER (label = 1) AS recall,
           avg(1 - predicted) FILTER (label = 0) AS specificity, avg(label) FILTER (predicted = 1) AS exactness,
           count(*) FILTER (label > predicted) / nullif(count(*) FILTER (label < predicted), 0) AS error_ratio
    FROM judged JOIN (SELECT DISTINCT endpoint, marital AS facet_value FROM judged WHERE marital IS NOT NULL)
        USING (endpoint)
    GROUP BY ALL)
SELECT endpoint, facet_value, coalesce(a.n, 0) AS n_a, d.n AS n_d, a.accepted - d.accepted AS prediction_gap,
       d.accepted / nullif(a.accepted, 0) AS disparate_impact, a.accuracy - d.accuracy AS accuracy_gap,
       a.recall - d.recall AS recall_gap, a.specificity - d.specificity AS specificity_gap,
       a.exactness - d.exactness AS precision_gap, a.error_ratio - d.error_ratio AS error_ratio_gap
FROM (FROM sides WHERE chosen) AS d LEFT JOIN (FROM sides WHERE NOT chosen) AS a USING (endpoint, facet_value)
"""

CONDITIONAL_DISPARITY = f"""
WITH {LABELLED_CTE},
sets AS (
    SELECT facet_value, grouping(education) = 1 AS whole, count(*) AS size, sum(chosen)::BIGINT AS n_d,
           avg(chosen) FILTER (label = 0) - avg(chosen) FILTER (label = 1) AS gap
    FROM (SELECT *, (marital IS NOT DISTINCT FROM facet_value)::INT AS chosen
          FROM labelled, (SELECT DISTINCT marital AS facet_value FROM labelled WHERE marital IS NOT NULL))
    GROUP BY facet_value, ROLLUP (education))
SELECT facet_value, max(n_d) AS n_d, max(gap) FILTER (whole) AS disparity, count(gap) FILTER (NOT whole) AS n_strata,
       sum(gap * size) FILTER (NOT whole) / sum(size) FILTER (NOT whole AND gap IS NOT NULL) AS conditional_disparity
FROM sets GROUP BY facet_value
"""
