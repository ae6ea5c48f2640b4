"""DuckDB reference queries for the scoring jobs."""

from modelyard.jobs.inputs import CONTACT_FEATURES, CONTACT_NUMBERS
from modelyard.jobs.inputs_sql import (
    REQUESTS_CTE,
    TERMS_CTE,
    draw,
    file_lines_cte,
    json_number,
    json_text,
    probabilities,
)

SCORE_CONTACTS = f"""
WITH {TERMS_CTE}, routed AS (SELECT *, 'deposit-web-a' AS variant FROM campaign_contacts)
SELECT contact_id, y, probability, (round(probability, 9) >= 0.5)::INT AS predicted
FROM ({probabilities("routed", "contact_id, y")})
"""

EXTERNAL_MODEL_SCORE = SCORE_CONTACTS


def _parse_feature(name: str) -> str:
    return (json_number if name in CONTACT_NUMBERS else json_text)(
        f"json_extract(record, '$.{name}')"
    ) + f" AS {name}"


BATCH_TRANSFORM_FILES = rf"""
WITH {TERMS_CTE}, {file_lines_cte("records/", ".jsonl")},
routed AS (
    SELECT file_id, line_no, json_type(record) = 'OBJECT' AS usable, 'deposit-web-a' AS variant,
           {", ".join(map(_parse_feature, CONTACT_FEATURES))}
    FROM (SELECT *, try_cast(line AS JSON) AS record FROM lines WHERE regexp_matches(line, '\S')))
SELECT file_id, line_no, if(usable, 'scored', 'rejected') AS status, if(usable, probability, NULL) AS probability
FROM ({probabilities("routed", "file_id, line_no, usable")})
"""

MULTI_MODEL_SCORE = f"""
WITH {TERMS_CTE}, {REQUESTS_CTE}
SELECT request_id, variant, if(probability IS NULL, 'no_model', 'scored') AS status, probability
FROM requests LEFT JOIN ({probabilities("requests", "request_id")}) USING (request_id, variant)
"""

VARIANT_COMPARISON = f"""
WITH {TERMS_CTE}, {REQUESTS_CTE},
live AS (
    SELECT variant, endpoint, sum(traffic_weight) OVER (PARTITION BY endpoint ORDER BY variant) AS up_to,
           sum(traffic_weight) OVER (PARTITION BY endpoint) AS total
    FROM model_variants WHERE traffic_weight > 0),
routed AS (
    SELECT requests.* REPLACE (live.variant AS variant) FROM requests JOIN live USING (endpoint)
    WHERE up_to > {draw("variant", "request_id")} * total
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY live.variant) = 1)
SELECT variant, endpoint, count(request_id) AS n_requests, count(label) AS n_labelled,
       avg(abs(probability - label)) AS mae,
       avg((probability - label) ** 2) AS mse, sqrt(mse) AS rmse
FROM live LEFT JOIN ({probabilities("routed", "request_id, label")}) USING (variant) GROUP BY variant, endpoint
"""
