"""DuckDB SQL fragments shared by the job queries. Most are common table expressions (CTEs)."""

from modelyard.jobs.inputs import CONTACT_FEATURES, CONTACT_NUMBERS, CONTACT_TEXTS


def draw(seed: str, key: str) -> str:
    return f"(('0x' || md5('{seed}:' || {key})[1:8])::UBIGINT / 4294967296)"


def three_way_split(key: str) -> str:
    uniform = draw("42", key)
    return f"CASE WHEN {uniform} < 0.7 THEN 'train' WHEN {uniform} < 0.9 THEN 'validation' ELSE 'test' END"


def decimal(text: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS INT) END"


def json_text(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_number(value: str) -> str:
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({value} AS DOUBLE) END"


def cells(
    source: str,
    keys: str,
    numeric_cols: tuple = CONTACT_NUMBERS,
    string_cols: tuple = CONTACT_TEXTS,
) -> str:
    """Build a query that unpivots ``source`` to one ``keys, feature, number, category`` row per row and feature."""
    numeric_selects = [
        f"SELECT {keys}, '{name}' AS feature, {name}::DOUBLE AS number, NULL AS category FROM {source}"
        for name in numeric_cols
    ]
    string_selects = [
        f"SELECT {keys}, '{name}' AS feature, NULL AS number, {name} AS category FROM {source}"
        for name in string_cols
    ]
    return "\n    UNION ALL ".join(numeric_selects + string_selects)


def probabilities(source: str, keys: str) -> str:
    """Select ``keys, variant, probability`` for source rows whose ``variant`` has a model. Requires ``TERMS_CTE``."""
    return f"""
    SELECT {keys}, variant, 1 / (1 + exp(-any_value(intercept) - sum({TERM_CONTRIBUTION}))) AS probability
    FROM ({cells(source, keys + ", variant")}) AS cells
    JOIN model_variants USING (variant) LEFT JOIN terms USING (variant, feature)
    GROUP BY ALL"""


def file_lines_cte(prefix: str, suffix: str) -> str:
    return rf"""lines AS (
    SELECT file_id, path, generate_subscripts(pieces, 1)::INT AS line_no, unnest(pieces) AS line
    FROM (SELECT *, regexp_split_to_array(decode(content), '\r?\n') AS pieces FROM stored_files
          WHERE starts_with(path, '{prefix}') AND ends_with(path, '{suffix}')))"""


FEATURES = ", ".join(CONTACT_FEATURES)
NOT_WORKING = "coalesce(job IN ('student', 'retired', 'unemployed'), false)::INT"
LABELLED_CTE = "labelled AS (SELECT *, (y = 'yes')::INT AS label FROM campaign_contacts WHERE y IN ('yes', 'no'))"
LEVELS_CTE = "levels AS (SELECT {} FROM campaign_contacts)".format(
    ", ".join(
        f"list_sort(list_distinct(list({name}))) AS {name}_levels"
        for name in CONTACT_TEXTS
    )
)
ONE_HOT_FLAGS = " || ".join(
    f"[(level IS NOT DISTINCT FROM {name})::INT FOR level IN {name}_levels]"
    for name in CONTACT_TEXTS
)

MEASURED_PLANTS_CTE = """measured AS (
    FROM flower_measurements
    WHERE isfinite(sepal_length) AND isfinite(sepal_width) AND isfinite(petal_length) AND isfinite(petal_width))"""
VALID_VECTORS_CTE = """complete AS (
    FROM word_vectors WHERE len([x FOR x IN vector IF isfinite(x)]) = 100 AND len(vector) = 100)"""
TOKENS_CTE = r"""tokens AS (
    SELECT line_id, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT line_id, regexp_extract_all(text, '[^ \t\r\n]+') AS words FROM corpus_lines))"""

REQUESTS_CTE = """requests AS (
    SELECT * EXCLUDE (features), features.*, timezone('UTC', ts)::DATE AS report_date,
           date_trunc('week', timezone('UTC', ts))::DATE AS week_start
    FROM (SELECT DISTINCT ON (request_id) * FROM captured_predictions)
    LEFT JOIN (FROM ground_truth WHERE label IN (0, 1)
               QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY label_ts DESC, label DESC) = 1)
    USING (request_id))"""
LABELLED_PREDICTIONS_CTE = f"""{REQUESTS_CTE},
judged AS (SELECT *, (score >= 0.5)::INT AS predicted FROM requests
    WHERE label IS NOT NULL AND score BETWEEN 0 AND 1)"""

TERMS_CTE = """terms AS (
    SELECT variant, term.feature, term.category AS term_category, term.weight
    FROM (SELECT variant, unnest(terms) AS term FROM model_variants))"""
TERM_CONTRIBUTION = (
    "coalesce(weight * number, CASE WHEN category = term_category THEN weight END, 0)"
)
BASELINE_CONTRIBUTION = "coalesce(weight * (MAP {'age': 40, 'campaign': 2, 'pdays': 999, 'previous': 0})[feature], 0)"

METRIC_VALUES_CTE = r"""readings AS (
    SELECT job_id, line_no, ts, generate_subscripts(names, 1) AS place, unnest(names) AS metric,
           unnest(numbers)::DOUBLE AS reading
    FROM (SELECT DISTINCT job_id, line_no, ts,
              regexp_extract_all(message, '([a-z-]+): ?(-?[0-9]+(?:\.[0-9]+)?(?:e[-+]?[0-9]+)?)', 1) AS names,
              regexp_extract_all(message, '([a-z-]+): ?(-?[0-9]+(?:\.[0-9]+)?(?:e[-+]?[0-9]+)?)', 2) AS numbers
          FROM training_logs)),
known_readings AS (FROM readings WHERE metric IN ('mse', 'gcv', 'train-auc', 'validation-auc'))"""

# Parse each JSON request to the spline endpoint into a list of row objects, or null if the body is not tabular.
JSON_TABLES_CTE = """spline_calls AS (SELECT DISTINCT * FROM scoring_requests WHERE endpoint = 'flower-spline'),
json_bodies AS (
    SELECT *, json_type(document) AS kind, json_keys(document) AS names, json_extract(document, '$[*]') AS items,
           json_extract(document, '$.*') AS members
    FROM (SELECT *, try_cast(body AS JSON) AS document FROM spline_calls WHERE content_type = 'application/json')),
json_tables AS (
    SELECT invocation_id, ts, CASE
        WHEN kind = 'ARRAY' AND len([x FOR x IN items IF json_type(x) <> 'OBJECT']) = 0 THEN items
        WHEN kind = 'OBJECT' AND len([x FOR x IN members
                                      IF json_type(x) <> 'ARRAY'
                                          OR json_array_length(x) <> json_array_length(members[1])]) = 0
        THEN [to_json(map(names, [json_extract(x, i) FOR x IN members]))
              FOR i IN range(coalesce(json_array_length(members[1]), 0)::INT)]
        END AS records
    FROM json_bodies)"""
