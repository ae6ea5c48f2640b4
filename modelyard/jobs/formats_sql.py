"""DuckDB SQL equivalents of the format jobs."""

from modelyard.jobs.inputs import CONTACT_FEATURES, CONTACT_NUMBERS, PLANT_NUMBERS
from modelyard.jobs.inputs_sql import (
    FEATURES,
    ONE_HOT_FLAGS,
    JSON_TABLES_CTE,
    LABELLED_CTE,
    LEVELS_CTE,
    TOKENS_CTE,
    decimal,
    file_lines_cte,
    integer,
    json_number,
    json_text,
    three_way_split,
)
from modelyard.sources.tables import CALL_SCHEMA

_CALL_TYPES = dict(column.split() for column in CALL_SCHEMA.split(","))

_CALL_FIELDS_CTE = rf"""{file_lines_cte("marketing/", ".csv")},
unmarked AS (SELECT * REPLACE (if(line_no = 1, regexp_replace(line, '^\x{{FEFF}}', ''), line) AS line) FROM lines),
separators AS (
    SELECT file_id, marks[list_position(counts, list_max(counts))] AS separator
    FROM (SELECT file_id, [',', ';', chr(9), '|'] AS marks, [len(string_split(line, mark)) FOR mark IN marks] AS counts
          FROM unmarked WHERE line_no = 1)),
pieces AS (
    SELECT *, [piece[:-2] FOR piece IN regexp_extract_all(line || separator,
               replace('("(?:[^"]|"")*"(?:[^"@][^@]*)?|[^"@][^@]*|)[@]', '@', separator))] AS raw
    FROM unmarked JOIN separators USING (file_id) WHERE line <> ''),
fielded AS (
    SELECT file_id, line_no, separator, CASE WHEN list_reduce(raw, lambda a, b: a || separator || b) = line THEN
        [if(x[1] = '"', replace(regexp_replace(x, '^"((?:[^"]|"")*)"', '\1'), '""', '"'), x) FOR x IN raw] END AS fields
    FROM pieces),
firsts AS (SELECT file_id, fields AS first_fields, list_contains(fields, 'age') AS has_header FROM fielded
    WHERE line_no = 1),
data_lines AS (FROM fielded LEFT JOIN firsts USING (file_id) WHERE line_no > 1 OR has_header IS NOT TRUE)"""


def _parse_call_field(name: str, dtype: str) -> str:
    field = f"if(malformed, NULL, fields[list_position(names, '{name}')])"
    return {
        "int": integer(field),
        "double": decimal(field),
        "string": f"nullif(nullif({field}, ''), 'NA')",
    }[dtype]


CSV_SCAN = f"""
WITH {_CALL_FIELDS_CTE},
named AS (
    SELECT *, if(has_header,
                 [CASE x WHEN 'default' THEN 'credit_default' WHEN 'month' THEN 'contact_month' ELSE replace(x, '.',
                     '_') END
                  FOR x IN first_fields], {list(_CALL_TYPES)}) AS names,
           len(fields) IS DISTINCT FROM len(names) AS malformed
    FROM data_lines)
SELECT file_id, line_no, malformed,
       {", ".join(f"{_parse_call_field(name, dtype)} AS {name}" for name, dtype in _CALL_TYPES.items())}
FROM named
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_CALL_FIELDS_CTE},
seen AS (
    SELECT file_id, column_no, count(*) AS n_values, CASE
        WHEN bool_and(regexp_full_match(field, '-?[0-9]+')) THEN 'integer'
        WHEN bool_and({decimal("field")} IS NOT NULL) THEN 'double' ELSE 'string' END AS kind
    FROM (SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
          FROM data_lines WHERE len(fields) = len(first_fields))
    WHERE field NOT IN ('', 'NA') GROUP BY file_id, column_no)
SELECT file_id, column_no::INT AS column_no, separator, if(has_header, name, 'V' || column_no) AS column_name,
       coalesce(kind, 'empty') AS inferred_type, coalesce(n_values, 0) AS n_values
FROM (SELECT *, generate_subscripts(first_fields, 1) AS column_no, unnest(first_fields) AS name FROM firsts)
JOIN separators USING (file_id) LEFT JOIN seen USING (file_id, column_no)
"""

ARCHIVE_TABLE_PROFILE = f"""
WITH {_CALL_FIELDS_CTE},
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
    FROM data_lines WHERE len(fields) = len(first_fields)),
summed AS (
    SELECT column_name, max_by(inferred_type, list_position(['empty', 'integer', 'double', 'string'], inferred_type))
               AS inferred_type,
           count(*) FILTER (field NOT IN ('', 'NA')) AS n_values, count(*) FILTER (field IN ('', 'NA')) AS n_missing,
           avg({decimal("field")}) AS mean
    FROM ({CSV_SCHEMA_INFERENCE}) LEFT JOIN cells USING (file_id, column_no) GROUP BY ALL)
SELECT * REPLACE (if(inferred_type = 'string', NULL, mean) AS mean) FROM summed
"""

ALL_CALLS = f"""
SELECT * EXCLUDE (contact_id) FROM campaign_contacts
UNION ALL SELECT * EXCLUDE (file_id, line_no, malformed) FROM ({CSV_SCAN}) WHERE NOT malformed
"""

CHANNEL_ROUND_TRIP = (
    f"SELECT *, {three_way_split('contact_id')} AS split FROM campaign_contacts"
)

LABEL_FIRST_ROUND_TRIP = f"""
SELECT sepal_length AS label, {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in PLANT_NUMBERS)}
FROM flower_measurements WHERE isfinite(sepal_length)
"""

CHANNEL_SCAN = f"""
WITH {file_lines_cte("flowers/", ".csv")}
SELECT file_id, line_no, string_split(path, '/')[2] AS channel,
       {decimal("f[1]")} AS sepal_length, {decimal("f[2]")} AS sepal_width,
       {decimal("f[3]")} AS petal_length, {decimal("f[4]")} AS petal_width, nullif(nullif(f[5], ''), 'NA') AS species
FROM (SELECT *, string_split(line, ',') AS f FROM lines)
WHERE line_no > 1 AND len(f) = 5 AND path LIKE 'flowers/%/%'
"""

TEXT_CORPUS_SCAN = f"""
WITH {TOKENS_CTE}
SELECT line_id, ((place - 1) // 1000 + 1)::INT AS sequence_no, count(*)::INT AS n_tokens,
       string_agg(word, ' ' ORDER BY place) AS tokens
FROM tokens GROUP BY ALL
"""

WORD_VECTORS_SCAN = f"""
WITH {file_lines_cte("vectors/", ".txt")}
SELECT file_id, line_no, fields[1] AS word, [{decimal("x")} FOR x IN fields[2:]] AS vector
FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS fields FROM lines)
WHERE len(fields) = 101 AND list_count([{decimal("x")} FOR x IN fields[2:]]) = 100
"""


def _parse_record_field(name: str) -> str:
    value = f"json_extract(record, '$.{name}')"
    int_value = f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value} AS INT) END"
    return int_value if name in CONTACT_NUMBERS else json_text(value)


JSON_DATASET_IO = rf"""
WITH {file_lines_cte("records/", ".jsonl")},
arrays AS (
    SELECT file_id, if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [NULL]) AS items
    FROM (SELECT file_id, try_cast(decode(content) AS JSON) AS document FROM stored_files
          WHERE path LIKE 'records/%.json')),
records AS (
    SELECT file_id, line_no AS record_no, try_cast(line AS JSON) AS record FROM lines WHERE regexp_matches(line, '\S')
    UNION ALL SELECT file_id, generate_subscripts(items, 1)::INT, unnest(items) FROM arrays)
SELECT file_id, record_no, json_type(record) IS DISTINCT FROM 'OBJECT' AS malformed,
       {", ".join(f"{_parse_record_field(name)} AS {name}" for name in CONTACT_FEATURES)}
FROM records
"""

LIBSVM_SCAN = f"""
WITH {file_lines_cte("sparse/", ".libsvm")},
parsed AS (
    SELECT file_id, line_no, {decimal("fields[1]")} AS label, len(fields) - 1 AS n,
           [{integer("split_part(x, ':', 1)")} FOR x IN fields[2:]] AS places,
           [{decimal("regexp_extract(x, ':(.*)', 1)")} FOR x IN fields[2:]] AS numbers
    FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS fields FROM lines))
SELECT file_id, line_no, label, list_where(places, [x <> 0 FOR x IN numbers]) AS indices,
       [x FOR x IN numbers IF x <> 0] AS entries
FROM parsed
WHERE label IS NOT NULL AND list_count(numbers) = n AND len([x FOR x IN places IF x BETWEEN 1 AND 1000]) = n
  AND places = list_sort(list_distinct(places))
"""

LIBSVM_ROUND_TRIP = f"SELECT label, indices, entries FROM ({LIBSVM_SCAN})"

_ENCODED_CTE = f"""{LABELLED_CTE}, {LEVELS_CTE},
coded AS (SELECT contact_id, label, [{", ".join(CONTACT_NUMBERS)}] || {ONE_HOT_FLAGS} AS features FROM labelled, levels)"""

LIBSVM_EXPORT = f"""
WITH {_ENCODED_CTE}
SELECT contact_id, len(entries)::INT AS n_entries, array_to_string([label::VARCHAR] || entries, ' ') AS line
FROM (SELECT *, [i || ':' || features[i] FOR i IN range(1, len(features) + 1) IF features[i] <> 0] AS entries
      FROM coded)
"""

RECORD_DATASET_IO = f"WITH {_ENCODED_CTE} SELECT contact_id, label, features::FLOAT[] AS features FROM coded"

DECODE_PAYLOADS = rf"""
WITH {JSON_TABLES_CTE},
csv_tables AS (
    SELECT invocation_id,
           [string_split(x, ',') FOR x
               IN regexp_split_to_array(body, '\r?\n')[1 + starts_with(body, 'sepal_width')::INT:]
            IF x <> ''] AS records
    FROM spline_calls WHERE content_type IS DISTINCT FROM 'application/json')
SELECT invocation_id, row_no,
       {", ".join(f"{json_number(f"json_extract(record, '$.{name}')")} AS {name}" for name in PLANT_NUMBERS)},
       {json_text("json_extract(record, '$.species')")} AS species
FROM (SELECT invocation_id, generate_subscripts(records, 1)::INT AS row_no, unnest(records) AS record FROM json_tables)
UNION ALL
SELECT invocation_id, row_no, {decimal("f[1]")}, {decimal("f[2]")}, {decimal("f[3]")}, nullif(nullif(f[4], ''), 'NA')
FROM (SELECT invocation_id, generate_subscripts(records, 1)::INT AS row_no, unnest(records) AS f
      FROM csv_tables WHERE len([x FOR x IN records IF len(x) <> 4]) = 0)
"""


def _csv_field(name: str) -> str:
    needs_quotes = rf"""regexp_matches({name}::VARCHAR, '^$|[,"\r\n]')"""
    return f"""coalesce(if({needs_quotes}, '"' || replace({name}::VARCHAR, '"', '""') || '"', {name}::VARCHAR), '')"""


ENCODE_PAYLOADS = f"""
WITH batches AS (
    SELECT batch_no, count(*)::INT AS n_rows, min(contact_id) AS first_id, max(contact_id) AS last_id,
           string_agg(concat_ws(',', {", ".join(map(_csv_field, CONTACT_FEATURES))}), chr(10) ORDER BY contact_id)
               AS as_csv,
           '{{"instances":[' || string_agg(json_array({FEATURES}), ',' ORDER BY contact_id) || ']}}' AS as_json
    FROM (SELECT *, (row_number() OVER (ORDER BY contact_id) - 1) // 100 + 1 AS batch_no FROM campaign_contacts)
    GROUP BY batch_no)
SELECT unnest(['text/csv', 'application/json']) AS content_type, batch_no, n_rows, first_id, last_id,
       unnest([as_csv, as_json]) AS body
FROM batches
"""
