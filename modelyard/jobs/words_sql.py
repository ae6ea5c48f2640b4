"""DuckDB reference queries for the word jobs that do not fit a model."""

from modelyard.jobs.inputs_sql import VALID_VECTORS_CTE, TOKENS_CTE, draw, json_text

_VOCABULARY_CTE = f"""{TOKENS_CTE},
vocabulary AS (
    SELECT word, count(*) AS occurrences, row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank,
           count(*) / sum(count(*)) OVER () AS frequency, least(1, sqrt(0.0001 / frequency)) AS keep_probability
    FROM tokens GROUP BY word HAVING count(*) >= 5)"""

VOCABULARY = f"WITH {_VOCABULARY_CTE} FROM vocabulary"

TOKEN_SUBSAMPLE = f"""
WITH {_VOCABULARY_CTE},
drawn AS (SELECT *, {draw("keep", "line_id || ':' || place")} < keep_probability AS kept FROM tokens
    LEFT JOIN vocabulary USING (word))
SELECT line_id, count(word)::INT AS n_tokens, (count(*) FILTER (kept))::INT AS n_kept,
       coalesce(string_agg(word, ' ' ORDER BY place) FILTER (kept), '') AS kept_text
FROM corpus_lines LEFT JOIN drawn USING (line_id) GROUP BY line_id
"""

ANSWER_VECTOR_REQUESTS = f"""
WITH {VALID_VECTORS_CTE},
bodies AS (
    SELECT DISTINCT ON (invocation_id) invocation_id, json_extract(try_cast(body AS JSON), '$.instances[*]') AS items
    FROM scoring_requests WHERE endpoint = 'word-vectors'),
asked AS (
    SELECT invocation_id, item_no, {json_text("item")} AS word
    FROM (SELECT invocation_id, generate_subscripts(items, 1)::INT AS item_no, unnest(items) AS item FROM bodies))
SELECT invocation_id, item_no, word, vector IS NOT NULL AS found, vector FROM asked LEFT JOIN complete USING (word)
"""

CORPUS_VECTORS = f"""
WITH {TOKENS_CTE}, {VALID_VECTORS_CTE}
SELECT word, occurrences, vector IS NOT NULL AS found, vector
FROM (SELECT word, count(*) AS occurrences FROM tokens GROUP BY word) LEFT JOIN complete USING (word)
"""

MOST_FREQUENT_WORDS = (
    "SELECT word_id, word FROM word_vectors ORDER BY word_id LIMIT 400"
)

SIMILARITY_EVALUATION = f"""
WITH {VALID_VECTORS_CTE},
known AS (SELECT word, vector::DOUBLE[] AS vector FROM complete WHERE len([x FOR x IN vector IF x <> 0]) > 0),
used AS (
    SELECT rating, round(list_cosine_similarity(a.vector, b.vector), 9) AS similarity
    FROM rated_pairs JOIN known AS a ON word_a = a.word JOIN known AS b ON word_b = b.word WHERE isfinite(rating)),
ranked AS (
    SELECT (rank() OVER (ORDER BY rating) + count(*) OVER (ORDER BY rating)) / 2 AS x,
           (rank() OVER (ORDER BY similarity) + count(*) OVER (ORDER BY similarity)) / 2 AS y
    FROM used)
SELECT count(*) AS n_used, (SELECT count(*) FROM rated_pairs) - count(*) AS n_skipped,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS spearman
FROM ranked
"""

NORMALIZE_MATRIX = f"""
WITH {VALID_VECTORS_CTE},
centred AS (
    SELECT word, dim, x - avg(x) OVER (PARTITION BY dim) AS x
    FROM (SELECT word, generate_subscripts(vector, 1)::INT AS dim, unnest(vector)::DOUBLE AS x FROM complete))
SELECT word, dim, coalesce(x / nullif(max(abs(x)) OVER (), 0), 0) AS normalized FROM centred
"""
