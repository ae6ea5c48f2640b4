"""DuckDB reference queries for the preparation jobs."""

from modelyard.jobs.inputs import CONTACT_NUMBERS, CONTACT_TEXTS
from modelyard.jobs.inputs_sql import (
    FEATURES,
    ONE_HOT_FLAGS,
    LABELLED_CTE,
    LEVELS_CTE,
    NOT_WORKING,
    REQUESTS_CTE,
    cells,
    draw,
    three_way_split,
)
from modelyard.jobs.preparation import LEAKAGE_COLUMNS

PROFILE_TABLE = f"""
WITH cells AS (
    SELECT * REPLACE (if(isfinite(number), number, NULL) AS number)
    FROM ({cells("campaign_contacts", "contact_id", CONTACT_NUMBERS + LEAKAGE_COLUMNS, (*CONTACT_TEXTS, "y"))})),
binned AS (
    SELECT *, CASE WHEN number IS NOT NULL THEN least(4, floor(round(
        coalesce(5 * (number - min(number) OVER own) / nullif(max(number) OVER own - min(number) OVER own, 0), 0),
        9))) END AS bin
    FROM cells WINDOW own AS (PARTITION BY feature))
SELECT feature AS column_name, count(*) - count(number) - count(category) AS n_missing,
       (count(number) + count(category)) / count(*) AS complete_rate, avg(number) AS mean, stddev_samp(number) AS sd,
       min(number) AS min_value, quantile_cont(number, 0.25) AS p25, quantile_cont(number, 0.5) AS p50,
       quantile_cont(number, 0.75) AS p75, max(number) AS max_value,
       if(count(number) > 0, concat_ws(',', {", ".join(f"count(*) FILTER (bin = {index})" for index in range(5))}),
           NULL) AS histogram,
       min(length(category))::INT AS min_length, max(length(category))::INT AS max_length,
       sum((category = '')::INT)::BIGINT AS n_empty, nullif(count(DISTINCT category), 0) AS n_distinct
FROM binned GROUP BY feature
"""

DISTINCT_LEVELS = f"""
SELECT feature AS column_name, category, row_number() OVER (PARTITION BY feature ORDER BY category)::INT AS level_no,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM ({cells("campaign_contacts", "contact_id", (), (*CONTACT_TEXTS, "y"))})
WHERE category IS NOT NULL GROUP BY feature, category
"""

FLAG_NEVER_CONTACTED = "SELECT contact_id, pdays, (pdays = 999)::INT AS no_previous_contact FROM campaign_contacts"

FLAG_NOT_WORKING = (
    f"SELECT contact_id, job, {NOT_WORKING} AS not_working FROM campaign_contacts"
)

DROP_LEAKING_COLUMNS = f"SELECT contact_id, {FEATURES}, y FROM campaign_contacts"

LABEL_AND_FEATURES = f"""
WITH {LABELLED_CTE}, {LEVELS_CTE}
SELECT contact_id, label, ([{", ".join(CONTACT_NUMBERS)}] || {ONE_HOT_FLAGS})::DOUBLE[] AS features FROM labelled, levels
"""

DUMMY_COLUMNS = f"""
WITH {REQUESTS_CTE}, {LEVELS_CTE}
SELECT request_id, array_to_string(coded, '') AS flags,
       (list_count([{", ".join(CONTACT_TEXTS)}]) - coalesce(list_sum(coded), 0))::INT AS n_unseen
FROM (SELECT *, {ONE_HOT_FLAGS} AS coded FROM requests, levels)
"""

WEIGHTED_SPLIT = f"SELECT contact_id, {three_way_split('contact_id')} AS split FROM campaign_contacts"

EXACT_SPLIT = f"""
SELECT contact_id, if(row_number() OVER (ORDER BY {draw("exact", "contact_id")},
       contact_id) <= 7 * count(*) OVER () // 10,
                      'train', 'test') AS split
FROM campaign_contacts
"""

HOLDOUT_COMPLEMENT = f"""
SELECT * EXCLUDE (split) FROM campaign_contacts JOIN ({EXACT_SPLIT}) USING (contact_id) WHERE split = 'test'
"""

SHUFFLE_SHARDS = f"""
SELECT contact_id, floor(16 * u)::INT AS shard,
       row_number() OVER (PARTITION BY floor(16 * u) ORDER BY u, contact_id) AS row_no
FROM (SELECT contact_id, {draw("shuffle", "contact_id")} AS u FROM campaign_contacts)
"""
