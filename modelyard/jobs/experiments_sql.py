"""DuckDB reference queries for the experiment jobs."""

from modelyard.jobs.inputs_sql import METRIC_VALUES_CTE, decimal, integer, json_text


def _setting_value(name: str) -> str:
    """Build SQL to look up a hyperparameter, using the last value if the JSON key is duplicated."""
    return f"members[list_position(names, '{name}')]"


def _numeric_setting(name: str, parse=decimal) -> str:
    return parse(f"json_extract_string({_setting_value(name)}, '$')") + f" AS {name}"


_PRUNE_COLUMN = f"""CASE WHEN {_setting_value("prune")}::VARCHAR IN ('true', '"TRUE"') THEN true
                  WHEN {_setting_value("prune")}::VARCHAR IN ('false', '"FALSE"') THEN false END AS prune"""
_TUNED_COLUMNS = ", ".join(
    [
        _numeric_setting("thresh"),
        _PRUNE_COLUMN,
        *map(_numeric_setting, ("eta", "min_child_weight", "alpha", "max_depth")),
    ]
)

_JOBS_CTE = """jobs AS (
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(json_extract(document, '$.*')) AS members
    FROM (SELECT *, try_cast(hyperparameters AS JSON) AS document FROM training_jobs))"""

_TRIALS_CTE = f"""{_JOBS_CTE}, {METRIC_VALUES_CTE},
trials AS (
    SELECT *, if(objective_type = 'Minimize', -objective, objective) AS merit
    FROM jobs LEFT JOIN (SELECT job_id, metric AS objective_metric, last(reading ORDER BY line_no, place) AS objective
                         FROM readings GROUP BY ALL) USING (job_id, objective_metric)
    WHERE tuning_id IS NOT NULL)"""

EXTRACT_LOG_METRICS = r"""
SELECT job_id, line_no, metric, generate_subscripts(found, 1)::INT AS match_no, ts,
       try_cast(unnest(found) AS DOUBLE) AS metric_value
FROM (SELECT DISTINCT job_id, line_no, metric, ts, regexp_extract_all(message, pattern, 1) AS found
      FROM training_logs, (VALUES ('mse', 'mse: ([0-9\.]+)'), ('gcv', 'gcv: ([0-9\.]+)'),
                                  ('validation-auc', 'validation-auc:([0-9\.]+)')) AS patterns(metric, pattern))
"""

TYPED_HYPERPARAMETERS = f"""
WITH {_JOBS_CTE}
SELECT job_id, {json_text(_setting_value("target"))} AS target, {_numeric_setting("degree", integer)}, {_numeric_setting("thresh")}, {_PRUNE_COLUMN},
       {_numeric_setting("num_round", integer)}, {_numeric_setting("eta")}, {_numeric_setting("min_child_weight")}, {_numeric_setting("alpha")},
       {_numeric_setting("max_depth", integer)},
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN algorithm = 'spline' AND target IS NULL THEN 'missing_target' END AS problem
FROM jobs
"""

TUNING_ANALYTICS = f"""
WITH {_TRIALS_CTE}
SELECT job_id, tuning_id, status, {_TUNED_COLUMNS}, objective,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_seconds,
       (SELECT earlier.objective FROM trials AS earlier
        WHERE earlier.tuning_id = trials.tuning_id AND earlier.status = 'Completed' AND earlier.objective IS NOT NULL
          AND (earlier.started_at, earlier.job_id) <= (trials.started_at, trials.job_id)
        ORDER BY earlier.merit DESC, earlier.started_at, earlier.job_id LIMIT 1) AS best_so_far
FROM trials
"""

BEST_TRIALS = f"""
WITH {_TRIALS_CTE}
SELECT tuning_id, row_number() OVER (PARTITION BY tuning_id ORDER BY merit DESC, job_id)::INT AS trial_rank, job_id,
       objective
FROM trials WHERE status = 'Completed' AND objective IS NOT NULL QUALIFY trial_rank <= 3
"""

TRAINING_ANALYTICS = f"""
WITH {METRIC_VALUES_CTE}
SELECT job_id, metric, floor((epoch_us(ts) - epoch_us(started_at)) / 60e6)::BIGINT AS elapsed_minute,
       count(*) AS n_readings, avg(reading) AS mean_value
FROM known_readings JOIN training_jobs USING (job_id) GROUP BY ALL
"""

EXPERIMENT_ANALYTICS = f"""
WITH {METRIC_VALUES_CTE}
SELECT job_id, metric, experiment, count(*) AS n_readings, min(reading) AS min_value, max(reading) AS max_value,
       avg(reading) AS mean_value, stddev_samp(reading) AS sd, last(reading ORDER BY line_no, place) AS final_value
FROM known_readings JOIN training_jobs USING (job_id) WHERE experiment IS NOT NULL GROUP BY ALL
"""

WARM_START_HISTORY = f"""
WITH {_JOBS_CTE},
trials AS (
    SELECT *, [degree, thresh, prune::INT, eta, min_child_weight, alpha, max_depth] AS settings
    FROM (SELECT tuning_id, parent_tuning_id, job_id, status, {_numeric_setting("degree")}, {_TUNED_COLUMNS} FROM jobs)),
links AS (SELECT DISTINCT tuning_id, parent_tuning_id FROM trials WHERE tuning_id <> parent_tuning_id),
inherited AS (
    SELECT links.tuning_id, job_id, settings
    FROM links JOIN trials ON links.parent_tuning_id = trials.tuning_id WHERE status = 'Completed')
SELECT own.tuning_id, own.job_id, if(count(inherited.job_id) > 0, 'repeat', 'new') AS origin,
       min(inherited.job_id) AS repeats_job_id
FROM trials AS own LEFT JOIN inherited
  ON own.tuning_id = inherited.tuning_id AND own.settings IS NOT DISTINCT FROM inherited.settings
      AND list_count(own.settings) > 0
WHERE own.tuning_id IN (SELECT tuning_id FROM links) GROUP BY own.tuning_id, own.job_id
UNION ALL SELECT tuning_id, job_id, 'parent', NULL FROM inherited
"""
