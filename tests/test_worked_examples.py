"""Job tests on small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.functions.draws import hash_uniform_scalar
from modelyard.jobs.catalog import discover_jobs
from modelyard.models.base import NoRowsError
from modelyard.sources.tables import SCHEMAS

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on tables given as lists of partial rows. Omitted tables are empty, and output floats are rounded."""

    def run_job(name, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for table_name, ddl in SCHEMAS.items():
            rows = pa.Table.from_pylist(
                tables.get(table_name, []), to_arrow_schema(StructType.fromDDL(ddl))
            )
            pq.write_table(rows, data_dir / f"{table_name}.parquet")
        rows = discover_jobs()[name](spark, str(data_dir)).collect()
        return sorted(
            (
                tuple(round(x, 6) if isinstance(x, float) else x for x in row)
                for row in rows
            ),
            key=str,
        )

    return run_job


def request(number, score=None, days=0, endpoint="web", **features):
    timestamps = dict.fromkeys(["ts", "logged_at"], MONDAY + timedelta(days))
    return {
        "request_id": number,
        "endpoint": endpoint,
        "variant": "a",
        "score": score,
        "features": features,
        **timestamps,
    }


def outcome(number, label, days=1):
    return {"request_id": number, "label": label, "label_ts": MONDAY + timedelta(days)}


def trial(number, tuning_id=1, status="Completed", **overrides):
    defaults = {
        "job_id": number,
        "tuning_id": tuning_id,
        "status": status,
        "started_at": MONDAY,
        "objective_metric": "mse",
    }
    return defaults | {"objective_type": "Minimize"} | overrides


def log(number, *messages, seconds=0):
    ts = MONDAY + timedelta(seconds=seconds)
    return [
        {"job_id": number, "line_no": line_no, "ts": ts, "message": text}
        for line_no, text in enumerate(messages)
    ]


# Only requests 1 to 4 are evaluated. Their labels are 1 (a tie), 0 (a correction), 1 (the later -1 is invalid) and 0.
LABELLED_TABLES = {
    "captured_predictions": list(
        map(request, [1, 1, 2, 3, 4, 5, 6], [0.5, 0.5, 0.5, 1.0, 0.49, -1.0, 0.9])
    ),
    "ground_truth": [
        outcome(*row)
        for row in [
            (1, 0),
            (1, 1),
            (2, 1),
            (2, 0, 2),
            (3, 1),
            (3, -1, 2),
            (4, 0),
            (5, 1),
        ]
    ],
}
TRIAL_TABLES = {
    "training_jobs": [
        trial(1, status="Failed"),
        trial(2),
        trial(3),
        trial(4),
        trial(5),
        trial(6),
        trial(7, None),
    ],
    "training_logs": [
        *log(1, "mse: 0.01"),
        *log(2, "mse: 0.1", "mse: 9 mse: 0.5", "rmse: 0.2", None),
        *log(3, "mse: 2e-01") * 2,
        *log(4, "mse:0.2", seconds=-1),
        *log(5, "mse: 0.7", seconds=60),
        *log(7, "mse: 0"),
    ],
}


def test_score_at_threshold_predicts_positive_class(run):
    expected = [("web", 0, 0, 1), ("web", 0, 1, 1), ("web", 1, 0, 0), ("web", 1, 1, 2)]
    assert run("evaluation.confusion_matrix", **LABELLED_TABLES) == expected


def test_tied_scores_share_roc_point_and_get_half_credit_in_auc(run):
    assert run("evaluation.roc_curve", **LABELLED_TABLES) == [
        (0.49, 2, 2, 1, 1),
        (0.5, 2, 1, 1, 0.5),
        (1, 1, 0, 0.5, 0),
    ]
    assert run("evaluation.auc", **LABELLED_TABLES) == [("a", 2, 2, 0.875, 0.75)]


def test_best_trials_ranks_completed_trials_and_breaks_ties_by_lowest_id(run):
    assert run("experiments.best_trials", **TRIAL_TABLES) == [
        (1, 1, 3, 0.2),
        (1, 2, 4, 0.2),
        (1, 3, 2, 0.5),
    ]


def test_running_best_ignores_failed_trials_and_missing_metrics(run):
    actual = [
        (row[0], row[-3], row[-1])
        for row in run("experiments.tuning_analytics", **TRIAL_TABLES)
    ]
    assert actual == [
        (1, 0.01, None),
        (2, 0.5, 0.5),
        (3, 0.2, 0.2),
        (4, 0.2, 0.2),
        (5, 0.7, 0.2),
        (6, None, 0.2),
    ]


def test_elapsed_minutes_are_rounded_down(run):
    actual = run("experiments.training_analytics", **TRIAL_TABLES)
    assert actual[1:5] == [
        (2, "mse", 0, 3, 3.2),
        (3, "mse", 0, 1, 0.2),
        (4, "mse", -1, 1, 0.2),
        (5, "mse", 1, 1, 0.7),
    ]


def test_warm_start_flags_repeats_only_of_completed_trials_with_valid_hyperparameters(
    run,
):
    parents = [
        (1, '{"eta":"0.50"}', "Completed"),
        (2, '{"eta":0.5}', "Completed"),
        (3, '{"eta":1}', "Failed"),
    ]
    parents.append((4, "{", "Completed"))
    jobs = [
        trial(job_id, 1, status, hyperparameters=params_json)
        for job_id, params_json, status in parents
    ]
    for job_id, params_json in [(5, '{"eta":5e-1}'), (6, '{"eta":1}'), (7, None)]:
        jobs.append(trial(job_id, 2, parent_tuning_id=1, hyperparameters=params_json))
    assert run("experiments.warm_start_history", training_jobs=jobs) == [
        *[(2, job_id, "parent", None) for job_id in (1, 2, 4)],
        (2, 5, "repeat", 1),
        (2, 6, "new", None),
        (2, 7, "new", None),
    ]


def test_variants_are_compared_on_their_own_scores(run):
    terms = [
        {"feature": "age", "weight": 0.5},
        {"feature": "job", "category": "cook", "weight": 100.0},
    ]
    models = [
        {
            "variant": name,
            "endpoint": endpoint,
            "traffic_weight": weight,
            "intercept": -1.0,
            "terms": terms,
        }
        for name, endpoint, weight in [
            ("a", "web", 0),
            ("b", "web", 3),
            ("c", "shop", 1),
        ]
    ]
    requests = [
        request(1, age=2),
        request(1, age=2),
        request(2, job="cook"),
        request(3),
        request(4, endpoint="none"),
    ]
    tables = {
        "captured_predictions": requests,
        "ground_truth": [outcome(1, 0), outcome(2, 1)],
    }
    assert run("scoring.variant_comparison", model_variants=models, **tables) == [
        ("b", "web", 3, 2, 0.25, 0.125, 0.353553),
        ("c", "shop", 0, 0, None, None, None),
    ]
    contacts = [{"age": 42, "job": "cook"}, {"age": None, "job": "clerk"}]
    importances = run(
        "explanations.global_importance",
        model_variants=models[:1],
        campaign_contacts=contacts,
    )
    assert [row[1:] for row in importances if row[3] <= 3] == [
        ("age", 10.5, 2),
        ("campaign", 0, 3),
        ("job", 50, 1),
    ]


def test_drift_detects_missing_and_new_categories_and_passes_at_threshold(run):
    contacts = [
        {"age": age, "job": job, "loan": loan}
        for age, job, loan in zip(range(10), "aaaabbbccd", "yyyyynnnnn")
    ]
    requests = [
        request(n, age=99, job=job, loan=loan)
        for n, job, loan in zip(range(10), "aaaaacccdd", "yyyyyynnnn")
    ]
    requests += [
        request(10, days=7, job="new"),
        request(11, days=7, job="a", marital="single"),
    ]
    actual = run(
        "monitoring.distribution_drift",
        campaign_contacts=contacts,
        captured_predictions=requests,
    )
    assert len(actual) == 28 and {
        (week.day, *row) for _, week, *row in actual if row[1]
    } == {
        (3, "age", 10, 0.9, True),
        (3, "job", 10, 0.3, True),
        (3, "loan", 10, 0.1, False),
        (10, "job", 2, 0.5, True),
        (10, "marital", 1, None, None),
    }


def test_error_ten_percent_above_first_week_baseline_is_not_flagged(run):
    requests = [
        request(1, 0.1, days=0),
        request(2, 0.7, days=6),
        request(3, 0.55, days=7),
        request(4, 0.56, days=8),
    ]
    tables = {
        "captured_predictions": requests,
        "ground_truth": [outcome(request_id, 0) for request_id in range(1, 5)],
    }
    assert {
        (row[1], *row[5:]) for row in run("monitoring.regression_quality", **tables)
    } == {
        (date(2025, 3, 3), 0.1, None, 0.5, False),
        (date(2025, 3, 9), 0.7, None, 0.5, True),
        (date(2025, 3, 10), 0.55, None, 0.5, False),
        (date(2025, 3, 11), 0.56, None, 0.5, True),
    }


def test_duplicate_contacts_score_base_rate_without_test_label_leakage(run):
    def get_scores(flip_test_labels):
        labels = [
            (n % 10 == 0) != (flip_test_labels and hash_uniform_scalar(42, n) >= 0.9)
            for n in range(20_000)
        ]
        contacts = [
            {"contact_id": n, "age": n % 3, "y": "yes" if label else "no"}
            for n, label in enumerate(labels)
        ]
        return [
            (row[0], row[3])
            for row in run("marketing.train_and_evaluate", campaign_contacts=contacts)
        ]

    scores = get_scores(False)
    assert scores == get_scores(True) and all(
        abs(score - 0.1) < 0.01 for _, score in scores
    )


def test_empty_train_split_does_not_silently_return_empty_result(run):
    key = next(n for n in range(99) if 0.7 <= hash_uniform_scalar(42, n) < 0.9)
    contacts = [{"contact_id": key, "y": "yes"}]
    assert [
        row[5:] for row in run("marketing.tune_boosting", campaign_contacts=contacts)
    ] == [(0, 1, None, False)] * 20
    history = run("marketing.auc_history", campaign_contacts=contacts)
    assert [row[1:] for row in history] == [(0, 1, None, None, False)] * 100
    with pytest.raises(NoRowsError):
        run("marketing.train_and_evaluate", campaign_contacts=contacts)
    with pytest.raises(NoRowsError):
        run(
            "plants.boosted_regression",
            flower_measurements=[{"specimen_id": key, "sepal_length": 1.0}],
        )
    assert run("plants.boosted_regression") == []


def plants_in_two_cells():
    """Return ten specimens, seven of which are training rows with a mean sepal length of 4.

    Only resolution 2 separates the six training rows of length 3 from the one of length 10.
    """
    sepal_sizes = [(0.25, 3.0)] * 6 + [(0.5, 10.0)] * 2 + [(0.25, 3.0)] * 2
    defaults = {"petal_length": 1.0, "petal_width": 1.0, "species": "a"}
    return [
        defaults | {"specimen_id": n, "sepal_width": x, "sepal_length": y}
        for n, (x, y) in enumerate(sepal_sizes)
    ]


def test_custom_estimator_is_tuned_on_last_logged_metrics(run):
    trials = run(
        "searches.custom_estimator_tune", flower_measurements=plants_in_two_cells()
    )
    assert [trial[3:] for trial in trials[:6]] == [
        (round(38 / 3, 6), round(8 / 3, 6), False)
    ] * 6
    assert trials[8] == (
        9,
        2.0,
        1.0,
        round((9 + 2 / 49) / 3, 6),
        round((3 + 2 / 7) / 3, 6),
        False,
    )
    assert [trial[:3] for trial in trials if trial[-1]] == [(7, 2.0, 0.01)]


def test_best_model_scores_deduplicated_requests(run):
    invocation = {
        "invocation_id": 1,
        "ts": MONDAY,
        "endpoint": "flower-spline",
        "body": "0.5,1,1,a\n0.5,1,1,NA",
    }
    invocations = [
        invocation,
        invocation,
        invocation | {"invocation_id": 2, "body": "wide,1,1,a"},
    ]
    responses = run(
        "searches.tune_and_deploy",
        flower_measurements=plants_in_two_cells(),
        scoring_requests=invocations,
    )
    assert responses == [
        (1, 1, 2.0, 0.01, round(10.04 / 1.01, 6)),
        (1, 2, 2.0, 0.01, 4.0),
    ]


def test_archived_tables_are_profiled_by_exact_column_name(run):
    contents = [
        b'age;rate;note\n30;1e1;""\n41;NA;NA\n1;2\n',
        b"rate,age\r\n2,NA\r\n",
        b"x\n 7\n",
    ]
    files = [
        {"file_id": n, "path": f"marketing/{n}.csv", "content": content}
        for n, content in enumerate(contents)
    ]
    assert run("formats.archive_table_profile", stored_files=files) == [
        ("V1", "string", 2, 0, None),
        ("age", "integer", 2, 1, 35.5),
        ("note", "empty", 0, 2, None),
        ("rate", "double", 2, 1, 6.0),
    ]


def test_callers_with_opposite_labels_get_symmetric_shrinkage(run):
    requests = [
        request(request_id, 0.5) | {"caller_id": request_id % 2}
        for request_id in range(20)
    ]
    labels = [outcome(request_id, request_id % 2) for request_id in range(20)]
    assert run(
        "retraining.traffic_effects",
        captured_predictions=requests * 2,
        ground_truth=labels,
    ) == [
        ("caller_id_0", 10, -0.25),
        ("caller_id_1", 10, 0.25),
        ("intercept", 20, 0.5),
        ("score", 20, 0.0),
        ("variant_a", 20, 0.0),
    ]


def test_corrections_use_one_linear_model_per_caller(run):
    history = [(1, 0.2, 0), (1, 0.8, 1), (2, 0.25, 1), (None, 0.5, 1)]
    requests = [
        request(n, score) | {"caller_id": caller}
        for n, (caller, score, _) in enumerate(history)
    ]
    labels = [outcome(n, label) for n, (*_, label) in enumerate(history)]
    at_cutoff = {"ts": MONDAY + timedelta(weeks=3)}
    requests += [
        request(10 + n, 0.6) | at_cutoff | {"caller_id": caller}
        for n, caller in enumerate([1, 2, 3, None])
    ]
    corrections = run(
        "retraining.caller_corrections",
        captured_predictions=requests * 2,
        ground_truth=labels,
    )
    assert [row[-1] for row in corrections] == [
        round(0.1 * 0.06 / (0.09 + 0.05), 6),
        0.75,
        None,
        None,
    ]
