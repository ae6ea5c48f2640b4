import json
from datetime import date
from itertools import permutations
from math import nan
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col

from modelyard.jobs import inputs
from modelyard.jobs import monitoring as monitoring_jobs
from modelyard.jobs.preparation import shuffle_shards
from modelyard.operators import batch_transform, bias, metrics, monitoring, splits
from modelyard.operators.labels import LabelledPredictions
from modelyard.operators.profile import profile
from modelyard.operators.shapley import Coalitions, explain
from tests.compare import (
    assert_same_rows,
    rank_auc,
    collect_sorted_rows,
    run_sql,
    load_job_sql,
)


def test_splits_do_not_depend_on_partitioning(spark):
    for split in (
        lambda df: splits.weighted_split(df, "id", {"a": 1, "b": 0, "c": 3}),
        lambda df: splits.exact_split(df, "id", 0.29, "s"),
    ):
        assert collect_sorted_rows(split(spark.range(100))) == collect_sorted_rows(
            split(spark.range(100).repartition(7))
        )


@pytest.mark.parametrize(
    "n_rows, share, n_train",
    [(100, 0.29, 29), (10_001, 0.7, 7000), (1, 0.7, 0), (5, 1, 5), (0, 0.7, 0)],
)
def test_exact_split_returns_expected_train_count(spark, n_rows, share, n_train):
    assert (
        splits.exact_split(spark.range(n_rows), "id", share, "s")
        .where(splits.in_split("train"))
        .count()
        == n_train
    )


def test_shard_files_are_sorted_by_row_number(
    spark, awkward_data, many_partitions, tmp_path
):
    shuffle_shards(spark, awkward_data, str(tmp_path))
    shards = list(tmp_path.glob("shards/shard=*"))
    assert len(shards) == 16
    for shard in shards:
        pdf = pd.concat(map(pd.read_parquet, sorted(shard.glob("*.parquet"))))
        assert list(pdf.row_no) == list(range(1, len(pdf) + 1)) and "job" in pdf


def test_profile_handles_dotted_column_names_and_empty_tables(table):
    df = table("`a.b` double, flag boolean", (1.0, True), (nan, None), (4.0, True))
    stats = {row.column_name: row for row in profile(df, df.columns).collect()}
    assert (stats["a.b"].n_missing, stats["a.b"].p25, stats["a.b"].histogram) == (
        1,
        1.75,
        "1,0,0,0,1",
    )
    assert stats["flag"].n_distinct == 1
    assert collect_sorted_rows(
        profile(df.limit(0), ["flag"]).select("n_missing", "complete_rate")
    ) == [(0, None)]


def test_auc_gives_ties_half_credit_and_is_not_inverted(table, many_partitions):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 500)
    scores = (rng.random(500) - 0.3 * labels).round(1)
    df = table(
        "label int, score double",
        *zip(labels.tolist(), scores.tolist()),
        (None, 0.5),
        (1, None),
    )
    label, score = col("label"), col("score")
    assert metrics.area_under_roc(df, label, score) == pytest.approx(
        rank_auc(labels, scores)
    )
    assert rank_auc(labels, scores) < 0.5
    assert metrics.area_under_roc(df.where("label = 1"), label, score) is None
    assert {
        row.fpr
        for row in metrics.roc_curve(df.where("label = 1"), label, score).collect()
    } == {None}


def test_multiclass_classification_report(table):
    df = table("actual string, guess string", *zip("aabbc", "abbba"))
    report = metrics.classification_report(
        df, col("actual"), col("guess"), "abc"
    ).select("class_name", "precision_score", "recall_score")
    assert collect_sorted_rows(report) == [
        ("a", 0.5, 0.5),
        ("b", 2 / 3, 1.0),
        ("c", None, 0.0),
        ("macro", None, 0.5),
    ]


def test_undefined_metrics_are_null(table):
    df = table("x double, y double", (0.1, 1.0), (0.1, 2.0), (0.1, 3.0), (None, 4.0))
    report = metrics.regression_report(df, col("x"), col("y")).first()
    assert (report.n_rows, report.n_judged, report.r2, report.slope) == (
        4,
        3,
        None,
        None,
    )
    assert collect_sorted_rows(metrics.rank_correlation(df, col("x"), col("y"))) == [
        (3, 1, None)
    ]
    assert metrics.generalized_cross_validation(1.0, 5, 5) is None


def test_label_bias_validates_columns_and_handles_single_group(table):
    df = table("label int, facet string", (1, "only"), (0, "only"))
    with pytest.raises(ValueError, match="no column 'absent'"):
        bias.label_bias(df, "label", ["facet", "absent"])
    assert collect_sorted_rows(bias.label_bias(df, "label", ["facet"])) == [
        ("facet", "only", 0, 2, -1.0, *[None] * 6)
    ]


def test_edited_constraints_are_enforced(table, folder):
    train_df = table("n double, kind string, gone int", (1.0, "a", 1), (2.0, "b", 1))
    monitoring.load_or_suggest_constraints(folder, train_df, train_df.columns)
    constraints_path = Path(folder.path) / monitoring.CONSTRAINTS_FILE
    constraints_path.write_text(constraints_path.read_text().replace('"b"', '"c"'))

    live_df = table(
        "n double, kind string, new int", (-1.5, "c", 1), (nan, "b", 1), (3.0, "a", 1)
    )
    checks_df = monitoring.check_constraints(
        live_df,
        monitoring.load_or_suggest_constraints(folder, train_df, train_df.columns),
    )
    assert collect_sorted_rows(
        checks_df.where("violated").select("feature", "rule_name", "n_broken")
    ) == [
        ("gone", "missing_column", 3),
        ("kind", "allowed", 1),
        ("n", "completeness", 1),
        ("n", "data_type", 1),
        ("n", "non_negative", 1),
        ("new", "extra_column", 3),
    ]


@pytest.mark.parametrize("name", ["model_quality", "bias_drift"])
def test_incremental_monitor_run_preserves_older_reports(
    spark, awkward_data, tmp_path, name
):
    monitor = getattr(monitoring_jobs, name)
    monitor(spark, awkward_data, str(tmp_path))
    old_files = set(tmp_path.glob("reports/*=2025-03-10/*.parquet"))
    reports_df = monitor(spark, awkward_data, str(tmp_path), since=date(2025, 3, 19))
    assert_same_rows(
        reports_df, run_sql(load_job_sql(f"monitoring.{name}"), awkward_data)
    )
    assert old_files and all(path.exists() for path in old_files)


def test_incremental_label_loads_are_order_independent_and_idempotent(
    spark, awkward_data, folder
):
    captured_df = inputs.read_captured_predictions(spark, awkward_data)
    truth_df = inputs.read_ground_truth(spark, awkward_data)
    store = LabelledPredictions(folder)
    store.load(captured_df.limit(0), truth_df.where("label = 1"))
    assert store.read().isEmpty()
    for _ in range(2):
        store.load(captured_df, truth_df.where("label IS DISTINCT FROM 1"))
    assert_same_rows(
        store.read(), run_sql(load_job_sql("evaluation.attach_labels"), awkward_data)
    )


def test_shapley_values_equal_mean_marginal_contributions(table):
    baseline = {"a": 1.0, "b.c": 0.0, "kind": None}
    row = {"a": 2.0, "b.c": 3.0, "kind": "x"}

    def predict(coalition):
        values = baseline | {name: row[name] for name in coalition}
        return values["a"] * values["b.c"] * (5 if values["kind"] else 1) + values["a"]

    model = SQLTransformer(
        statement="SELECT *, a * `b.c` * if(kind IS NULL, 1, 5) + a AS worth FROM __THIS__"
    )
    marginal_contributions = [
        [
            predict(order[: order.index(name) + 1])
            - predict(order[: order.index(name)])
            for name in row
        ]
        for order in permutations(row)
    ]
    df = table("id int, a double, `b.c` double, kind string", (1, *row.values()))
    exact = explain(df, "id", baseline, model, "worth").first()
    sampled = explain(
        df, "id", baseline, model, "worth", Coalitions.sampled(3, 1)
    ).first()
    assert exact == pytest.approx(
        [1, predict(row), predict([]), *np.mean(marginal_contributions, axis=0)]
    )
    assert sum(sampled[3:]) == pytest.approx(predict(row) - predict([]))


def test_interrupted_batch_transform_resumes_without_reprocessing_files(
    table, folder, monkeypatch
):
    rows = [
        (file, f"{file}.jsonl", line, json.dumps({"n": line}))
        for file in range(6)
        for line in range(9, 0, -1)
    ]
    records_df = table("file_id long, path string, record_no int, text string", *rows)

    def run_transform():
        output_columns = {
            "malformed": col("record_no") == 5,
            "prediction": col("record_no") / 2,
        }
        return batch_transform.transform_files(
            records_df,
            lambda df: df.withColumns(output_columns),
            folder,
            files_per_wave=3,
        )

    def interrupt_before_second_marker(
        results_df, wave_folder, write=batch_transform._write_wave
    ):
        write(results_df, wave_folder)
        if wave_folder.path.endswith("1"):
            raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(batch_transform, "_write_wave", interrupt_before_second_marker)
        run_transform()
    committed_files = set(Path(folder.path).glob("wave-000000/outputs/*/part-*"))

    assert run_transform().count() == run_transform().count() == len(rows)
    assert committed_files and all(path.exists() for path in committed_files)
    for file in range(6):
        text = "".join(
            part.read_text()
            for part in sorted(
                Path(folder.path).glob(f"wave-*/outputs/file_id={file}/part-*")
            )
        )
        expected = [
            {"record": {"n": n}, "record_no": n, "prediction": n / 2}
            for n in range(1, 10)
            if n != 5
        ]
        assert list(map(json.loads, text.splitlines())) == expected
