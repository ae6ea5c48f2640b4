"""Regression tests for physical plans that must stay efficient on large tables."""

import re

import pytest

from modelyard.jobs.catalog import discover_jobs
from modelyard.plans import sizing
from modelyard.plans.folders import Folder


@pytest.fixture
def plan_of(spark, awkward_data, setting, capsys):
    """Return a function that captures a job's physical plan, with auto-broadcast disabled to simulate large tables."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.maxMetadataStringLength", "2000")

    def explain(name):
        discover_jobs()[name](spark, awkward_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, n_shuffles",
    [
        ("preparation.weighted_split", 0),
        ("preparation.exact_split", 0),
        ("scoring.score_contacts", 0),
        ("formats.text_corpus_scan", 0),
        ("experiments.typed_hyperparameters", 0),
        ("plants.chained_model_score", 0),
        ("preparation.dummy_columns", 1),
        ("scoring.multi_model_score", 1),
        ("evaluation.attach_predictions", 2),
        ("evaluation.confusion_matrix", 3),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(plan_of, name, n_shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "evaluation.roc_curve",
        "evaluation.auc",
        "preparation.profile_table",
        "experiments.tuning_analytics",
    ],
)
def test_running_totals_avoid_single_partition_and_cross_joins(plan_of, name):
    assert not re.search("SinglePartition|Cartesian|NestedLoop", plan_of(name))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("evaluation.confusion_matrix")
    assert "GreaterThanOrEqual(score,0.0)" in plan and "In(label, [0,1])" in plan
    assert "ReadSchema: struct<request_id:bigint,endpoint:string,score:double>" in plan


def test_csv_scan_reads_and_splits_once_without_shuffle(plan_of, monkeypatch):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", -1)
    monkeypatch.setattr(Folder, "write_table", lambda _, name, df: df)
    plan = plan_of("formats.csv_scan")
    assert (
        plan.count("FileScan") == plan.count("split(cast(content") == 1
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "name", ["explanations.global_importance", "monitoring.distribution_drift"]
)
def test_sort_merge_joins_use_composite_keys(plan_of, monkeypatch, name):
    def write_and_explain(folder, table_name, df, original_write=Folder.write_table):
        df.explain()
        return original_write(folder, table_name, df)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(Folder, "write_table", write_and_explain)
    monkeypatch.setattr(
        "modelyard.jobs.monitoring.write_period_reports", lambda report, *_: report
    )
    join_keys = re.findall(r"SortMergeJoin \[(.*?)\]", plan_of(name))
    assert join_keys and all("," in keys for keys in join_keys)
