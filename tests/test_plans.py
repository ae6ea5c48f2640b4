from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, desc, least, lit, when

from modelyard.plans import ordering, passes, sizing
from modelyard.plans.cells import KDTree, search_cells
from modelyard.plans.copies import deduplicate, with_duplicate_index
from modelyard.plans.parallel import parallel_map
from modelyard.plans.sampling import sample_rows
from modelyard.plans.workspace import (
    materialize_as_parquet,
    discard,
    get_table_path,
    scratch_tables,
    get_shared_folder,
)
from tests.compare import collect_sorted_rows


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    numbered_df = ordering.with_row_numbers(
        spark.range(1000).repartition(5), [desc("id")], "number"
    )
    assert numbered_df.rdd.getNumPartitions() == 7
    assert sorted(numbered_df.collect()) == [
        (value, 1000 - value) for value in range(1000)
    ]
    assert ordering.with_row_numbers(spark.range(0), ["id"], "number").count() == 0


def test_running_aggregates_handle_skewed_group(table, many_partitions):
    rows = [
        ("hot" if step % 4 else None, step, None if step % 7 == 0 else step * 37 % 101)
        for step in range(1, 400)
    ]
    df = table("name string, step int, value int", *rows)
    sums = (
        ordering.running_sum(df, ["step"], {"result": "value"}, ["name"])
        .toPandas()
        .sort_values("step")
    )
    maxima = (
        ordering.running_max(df, ["step"], {"result": "value"}, ["name"])
        .toPandas()
        .sort_values("step")
    )
    for name in ("hot", None):
        values = [value or 0 for group, _, value in rows if group == name]
        assert list(sums.result[sums.name.isin([name])]) == list(accumulate(values))
        assert list(maxima.result[maxima.name.isin([name])]) == list(
            accumulate(values, max)
        )


@pytest.mark.parametrize("position", [1, 2, 40, 299, 302])
def test_nth_smallest_handles_ties_and_extreme_values(table, monkeypatch, position):
    monkeypatch.setattr(ordering, "HISTOGRAM_BITS", 3)
    rows = [
        (-(2**63), 0),
        (2**63 - 1, 1),
        *((5 if key % 2 else key**3, key) for key in range(2, 302)),
    ]
    actual = ordering.nth_smallest(
        table("a long, b long", *rows), [col("a"), col("b")], lambda _: position
    )
    assert actual == sorted(rows)[position - 1]


def test_skew_join_distributes_hot_key_when_broadcast_is_disabled(
    spark, many_partitions, setting, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(7000).withColumn(
        "key", when(col("id") < 6000, 1).when(col("id") % 2 == 0, col("id"))
    )
    lookup_df = spark.range(6500).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )
    joined_df = sizing.skew_join(df, lookup_df, ["key"], ["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key", "left")
    )
    assert max(joined_df.rdd.glom().map(len).collect()) < 4000


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(sizing.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(sizing.TooLargeError, match="more than 3 things"):
        sizing.collect_bounded(spark.range(4), 3, "things")


def test_aggregate_batches_tree_reduces_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    df = spark.range(0, 100, 1, 9).where("id >= 20")
    assert passes.aggregate_batches(
        df, lambda batch: [len(batch), batch[0].to_numpy().sum()]
    ) == [80, sum(range(20, 100))]
    assert (
        passes.aggregate_batches(df.where("id < 0"), lambda batch: [len(batch)]) is None
    )


def test_checkpointed_blocks_are_readable_after_cache_release(spark):
    with passes.BlockDataset.of(
        spark.range(0, 100, 1, 3), lambda batch: batch[0].to_numpy()
    ) as blocks:
        with blocks.map(lambda block: 2 * block) as doubled:
            assert doubled.fold(lambda block: [block.sum()]) == [9900]
            doubled.release()
            blocks.release()
            assert doubled._stored.isCheckpointed() and doubled.fold(
                lambda block: [block.sum()]
            ) == [9900]


def test_sample_is_independent_of_partitioning_and_duplicates(spark):
    expected = sample_rows(spark.range(0, 500, 1, 1), 500, array("id"), col("id"), 20)
    duplicated_df = spark.range(0, 50_000, 1, 6).withColumn("id", least("id", lit(499)))
    assert len(np.unique(expected)) == 20
    np.testing.assert_array_equal(
        sample_rows(duplicated_df, 50_000, array("id"), col("id"), 20), expected
    )


def test_search_cells_splits_skewed_cell_into_blocks(spark):
    points = spark.range(300).withColumn("cell", (col("id") >= 290).cast("long"))
    probes = spark.range(200).withColumn(
        "cell", when(col("id") < 199, 0).otherwise(7).cast("long")
    )

    def count_points(cell_points, cell_probes):
        assert max(len(cell_points), len(cell_probes)) < 100
        return cell_probes.select(["id"]).append_column(
            "met", [[len(cell_points)] * len(cell_probes)]
        )

    counts_df = search_cells(
        points, probes, count_points, "id long, met long", rows_per_block=50
    )
    assert sorted(counts_df.groupBy("id").sum("met").collect()) == [
        (probe, 290) for probe in range(199)
    ]


def test_kd_tree_radius_search_covers_all_neighbors():
    rng = np.random.default_rng(0)
    points = rng.integers(0, 6, (500, 3)) * [1.0, 0.0, 0.5]
    queries = rng.normal(2, 3, (50, 3))
    tree = KDTree.of(points, 8)
    query_cell_pairs = set(zip(*tree.within_reach(queries, np.full(50, 4.0))))
    query_indices, neighbor_indices = np.nonzero(
        ((queries[:, None] - points) ** 2).sum(axis=2) <= 4
    )
    assert (
        set(zip(query_indices, tree.home(points)[neighbor_indices])) <= query_cell_pairs
    )
    assert len(query_cell_pairs) < 50 * len(set(tree.home(points))) / 2


def test_large_partial_aggregates_are_merged_on_executors(spark):
    def merge(left, right):
        assert TaskContext.get() is not None
        return passes.add_up(left, right)

    df = spark.range(0, 100, 1, 4)
    assert passes.aggregate_batches(
        df, lambda batch: [len(batch)], merge, passes.COLLECTED_BYTES // 2
    ) == [100]


def test_duplicate_rows_get_consecutive_indices(table, monkeypatch):
    monkeypatch.setattr("modelyard.plans.copies.COPIES_PER_TASK", 2)
    indexed_df = with_duplicate_index(
        table("`a.b` string", *[("x",)] * 5, (None,)), "copy"
    )
    assert collect_sorted_rows(indexed_df) == [
        *(("x", index) for index in range(5)),
        (None, 0),
    ]


def test_discard_deletes_only_materialized_tables(spark, folder):
    materialized_df = materialize_as_parquet(spark.range(3))
    files = [Path(path.removeprefix("file:")) for path in materialized_df.inputFiles()]
    discard(materialized_df)
    assert files and not any(path.exists() for path in files)
    with pytest.raises(KeyError):
        discard(folder.write_table("kept", spark.range(3)))


def test_scratch_tables_are_deleted_on_context_exit(spark, folder):
    outer_df = materialize_as_parquet(spark.range(3))
    with scratch_tables(spark):
        scratch_df = materialize_as_parquet(outer_df.limit(2))
        result_df = folder.write_table("result", scratch_df)
    assert not Path(get_table_path(scratch_df)).exists() and (
        outer_df.count(),
        result_df.count(),
    ) == (3, 2)


def test_deduplicate_removes_duplicate_rows(table):
    df = table("`a.b` string, key int", ("x", 1), ("x", 1), (None, 2))
    assert collect_sorted_rows(deduplicate(df, ["key"])) == [("x", 1), (None, 2)]


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(
        spark, lambda size: spark.range(size).count(), [3, 1, 2], 2
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda x: 1 / x, [1, 0], 2)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize_as_parquet(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark_stub)


def test_folder_overwrites_files_and_rejects_non_child_paths(folder):
    folder.write_json("notes/a.json", {"é": 1})
    folder.write_json("notes/a.json", {"é": 2})
    assert folder.read_json("notes/a.json") == {"é": 2}
    assert (folder / "notes").names() == ["a.json"] and (
        folder / "absent"
    ).names() == []
    for name in ("", "..", "a/../..", "/root"):
        with pytest.raises(ValueError, match="does not name a child"):
            folder.path_of(name)


def test_write_table_overwrites_only_datasets_written_by_this_library(spark, folder):
    folder.write_table("own", spark.range(5))
    assert folder.write_table("own", spark.range(2)).count() == 2

    folder.write_text("train/precious.csv", "1,2")
    with pytest.raises(FileExistsError, match="not written by"):
        folder.write_table("train", spark.range(2))
    assert folder.read_text("train/precious.csv") == "1,2"
