"""Tests for atomic table updates and scratch data cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from housebook.sources import scratch
from housebook.sources.store import TableStore


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "my store"))
    with store.update() as txn:
        txn.replace("numbers", spark.range(3))
    return store


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_writes_are_visible_to_readers_only_after_commit(spark, store):
    snapshot_df = store.read("numbers")
    with store.update() as txn:
        txn.replace("numbers", spark.range(5, 7))
        txn.append("numbers", spark.range(9, 10))
        assert collect_sorted_ids(txn.read("numbers")) == [5, 6, 9]
        assert collect_sorted_ids(store.read("numbers")) == [0, 1, 2]
    assert collect_sorted_ids(store.read("numbers")) == [5, 6, 9]
    assert collect_sorted_ids(snapshot_df) == [0, 1, 2]


def test_failed_transaction_rolls_back_without_orphan_files(spark, store):
    files_before = set(Path(store.root.path).rglob("*.parquet"))
    failing_df = spark.range(100).filter(
        F.assert_true(F.col("id") < 90, "made-up fault").isNull()
    )
    with pytest.raises(Exception, match="made-up fault"), store.update() as txn:
        txn.replace("others", spark.range(1))
        txn.replace("numbers", failing_df)
    assert collect_sorted_ids(store.read("numbers")) == [0, 1, 2]
    assert "others" not in store.current()
    assert set(Path(store.root.path).rglob("*.parquet")) == files_before


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), store.update() as stale_txn:
        stale_txn.replace("numbers", spark.range(10, 11))
        with store.update() as concurrent_txn:
            concurrent_txn.replace("numbers", spark.range(20, 21))
    assert collect_sorted_ids(store.read("numbers")) == [20]


def test_rows_are_routed_to_multiple_tables_in_one_pass(spark, store):
    target_table = F.when(F.col("id") < 11, "numbers").otherwise("others")
    with store.update() as txn:
        txn.route(
            spark.range(10, 13).withColumn("to", target_table),
            "to",
            ["numbers", "others", "none"],
        )
    stored_ids = [
        collect_sorted_ids(store.read(name)) for name in ("numbers", "others", "none")
    ]
    assert stored_ids == [[0, 1, 2, 10], [11, 12], []]
    version = store.current()
    assert collect_sorted_ids(version.read("others", version.parts("others"))) == [
        11,
        12,
    ]
    assert store.unused_folders() == []


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    (original_part,) = store.current().parts("numbers")
    with store.update() as txn:
        txn.replace("numbers", spark.range(1))
        assert store.unused_folders() == []
    assert store.unused_folders() == [store.root.path_of(original_part)]
    assert Path(store.root.path_of(original_part)).exists()


def test_sql_resolves_tables_by_name(store):
    assert store.sql("SELECT sum(id) FROM numbers").first()[0] == 3
    with pytest.raises(LookupError):
        store.read("absent")


def test_exposed_table_is_pinned_to_snapshot_until_exposed_again(spark, store):
    store.expose("numbers", "default.shown")
    with store.update() as txn:
        txn.append("numbers", spark.range(7, 8))
        txn.create("none", spark.range(1).schema)
    assert collect_sorted_ids(spark.table("shown")) == [0, 1, 2]
    store.expose("numbers", "default.shown")
    assert collect_sorted_ids(spark.table("shown")) == [0, 1, 2, 7]
    store.expose("none", "default.shown")
    assert (spark.table("shown").dtypes, collect_sorted_ids(spark.table("shown"))) == (
        [("id", "bigint")],
        [],
    )


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_exit(
    spark, shared_dir
):
    paths_before = set(shared_dir.rglob("*"))
    with scratch.temporary_files(spark):
        assert scratch.materialize(spark.range(3)).count() == 3
        assert set(shared_dir.rglob("*.parquet")) - paths_before
    assert set(shared_dir.rglob("*")) == paths_before


def test_cluster_without_shared_folder_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_CONFIG_KEY):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_deletes_apply_only_to_earlier_parts(spark, store):
    for removed_ids, added_ids in (([1, 2], [2, 7]), ([7], [1])):
        with store.update() as txn:
            txn.remove("numbers", spark.range(9).filter(F.col("id").isin(removed_ids)))
            txn.append("numbers", spark.range(9).filter(F.col("id").isin(added_ids)))
    store.expose("numbers", "with_removals")
    assert (
        collect_sorted_ids(store.read("numbers"))
        == collect_sorted_ids(spark.table("with_removals"))
        == [0, 1, 2]
    )
    with store.update() as txn:
        txn.replace("numbers", spark.range(7, 8))
    assert collect_sorted_ids(store.read("numbers")) == [7]


def test_compaction_limits_part_count_without_rewriting_large_part(
    spark, store, monkeypatch
):
    monkeypatch.setattr("housebook.sources.store.MAX_PARTS", 3)
    with store.update() as txn:
        txn.replace("numbers", spark.range(100, 100_000, numPartitions=1))
    (large_part,) = store.current().parts("numbers")
    for row_id in range(12):
        with store.update() as txn:
            txn.append("numbers", spark.range(row_id, row_id + 1, numPartitions=1))
            txn.compact("numbers")
        parts = TableStore(spark, store.root.path).current().parts("numbers")
        assert len(parts) <= 3 and parts[0] == large_part
    assert collect_sorted_ids(store.read("numbers").filter("id < 101")) == [
        *range(12),
        100,
    ]
