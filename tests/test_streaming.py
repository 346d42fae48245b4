"""Tests that streaming output is independent of arrival order, batching and restarts."""

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from housebook.catalog import QUERIES
from housebook.operators.joins import filter_by_key_ranges
from housebook.sources.datasets import stream_table
from housebook.sources.store import TableStore, Transaction
from housebook.specs import get_specification_sql
from housebook.streaming import arrivals, corrections
from housebook.streaming.sink import KeyedTable, append_with_compaction
from tests import awkward
from tests.support import add_parquet_file, assert_matches_sql, make_house, to_tuples

SOURCE_TABLE_BY_QUERY = {
    "stream_file_ingest": "house_files",
    "stream_region_extremes": "houses_raw",
    "stream_clean_changes": "house_changes",
    "stream_current_houses": "house_changes",
    "stream_decade_histogram": "house_changes",
    "stream_hourly_quality": "house_changes",
    "stream_area_jumps": "house_changes",
}


def inject_batch_failure_once(monkeypatch, after_commit: bool) -> None:
    """A made-up fault: stop the next micro-batch just before or just after its tables commit."""
    original_commit = Transaction.commit

    def commit_with_failure(txn):
        if txn.notes.get("batch_id") == txn._base.notes.get("batch_id"):
            return original_commit(txn)
        monkeypatch.undo()
        if after_commit:
            original_commit(txn)
        raise OSError("made-up stop")

    monkeypatch.setattr(Transaction, "commit", commit_with_failure)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_QUERY)
def test_rows_are_processed_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, many_partitions, name
):
    tables = awkward.tables(seed=2)
    data_dir = tmp_path / "data"
    source_table = SOURCE_TABLE_BY_QUERY[name]
    if source_table != "houses_raw":
        add_parquet_file(data_dir, "houses_raw", tables["houses_raw"])
    run_query = partial(QUERIES[name], spark, str(data_dir), str(tmp_path / "output"))

    for batch_index, after_commit in enumerate([True, False, None]):
        add_parquet_file(data_dir, source_table, tables[source_table][batch_index::3])
        if after_commit is not None:
            inject_batch_failure_once(monkeypatch, after_commit)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                run_query()
    assert_matches_sql(run_query(), data_dir, get_specification_sql(name))
    assert TableStore(spark, str(tmp_path / "output")).current().notes["batch_id"] == 2


def make_change_row(change_id, offset_minutes, square, change_kind="upsert"):
    changed_at = awkward.START_TIME + timedelta(minutes=offset_minutes)
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "logged_at": changed_at,
    }
    return {**metadata, "change_kind": change_kind, **make_house(square=square)}


def test_late_change_retracts_and_corrects_alerts(spark, tmp_path):
    def ingest_and_get_alerts(*changes):
        add_parquet_file(tmp_path, "house_changes", changes)
        alerts_df = QUERIES["stream_area_jumps"](
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return sorted(to_tuples(alerts_df.select("previous_change_id", "change_id")))

    assert ingest_and_get_alerts(
        make_change_row(1, 0, "100"), make_change_row(2, 30, "200")
    ) == [(1, 2)]
    assert (
        ingest_and_get_alerts(
            make_change_row(3, 10, "150"), make_change_row(1, 0, "100")
        )
        == []
    )
    assert ingest_and_get_alerts(
        make_change_row(4, 20, "75"), make_change_row(5, 25, None, "delete")
    ) == [(3, 4), (4, 2)]


def test_stream_reads_old_files_and_supports_one_file_per_batch(spark, tmp_path):
    def ingest_and_get_latest_change_ids():
        changes_df = stream_table(spark, str(tmp_path), "house_changes", batch_bytes=1)
        corrections.track_current_houses(changes_df, store).awaitTermination()
        return [
            row.change_id for row in corrections.read_current_houses(store).collect()
        ]

    store = TableStore(spark, str(tmp_path / "output"))
    add_parquet_file(
        tmp_path, "house_changes", [make_change_row(1, 20, None, "delete")]
    )
    add_parquet_file(tmp_path, "house_changes", [make_change_row(2, 10, "100")])
    assert ingest_and_get_latest_change_ids() == []
    add_parquet_file(tmp_path, "house_changes", [make_change_row(3, 30, "100")])
    os.utime(tmp_path / "house_changes.parquet" / "part-2.parquet", (10**9, 10**9))
    assert ingest_and_get_latest_change_ids() == [3]
    assert store.current().notes["batch_id"] == 2


def test_side_outputs(spark, awkward_dir, tmp_path):
    QUERIES["stream_file_ingest"](spark, awkward_dir, str(tmp_path / "files"))
    unreadable_files_df = TableStore(spark, str(tmp_path / "files")).read(
        arrivals.UNREADABLE_FILES
    )
    assert sorted(row.file_id for row in unreadable_files_df.collect()) == list(
        range(10, 18)
    )

    QUERIES["stream_clean_changes"](spark, awkward_dir, str(tmp_path / "changes"))
    quarantined_df = TableStore(spark, str(tmp_path / "changes")).read(
        corrections.QUARANTINED_CHANGES
    )
    assert {row.outcome for row in quarantined_df.collect()} == {
        "invalid",
        "incomplete",
    }


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_decade_histogram", corrections.DECADE_LEDGER),
        ("stream_area_jumps", corrections.AREA_READINGS),
    ],
)
def test_stream_resumes_from_compacted_tables(
    spark, tmp_path, monkeypatch, name, table
):
    monkeypatch.setattr("housebook.sources.store.MAX_PARTS", 1)
    monkeypatch.setattr(corrections, "RECENT_READINGS", 2)
    tables = awkward.tables(seed=3)
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    add_parquet_file(data_dir, "houses_raw", tables["houses_raw"])
    for batch_index in range(3):
        add_parquet_file(
            data_dir, "house_changes", tables["house_changes"][batch_index::3]
        )
        result_df = QUERIES[name](spark, str(data_dir), output_dir)
    assert_matches_sql(result_df, data_dir, get_specification_sql(name))
    assert len(TableStore(spark, output_dir).current().parts(table)) == 1


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_decade_histogram", corrections.DECADE_LEDGER),
        ("stream_area_jumps", corrections.AREA_READINGS),
    ],
)
def test_sparse_and_late_changes_do_not_scan_history(spark, tmp_path, name, table):
    def make_changes(
        offset_minutes: int, house_ids: range, **fields: str
    ) -> list[dict]:
        return [
            make_change_row(offset_minutes * 9000 + n, offset_minutes, "")
            | make_house(house_id=str(n), **fields)
            for n in house_ids
        ]

    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    house_ids = range(1, 9000, 30)
    add_parquet_file(
        data_dir, "houses_raw", [make_house(house_id=str(n)) for n in house_ids]
    )
    add_parquet_file(
        data_dir,
        "house_changes",
        make_changes(10, house_ids[::2], maintenance_year="1999"),
    )
    QUERIES[name](spark, str(data_dir), str(output_dir))
    # Deliberately corrupt the stored history so that any attempt to read it fails.
    for file in (output_dir / table).rglob("*.parquet"):
        file.write_bytes(b"unreadable")
    late_changes = make_changes(5, house_ids[::5], square="10")
    new_changes = make_changes(20, house_ids[::3], square="500")
    add_parquet_file(data_dir, "house_changes", late_changes + new_changes)
    result_df = QUERIES[name](spark, str(data_dir), str(output_dir))
    assert_matches_sql(result_df, data_dir, get_specification_sql(name))


def test_compaction_preserves_keyed_table_contents(spark, monkeypatch):
    monkeypatch.setattr("housebook.sources.store.MAX_PARTS", 2)
    store = TableStore(spark)
    table = KeyedTable("letters", key="id")
    batches = [
        "(1, 'a'), (2, 'b')",
        "(1, NULL), (3, 'c')",
        "(2, 'd')",
        "(3, NULL), (1, 'e')",
    ]
    for values in batches:
        batch_df = spark.sql(f"SELECT * FROM VALUES {values} AS letters(id, letter)")
        with store.update() as txn:
            table.create(txn, batch_df.schema)
            table.upsert(txn, batch_df, deleted=batch_df.letter.isNull())
    assert sorted(to_tuples(table.read(store.current()))) == [(1, "e"), (2, "d")]
    assert len(store.current().parts(table.name)) == 2


def test_starting_stream_does_not_modify_session_config(spark, empty_dir):
    conf_before = spark.conf.getAll
    QUERIES["stream_hourly_quality"](spark, empty_dir)
    assert spark.conf.getAll == conf_before


def count_scanned_rows(df) -> int:
    """Execute the query and return the output row count of its single Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batch_scans_only_parquet_pages_matching_its_keys(
    spark, monkeypatch, configure
):
    monkeypatch.setattr("housebook.sources.store.MAX_PARTS", 3)
    configure({"parquet.page.row.count.limit": 200})
    store, total_rows = TableStore(spark), 200_000
    key_col = F.col("id").cast("int").alias("key")
    with store.update() as txn:
        txn.replace("history", spark.range(total_rows, numPartitions=2).select(key_col))
    for batch_index in range(10):
        keys_df = spark.range(
            batch_index, total_rows, total_rows // 5, numPartitions=1
        ).select(key_col)
        with store.update() as txn:
            matched_df = filter_by_key_ranges(txn.read("history"), keys_df, "key")
            assert count_scanned_rows(matched_df) < total_rows / 50
            assert sorted(to_tuples(matched_df)) == to_tuples(keys_df)
            append_with_compaction(txn, "history", keys_df, lambda df: df, "key")
        assert store.root.size(f"_versions/{txn.number:09d}.json") < 500


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_key_ranges_cover_every_key(spark, ranges):
    expected_keys = [-(2**31), -5, 0, 1, 2, 70_000, 2**31 - 1]
    df = spark.createDataFrame(
        [(key,) for key in [*expected_keys, 10**9, None]], "key int"
    )
    keys_df = df.filter("key IS NULL OR key <> 1000000000")
    matched_keys = {
        key for (key,) in filter_by_key_ranges(df, keys_df, "key", ranges).collect()
    }
    assert matched_keys == {*expected_keys, *([10**9] if ranges == 1 else [])}
    assert filter_by_key_ranges(df, keys_df.limit(0), "key").count() == 0
