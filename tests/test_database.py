"""Tests for loading the published table over JDBC, using an embedded database."""

import sys
import time
from dataclasses import replace

import pytest

from housebook.catalog import QUERIES
from housebook.operators.cleaning import clean
from housebook.operators.publishing import build_publishable_rows
from housebook.sources.jdbc import connect
from tests.awkward import build_csv_text, make_file_records, encode_utf16le_with_bom
from tests.support import add_parquet_file, create_df, make_house, to_tuples


def create_publishable_df(spark, *rows):
    return build_publishable_rows(clean(create_df(spark, rows)))


@pytest.fixture
def twins(spark):
    """Return rows that each occur twice, so a load cannot rely on deduplication to recover."""
    return create_publishable_df(
        spark, *(make_house(house_id=str(n // 2)) for n in range(200))
    )


def kill_blocked_task(spark, lock_connection) -> None:
    """A made-up fault: a task that waits for a lock is killed, and notices after its commit."""
    context = spark.sparkContext._jsc.sc()
    deadline = time.monotonic() + 120
    lock_wait_query = (
        "(SELECT 1 AS one FROM syscs_diag.lock_table WHERE state = 'WAIT') waiting"
    )
    try:
        while not lock_connection.count_by(lock_wait_query, "one"):
            assert time.monotonic() < deadline
            time.sleep(0.05)
        latest_task_id = context.taskScheduler().nextTaskId() - 1
        assert context.killTaskAttempt(latest_task_id, False, "made-up fault")
    finally:
        lock_connection._handle.commit()


def write_input_dir(data_dir, rows) -> str:
    add_parquet_file(
        data_dir,
        "house_files",
        make_file_records([encode_utf16le_with_bom(build_csv_text(rows))]),
    )
    return str(data_dir)


def test_empty_export_returns_only_row_count(spark, database, empty_dir):
    result_df = QUERIES["database_refresh"](
        spark, empty_dir, database=database, table="nothing"
    )
    assert [row[:3] for row in result_df.collect()] == [("count", 1, 0)]


def inject_failure_once(
    monkeypatch, target, method_name: str, fail_after_call: bool = False
) -> None:
    """A made-up fault in a step: before it has done anything, or as it reports its success."""
    original = getattr(target, method_name)

    def fail_once(*args):
        monkeypatch.setattr(target, method_name, original)
        if fail_after_call:
            original(*args)
        raise OSError("made-up fault")

    monkeypatch.setattr(target, method_name, fail_once)
