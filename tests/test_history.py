"""Tests that tables built incrementally, one export at a time, match a full rebuild."""

from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from housebook.catalog import QUERIES
from housebook.jobs import exports as jobs
from housebook.operators.exports import (
    diff_exports,
    estimate_distinct_addresses,
    list_export_dates,
)
from housebook.plans.inputs import read_daily_exports
from housebook.sources.store import TableStore
from housebook.specs import get_specification_sql
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    create_df,
    make_house,
    run_sql,
    to_tuples,
)

DISTINCT_ADDRESSES_SQL = """
    SELECT day, count(*) FILTER (export_date = day),
        count(DISTINCT full_address) FILTER (export_date = day), count(DISTINCT full_address)
    FROM (SELECT DISTINCT export_date AS day FROM house_exports)
    JOIN house_exports ON export_date <= day
    GROUP BY day ORDER BY day
"""


def make_export_row(day_offset, **overrides):
    return {
        "export_date": date(2025, 3, 1) + timedelta(days=day_offset),
        **make_house(**overrides),
    }


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(
    spark, awkward_dir, tmp_path
):
    exports_df = read_daily_exports(spark, awkward_dir)
    store = TableStore(spark, str(tmp_path))
    for day in list_export_dates(exports_df):
        jobs.merge_into_history(exports_df.filter(F.col("export_date") == day), store)
        jobs.extend_decade_report(exports_df.filter(F.col("export_date") <= day), store)
    version = store.current().number
    jobs.merge_into_history(exports_df, store)
    jobs.extend_decade_report(exports_df, store)
    assert store.current().number == version
    assert_matches_sql(
        jobs.read_history(store), awkward_dir, get_specification_sql("house_history")
    )
    flows_df = store.read(jobs.DECADE_FLOWS)
    assert_matches_sql(
        flows_df, awkward_dir, get_specification_sql("incremental_decade_report")
    )


def test_export_diff_is_independent_of_batch_size(spark, awkward_dir):
    changes_df = diff_exports(
        read_daily_exports(spark, awkward_dir), exports_per_pass=2
    )
    assert_matches_sql(changes_df, awkward_dir, get_specification_sql("export_diff"))


@pytest.mark.parametrize("days", [1, 70])
@pytest.mark.parametrize(
    "name",
    ["export_diff", "export_drift", "house_history", "incremental_decade_report"],
)
def test_handles_single_export_and_exports_exceeding_bitmask_width(
    spark, tmp_path, name, days
):
    rows = [
        make_export_row(2 * day, house_id=str(n), square=str(day // (n + 3)))
        for day in range(days)
        for n in (1, 2, 40, 90)
        if day % n != 1
    ]
    add_parquet_file(tmp_path, "house_exports", rows)
    assert_matches_sql(
        QUERIES[name](spark, str(tmp_path)), tmp_path, get_specification_sql(name)
    )


def test_rerunning_a_day_overwrites_only_its_partition(spark, tmp_path):
    def archive_and_read(*rows):
        jobs.archive(create_df(spark, rows, "house_exports"), str(tmp_path))
        archive_df = jobs.read_archive(spark, str(tmp_path))
        return sorted(to_tuples(archive_df.select(F.day("export_date"), "house_id")))

    archive_and_read(make_export_row(0), make_export_row(1), make_export_row(1))
    first_day_files = set(Path(tmp_path, "export_date=2025-03-01").iterdir())
    assert archive_and_read(make_export_row(1, house_id="5")) == [(1, 1), (2, 5)]
    assert archive_and_read(make_export_row(1, region=None)) == [(1, 1)]
    assert set(Path(tmp_path, "export_date=2025-03-01").iterdir()) == first_day_files


@pytest.mark.parametrize("data", ["register_dir", "awkward_dir", "empty_dir"])
def test_distinct_address_estimates_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimates = sorted(to_tuples(QUERIES["approx_distinct_addresses"](spark, data_dir)))
    exact_counts = to_tuples(run_sql(data_dir, DISTINCT_ADDRESSES_SQL))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact_counts]
    for estimate, expected in zip(estimates, exact_counts):
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_sketches_are_incremental_and_ignore_duplicates_and_order(spark):
    def create_export_df(day, address_offset, copies=1, num_partitions=1):
        df = spark.range(0, 50_000 * copies, numPartitions=num_partitions)
        address = (
            F.col("id") * (7 if copies > 1 else 1) % 50_000 + address_offset
        ).cast("string")
        return df.select(
            F.lit(date(2025, 3, day)).alias("export_date"),
            address.alias("full_address"),
        )

    def compute_estimates(*export_dfs):
        store = TableStore(spark)
        for export_df in export_dfs:
            jobs.add_address_sketches(export_df, store)
        return sorted(
            to_tuples(
                estimate_distinct_addresses(store.read(jobs.ADDRESS_SKETCHES)).drop(
                    "row_count"
                )
            )
        )

    baseline = compute_estimates(create_export_df(1, 0), create_export_df(2, 25_000))
    assert baseline[1][1:] == pytest.approx((50_000, 75_000), rel=0.03)
    assert (
        compute_estimates(
            create_export_df(2, 25_000, 2),
            create_export_df(1, 0, 3, num_partitions=5),
            create_export_df(1, 0),
        )
        == baseline
    )
