"""Tests for daily reports and published rows, using hand-computed results for a small register."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from housebook.operators import publishing, reports
from housebook.operators.cleaning import clean
from housebook.operators.quality import describe_stages
from housebook.plans.reports import region_area_extremes
from housebook.schema import YEAR_COLUMN
from housebook.specs import get_specification_sql
from tests.support import create_df, make_house, get_physical_plan, to_tuples

COLUMNS = (
    *("house_id", "maintenance_year", "square", "population"),
    *("region", "locality_name", "full_address", "communal_service_id"),
)
# Synthetic test data, including malformed values.
ROWS = [
    ("1", "1985", "1 234.50", "1 200", "Север", "Альфа", "A1", "101.0"),
    ("2", "1970", "60.00", "12", "Север", "Альфа", "A2", "102"),
    ("3", "1969", "60.00", "—", "Север", "Бета", "A3", None),
    ("4", "2025", "1 234.50", "12.7", "Север", None, "A4", "—"),
    ("5", "2026", "80", None, "Юг", "Альфа", "A5", "105"),
    ("6", "1800", "500", "0", "Юг", "Гамма", "A6", "106"),
    ("7", "1799", "75,5", "3", "Юг", "Гамма", "A7", "107"),
    ("8", "—", "—", "—", "Запад", "Дельта", "A8", "108"),
    ("9", "1999", "1\xa0000", "5", "Запад", "Дельта", "A9", "109"),
    ("x", "2001", "60.01", "—", "Юг", "Альфа", "A10", "110"),
    ("11", None, "70", "1", "Юг", "Гамма", "A11", "111"),
    ("12", "1990", None, "1", "Юг", "Гамма", "A12", "112"),
    ("13", "1990", "70", "1", None, "Гамма", "A13", "113"),
    ("14", "1990", "70", "1", "Юг", "Гамма", None, "114"),
    ("15", "1985.0", "100", "7", "Юг", "Гамма", "A15", "115"),
    ("1", "2010", "90", "8", "Восток", "Альфа", "A16", "116"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return create_df(spark, (dict(zip(COLUMNS, row)) for row in ROWS))


@pytest.fixture(scope="module")
def tables(raw):
    return reports.build_daily_reports(clean(raw)).tables


def test_rows_are_counted_at_each_stage(raw):
    assert to_tuples(publishing.count_stages(raw)) == [(16, 12, 6, 0)]


def test_year_stats_include_default_years_and_use_discrete_median(tables):
    assert to_tuples(tables["year_stats"]) == [
        (12, pytest.approx(23359 / 12), 1947, 1969)
    ]


@pytest.mark.parametrize(
    ("years", "mean"), [(["1950", "1951"], 1950), (["1951", "1952"], 1952)]
)
def test_mean_year_is_rounded_half_to_even(spark, years, mean):
    houses_df = clean(
        create_df(spark, (make_house(maintenance_year=year) for year in years))
    )
    assert (
        reports.year_stats(reports.count_by(houses_df, YEAR_COLUMN))
        .first()
        .avg_year_rounded
        == mean
    )


def test_top_regions(tables):
    expected = [(1, "Юг", 5), (2, "Север", 4), (3, "Запад", 2), (4, "Восток", 1)]
    assert to_tuples(tables["top_regions"]) == expected


def test_null_localities_are_grouped_and_rank_last_in_ties(raw, tables):
    expected = [
        (1, "Альфа", 5),
        (2, "Гамма", 3),
        (3, "Дельта", 2),
        (4, "Бета", 1),
        (5, None, 1),
    ]
    assert to_tuples(tables["top_localities"]) == expected
    locality_counts_df = reports.count_by(clean(raw), "locality_name")
    assert (
        to_tuples(reports.get_top_groups(locality_counts_df, "locality_name", k=4))
        == expected[:4]
    )


def test_area_extremes_cross_join_ties_and_exclude_regions_without_areas(tables):
    north_pairs = [
        ("Север", 60.0, min_address, 1234.5, max_address)
        for min_address, max_address in product(["A2", "A3"], ["A1", "A4"])
    ]
    expected = [
        ("Восток", 90.0, "A16", 90.0, "A16"),
        *north_pairs,
        ("Юг", 60.01, "A10", 500.0, "A6"),
    ]
    assert sorted(to_tuples(tables["region_area_extremes"])) == expected


def test_histogram_is_sorted_by_decade(tables):
    recent_decades = [(decade, 1) for decade in range(1960, 2030, 10)]
    assert to_tuples(tables["decade_histogram"]) == [
        (1800, 1),
        (1900, 4),
        *recent_decades,
    ]


def test_smallest_buildings_are_sorted_by_ascending_area(raw, many_partitions):
    houses_df = clean(raw)
    smallest_df = reports.get_houses_at_bound(
        reports.find_extreme_houses(houses_df, reports.compute_area_bounds(houses_df)),
        "min",
    )
    assert [area for *_, area in to_tuples(smallest_df)] == [60.0, 60.0, 60.01, 90.0]


def test_large_tie_groups_are_paired_exactly_once_across_partitions(spark):
    min_area_rows = [
        make_house(square="1", full_address=f"малый {n}") for n in range(2500)
    ]
    houses_df = clean(
        create_df(spark, [*min_area_rows, *[make_house(square="2")] * 1200])
    )
    pairs_df = reports.pair_extremes(
        reports.find_extreme_houses(houses_df, reports.compute_area_bounds(houses_df))
    )
    pair_counts_df = (
        pairs_df.groupBy("min_square_address")
        .count()
        .groupBy(F.col("count").alias("n"))
        .count()
    )
    assert to_tuples(pair_counts_df) == [(1200, 2500)]
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 1


def test_small_area_report_uses_few_partitions(spark, register_dir, configure):
    configure({"spark.sql.shuffle.partitions": 200})
    pairs_df = region_area_extremes(spark, register_dir)
    assert pairs_df.select(F.spark_partition_id()).distinct().count() < 10


def test_published_rows_fill_nulls_with_defaults(raw):
    rows = {
        row.full_address: row
        for row in publishing.build_publishable_rows(clean(raw)).collect()
    }
    assert set(rows) == {"A1", "A2", "A4", "A9", "A10", "A16"}
    assert (rows["A10"].house_id, rows["A10"].population, rows["A9"].square) == (
        0,
        0,
        0.0,
    )
    assert (rows["A4"].communal_service_id, rows["A4"].locality_name) == (0.0, "")
    assert (rows["A4"].maintenance_year, rows["A4"].population) == ("2025", 12)


def test_describe_stages_reports_column_types_and_null_counts(raw):
    column_stats = to_tuples(describe_stages({"raw": raw, "clean": clean(raw)}))
    assert len(column_stats) == 12 + 13
    assert {
        ("raw", 5, "square", "string", 1),
        ("clean", 5, "square", "double", 3),
    } < set(column_stats)
    assert ("clean", 13, YEAR_COLUMN, "int", 0) in column_stats
