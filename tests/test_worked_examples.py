"""Hand-computed test cases for the boundary conditions of each query. All rows are synthetic."""

import math
from datetime import date, timedelta

import pytest

from housebook.catalog import QUERIES
from tests.awkward import START_TIME
from tests.support import add_parquet_file, assert_same_rows, make_house, to_tuples


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, rows: list[dict], table: str = "houses_raw"):
        add_parquet_file(tmp_path, table, rows)
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def make_houses_with_values(column: str, *values, **fields) -> list[dict]:
    return [make_house(**{column: value}, **fields) for value in values]


def make_houses_at_positions(*positions, **fields) -> list[dict]:
    return [
        make_house(latitude=str(lat), longitude=str(lon), **fields)
        for lat, lon in positions
    ]


def assert_result_equals(result_df, *expected: tuple) -> None:
    assert_same_rows(to_tuples(result_df), expected)


def test_column_profile_breaks_ties_by_code_point(run):
    rows = make_houses_with_values(
        "region", "б", "б", "Я", "Я", "", "\xa0\t", "🏠🏠🏠", None, address=None
    )
    assert_result_equals(
        run("column_profile", rows).filter("column_name IN ('region', 'address')"),
        ("region", 8, 1, 2, 5, 3, "Я", 2),
        ("address", 8, 8, 0, 0, None, None, 0),
    )


def test_column_profile_counts_duplicate_null_and_empty_rows_in_every_column(run):
    rows = (
        3 * [make_house()]
        + 4 * [dict.fromkeys(make_house())]
        + 2 * [dict.fromkeys(make_house(), "")]
    )
    expected = (
        (column, 9, 4, 2, 2, len(value), value, 3)
        for column, value in make_house().items()
    )
    assert_result_equals(run("column_profile", rows), *expected)


def test_cast_loss_audit_does_not_count_nan_or_actual_1900_as_losses(run):
    rows = make_houses_with_values(
        "maintenance_year", "1900", "1799", "—", latitude=None, longitude="NaN"
    )
    rows += [
        make_house(latitude=None, longitude="37,5"),
        make_house(square=None, longitude="—"),
    ]
    column_filter = "column_name IN ('maintenance_year', 'latitude', 'longitude')"
    assert_result_equals(
        run("cast_loss_audit", rows).filter(column_filter).drop("region"),
        ("maintenance_year", 0, 2, 2, 0.5),
        ("latitude", 4, 0, 0, None),
        ("longitude", 0, 1, 3, 0.25),
    )


def test_duplicate_house_ids_groups_equivalent_and_unparseable_ids(run):
    rows = make_houses_with_values("house_id", "12", "12", "12.0", "-3", "-3", "5", "0")
    rows += [
        make_house(house_id=None, region="Юг"),
        make_house(house_id="x", full_address="другой"),
    ]
    assert_result_equals(
        run("duplicate_house_ids", rows),
        (12, 3, 2, 1, 1),
        (-3, 2, 1, 1, 1),
        (0, 3, 3, 2, 2),
    )


def test_place_name_variants_breaks_frequency_ties_lexicographically(run):
    rows = make_houses_with_values(
        "locality_name", "Орёл", "Орёл", "Орел", "Орел", " ОРЕЛ\xa0", "Oрел", " ", ""
    )
    assert_result_equals(
        run("place_name_variants", rows),
        ("locality_name", "Орёл", "орел", 2, "Орел"),
        ("locality_name", "Орел", "орел", 2, "Орел"),
        ("locality_name", " ОРЕЛ\xa0", "орел", 1, "Орел"),
    )


def test_similar_addresses_counts_duplicates_and_skips_nulls_and_empty_keys(run):
    rows = make_houses_with_values(
        "address", "Мира 1", "МИРА, 1", "Мира 1", "Мир 1", "Мир 01", None, "", "—", "я"
    )
    rows += make_houses_with_values("address", "Мира 1", "Мир 1", locality_name=None)
    rows += make_houses_with_values("address", "Мира 1", "Мир 1", region=None)
    rows += make_houses_with_values("address", "ю", "я", locality_name="")
    assert_result_equals(
        run("similar_addresses", rows),
        ("Север", "Альфа", "мир 1", "мира 1", 1, 3),
        ("Север", "", "ю", "я", 1, 1),
    )


def test_recover_missing_region_uses_most_frequent_matching_spelling(run):
    rows = make_houses_with_values("region", "юг", "Юг ", "Юг ", " ")
    rows += make_houses_with_values(
        "full_address", " ЮГ , д. 1", "юг", "Юго-Запад, д. 1", ", д. 1", region=None
    )
    rows += [make_house(region=None, square=None)]
    assert_result_equals(
        run("recover_missing_region", rows).drop("raw_house_id"),
        (" ЮГ , д. 1", "Юг "),
        ("юг", "Юг "),
        ("Юго-Запад, д. 1", None),
        (", д. 1", None),
    )


def test_area_outliers_requires_twenty_valid_areas(run):
    # The quartiles are the 5th and 15th areas, 100 and 200, so the outlier bounds are 25 and 800.
    areas = ["24", "26", *["100"] * 3, *["150"] * 9, *["200"] * 4, "799", "801"]
    rows = make_houses_with_values("square", *areas) + make_houses_with_values(
        "square", *areas[1:], "0", "inf", region="Юг"
    )
    assert_result_equals(
        run("area_outliers", rows).drop("house_id", "full_address"),
        ("Север", 24.0, 100.0, 200.0, "low"),
        ("Север", 801.0, 100.0, 200.0, "high"),
    )


def test_misplaced_houses_requires_five_valid_positions_per_locality(run):
    rows = make_houses_at_positions(*[(55, 37)] * 3, (55.44, 37), (55.46, 37), (0, 0))
    rows += make_houses_at_positions(
        *[(55, 37)] * 3, (10, 10), (91, 37), locality_name="Бета"
    )
    rows += make_houses_at_positions(
        *[(65, 179.9)] * 4, (65, -179.9), locality_name="Гамма"
    )
    distance_km = 6371 * math.radians(0.46)
    assert_result_equals(
        run("misplaced_houses", rows), ("Север", "Альфа", 1, 55.46, 37.0, distance_km)
    )


def test_region_year_profile_uses_lower_median(run):
    rows = make_houses_with_values(
        "maintenance_year", "1900", "1950", "1980", "2000", "2026"
    )
    rows += [make_house(region="Юг", maintenance_year="—")]
    assert_result_equals(
        run("region_year_profile", rows),
        ("Север", 5, 1, 1946.0, 1957.5, 1950, 1900, 2000),
        ("Юг", 1, 1, 1900.0, None, None, None, None),
    )


def test_region_decade_cube_counts_rows_with_invalid_measures(run):
    rows = make_houses_with_values("maintenance_year", "1989", "1990")
    rows += [make_house(region="Юг", square="NaN", population="-1")]
    assert_result_equals(
        run("region_decade_cube", rows),
        ("region_decade", "Север", 1980, 1, 100.0, 4),
        ("region_decade", "Север", 1990, 1, 100.0, 4),
        ("region_decade", "Юг", 1980, 1, 0.0, 0),
        ("region", "Север", None, 2, 200.0, 8),
        ("region", "Юг", None, 1, 0.0, 0),
        ("decade", None, 1980, 2, 100.0, 4),
        ("decade", None, 1990, 1, 100.0, 4),
        ("total", None, None, 3, 200.0, 8),
    )


def test_stock_growth_rolling_window_spans_ten_years(run):
    rows = make_houses_with_values("maintenance_year", "2015", "2015", "—")
    rows += [make_house(maintenance_year="2024", square="-5")]
    assert_result_equals(
        run("stock_growth_by_year", rows).drop("region"),
        (2015, 2, 2, 2, 200.0),
        *((year, 0, 2, 2, 200.0) for year in range(2016, 2024)),
        (2024, 1, 3, 3, 200.0),
        (2025, 0, 1, 3, 200.0),
    )


def test_frequent_localities_half_percent_threshold_is_inclusive(run):
    rows = make_houses_with_values(
        "locality_name", *["Альфа"] * 5, *["альфа"] * 3, *[None] * 992
    )
    assert_result_equals(run("frequent_localities", rows), ("Альфа", 5, 1000))


def test_area_per_resident_is_ratio_of_sums(run):
    rows = make_houses_with_values("population", "1", "4", "0") + [
        make_house(locality_name=None, population="5")
    ]
    assert_result_equals(
        run("space_per_resident", rows).drop("region"),
        ("Альфа", 2, 200.0, 5, 40.0, 4 / 3),
        (None, 1, 100.0, 5, 20.0, 2 / 3),
    )


def test_service_portfolio_breaks_main_region_ties_lexicographically(run):
    rows = make_houses_with_values("communal_service_id", "101", "NaN", None, "—") + [
        make_house(region="Юг")
    ]
    assert_result_equals(
        run("service_portfolio", rows),
        (101.0, 2, 200.0, 8, 2, "Север", 0.25),
        (0.0, 3, 300.0, 12, 1, "Север", 0.75),
    )


def test_map_grid_density_floors_positive_and_negative_coordinates(run):
    rows = make_houses_at_positions((55.0, 37.0), (0, 0), (90.1, 0), ("NaN", 1))
    rows += make_houses_at_positions(
        (55.09, 37.09), (-0.01, 0), (90, -180), maintenance_year="—", population="0"
    )
    assert_result_equals(
        run("map_grid_density", rows),
        (550, 370, 2, 4, 1985.0),
        (-1, 0, 1, 0, None),
        (900, -1800, 1, 0, None),
    )


def test_dense_cells_connect_diagonally_but_not_through_sparse_cells(run):
    dense_positions = [(1.005, 1.015), (1.015, 1.005), (1.025, 1.015), (1.045, 1.015)]
    assert_result_equals(
        run(
            "built_up_areas",
            make_houses_at_positions(*dense_positions * 3, *[(1.035, 1.015)] * 2),
        ),
        (100, 101, 3, 100, 101, 3, 9),
        (101, 100, 3, 100, 101, 3, 9),
        (102, 101, 3, 100, 101, 3, 9),
        (104, 101, 3, 104, 101, 1, 3),
    )


def test_export_drift_alert_thresholds_are_exclusive(run):
    # Per region: row count and invalid year count for the first export, then for the second.
    counts_by_region = {
        "at 80%": (10, 0, 8, 0),
        "below": (10, 0, 7, 0),
        "small": (9, 0, 0, 0),
        "at 0.25": (12, 1, 12, 4),
        "above": (12, 1, 12, 5),
    }
    rows = [
        {
            "export_date": export_date,
            **make_house(
                region=region, maintenance_year=None if i < invalid_count else "1985"
            ),
        }
        for region, counts in counts_by_region.items()
        for export_date, (row_count, invalid_count) in (
            (date(2025, 3, 1), counts[:2]),
            (date(2025, 3, 4), counts[2:]),
        )
        for i in range(row_count)
    ]
    assert_result_equals(
        run("export_drift", rows, "house_exports").drop("export_date"),
        ("at 80%", 8, 10, 0.0, 0.0, False, False),
        ("below", 7, 10, 0.0, 0.0, True, False),
        ("small", 0, 9, None, 0.0, False, False),
        ("at 0.25", 12, 12, 4 / 12, 1 / 12, False, False),
        ("above", 12, 12, 5 / 12, 1 / 12, False, True),
    )


def test_change_logged_exactly_one_hour_later_is_not_late(run):
    def change(
        change_id: int,
        offset_seconds: int,
        delay_seconds: int,
        kind: str = "upsert",
        **fields
    ) -> dict:
        changed_at = window_start + timedelta(seconds=offset_seconds)
        timestamps = {
            "changed_at": changed_at,
            "logged_at": changed_at + timedelta(seconds=delay_seconds),
        }
        return {
            "change_id": change_id,
            "change_kind": kind,
            **timestamps,
            **make_house(**fields),
        }

    window_start = START_TIME.replace(minute=0, second=0)
    rows = [
        change(1, 0, 3600, square=None, maintenance_year="—"),
        *[change(2, 3599, 3601, maintenance_year="2026")] * 2,
        change(3, 3600, -5, "delete", square=None),
        change(4, 3600, 3601, "DELETE"),
        change(5, 0, 0) | {"changed_at": None},
    ]
    assert_result_equals(
        run("stream_hourly_quality", rows, "house_changes"),
        (window_start, 2, 0, 1, 1, 1),
        (window_start + timedelta(hours=1), 2, 1, 0, 0, 1),
    )
