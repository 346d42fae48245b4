"""Tests for ML and approximate queries, validated against error bounds and invariants."""

import math
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from housebook.catalog import QUERIES
from housebook.operators import estimates, stock
from housebook.operators.anomalies import score_anomalies
from housebook.operators.cleaning import clean, parsed
from housebook.operators.segments import building_segments
from housebook.plans.inputs import read_clean_rows, raw_rows
from housebook.specs import with_ctes
from tests.support import assert_same_rows, create_df, make_house, run_sql, to_tuples

DATA_DIR_FIXTURES = ["register_dir", "awkward_dir", "empty_dir"]
TEST_SPLIT_PREDICATE = "coalesce(house_id > 0 AND house_id % 5 = 0, false)"


def run_reference_query(data_dir, select_sql):
    return to_tuples(run_sql(data_dir, with_ctes(select_sql)))


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_estimates_cover_missing_and_held_out_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    population_expr = "if(population > 0, population, NULL)"
    for query_name, source_table, label_expr, is_in_range in (
        (
            "estimate_missing_year",
            "clean",
            "valid_year",
            lambda year: 1800 <= year <= 2025,
        ),
        (
            "estimate_population",
            "measured",
            population_expr,
            lambda count: 0 < count < math.inf,
        ),
    ):
        predictions = to_tuples(QUERIES[query_name](spark, data_dir))
        expected_sql = f"""
            SELECT house_id, full_address, if({label_expr} IS NULL, 'missing', 'test'), {label_expr}
            FROM {source_table} WHERE {label_expr} IS NULL OR {TEST_SPLIT_PREDICATE}
        """
        assert_same_rows(
            [row[:4] for row in predictions],
            run_reference_query(data_dir, expected_sql),
        )
        assert all(is_in_range(row[4]) for row in predictions)


def test_year_estimates_beat_median_baseline_on_held_out_rows(spark, register_dir):
    ((median,),) = run_reference_query(
        register_dir,
        f"SELECT median(valid_year) FROM clean WHERE NOT {TEST_SPLIT_PREDICATE}",
    )
    held_out_df = QUERIES["estimate_missing_year"](spark, register_dir).filter(
        "role = 'test'"
    )
    actual, predicted = np.array(
        to_tuples(held_out_df.select("known_year", "predicted_year"))
    ).T
    assert np.abs(predicted - actual).mean() < 0.5 * np.abs(median - actual).mean()


def test_population_estimates_beat_median_baseline_on_held_out_rows(
    spark, register_dir
):
    baseline_sql = f"SELECT median(population) FROM measured WHERE population > 0 AND NOT {TEST_SPLIT_PREDICATE}"
    ((median,),) = run_reference_query(register_dir, baseline_sql)
    held_out_df = QUERIES["estimate_population"](spark, register_dir).filter(
        "role = 'test'"
    )
    log_actual, log_predicted = np.log(
        to_tuples(held_out_df.select("known_population", "predicted_population"))
    ).T
    assert (
        np.abs(log_predicted - log_actual).mean()
        < 0.4 * np.abs(math.log(median) - log_actual).mean()
    )


@pytest.mark.parametrize(
    ("estimate", "column", "known"),
    [
        (estimates.estimate_years, "maintenance_year", r"\A19[0-9]{2}\z"),
        (estimates.estimate_populations, "population", r"\A[1-9][0-9]{0,3}\z"),
    ],
)
def test_held_out_labels_do_not_leak_into_model(
    spark, awkward_dir, estimate, column, known
):
    def collect_predictions(input_df):
        result_df = estimate(clean(input_df))
        return to_tuples(result_df.drop(result_df.columns[3]))

    raw_df = raw_rows(spark, awkward_dir)
    is_held_out = (
        (parsed("house_id") > 0)
        & (parsed("house_id") % 5 == 0)
        & raw_df[column].rlike(known)
    )
    altered_df = raw_df.withColumn(
        column, F.when(is_held_out, "1801").otherwise(F.col(column))
    )
    assert_same_rows(collect_predictions(altered_df), collect_predictions(raw_df))


def test_estimates_fall_back_to_defaults_without_training_rows(spark):
    houses_df = clean(create_df(spark, [make_house(house_id="5")]))
    assert estimates.estimate_years(houses_df).first().predicted_year == 1900
    assert estimates.estimate_populations(houses_df).first().predicted_population == 1


@pytest.mark.parametrize("data", ["register_dir", "awkward_dir"])
def test_centroids_match_mean_of_assigned_points(spark, request, data):
    data_dir = request.getfixturevalue(data)
    from_clause = "FROM measured WHERE population > 0 AND valid_year IS NOT NULL"
    points = np.array(
        run_reference_query(
            data_dir, f"SELECT valid_year, ln(square), ln(population) {from_clause}"
        )
    )
    clusters = np.array(to_tuples(QUERIES["building_segments"](spark, data_dir)))
    assert clusters[:, 0].tolist() == [1, 2, 3, 4, 5, 6]
    assert (np.diff(clusters[:, 3]) >= 0).all()

    scaled_points = points / points.std(axis=0)
    centroids = clusters[:, 2:] / points.std(axis=0)
    squared_distances = ((scaled_points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    assert np.bincount(assignments).tolist() == clusters[:, 1].tolist()
    for index, centroid in enumerate(centroids):
        assert (
            np.linalg.norm(scaled_points[assignments == index].mean(axis=0) - centroid)
            <= 0.1
        )
    if data == "register_dir":
        assert squared_distances.min(axis=1).mean() <= 1


@pytest.mark.parametrize(
    ("squares", "expected"),
    [
        ([], 0),
        (["50"] * 3, 1),
        (["50", "50", "60.1", "70"], 3),
        ([*"1234567", "1e300"], 6),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, squares, expected):
    clusters_df = building_segments(
        clean(create_df(spark, [make_house(square=area) for area in squares]))
    )
    counts = [row.building_count for row in clusters_df.collect()]
    assert (len(counts), sum(counts)) == (expected, len(squares))


def test_injected_anomalies_rank_near_top_with_expected_reason(spark, register_dir):
    raw_df = raw_rows(spark, register_dir)
    localities_df = raw_df.groupBy("region", "locality_name").agg(
        F.count("*").alias("n"), F.mode("latitude"), F.mode("longitude")
    )
    region, locality_name, _, latitude, longitude = localities_df.orderBy(
        F.desc("n")
    ).first()
    base_fields = {
        "region": region,
        "locality_name": locality_name,
        "latitude": None,
        "longitude": None,
    }
    # Synthetic anomalies, plus a large but valid building as a control.
    injected_rows = {
        "residents": make_house(**base_fields, square="3000", population="1"),
        "area": make_house(**base_fields, square="-5", population=None),
        "position": make_house(**base_fields) | {"latitude": "-40", "longitude": "-60"},
        "year": make_house(**base_fields, maintenance_year="2985"),
        "year, early": make_house(**base_fields, maintenance_year="1085", square=None),
        "none": make_house(**base_fields, square="3000", population="100"),
    }
    injected_df = create_df(
        spark,
        [{**row, "full_address": reason} for reason, row in injected_rows.items()],
    )
    ranked = score_anomalies(raw_df.unionByName(injected_df)).collect()
    assert len(ranked) == raw_df.count() + len(injected_rows)
    scored_by_reason = {
        row.full_address: row for row in ranked if row.full_address in injected_rows
    }
    for reason in ("residents", "area", "position", "year", "year, early"):
        assert scored_by_reason[reason].main_reason == reason.partition(",")[0]
        assert scored_by_reason[reason].suspicion_rank < 0.02 * len(ranked)
    assert scored_by_reason["none"].suspicion_rank > 0.1 * len(ranked)


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_every_record_has_anomaly_score_and_exact_rank(spark, request, data):
    houses_df = raw_rows(spark, request.getfixturevalue(data))
    ranked = to_tuples(score_anomalies(houses_df).select("score", "suspicion_rank"))
    scores = sorted(score for score, _ in ranked)
    assert len(ranked) == houses_df.count()
    assert all(
        rank == len(scores) - bisect_right(scores, score) + 1 for score, rank in ranked
    )


def assert_rank_within_tolerance(sorted_values, value, expected_rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


@pytest.mark.parametrize("data", DATA_DIR_FIXTURES)
def test_approx_quantiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    areas_by_region = dict(
        run_reference_query(
            data_dir,
            "SELECT region, list(square ORDER BY square) FROM measured GROUP BY 1",
        )
    )
    quantiles = to_tuples(QUERIES["approx_area_quantiles"](spark, data_dir))
    assert len(quantiles) == 6 * len(areas_by_region)
    for region, percentile, n, area in quantiles:
        assert n == len(areas_by_region[region])
        assert_rank_within_tolerance(
            areas_by_region[region], area, math.ceil(n * percentile / 100), 1 + n / 1000
        )


def test_approx_median_year_is_within_rank_error_bound(spark, register_dir):
    years_by_region = dict(
        run_reference_query(
            register_dir,
            "SELECT region, list(year ORDER BY year) FROM clean GROUP BY ROLLUP (region)",
        )
    )
    medians = to_tuples(
        QUERIES["approx_median_year"](spark, register_dir, accuracy=10_000)
    )
    assert len(medians) == len(years_by_region)
    for _, region, n, median in medians:
        assert_rank_within_tolerance(
            years_by_region[region], median, math.ceil(n / 2), 1 + n / 10_000
        )


def test_inspection_sample_is_uniform_weighted_and_deterministic(spark, register_dir):
    addresses_by_region = dict(
        run_reference_query(
            register_dir,
            "SELECT region, list_sort(list(DISTINCT full_address)) FROM clean GROUP BY 1",
        )
    )
    houses_df = read_clean_rows(spark, register_dir)
    sample = sorted(to_tuples(stock.sample_for_inspection(houses_df, seed=1)))
    assert len(set(sample)) == sum(
        min(20, len(addresses)) for addresses in addresses_by_region.values()
    )
    assert all(
        (size, weight) == (len(addresses_by_region[region]), size / min(20, size))
        for region, _, size, weight in sample
    )
    in_lower_half = [
        addresses_by_region[region].index(address) < size / 2
        for region, address, size, _ in sample
        if size > 20
    ]
    assert np.mean(in_lower_half) == pytest.approx(0.5, abs=0.06)

    duplicated_df = houses_df.unionByName(houses_df).repartition(5)
    assert (
        sorted(to_tuples(stock.sample_for_inspection(duplicated_df, seed=1))) == sample
    )
    assert sorted(to_tuples(stock.sample_for_inspection(houses_df, seed=2))) != sample
