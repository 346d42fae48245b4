"""Housing stock aggregations by region, locality, year and provider.

Each report first aggregates the clean rows to one row per group, using partial aggregation before
the shuffle. Windows and joins then run on those aggregates, never on a region's building rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.functions.aggregates import (
    weighted_mean,
    weighted_median,
    weighted_mode,
    total_population,
    total_area,
)
from housebook.functions.parsing import DEFAULT_YEAR, LAST_VALID_YEAR, floor_to_decade
from housebook.operators.cleaning import known_year, filter_usable_area
from housebook.operators.joins import join_lookup
from housebook.operators.ordering import top_per_group
from housebook.operators.reports import TOP_GROUPS, count_by
from housebook.schema import YEAR_COLUMN
from housebook.sources.scratch import materialize

_TOTAL_COLUMNS = ("building_count", "total_square", "total_population")


def _aggregate_totals(houses: DataFrame, *keys: str | Column) -> DataFrame:
    return houses.groupBy(*keys).agg(
        F.count("*").alias("building_count"), total_area(), total_population()
    )


def _sum_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]


def _year_built() -> Column:
    return known_year().alias("year_built")


def compute_year_profile(houses: DataFrame) -> DataFrame:
    """Compute year-built statistics per region, with and without the default for invalid years."""
    year = F.col("year_built")
    count = F.col("building_count")
    return (
        count_by(houses, "region", _year_built())
        .groupBy("region")
        .agg(
            F.sum(count).alias("building_count"),
            F.sum(F.when(year.isNull(), count).otherwise(0)).alias("defaulted_count"),
            weighted_mean(F.coalesce(year, F.lit(DEFAULT_YEAR)), count).alias(
                "avg_year"
            ),
            weighted_mean(year, count).alias("avg_valid_year"),
            weighted_median(year, count).alias("median_valid_year"),
            F.min(year).alias("oldest_year"),
            F.max(year).alias("newest_year"),
        )
    )


def compute_median_years(houses: DataFrame, accuracy: int | None = None) -> DataFrame:
    """Compute the median year per region and overall; ``grain`` gives the aggregation level.

    Years have low cardinality, so a histogram is exact and smaller than a quantile sketch.
    If ``accuracy`` is set, ``percentile_approx`` is used instead; its rank error is 1 / accuracy.
    """
    year = F.col(YEAR_COLUMN)
    count = F.col("building_count")
    grain = (
        F.when(F.grouping("region") == 0, "region").otherwise("total").alias("grain")
    )
    if accuracy:
        total = F.count("*")
        median = F.percentile_approx(year, 0.5, accuracy)
        medians = houses.rollup("region").agg(
            grain, total.alias("n"), median.alias("median_year")
        )
    else:
        grouped = count_by(houses, "region", YEAR_COLUMN).groupingSets(
            [["region", YEAR_COLUMN], [YEAR_COLUMN]], "region", YEAR_COLUMN
        )
        histograms = grouped.agg(grain, F.sum(count).alias("building_count"))
        medians = histograms.groupBy("grain", "region").agg(
            F.sum(count).alias("n"), weighted_median(year, count).alias("median_year")
        )
    return medians.select(
        "grain", "region", F.col("n").alias("building_count"), "median_year"
    )


def build_decade_cube(houses: DataFrame) -> DataFrame:
    """Sum buildings, area and residents by region and decade, with subtotals and a grand total."""
    totals = _aggregate_totals(
        houses, "region", floor_to_decade(F.col(YEAR_COLUMN)).alias("decade")
    )
    grain = F.get(
        F.lit(["region_decade", "region", "decade", "total"]),
        F.grouping_id().cast("int"),
    )
    cube = totals.cube("region", "decade").agg(grain.alias("grain"), *_sum_totals())
    return cube.select("grain", "region", "decade", *_TOTAL_COLUMNS)


def compute_growth_by_year(
    houses: DataFrame, last_year: int = LAST_VALID_YEAR
) -> DataFrame:
    """Compute each region's new buildings and running totals for every year since its earliest."""
    yearly_totals = _aggregate_totals(houses, "region", _year_built())
    entry = F.struct("year_built", F.struct("building_count", "total_square"))
    regions = yearly_totals.groupBy("region").agg(
        F.min("year_built").alias("first_year"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("year_built").isNotNull(), entry))
        ).alias("by_year"),
    )
    region_years = regions.filter(F.col("first_year") <= last_year).withColumn(
        "year_built", F.explode(F.sequence("first_year", F.lit(last_year)))
    )
    totals_for_year = F.try_element_at("by_year", "year_built")
    filled = (
        region_years.select("region", "year_built", totals_for_year.alias("new"))
        .select("region", "year_built", "new.*")
        .fillna(0)
    )
    running_window = Window.partitionBy("region").orderBy("year_built")
    return filled.select(
        "region",
        "year_built",
        F.col("building_count").alias("built_count"),
        F.sum("building_count")
        .over(running_window.rowsBetween(-9, 0))
        .alias("last_decade_count"),
        F.sum("building_count").over(running_window).alias("stock_count"),
        F.sum("total_square").over(running_window).alias("stock_square"),
    )


def get_top_localities_per_region(houses: DataFrame, k: int = TOP_GROUPS) -> DataFrame:
    """Return each region's top ``k`` named localities by building count, with their share of it."""
    locality_counts = count_by(houses, "region", "locality_name")
    region_counts = locality_counts.groupBy("region").agg(
        F.sum("building_count").alias("region_count")
    )
    # Rank null localities last instead of filtering them out, so both branches share one scan.
    order_by = [
        F.col("locality_name").isNull(),
        F.desc("building_count"),
        F.col("locality_name"),
    ]
    top_k = top_per_group(locality_counts, ["region"], order_by, k).filter(
        F.col("locality_name").isNotNull()
    )
    share = F.col("building_count") / F.col("region_count")
    return top_k.join(region_counts, "region").select(
        "region",
        "place",
        "locality_name",
        "building_count",
        share.alias("region_share"),
    )


def space_per_resident(houses: DataFrame) -> DataFrame:
    """Compute each locality's area per resident as a ratio of sums, and relative to its region."""
    inhabited = filter_usable_area(houses).filter(F.col("population") > 0)
    locality_totals = materialize(
        _aggregate_totals(inhabited, "region", "locality_name")
    )
    region_ratio = F.sum("total_square") / F.sum("total_population")
    regions = locality_totals.groupBy("region").agg(region_ratio.alias("regional"))
    locality_ratio = F.col("total_square") / F.col("total_population")
    return join_lookup(locality_totals, regions, ["region"]).select(
        *locality_totals.columns,
        locality_ratio.alias("square_per_resident"),
        F.try_divide(locality_ratio, "regional").alias("ratio_to_region"),
    )


def summarise_providers(houses: DataFrame) -> DataFrame:
    """Summarise buildings per utility provider. Null, unparseable and NaN ids are treated as 0."""
    provider_col = "communal_service_id"
    count = F.col("building_count")
    provider_regions = materialize(
        _aggregate_totals(houses.fillna(0, [provider_col]), provider_col, "region")
    )
    provider_totals = provider_regions.groupBy(provider_col).agg(
        *_sum_totals(),
        F.count("*").alias("region_count"),
        weighted_mode(F.col("region"), count).alias("main_region"),
        F.max(count).alias("main_count"),
    )
    region_counts = provider_regions.groupBy(F.col("region").alias("main_region")).agg(
        F.sum(count).alias("all_count")
    )
    share = F.col("main_count") / F.col("all_count")
    return join_lookup(provider_totals, region_counts, ["main_region"]).select(
        provider_col,
        *_TOTAL_COLUMNS,
        "region_count",
        "main_region",
        share.alias("main_region_share"),
    )


def frequent_localities(houses: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return locality names that account for at least ``min_share`` of all buildings.

    Counting by name uses partial aggregation, so exact counts cost no more than a sketch.
    """
    counts = materialize(count_by(houses, "locality_name"))
    total = counts.agg(F.sum("building_count")).scalar()
    with_total = counts.select(
        "locality_name",
        F.col("building_count").alias("estimated_count"),
        total.alias("total_rows"),
    )
    is_frequent = F.col("estimated_count") / F.col("total_rows") >= min_share
    return with_total.filter(F.col("locality_name").isNotNull() & is_frequent)


def sample_for_inspection(
    houses: DataFrame, per_region: int = 20, seed: int = 0
) -> DataFrame:
    """Sample distinct addresses uniformly within each region and add a sampling ``weight``.

    Addresses are ranked by a seeded hash, so row order and duplicates do not affect the sample.
    """
    addresses = houses.select("region", "full_address").distinct()
    region_counts = addresses.groupBy("region").agg(
        F.count("*").alias("region_addresses")
    )
    sort_hash = F.xxhash64(F.lit(seed).cast("long"), "region", "full_address")
    sampled = top_per_group(
        addresses, ["region"], [sort_hash, F.col("full_address")], per_region
    ).drop("place")
    weight = F.col("region_addresses") / F.least("region_addresses", F.lit(per_region))
    return sampled.join(region_counts, "region").withColumn("weight", weight)
