"""Housing stock reports by region, locality, year, provider and location, plus ML queries."""

from pyspark.sql import DataFrame, SparkSession

from housebook.operators import areas, estimates, geography, segments, stock
from housebook.operators.publishing import build_publishable_rows
from housebook.plans.inputs import read_clean_rows


def region_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile year built per region, with and without the 1900 default that distorts the mean."""
    return stock.compute_year_profile(read_clean_rows(spark, data_dir))


def approx_median_year(
    spark: SparkSession, data_dir: str, accuracy: int | None = None
) -> DataFrame:
    """Compute the median year built, overall and per region; approximate if ``accuracy`` is set."""
    return stock.compute_median_years(read_clean_rows(spark, data_dir), accuracy)


def region_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum buildings, area and residents by region and decade, with subtotals and a grand total."""
    return stock.build_decade_cube(read_clean_rows(spark, data_dir))


def stock_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly housing stock growth per region, with running totals."""
    return stock.compute_growth_by_year(read_clean_rows(spark, data_dir))


def top_localities_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten localities with the most buildings in each region."""
    return stock.get_top_localities_per_region(read_clean_rows(spark, data_dir))


def frequent_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return locality names that account for at least half a percent of all buildings."""
    return stock.frequent_localities(read_clean_rows(spark, data_dir))


def space_per_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute floor area per resident in each locality and compare it with the region's."""
    return stock.space_per_resident(read_clean_rows(spark, data_dir))


def service_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each utility provider's buildings, floor area, residents and main region."""
    return stock.summarise_providers(read_clean_rows(spark, data_dir))


def largest_houses_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest published buildings above 60 m² in each region."""
    return areas.get_largest_per_region(
        build_publishable_rows(read_clean_rows(spark, data_dir))
    )


def area_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each building's exact rank by area, within its region and overall."""
    return areas.rank_by_area(read_clean_rows(spark, data_dir))


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate area quantiles per region, from the 5th to the 99th percentile."""
    return areas.compute_area_quantiles(read_clean_rows(spark, data_dir))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building count, residents and mean year per 0.1-degree grid cell."""
    return geography.compute_grid_density(read_clean_rows(spark, data_dir))


def nearby_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's neighbour count within 50 m and the distance to the nearest."""
    return geography.count_nearby_houses(read_clean_rows(spark, data_dir))


def built_up_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous built-up areas from coordinates, regardless of locality names."""
    return geography.built_up_areas(read_clean_rows(spark, data_dir))


def building_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buildings into six segments by year, area and residents."""
    return segments.building_segments(read_clean_rows(spark, data_dir))


def estimate_missing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the year for buildings without a valid one, and for a holdout evaluation set."""
    return estimates.estimate_years(read_clean_rows(spark, data_dir))


def estimate_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resident count for buildings without one, and for a holdout evaluation set."""
    return estimates.estimate_populations(read_clean_rows(spark, data_dir))
