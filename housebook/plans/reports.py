"""Entry points for the five daily reports, combined and individually."""

from pyspark.sql import DataFrame, SparkSession

from housebook.jobs.refresh import write_reports
from housebook.operators import reports
from housebook.operators.reports import count_by
from housebook.plans.inputs import read_clean_rows
from housebook.schema import YEAR_COLUMN
from housebook.sources.store import TableStore


def housing_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five reports from one cleaning pass and return their metrics in long format."""
    with TableStore(spark, output_dir).update() as txn:
        written_reports = write_reports(read_clean_rows(spark, data_dir), txn)
    return written_reports.as_one_table()


def year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and median year built. Unparseable years default to 1900."""
    return reports.year_stats(count_by(read_clean_rows(spark, data_dir), YEAR_COLUMN))


def decade_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of buildings built in each decade."""
    return reports.count_by_decade(
        count_by(read_clean_rows(spark, data_dir), YEAR_COLUMN)
    )


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten regions by building count."""
    return reports.get_top_groups(
        count_by(read_clean_rows(spark, data_dir), "region"), "region"
    )


def top_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten localities by building count, grouped by name regardless of region."""
    locality_counts = count_by(read_clean_rows(spark, data_dir), "locality_name")
    return reports.get_top_groups(locality_counts, "locality_name")


def region_area_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's minimum and maximum area, with the underlying building count."""
    return reports.compute_area_bounds(read_clean_rows(spark, data_dir))


def _load_extreme_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    houses_df = read_clean_rows(spark, data_dir)
    return reports.find_extreme_houses(
        houses_df, reports.compute_area_bounds(houses_df)
    )


def region_min_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buildings with the minimum area in their region."""
    return reports.get_houses_at_bound(_load_extreme_houses(spark, data_dir), "min")


def region_max_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buildings with the maximum area in their region."""
    return reports.get_houses_at_bound(_load_extreme_houses(spark, data_dir), "max")


def region_area_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each region's smallest and largest buildings. Ties produce one row per combination."""
    return reports.pair_extremes(_load_extreme_houses(spark, data_dir))
