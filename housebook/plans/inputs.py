"""Input readers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from housebook.operators.cleaning import clean
from housebook.sources.datasets import read_table


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses_raw")


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(raw_rows(spark, data_dir))


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_files")


def read_daily_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_exports")


def read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_changes")


def read_typed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "house_addresses")
