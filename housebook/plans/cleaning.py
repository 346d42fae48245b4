"""Queries for each step of reading and cleaning an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.functions.parsing import (
    spaced_double,
    spaced_int,
    valid_year,
    year_or_default,
)
from housebook.jobs.runlog import logged_run
from housebook.jobs.typed_load import load_typed
from housebook.operators import cleaning, descriptions, file_checks
from housebook.operators.cleaning import parsed, count_distinct_values
from housebook.plans.inputs import read_clean_rows, read_delivered_files, raw_rows
from housebook.sources.deliveries import read_records
from housebook.sources.store import TableStore


def csv_utf16_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw register rows from a delivery of UTF-16 CSV files, each with its own header."""
    return read_records(read_delivered_files(spark, data_dir))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to show where numbers arrived as strings or decimals."""
    return file_checks.infer_types(read_delivered_files(spark, data_dir))


def csv_typed_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoding: str = "UTF-16",
    sep: str = ",",
) -> DataFrame:
    """Load the delivery into one table, inferring types across all files, and return its cells."""
    files = read_delivered_files(spark, data_dir)
    store = TableStore(spark, output_dir)
    return load_typed(files, store, encoding, sep).cells()


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's encoding, header, ragged records and any earlier duplicate."""
    return file_checks.audit_files(read_delivered_files(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a year, an area, a region and a full address."""
    return cleaning.drop_incomplete(raw_rows(spark, data_dir))


def validate_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw year with its validated value and row count."""
    raw_year = F.col("raw_year")
    return count_distinct_values(
        raw_rows(spark, data_dir), "maintenance_year", "raw_year"
    ).select(
        raw_year,
        year_or_default(raw_year).alias("year_built"),
        valid_year(raw_year).isNull().alias("is_default"),
        "row_count",
    )


def parse_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw floor area with its parsed value and row count."""
    raw_area = F.col("raw_square")
    counts = count_distinct_values(raw_rows(spark, data_dir), "square", "raw_square")
    return counts.select(raw_area, spaced_double(raw_area).alias("square"), "row_count")


def parse_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw population with its parsed value and row count."""
    raw_population = F.col("raw_population")
    counts = count_distinct_values(
        raw_rows(spark, data_dir), "population", "raw_population"
    )
    return counts.select(
        raw_population, spaced_int(raw_population).alias("population"), "row_count"
    )


def cast_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast building id, provider id and coordinates to numbers; invalid values become null."""
    return raw_rows(spark, data_dir).select(
        F.col("house_id").alias("raw_house_id"),
        parsed("house_id").alias("house_id"),
        F.col("communal_service_id").alias("raw_service_id"),
        *(
            parsed(name).alias(name)
            for name in ("communal_service_id", "latitude", "longitude")
        ),
    )


def clean_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return complete rows with numeric columns parsed, logging counts, schemas and a preview."""
    raw = raw_rows(spark, data_dir)
    houses = cleaning.clean(raw)
    with logged_run(TableStore(spark, output_dir), "clean") as log:
        log.record(**cleaning.count_complete(raw).first().asDict())
        log.record_schema("raw", raw)
        log.describe("clean", houses)
    return houses


def clean_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the five clean rows with the lowest ids."""
    return cleaning.preview(read_clean_rows(spark, data_dir))


def description_attributes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract floors, entrances, walls and estate from descriptions, then store and return them."""
    attributes = descriptions.extract_description_attributes(
        read_clean_rows(spark, data_dir)
    )
    with TableStore(spark, output_dir).update() as update:
        return update.replace("building_attributes", attributes)
