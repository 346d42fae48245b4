"""Data quality queries for missing values, cast losses, duplicates, misspellings and outliers."""

from pyspark.sql import DataFrame, SparkSession

from housebook.jobs import triage
from housebook.operators import (
    anomalies,
    areas,
    duplicates,
    geography,
    matching,
    quality,
    spelling,
    stock,
)
from housebook.operators.cleaning import clean
from housebook.operators.publishing import select_published_columns
from housebook.plans.inputs import read_clean_rows, raw_rows, read_typed_addresses
from housebook.sources.store import TableStore


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, and the most frequent value."""
    return quality.profile_columns(raw_rows(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type and null count after reading, cleaning and projecting."""
    raw = raw_rows(spark, data_dir)
    houses = clean(raw)
    return quality.describe_stages(
        {"raw": raw, "clean": houses, "projected": select_published_columns(houses)}
    )


def cast_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per region that cleaning silently replaces with null or the default year."""
    return quality.count_cast_losses(raw_rows(spark, data_dir))


def repairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unambiguous raw values that are lost during cleaning, with their repaired values."""
    return quality.find_repairable_values(raw_rows(spark, data_dir))


def quarantine_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each unpublished raw row with its rejection reason and return the stored rows."""
    store = TableStore(spark, output_dir)
    triage.quarantine_invalid_rows(raw_rows(spark, data_dir), store)
    return store.read(triage.QUARANTINE)


def duplicate_house_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids, distinguishing exact duplicates from conflicting records."""
    return duplicates.find_duplicate_ids(raw_rows(spark, data_dir))


def dedupe_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return the best record per id; rows without an id are stored separately."""
    store = TableStore(spark, output_dir)
    triage.deduplicate(raw_rows(spark, data_dir), store)
    return store.read(triage.REGISTER)


def corrected_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return one corrected record per id; also store a log and the unusable rows."""
    store = TableStore(spark, output_dir)
    triage.apply_corrections(raw_rows(spark, data_dir), store)
    return store.read(triage.CORRECTED)


def duplicate_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids into connected components linked by shared addresses."""
    return duplicates.group_ids_by_shared_address(read_clean_rows(spark, data_dir))


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of region and locality names, with the preferred spelling of each."""
    return spelling.find_name_variants(raw_rows(spark, data_dir))


def recover_missing_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the region from the full address for rows dropped only for a missing region."""
    return spelling.recover_regions(raw_rows(spark, data_dir))


def similar_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address pairs within a locality that are one edit apart."""
    return spelling.similar_addresses(read_clean_rows(spark, data_dir))


def canonical_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each address into a standardised region, locality, street, house and wing."""
    return spelling.canonical_addresses(raw_rows(spark, data_dir))


def match_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each manually entered address to register buildings, allowing at most one typo."""
    return matching.match_addresses(
        read_typed_addresses(spark, data_dir), raw_rows(spark, data_dir)
    )


def area_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find implausible areas that would distort their region's minimum or maximum."""
    return areas.area_outliers(read_clean_rows(spark, data_dir))


def misplaced_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings more than 50 km from the centre of their locality."""
    return geography.misplaced_houses(read_clean_rows(spark, data_dir))


def suspicious_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all records by a multivariate anomaly score over year, area, residents and location."""
    return anomalies.score_anomalies(raw_rows(spark, data_dir))


def inspection_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a reproducible random sample of 20 addresses per region for manual review."""
    return stock.sample_for_inspection(read_clean_rows(spark, data_dir), seed=seed)
