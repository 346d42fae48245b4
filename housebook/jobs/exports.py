"""Incremental tables built from daily exports. Each job reads only unprocessed exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from housebook.operators.cleaning import clean, is_complete
from housebook.operators.exports import (
    compute_decade_flows,
    list_export_dates,
    extend_versions,
    batch_dates,
    sketch_addresses,
)
from housebook.schema import CLEAN_SCHEMA, EXPORTS_SCHEMA, RAW_SCHEMA
from housebook.sources.folders import Folder
from housebook.sources.store import TableStore, Version

OPEN_VERSIONS = "open_versions"
CLOSED_VERSIONS = "closed_versions"
DECADE_FLOWS = "decade_flows"
ADDRESS_SKETCHES = "address_sketches"

_VERSION_SCHEMA = (
    StructType(list(RAW_SCHEMA.fields))
    .add("valid_from", "date")
    .add("valid_to", "date")
)
_FLOW_SCHEMA = (
    StructType()
    .add("export_date", "date")
    .add("decade", "integer")
    .add("building_count", "long")
    .add("rows_in", "long")
    .add("rows_out", "long")
)


def archive(exports_df: DataFrame, path: str) -> None:
    """Write the cleaned exports partitioned by date, overwriting only the dates in the input."""
    spark = exports_df.sparkSession
    houses_df = clean(exports_df)
    existing_partitions = Folder(spark, path).names("export_date=*")
    writer = houses_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy("export_date").parquet(path)
    if not existing_partitions:
        return
    # Dynamic overwrite skips empty partitions, so clear any dates left with no complete rows.
    clean_row_count = F.count_if(is_complete()).alias("clean_rows")
    empty_dates_df = (
        exports_df.groupBy("export_date")
        .agg(clean_row_count)
        .filter(F.col("clean_rows") == 0)
    )
    for export_date in list_export_dates(empty_dates_df):
        empty_df = houses_df.drop("export_date").limit(0)
        empty_df.write.mode("overwrite").parquet(f"{path}/export_date={export_date}")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive. Filters on ``export_date`` benefit from partition pruning."""
    schema = StructType([EXPORTS_SCHEMA["export_date"], *CLEAN_SCHEMA.fields])
    return spark.read.schema(schema).parquet(path).select(schema.fieldNames())


def _get_incremental_export_dates(
    exports_df: DataFrame, version: Version, watermark_key: str
) -> list[date | None]:
    """Return the last processed export date (or None), followed by all later export dates."""
    if watermark_key not in version.notes:
        return [None, *list_export_dates(exports_df)]
    watermark = date.fromisoformat(version.notes[watermark_key])
    return [
        watermark,
        *list_export_dates(exports_df.filter(F.col("export_date") > watermark)),
    ]


def merge_into_history(exports_df: DataFrame, store: TableStore) -> None:
    """Merge exports newer than the last merged date into the history, ignoring all others.

    Closed versions are immutable. They are stored in a separate table that a merge neither reads
    nor rewrites.
    """
    target_table = F.when(F.col("valid_to").isNull(), OPEN_VERSIONS).otherwise(
        CLOSED_VERSIONS
    )
    for _, *dates in batch_dates(
        _get_incremental_export_dates(exports_df, store.current(), "history_until")
    ):
        with store.update() as txn:
            txn.create(OPEN_VERSIONS, _VERSION_SCHEMA)
            txn.create(CLOSED_VERSIONS, _VERSION_SCHEMA)
            if dates:
                versions_df = extend_versions(
                    txn.read(OPEN_VERSIONS), exports_df, dates
                )
                txn.drop(OPEN_VERSIONS)
                txn.route(
                    versions_df.withColumn("table", target_table),
                    "table",
                    [CLOSED_VERSIONS, OPEN_VERSIONS],
                )
                txn.notes["history_until"] = dates[-1].isoformat()


def read_history(store: TableStore) -> DataFrame:
    version = store.current()
    return version.read(CLOSED_VERSIONS).unionByName(version.read(OPEN_VERSIONS))


def extend_decade_report(exports_df: DataFrame, store: TableStore) -> None:
    """Append flows for new exports. ``exports_df`` must still contain the last reported export."""
    for dates in batch_dates(
        _get_incremental_export_dates(exports_df, store.current(), "decades_until")
    ):
        with store.update() as txn:
            txn.create(DECADE_FLOWS, _FLOW_SCHEMA)
            if len(dates) > 1:
                txn.append(DECADE_FLOWS, compute_decade_flows(exports_df, dates))
                txn.notes["decades_until"] = dates[-1].isoformat()


def add_address_sketches(exports_df: DataFrame, store: TableStore) -> None:
    """Append an address sketch for each export that does not have one yet."""
    with store.update() as txn:
        if ADDRESS_SKETCHES in txn:
            processed_dates = list_export_dates(txn.read(ADDRESS_SKETCHES))
            exports_df = exports_df.filter(~F.col("export_date").isin(processed_dates))
        txn.append(ADDRESS_SKETCHES, sketch_addresses(exports_df))
