"""Streaming queries that process an export incrementally as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from housebook.jobs.publish import HOUSES, REJECTED, routed
from housebook.operators.cleaning import clean
from housebook.operators.publishing import shape
from housebook.schema import DELIVERED_FILES_SCHEMA, PUBLISHED_SCHEMA
from housebook.sources.deliveries import is_readable, parse_once, register_rows
from housebook.sources.store import TableStore, Transaction
from housebook.streaming.sink import AVAILABLE_NOW, KeyedTable, Trigger, start_stream

UNREADABLE_FILES = "unreadable_files"
REGION_EXTREMES = KeyedTable("region_extremes", key="region")

_FILE_METADATA_SCHEMA = StructType(
    [DELIVERED_FILES_SCHEMA[name] for name in ("file_id", "file_name", "received_at")]
)
_INGESTED_SCHEMA = StructType(
    [DELIVERED_FILES_SCHEMA["file_id"], *PUBLISHED_SCHEMA.fields]
)


def ingest_files(
    files_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each incoming file's buildings to the published table, tagged with its ``file_id``.

    Rows with negative values and unreadable files go to separate tables in the same transaction.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        metadata_columns = _FILE_METADATA_SCHEMA.fieldNames()
        chunks_df = parse_once(
            batch_df.sparkSession,
            batch_df.select(*metadata_columns, "content"),
            lambda df: df,
        )
        houses_df = shape(
            clean(register_rows(chunks_df.filter(is_readable()))), "file_id"
        )
        txn.route(routed(houses_df), "table", [HOUSES, REJECTED])
        txn.append(
            UNREADABLE_FILES,
            chunks_df.filter(~is_readable()).select(metadata_columns).distinct(),
        )
        for table in (HOUSES, REJECTED, UNREADABLE_FILES):
            txn.compact(table)

    with store.update() as txn:
        txn.create(HOUSES, _INGESTED_SCHEMA)
        txn.create(REJECTED, _INGESTED_SCHEMA)
        txn.create(UNREADABLE_FILES, _FILE_METADATA_SCHEMA)
    return start_stream(files_df, store, write_batch, trigger)


def compute_running_extremes(raw_df: DataFrame) -> DataFrame:
    """Return each region's running minimum and maximum area, with the corresponding addresses."""
    area = F.col("square")
    address = F.col("full_address")
    # Ties are broken by lowest address, so compute the maximum as a min over a descending sort key.
    area_desc_key = [~F.isnan(area), -area]
    with_area_df = clean(raw_df).filter(area.isNotNull())
    extremes_df = with_area_df.groupBy("region").agg(
        F.count("*").alias("measured_count"),
        F.min(F.struct(area, address)).alias("least"),
        F.min(F.struct(*area_desc_key, address, area)).alias("greatest"),
    )
    return extremes_df.select(
        "region",
        "measured_count",
        F.col("least.square").alias("min_square"),
        F.col("least.full_address").alias("min_square_address"),
        F.col("greatest.square").alias("max_square"),
        F.col("greatest.full_address").alias("max_square_address"),
    )


def track_extremes(
    raw_df: DataFrame, store: TableStore, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that keeps ``REGION_EXTREMES`` up to date, with one state row per region."""
    return REGION_EXTREMES.follow(compute_running_extremes(raw_df), store, trigger)
