"""Named streaming queries: each processes the available input files and returns its result table.

When rerun with the same ``output_dir``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from housebook.jobs.publish import HOUSES
from housebook.sources.datasets import read_table, stream_table
from housebook.sources.store import TableStore
from housebook.streaming import arrivals, corrections


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the buildings from each incoming CSV file to the published table exactly once."""
    store = TableStore(spark, output_dir)
    arrivals.ingest_files(
        stream_table(spark, data_dir, "house_files"), store
    ).awaitTermination()
    return store.read(HOUSES)


def stream_region_extremes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each region's smallest and largest building as an export is ingested."""
    store = TableStore(spark, output_dir)
    arrivals.track_extremes(
        stream_table(spark, data_dir, "houses_raw"), store
    ).awaitTermination()
    return arrivals.REGION_EXTREMES.read(store.current())


def stream_clean_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, validate and parse the change feed, and route each change by its outcome."""
    store = TableStore(spark, output_dir)
    changes = stream_table(spark, data_dir, "house_changes")
    corrections.clean_changes(changes, store).awaitTermination()
    return corrections.read_clean_changes(store)


def stream_current_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record of every changed building, excluding deleted ones."""
    store = TableStore(spark, output_dir)
    changes = stream_table(spark, data_dir, "house_changes")
    corrections.track_current_houses(changes, store).awaitTermination()
    return corrections.read_current_houses(store)


def stream_decade_histogram(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the decade histogram as buildings are updated or deleted."""
    store = TableStore(spark, output_dir)
    changes = stream_table(spark, data_dir, "house_changes")
    raw = read_table(spark, data_dir, "houses_raw")
    corrections.track_decades(raw, changes, store).awaitTermination()
    return store.read(corrections.DECADE_REPORT)


def stream_hourly_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the feed's changes, deletes, bad records and late arrivals by event-time hour."""
    store = TableStore(spark, output_dir)
    changes = stream_table(spark, data_dir, "house_changes")
    corrections.monitor_quality(changes, store).awaitTermination()
    return corrections.HOURLY_QUALITY.read(store.current())


def stream_area_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on changes that at least double or halve a building's area."""
    store = TableStore(spark, output_dir)
    changes = stream_table(spark, data_dir, "house_changes")
    corrections.alert_area_jumps(changes, store).awaitTermination()
    return corrections.AREA_JUMPS.read(store.current())
