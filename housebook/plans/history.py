"""Queries over the daily exports: archiving, diffs, drift detection and record history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.jobs import exports as jobs
from housebook.operators import exports as compare
from housebook.plans.inputs import read_daily_exports
from housebook.sources.scratch import new_scratch_path
from housebook.sources.store import TableStore


def _split_backlog_and_latest(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the exports into the backlog of earlier dates and the latest export."""
    export_date = F.col("export_date")
    latest_date = F.lit(exports.agg(F.max("export_date")).first()[0])
    return exports.filter(export_date < latest_date), exports.filter(
        export_date == latest_date
    )


def archive_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the cleaned exports by date, rerun the latest day, and return the archive."""
    exports = read_daily_exports(spark, data_dir)
    path = output_dir or new_scratch_path(spark, "archive")
    _, latest = _split_backlog_and_latest(exports)
    jobs.archive(exports, path)
    jobs.archive(latest, path)
    return jobs.read_archive(spark, path)


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buildings added, removed or changed between consecutive exports."""
    return compare.diff_exports(read_daily_exports(spark, data_dir))


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for regions whose row count or year validity fell since the previous export."""
    return compare.export_drift(read_daily_exports(spark, data_dir))


def house_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the backlog, then the latest export; return each record version's validity period."""
    store = TableStore(spark, output_dir)
    for exports in _split_backlog_and_latest(read_daily_exports(spark, data_dir)):
        jobs.merge_into_history(exports, store)
    return jobs.read_history(store)


def incremental_decade_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each new export to the stored decade report, tracking added and removed rows."""
    store = TableStore(spark, output_dir)
    jobs.extend_decade_report(read_daily_exports(spark, data_dir), store)
    return store.read(jobs.DECADE_FLOWS)


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate per-export and cumulative distinct addresses from one stored sketch per export."""
    store = TableStore(spark, output_dir)
    jobs.add_address_sketches(read_daily_exports(spark, data_dir), store)
    return compare.estimate_distinct_addresses(store.read(jobs.ADDRESS_SKETCHES))
