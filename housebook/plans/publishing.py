"""Transform, write and query the published table, from single steps to the full daily job."""

from collections.abc import Mapping
from dataclasses import asdict
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.jobs import merge, publish, refresh
from housebook.jobs.database_queries import load_and_ask
from housebook.jobs.publish import HOUSES
from housebook.operators import publishing
from housebook.plans.inputs import (
    read_change_feed,
    read_clean_rows,
    read_daily_exports,
    raw_rows,
)
from housebook.sources.database import load_table
from housebook.sources.datasets import table_path
from housebook.sources.jdbc import Database, opened_database
from housebook.sources.scratch import materialize
from housebook.sources.store import TableStore

# Default queries for the loaded table. Areas too large to sum make the mean infinite.
OVERVIEW_QUERIES = {
    "by_year": """
        SELECT maintenance_year, CAST(COUNT(*) AS BIGINT) AS building_count,
            CAST(COUNT(CASE WHEN square > 60 THEN 1 END) AS BIGINT) AS large_count,
            CAST(SUM(CAST(population AS BIGINT)) AS BIGINT) AS total_population,
            CASE WHEN MAX(square) >= 1.7976931348623157E308 THEN MAX(square) ELSE
                AVG(CASE WHEN square > 60 AND square < 1.7976931348623157E308 THEN square END)
            END AS avg_large_square
        FROM {table} GROUP BY maintenance_year""",
    "repeated_ids": """
        SELECT house_id, CAST(COUNT(*) AS BIGINT) AS building_count,
            CAST(COUNT(DISTINCT maintenance_year) AS BIGINT) AS year_count
        FROM {table} GROUP BY house_id HAVING COUNT(*) > 1""",
}


def publish_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the twelve published columns from the clean rows, with the validated year."""
    return publishing.select_published_columns(read_clean_rows(spark, data_dir))


def year_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the projected rows to buildings built from 1970 to 2025."""
    return publishing.filter_year_range(publish_projection(spark, data_dir))


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numbers with 0 and missing strings with '' in the year-filtered rows."""
    return publishing.fill_defaults(year_range_filter(spark, data_dir))


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the filled rows to the published schema; negative values are not yet rejected."""
    return publishing.cast_to_schema(fill_defaults(spark, data_dir))


def publish_houses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the published table with the buildings from 1970–2025 and read it back."""
    store = TableStore(spark, output_dir)
    publish.publish(raw_rows(spark, data_dir), store)
    return store.read(HOUSES)


def row_count_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return row counts per stage: read, kept, in year range, rejected and stored."""
    audit = publish.publish(raw_rows(spark, data_dir), TableStore(spark, output_dir))
    return spark.createDataFrame(pa.Table.from_pylist([asdict(audit)]))


def published_count(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, then count the stored rows using SQL."""
    return publish.stored_count(publish_houses(spark, data_dir, output_dir))


def published_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, then read five stored rows back as a spot check."""
    return publish.stored_sample(publish_houses(spark, data_dir, output_dir))


def area_threshold_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, then select the stored buildings above 60 m² using SQL."""
    return publish.area_above(publish_houses(spark, data_dir, output_dir))


def top_area_over_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish, then select the 25 smallest stored buildings above 60 m² using SQL."""
    return publish.top_by_area(publish_houses(spark, data_dir, output_dir))


def database_bulk_load(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = HOUSES,
) -> DataFrame:
    """Load the publishable buildings into a SQL database and read them back.

    If ``database`` is omitted, ``spark.housebook.database.url`` is used. If that is also unset,
    local mode falls back to an embedded database for the duration of the call.
    """
    houses = publishing.build_publishable_rows(read_clean_rows(spark, data_dir))
    with opened_database(spark, database) as db:
        stored = load_table(houses, db, table)
        return materialize(stored) if db.is_temporary else stored


def database_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
    table: str = HOUSES,
    statements: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a SQL database, run the named statements and return the union of their results.

    The default queries aggregate buildings by year and find duplicate ids. The database is
    resolved as in ``database_bulk_load``.
    """
    default_queries = {
        name: sql.format(table=table) for name, sql in OVERVIEW_QUERIES.items()
    }
    houses = publishing.build_publishable_rows(read_clean_rows(spark, data_dir))
    store = TableStore(spark, output_dir)
    results = load_and_ask(
        houses, statements or default_queries, store, database, table
    )
    labelled = (
        df.select(F.lit(name).alias("answer"), "*") for name, df in results.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled
    )
    if statements:
        return combined
    keys = "answer", "maintenance_year", "house_id"
    return combined.select(*keys, *combined.drop(*keys).columns)


def database_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
    table: str = HOUSES,
) -> DataFrame:
    """Run the daily job against a SQL database and return its row count, sample and smallest areas.

    The database is resolved as in ``database_bulk_load``.
    """
    store = TableStore(spark, output_dir)
    source = table_path(data_dir, "house_files")
    db_context = opened_database(spark, database)
    refresh.refresh(spark, source, store.root.path, "delivery", db_context, table)
    return store.read(refresh.DATABASE_ANSWERS)


def daily_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job on the delivered CSV files and return the published table."""
    store = TableStore(spark, output_dir)
    refresh.refresh(
        spark, table_path(data_dir, "house_files"), store.root.path, "delivery"
    )
    return store.read(HOUSES)


def refresh_latest_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the table with the latest export, without backfilling missed days.

    A new target is initialised from the earliest export to reproduce the first day's run.
    """
    store = TableStore(spark, output_dir)
    exports = read_daily_exports(spark, data_dir)
    if HOUSES not in store.current():
        refresh.publish_export(
            exports, exports.agg(F.min("export_date")).first()[0], store
        )
    refresh.publish_latest_export(exports, store)
    return store.read(HOUSES)


def merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change feed to the published table, publishing it first if it does not exist."""
    store = TableStore(spark, output_dir)
    if HOUSES not in store.current():
        publish.publish(raw_rows(spark, data_dir), store)
    merge.merge_changes(read_change_feed(spark, data_dir), store)
    return store.read(HOUSES)
