"""Readers for the input tables in a data folder, each a Parquet file or folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from housebook import schema

SCHEMAS = {
    "houses_raw": schema.RAW_SCHEMA,
    "house_files": schema.DELIVERED_FILES_SCHEMA,
    "house_exports": schema.EXPORTS_SCHEMA,
    "house_changes": schema.CHANGES_SCHEMA,
    "house_addresses": schema.TYPED_ADDRESSES_SCHEMA,
}

DEFAULT_BATCH_BYTES = 16 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema and column order."""
    table_schema = SCHEMAS[table]
    df = spark.read.schema(table_schema).parquet(table_path(data_dir, table))
    # Spark moves partition columns to the end, so restore the declared order.
    return (
        df
        if df.columns == table_schema.fieldNames()
        else df.select(table_schema.fieldNames())
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream, with about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark skips files more than a week older than the latest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file stream source accepts a single file only through a glob pattern.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
