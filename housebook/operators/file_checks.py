"""Validate delivered CSV files before their rows are loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.inference import infer_column_type
from housebook.operators.joins import join_lookup
from housebook.schema import REGISTER_COLUMNS, REQUIRED_COLUMNS
from housebook.sources.csv_tables import explode_cells
from housebook.sources.deliveries import byte_order, is_readable, parse_once


def infer_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each header column in each readable file."""

    def infer_from_chunks(chunks: DataFrame) -> DataFrame:
        group_keys = (
            "file_id",
            (F.col("index") + 1).alias("column_position"),
            "column_name",
        )
        cells = explode_cells(chunks.filter(is_readable()))
        return cells.groupBy(*group_keys).agg(infer_column_type(F.col("value")))

    return parse_once(
        files.sparkSession, files.select("file_id", "content"), infer_from_chunks
    )


def _collect_file_metadata(files: DataFrame) -> DataFrame:
    """Materialize each file's byte-level metadata and, if readable, header and record statistics."""

    def count_records(width_predicate: Callable[[Column], Column]) -> Column:
        match_count = F.size(
            F.filter("records", lambda record: width_predicate(F.size(record)))
        )
        return F.sum(F.when(is_readable(), match_count).otherwise(0))

    def aggregate_metadata(chunks: DataFrame) -> DataFrame:
        missing_columns = F.when(
            is_readable(), F.array_except(F.lit(sorted(REGISTER_COLUMNS)), "header")
        )
        return chunks.groupBy(
            *annotated_files.drop("content").columns, missing_columns.alias("absent")
        ).agg(
            count_records(lambda _: F.lit(True)).alias("record_count"),
            count_records(lambda width: width < F.size("header")).alias(
                "short_records"
            ),
            count_records(lambda width: width > F.size("header")).alias("long_records"),
        )

    annotated_files = files.select(
        "file_id",
        byte_order(F.col("content")).alias("byte_order"),
        (F.octet_length("content") == 0).alias("is_empty"),
        F.sha2("content", 256).alias("digest"),
        "content",
    )
    return parse_once(files.sparkSession, annotated_files, aggregate_metadata)


def _flag_duplicate_files(metadata: DataFrame) -> DataFrame:
    """Add ``copy_of``: the lowest file id with the same digest, or null for the original file."""
    id_ranges = metadata.groupBy("digest").agg(
        F.min("file_id").alias("first"), F.max("file_id").alias("last")
    )
    duplicate_digests = id_ranges.filter(F.col("first") < F.col("last"))
    return join_lookup(metadata, duplicate_digests, ["digest"], "left").withColumn(
        "copy_of", F.nullif("first", "file_id")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's byte order, status, record counts, missing columns and earlier duplicate."""
    status = (
        F.when(F.col("is_empty"), "empty")
        .when(F.col("absent").isNull(), "unreadable")
        .when(
            F.arrays_overlap("absent", F.lit(list(REQUIRED_COLUMNS))),
            "missing_required",
        )
        .otherwise("ok")
    )
    count_cols = ["record_count", "short_records", "long_records"]
    return _flag_duplicate_files(_collect_file_metadata(files)).select(
        "file_id",
        "byte_order",
        status.alias("status"),
        *count_cols,
        F.array_join("absent", ",").alias("missing_columns"),
        "copy_of",
    )
