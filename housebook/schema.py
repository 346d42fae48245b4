"""Column names and schemas of the building register at each pipeline stage."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The published table has the twelve register columns in order and never contains nulls.
PUBLISHED_SCHEMA = StructType(
    [
        StructField("house_id", IntegerType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("maintenance_year", StringType()),
        StructField("square", DoubleType()),
        StructField("population", IntegerType()),
        StructField("region", StringType()),
        StructField("locality_name", StringType()),
        StructField("address", StringType()),
        StructField("full_address", StringType()),
        StructField("communal_service_id", DoubleType()),
        StructField("description", StringType()),
    ]
)

REGISTER_COLUMNS = tuple(PUBLISHED_SCHEMA.fieldNames())

# A record missing any of these is incomplete.
REQUIRED_COLUMNS = ("maintenance_year", "square", "region", "full_address")

# Columns that downstream consumers of the published table store as unsigned integers.
UNSIGNED_COLUMNS = ("house_id", "population")

# The validated year that cleaning adds alongside the raw `maintenance_year`.
YEAR_COLUMN = "maintenance_year_int"

RAW_SCHEMA = StructType([StructField(name, StringType()) for name in REGISTER_COLUMNS])

CLEAN_SCHEMA = StructType(
    [*PUBLISHED_SCHEMA.fields, StructField(YEAR_COLUMN, IntegerType())]
)

EXPORTS_SCHEMA = StructType(
    [StructField("export_date", DateType()), *RAW_SCHEMA.fields]
)

CHANGES_SCHEMA = StructType(
    [
        StructField("change_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("change_kind", StringType()),
        *RAW_SCHEMA.fields,
    ]
)

DELIVERED_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampType()),
        StructField("content", BinaryType()),
    ]
)

TYPED_ADDRESSES_SCHEMA = StructType(
    [StructField("address_id", LongType()), RAW_SCHEMA["full_address"]]
)


def make_names_unique(names: Iterable[str]) -> list[str]:
    """Append '_' as needed to make each column name non-empty and unique, ignoring case."""
    unique_names = {"": ""}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())[1:]
