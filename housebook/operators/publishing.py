"""Transform clean rows into the typed, null-free rows of the published table."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from housebook.operators.cleaning import counted_year, is_complete, parsed
from housebook.schema import (
    PUBLISHED_SCHEMA,
    REGISTER_COLUMNS,
    UNSIGNED_COLUMNS,
    YEAR_COLUMN,
)

# Inclusive range of construction years to publish.
FIRST_PUBLISHED_YEAR = 1970
LAST_PUBLISHED_YEAR = 2025

# Area report on the published table: area threshold in square metres, and how many buildings to list.
AREA_THRESHOLD = 60.0
TOP_BY_AREA = 25


def select_published_columns(houses: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, then the twelve register columns, using the validated year."""
    validated = houses.withColumn("maintenance_year", F.col(YEAR_COLUMN))
    return validated.select(*extra_cols, *REGISTER_COLUMNS)


def filter_year_range(
    df: DataFrame,
    first_year: int = FIRST_PUBLISHED_YEAR,
    last_year: int = LAST_PUBLISHED_YEAR,
) -> DataFrame:
    """Keep the projected rows whose construction year is within the inclusive range."""
    return df.filter(F.col("maintenance_year").between(first_year, last_year))


def fill_defaults(
    df: DataFrame, numeric_default: float = 0, string_default: str = ""
) -> DataFrame:
    """Fill null and NaN numbers with ``numeric_default``, and null strings with ``string_default``."""
    return df.fillna(numeric_default).fillna(string_default)


def cast_to_schema(df: DataFrame, schema: StructType = PUBLISHED_SCHEMA) -> DataFrame:
    """Cast each column in ``schema`` to its declared type."""
    mismatched_fields = [
        field for field in schema if df.schema[field.name].dataType != field.dataType
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
    )


def shape(houses: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter clean rows to the published years and conform them to the published schema."""
    return cast_to_schema(
        fill_defaults(filter_year_range(select_published_columns(houses, *extra_cols)))
    )


@cache
def is_rejected() -> Column:
    """Return whether a conformed row has a negative value in a column consumers read as unsigned."""
    return reduce(or_, (F.col(name) < 0 for name in UNSIGNED_COLUMNS))


def build_publishable_rows(houses: DataFrame) -> DataFrame:
    """Convert clean rows to the rows stored in the published table, dropping rejected ones."""
    return shape(houses).filter(~is_rejected())


@cache
def raw_year_is_published() -> Column:
    """Return whether a raw row's year is valid and within the published range; never null."""
    return counted_year().between(FIRST_PUBLISHED_YEAR, LAST_PUBLISHED_YEAR)


@cache
def raw_has_negative_value() -> Column:
    """Return whether a raw row parses to a negative value in an unsigned column; never null."""
    return F.least(F.lit(0), *map(parsed, UNSIGNED_COLUMNS)) < 0


def stage_conditions() -> dict[str, Column]:
    """Map each stage before the published table to the predicate for raw rows that reach it."""
    in_range = is_complete() & raw_year_is_published()
    return {
        "raw_rows": F.lit(True),
        "clean_rows": is_complete(),
        "in_range_rows": in_range,
        "rejected_rows": in_range & raw_has_negative_value(),
    }


def count_stages(raw_df: DataFrame) -> DataFrame:
    """Count the raw rows that reach each stage before publishing, as one row from a single scan."""
    return raw_df.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in stage_conditions().items()
        )
    )
