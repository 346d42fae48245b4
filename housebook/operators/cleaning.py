"""Clean raw register rows by dropping incomplete rows and parsing numeric columns."""

from collections.abc import Callable, Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.parsing import (
    is_positive,
    spaced_double,
    spaced_int,
    to_double,
    to_int,
    valid_year,
    year_or_default,
)
from housebook.schema import REQUIRED_COLUMNS, YEAR_COLUMN

PARSERS: dict[str, Callable[[Column], Column]] = {
    "house_id": to_int,
    "latitude": to_double,
    "longitude": to_double,
    "square": spaced_double,
    "population": spaced_int,
    "communal_service_id": to_double,
}


# These expressions are cached because nearly every job uses them and each takes many JVM calls.
@cache
def parsed(column: str) -> Column:
    """Parse a raw register column as a number, returning null if parsing fails."""
    return PARSERS[column](F.col(column))


@cache
def known_year() -> Column:
    """Return the year of a raw or clean row if it is valid, otherwise null."""
    return valid_year(F.col("maintenance_year"))


@cache
def counted_year() -> Column:
    """Return the year of a raw or clean row if it is valid, otherwise the default year."""
    return year_or_default(F.col("maintenance_year"))


@cache
def is_complete(required: tuple[str, ...] = REQUIRED_COLUMNS) -> Column:
    """Return whether all required columns are non-null. Blank or unparseable text is accepted."""
    return reduce(and_, (F.col(name).isNotNull() for name in required))


def drop_incomplete(
    raw: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    return raw.filter(is_complete(tuple(required)))


def count_complete(raw: DataFrame) -> DataFrame:
    """Return one row with the total and complete row counts, computed in a single scan."""
    return raw.agg(
        F.count("*").alias("raw_rows"), F.count_if(is_complete()).alias("clean_rows")
    )


def parse_numbers(raw: DataFrame) -> DataFrame:
    """Parse the numeric columns and add the validated year. Other columns pass through."""
    columns = {name: parsed(name) for name in PARSERS}
    return raw.withColumns({**columns, YEAR_COLUMN: counted_year()})


def clean(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows, then parse. Rows with an unparseable area are kept with a null area."""
    return parse_numbers(drop_incomplete(raw))


def filter_usable_area(houses: DataFrame) -> DataFrame:
    """Keep clean rows with a finite, positive area."""
    return houses.filter(is_positive(F.col("square")))


def count_distinct_values(raw: DataFrame, column: str, alias: str) -> DataFrame:
    """Return each distinct value of a raw column, named ``alias``, with its ``row_count``."""
    return raw.groupBy(F.col(column).alias(alias)).agg(F.count("*").alias("row_count"))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns so that the result is deterministic.

    A scan of the first column finds its upper bound, so only rows within it are fully parsed.
    """
    first_column = F.col(df.columns[0])
    first_rows = df.select(first_column).orderBy(first_column.asc_nulls_last()).take(n)
    if first_rows and (upper_bound := first_rows[-1][0]) is not None:
        df = df.filter(first_column <= upper_bound)
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(n)
