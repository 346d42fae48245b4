"""Lenient parsing of the register's numeric strings.

Unparseable values become null and never fail a job, regardless of ``spark.sql.ansi.enabled``. A
failed cast throws an exception internally, so cheap checks reject common invalid values first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid year range for the register, and the default used for invalid years.
FIRST_VALID_YEAR = 1800
LAST_VALID_YEAR = 2025
DEFAULT_YEAR = 1900

_DECIMAL_PATTERN = (
    r"\A[\x00-\x20]*+([+-]?+)(?=\.?[0-9])([0-9]*+)\.[0-9]*+[\x00-\x20]*+\z"
)
_YEAR_PATTERN = r"\A[0-9]{4}\r?+\n?+\z"


def _may_be_number(text: Column) -> Column:
    """Return false for empty strings, decimal commas, non-ASCII dashes and words, and DEL.

    DEL is rejected because Spark's integer cast would trim it like whitespace.
    """
    return (text > "") & (text < "~") & ~text.contains(",") & ~text.contains("\x7f")


def to_double(text: Column) -> Column:
    """Parse a double, NaN or infinity. Padding is ignored; inner spaces and units yield null."""
    return F.when(_may_be_number(text), text.try_cast("double"))


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction: '12.7' yields 12 and '1e3' yields null."""
    truncated = F.when(
        text.contains("."), F.regexp_replace(text, _DECIMAL_PATTERN, r"$1\0$2")
    )
    return F.when(_may_be_number(text), truncated.otherwise(text).try_cast("int"))


def spaced_double(text: Column) -> Column:
    """Parse a double with ASCII spaces as thousands separators, such as '1 234.50'."""
    return to_double(F.replace(text, F.lit(" ")))


def spaced_int(text: Column) -> Column:
    """Parse an integer with ASCII spaces as thousands separators, such as '1 200'."""
    return to_int(F.replace(text, F.lit(" ")))


def valid_year(
    text: Column, first: int = FIRST_VALID_YEAR, last: int = LAST_VALID_YEAR
) -> Column:
    """Parse a four-digit year, returning null if it is malformed or out of range.

    One trailing line break is allowed; signs, padding and fractions are not.
    """
    # A four-byte string that parses to 1000 or more must consist of four digits.
    has_year_length = (F.octet_length(text) == 4) | text.rlike(_YEAR_PATTERN)
    year = F.when(has_year_length, text.try_cast("int"))
    return F.when(year.between(max(first, 1000), last), year)


def year_or_default(text: Column, default: int = DEFAULT_YEAR) -> Column:
    """Parse a year, falling back to ``default`` if it is missing or invalid."""
    return F.coalesce(valid_year(text), F.lit(default))


def floor_to_decade(year: Column, width: int = 10) -> Column:
    """Round the year down to a multiple of ``width``."""
    return (F.floor(year / width) * width).cast("int")


def is_positive(number: Column) -> Column:
    """Check that the number is finite and positive. NaN fails, as Spark sorts it above infinity."""
    return (number > 0) & (number < float("inf"))
