"""Repair malformed but unambiguous numeric strings that cleaning turns into null.

Repairs are suggested to the data owners and applied in the corrected register, never in cleaning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from housebook.functions.parsing import to_double, valid_year

# Spaces, tabs and no-break spaces, which occur as thousands separators and padding.
_SPACES_PATTERN = r"[ \t\xA0\u202F]++"

# Optional qualifiers before a number, units after it, and year suffixes.
_QUALIFIERS = "около|примерно|~"
_UNITS = r"м²|м2|кв\.?м\.?|чел\.?"
_YEAR_SUFFIX = r"[.,]0++|г\.?|год|гг\.?"


def _lowercase_and_remove_spaces(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, _SPACES_PATTERN, ""))


def repaired_number(text: Column) -> Column:
    """Parse a number, allowing extra spaces, a decimal comma, a unit or a qualifier like 'около'.

    A comma followed by exactly three digits could be a thousands separator, so it yields null.
    """
    fraction_pattern = r"\.[0-9]++|,(?![0-9]{3}(?![0-9]))[0-9]++"
    pattern = (
        rf"\A(?:{_QUALIFIERS})?+(-?[0-9]++(?:{fraction_pattern})?+)(?:{_UNITS})?+\z"
    )
    return to_double(
        F.translate(
            F.regexp_extract(_lowercase_and_remove_spaces(text), pattern, 1), ",", "."
        )
    )


def repaired_count(text: Column) -> Column:
    """Truncate ``repaired_number`` to a 32-bit integer, or return null on overflow."""
    number = repaired_number(text)
    return F.when(F.abs(number) < 2**31, number.try_cast("int"))


def repaired_year(text: Column) -> Column:
    """Parse a valid year, allowing spaces, a plus sign, '.0' or 'г.'. Ranges yield the end year."""
    pattern = rf"\A\+?(?:[0-9]{{4}}[-–—/])?([0-9]{{4}})(?:{_YEAR_SUFFIX})?\z"
    return valid_year(F.regexp_extract(_lowercase_and_remove_spaces(text), pattern, 1))
