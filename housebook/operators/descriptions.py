"""Extract typed building attributes from labelled values in free-text descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab and the no-break space.
_WHITESPACE_CHARS = " \t\xa0"


def _extract_after_label(label: str, value_pattern: str) -> Column:
    """Extract the group captured after the label's first occurrence, or null if it is empty.

    ``value_pattern`` must also match the empty string, so that the regex never falls through to a
    later occurrence of the label.
    """
    pattern = rf"(?iu)(?:\A|\P{{L}}){label}[{_WHITESPACE_CHARS}]*+{value_pattern}"
    return F.nullif(F.regexp_extract("description", pattern, 1), F.lit(""))


def extract_description_attributes(houses: DataFrame) -> DataFrame:
    """Extract ``floors``, ``entrances``, ``walls`` and ``estate``; unparseable values are null.

    Labels are case-insensitive and do not match as the suffix of a longer word. The wall material
    ends at the next full stop, comma or line break, and the estate name must be double-quoted.
    """
    number_pattern = "([0-9]*+)"
    walls = F.btrim(
        F.lower(_extract_after_label("стены:", r"([^.,\r\n]*+)")),
        F.lit(_WHITESPACE_CHARS),
    )
    return houses.select(
        "house_id",
        "full_address",
        _extract_after_label("этажей:", number_pattern).try_cast("int").alias("floors"),
        _extract_after_label("подъездов:", number_pattern)
        .try_cast("int")
        .alias("entrances"),
        walls.alias("walls"),
        _extract_after_label("ЖК", '(?:"([^"]*+)")?').alias("estate"),
    )
