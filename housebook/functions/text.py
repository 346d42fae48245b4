"""Text normalization for matching differently spelled names and addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, CR, LF and the no-break space.
_WHITESPACE = r"[ \t\r\n\xA0]"


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(rf"\A{_WHITESPACE}*+\z")


def normalize_name(text: Column) -> Column:
    """Lowercase, replace ё with е, and trim and collapse whitespace."""
    lowered = F.replace(F.lower(text), F.lit("ё"), F.lit("е"))
    return F.trim(F.regexp_replace(lowered, f"{_WHITESPACE}++", " "))


def address_key(text: Column) -> Column:
    """Build a match key: lowercase, collapse non-alphanumeric runs to one space, and trim."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]++", " "))


def extract_digit_sequences(text: Column) -> Column:
    """Return the text's digit sequences in order, separated by spaces."""
    return F.trim(F.regexp_replace(text, r"\P{Nd}++", " "))


def mask_numbers(text: Column) -> Column:
    """Replace each digit sequence with a single 0."""
    return F.regexp_replace(text, r"\p{Nd}++", "0")
