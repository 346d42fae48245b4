"""Infer a string column's data type from all of its values, and cast the values to that type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from housebook.functions.parsing import to_double

# Ordered from narrowest to widest. Each type can represent the values of all preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _type_rank(value: Column) -> Column:
    """Return the index of the narrowest type that fits the value, or null for null input."""
    as_bigint = F.when(value.rlike(r"\A[+-]?+[0-9]++\z"), value.try_cast("bigint"))
    return (
        F.when(as_bigint.between(-(2**31), 2**31 - 1), INFERRED_TYPES.index("int"))
        .when(as_bigint.isNotNull(), INFERRED_TYPES.index("bigint"))
        .when(to_double(value).isNotNull(), INFERRED_TYPES.index("double"))
        .when(value.isNotNull(), INFERRED_TYPES.index("string"))
    )


def infer_column_type(value: Column) -> Column:
    """Aggregate to the narrowest type that fits all values, or 'string' if all are null."""
    max_rank = F.coalesce(
        F.max(_type_rank(value)), F.lit(INFERRED_TYPES.index("string"))
    )
    return F.get(F.lit(list(INFERRED_TYPES)), max_rank).alias("data_type")


def cast_to_inferred_type(value: Column, data_type: str) -> Column:
    """Cast a string value to the type inferred for its column."""
    return to_double(value) if data_type == "double" else value.cast(data_type)
