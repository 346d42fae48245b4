"""Skew-tolerant joins between a large table and a lookup table with one or a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from housebook.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024**2
MAX_KEY_RANGES = 64

_KEY_BUCKETS = 4096
_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no existing column, ignoring case."""
    existing_names = {col_name.lower() for col_name in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def estimate_size_in_memory(df: DataFrame) -> int:
    """Estimate an upper bound, in bytes, on the hash table size of a DataFrame with a flat schema."""
    fields = df.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError("only tables without nested columns can be measured")
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(fields)).cast("long")
    for field in fields:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def shuffle_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join that lets Spark split skewed keys. The join key types must match."""
    # Spark skips skew handling if a later step could reuse the join's partitioning. Joining on a
    # hash column that is then dropped prevents that reuse. The hash also sorts faster than strings.
    hash_col = unique_column_name(lookup, unique_column_name(rows, "_hash"))
    left, right = (df.withColumn(hash_col, F.xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right.hint("merge"), [hash_col, *keys], how).drop(hash_col)


def join_materialized(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table while avoiding data skew.

    The strategy depends on the lookup's estimated size. A small lookup is broadcast, so ``rows`` is
    not shuffled. A large one uses a shuffle join, where adaptive query execution splits skewed
    keys. The join keys must have the same types on both sides.
    """
    if estimate_size_in_memory(lookup) <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return shuffle_join(rows, lookup, keys, how)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup`` and join it to ``rows`` with ``join_materialized``.

    Materializing allows the lookup's size to be estimated. It also enables skew handling, which
    Spark applies only when neither side of a join comes directly from an aggregation.
    """
    return join_materialized(rows, materialize(lookup), keys, how)


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions into a balanced OR tree, which Parquet evaluates without deep recursion."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])


def filter_by_key_ranges(
    df: DataFrame, keys: DataFrame, key_col: str, max_ranges: int = MAX_KEY_RANGES
) -> DataFrame:
    """Filter ``df`` to at most ``max_ranges`` ranges covering all ``keys``, which are 32-bit integers.

    The ranges exclude the widest gaps between keys and are pushed down to the Parquet scan. If the
    table is sorted by key, only the pages around the keys are read.
    """
    key_value = F.col(key_col).cast("long")
    min_key, max_key = keys.agg(F.min(key_value), F.max(key_value)).first()
    if min_key is None:
        return df.limit(0)
    bucket = F.floor((key_value - min_key) / ((max_key - min_key) // _KEY_BUCKETS + 1))
    bucket_bounds = (
        keys.filter(key_value.isNotNull())
        .groupBy(bucket)
        .agg(F.min(key_col), F.max(key_col))
    )
    spans = sorted(row[1:] for row in bucket_bounds.collect())
    widest_gaps = sorted(
        zip(spans, spans[1:]), key=lambda pair: pair[0][1] - pair[1][0]
    )[: max_ranges - 1]
    starts = sorted([min_key, *(next_span[0] for _, next_span in widest_gaps)])
    ends = sorted([max_key, *(prev_span[1] for prev_span, _ in widest_gaps)])
    return df.filter(
        _any_of([F.col(key_col).between(*span) for span in zip(starts, ends)])
    )
