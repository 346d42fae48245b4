"""Deterministic shuffling and sharding based on row numbers.

Rows are numbered from 0 in ID order, and a keyed Feistel network permutes the numbers. Its domain
is a rectangle slightly larger than the row count; an out-of-range result is re-encrypted until it
is in range ("cycle walking": Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
Shard and slot are then derived by integer division, without sorting by shard. Everything is a
Spark SQL expression.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.llm.rows import with_row_numbers
from housebook.operators.joins import unique_column_name

SHARDS = 16

# Each double round updates the left half from the right, then the right half from the left.
_DOUBLE_ROUNDS = 4


def _integer_divide(dividend: Column, divisor: int) -> Column:
    """Divide using integer arithmetic, which stays exact beyond the precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def permute_index(index: Column, total: int, seed: int = 0) -> Column:
    """Map ``index`` to its position in a seeded permutation of 0 to ``total`` - 1."""
    height = isqrt(max(total - 1, 0)) + 1
    width = max(-(-total // height), 1)

    def double_round(value: Column, step: Column) -> Column:
        left = _integer_divide(value, width)
        right = value % width
        left = (
            left + F.pmod(F.xxhash64(F.lit(seed), 2 * step, right), height)
        ) % height
        right = (
            right + F.pmod(F.xxhash64(F.lit(seed), 2 * step + 1, left), width)
        ) % width
        return left * width + right

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_DOUBLE_ROUNDS)), value, double_round
        )

    def cycle_walk(value: Column) -> Column:
        # A walk visits each out-of-range value at most once. There are fewer than sqrt(total) such
        # values, which also bounds the number of rows that need cycle walking.
        steps = F.sequence(F.lit(0), F.lit(height * width - total))
        in_range_value = F.aggregate(
            steps,
            value,
            lambda acc, _: F.when(acc < total, acc).otherwise(encrypt(acc)),
        )
        return F.when(value < total, value).otherwise(in_range_value)

    return F.transform(F.array(encrypt(index.cast("long"))), cycle_walk)[0]


def assign_shards(
    df: DataFrame,
    shards: int = SHARDS,
    seed: int = 0,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard``, its ``slot`` within the shard, and its global ``position``.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result depends only
    on the seed and the ``order_by`` values, not on partitioning. Nulls are numbered first. Positions
    are unique: rows that tie on ``order_by`` get the same set of positions on every run, in
    arbitrary order. Document text is never inspected, and empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name(df, "_number")
    numbered_df = with_row_numbers(df, [F.col(name) for name in order_by], index_col)
    permuted_df = numbered_df.withColumn(
        "position", permute_index(F.col(index_col), numbered_df.count(), seed)
    )
    position = F.col("position")
    shard_cols = {
        "shard": (position % shards).cast("int"),
        "slot": _integer_divide(position, shards),
    }
    return permuted_df.withColumns(shard_cols).drop(index_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new directory, with file names in slot order.

    Slot ranges are written in parallel, so a shard does not have to go through a single task.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
