"""Sorting and ranking that stay distributed under data skew.

A window partitioned by group sends the whole group to one task. These operators range-partition
the rows instead, so a large group spans many ranges. Windows run within each range, and one summary
row per range carries running totals and preceding rows across range boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from housebook.sources.scratch import materialize

_RANGE_ID_COLUMN = "_slice"


def sort_skew_safe(df: DataFrame, *order_by: str) -> DataFrame:
    """Sort globally, allowing rows with the same sort key to span several partitions.

    The input partition ID is the tiebreaker. Unlike a random salt, it is stable across task retries.
    """
    with_partition_id = df.withColumn("_origin", F.spark_partition_id())
    return with_partition_id.orderBy(*order_by, "_origin").drop("_origin")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit within
    each input partition before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def _assign_range_ids(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition and add range IDs, materializing them because the boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )


def _join_range_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to the summary for its group and range, using null-safe key equality."""
    join_keys = [*keys, _RANGE_ID_COLUMN]
    renamed = summary.withColumnsRenamed({name: f"_of_{name}" for name in join_keys})
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_of_{name}")) for name in join_keys
    ]
    return df.join(renamed, join_conditions).drop(
        *(f"_of_{name}" for name in join_keys)
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative counts to a histogram that has one ``count`` row per group and value.

    Adds ``count_up_to``, the number of rows in the group at or below this value, and ``group_count``.
    """
    partitioned = _assign_range_ids(counts, *keys, value_col)
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, _RANGE_ID_COLUMN)
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            _RANGE_ID_COLUMN,
            (
                F.sum("count").over(group_window.orderBy(_RANGE_ID_COLUMN))
                - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("group_count"),
        )
    )
    local_count = F.sum("count").over(
        Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(value_col)
    )
    with_offsets = _join_range_summary(
        partitioned.withColumn("count_up_to", local_count), offsets, keys
    )
    cumulative_count = F.col("count_up_to") + F.col("_offset")
    return with_offsets.withColumn("count_up_to", cumulative_count).drop(
        _RANGE_ID_COLUMN, "_offset"
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of ``order_by`` and ``value_cols`` from the group's preceding row.

    It is null for the first row of a group. ``order_by`` must be unique within a group.
    """
    partitioned = _assign_range_ids(df, *keys, *order_by)
    row_struct = F.struct(*order_by, *value_cols)
    previous_range_last = F.lag(F.max(row_struct)).over(
        Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    )
    boundaries = partitioned.groupBy(*keys, _RANGE_ID_COLUMN).agg(
        previous_range_last.alias("_last_before")
    )
    local_lag = F.lag(row_struct).over(
        Window.partitionBy(*keys, _RANGE_ID_COLUMN).orderBy(*order_by)
    )
    with_boundaries = _join_range_summary(
        partitioned.withColumn("previous", local_lag), boundaries, keys
    )
    previous = F.coalesce("previous", "_last_before")
    return with_boundaries.withColumn("previous", previous).drop(
        _RANGE_ID_COLUMN, "_last_before"
    )
