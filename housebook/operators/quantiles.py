"""Exact quantiles per group, computed by iterative histogram refinement instead of a full sort.

Each pass bins a group's values, keeps the bin containing the target rank, and subdivides it.
Only bin counts are shuffled, and the number of bins per group is bounded regardless of its row
count. It typically takes two or three passes.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from housebook.operators.joins import join_materialized
from housebook.sources.scratch import materialize

DEFAULT_NUM_BINS = 4096

# The value range is unknown on the first pass, so it uses log-scale bins at this resolution.
_INITIAL_BINS_PER_LOG_UNIT = 256


def _build_histogram(values: DataFrame, *keys: str) -> DataFrame:
    return values.groupBy(*keys, "_bin").agg(
        F.count("*").alias("_rows"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )


def _select_target_bin(histogram: DataFrame) -> DataFrame:
    """Keep the bin containing ``_position`` and make the position relative to that bin's start."""
    relative_position = F.col("_position") - F.col("_before")
    target_bins = histogram.withColumn("_position", relative_position).filter(
        F.col("_position").between(1, F.col("_rows"))
    )
    return materialize(target_bins.drop("_bin", "_before"))


def _group_window(*keys: str) -> WindowSpec:
    # Lead with a hash: Spark sorts fastest when the first key distinguishes most groups.
    return Window.partitionBy(F.xxhash64(*keys), *keys)


def _with_bin_offsets(histogram: DataFrame, *keys: str) -> DataFrame:
    cumulative_count = F.sum("_rows").over(_group_window(*keys).orderBy("_bin"))
    return histogram.withColumn("_before", cumulative_count - F.col("_rows"))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    num_bins: int = DEFAULT_NUM_BINS,
) -> DataFrame:
    """Return each group's ``group_count`` n and, for each quantile q, the value at rank ceil(qn).

    The keys must not be null and the values must be finite.
    """
    values = df.select(*keys, F.col(value_col).alias("_value"))
    x = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")

    initial_bin = F.floor(F.signum(x) * F.log1p(F.abs(x)) * _INITIAL_BINS_PER_LOG_UNIT)
    initial_histogram = _with_bin_offsets(
        _build_histogram(values.withColumn("_bin", initial_bin), *keys), *keys
    )
    with_group_count = initial_histogram.withColumn(
        "group_count", F.sum("_rows").over(_group_window(*keys))
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("_name"),
            F.ceil(F.col("group_count") * q.numerator / q.denominator).alias(
                "_position"
            ),
        )
        for name, q in quantiles.items()
    ]
    target_bins = _select_target_bin(
        with_group_count.select("*", F.inline(F.array(*target_ranks)))
    )

    refined_bin = F.when(F.col("_rows") <= num_bins, x).otherwise(
        F.floor((x - low) / (high - low) * num_bins)
    )
    resolved = [target_bins.filter(low == high)]
    while not (unresolved := target_bins.filter(low < high)).isEmpty():
        candidates = join_materialized(values, unresolved, keys).filter(
            x.between(low, high)
        )
        histogram = _build_histogram(
            candidates.withColumn("_bin", refined_bin),
            *keys,
            "_name",
            "group_count",
            "_position",
        )
        target_bins = _select_target_bin(_with_bin_offsets(histogram, *keys, "_name"))
        resolved.append(target_bins.filter(low == high))

    return (
        reduce(DataFrame.unionByName, resolved)
        .groupBy(*keys, "group_count")
        .agg(
            *(
                F.max(F.when(F.col("_name") == name, low)).alias(name)
                for name in quantiles
            )
        )
    )
