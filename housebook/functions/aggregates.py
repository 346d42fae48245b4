"""Aggregate expressions shared by several reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from housebook.functions.parsing import is_positive


def total_area() -> Column:
    """Sum the finite, positive areas, or return 0 if there are none."""
    area = F.col("square")
    return F.coalesce(F.sum(F.when(is_positive(area), area)), F.lit(0.0)).alias(
        "total_square"
    )


def total_population() -> Column:
    """Sum the positive resident counts, or return 0 if there are none."""
    return F.sum(F.greatest("population", F.lit(0))).alias("total_population")


def weighted_mode(value: Column, count: Column) -> Column:
    """Return the non-null value with the highest count, breaking ties by lowest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def weighted_mean(value: Column, count: Column) -> Column:
    """Return the mean of the non-null values, weighted by ``count``."""
    return F.sum(value * count) / F.sum(F.when(value.isNotNull(), count))


def weighted_median(value: Column, count: Column) -> Column:
    """Return the lower median (rank ceil(n/2)) of integer values, weighted by ``count``.

    Each group's histogram is collected into one array, so use this only for low-cardinality
    values such as years. Null values are ignored.
    """
    bins = F.collect_list(
        F.when(value.isNotNull(), F.struct(value.alias("v"), count.alias("n")))
    )
    median_rank = F.ceil(F.sum(F.when(value.isNotNull(), count)) / 2)

    def merge_bin(acc: Column, bin_: Column) -> Column:
        median = F.when(acc["ahead"] > 0, bin_["v"]).otherwise(acc["median"])
        return F.struct(
            (acc["ahead"] - bin_["n"]).alias("ahead"), median.alias("median")
        )

    initial_acc = F.struct(
        median_rank.alias("ahead"), F.lit(None).cast("int").alias("median")
    )
    return F.aggregate(F.sort_array(bins), initial_acc, merge_bin)["median"]
