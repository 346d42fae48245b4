"""Floor area distribution: ranks, quantiles, outliers and the largest buildings."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housebook.operators.cleaning import filter_usable_area
from housebook.operators.joins import join_lookup
from housebook.operators.ordering import with_cumulative_counts, top_per_group
from housebook.operators.publishing import AREA_THRESHOLD, TOP_BY_AREA
from housebook.operators.quantiles import exact_quantiles
from housebook.sources.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95, 99)


def _select_usable_areas(houses: DataFrame) -> DataFrame:
    return filter_usable_area(houses).select(
        "region", "house_id", "full_address", "square"
    )


def get_largest_per_region(
    published: DataFrame, threshold: float = AREA_THRESHOLD, k: int = TOP_BY_AREA
) -> DataFrame:
    """Return the ``k`` largest published buildings above the area threshold in each region."""
    order = [F.desc("square"), F.col("house_id"), F.col("full_address")]
    largest = top_per_group(
        published.filter(F.col("square") > threshold), ["region"], order, k
    )
    return largest.select("region", "place", "house_id", "square", "full_address")


def rank_by_area(houses: DataFrame) -> DataFrame:
    """Rank buildings with a usable area by that area, within their region and overall.

    Ranks are computed once per distinct area and joined back to avoid sorting the buildings.
    """
    areas = _select_usable_areas(houses)
    # Clean rows always have a region, so a null region identifies the register-wide grouping set.
    area_counts = areas.groupingSets(
        [["region", "square"], ["square"]], "region", "square"
    ).count()
    cumulative_counts = materialize(
        with_cumulative_counts(area_counts, ["region"], "square")
    )
    rank = F.col("group_count") - F.col("count_up_to") + 1
    overall_ranks = cumulative_counts.filter(F.col("region").isNull()).select(
        "square", rank.alias("overall_rank")
    )
    region_ranks = cumulative_counts.filter(F.col("region").isNotNull()).select(
        "region",
        "square",
        rank.alias("region_rank"),
        (F.col("count_up_to") / F.col("group_count")).alias("region_percentile"),
    )
    ranked = join_lookup(
        areas, region_ranks.join(overall_ranks, "square"), ["region", "square"]
    )
    return ranked.select(
        *areas.columns, "region_rank", "overall_rank", "region_percentile"
    )


def area_outliers(houses: DataFrame, min_buildings: int = 20) -> DataFrame:
    """Return buildings more than two interquartile ranges (IQR) outside their region's quartiles.

    The IQR is computed on a log scale, which suits areas: the bounds are q1 / r and q3 * r, where
    r = (q3 / q1) ** 2.
    """
    areas = _select_usable_areas(houses)
    quartiles = exact_quantiles(
        areas, ["region"], "square", {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    eligible_quartiles = quartiles.filter(F.col("group_count") >= min_buildings).drop(
        "group_count"
    )
    square = F.col("square")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_factor = F.pow(q3 / q1, 2)
    side = F.when(square > q3 * fence_factor, "high").when(
        square < q1 / fence_factor, "low"
    )
    return (
        join_lookup(areas, eligible_quartiles, ["region"])
        .withColumn("side", side)
        .dropna(subset="side")
    )


def compute_area_quantiles(
    houses: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2500
) -> DataFrame:
    """Compute approximate percentiles of usable areas per region, with rank error 1 / accuracy."""
    estimates = F.percentile_approx("square", [p / 100 for p in percentiles], accuracy)
    region_stats = (
        filter_usable_area(houses)
        .groupBy("region")
        .agg(
            F.count("*").alias("measured_count"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("areas"),
        )
    )
    exploded = region_stats.select(
        "region", "measured_count", F.explode("areas").alias("percentile", "square")
    )
    return exploded.select("region", "percentile", "measured_count", "square")
