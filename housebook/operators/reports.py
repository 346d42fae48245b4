"""The five daily reports: years, top regions, top localities, area extremes and decades.

Each report aggregates counts or bounds per group, then post-processes that small result. The two
steps are separate functions so that ``build_daily_reports`` can run all aggregations in one scan.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housebook.functions.aggregates import weighted_mean, weighted_median
from housebook.functions.parsing import floor_to_decade
from housebook.operators.joins import join_materialized
from housebook.operators.ordering import sort_skew_safe
from housebook.schema import YEAR_COLUMN
from housebook.session import get_shuffle_partitions
from housebook.sources.scratch import materialize

TOP_GROUPS = 10
AREA_REPORT = "region_area_extremes"

# Tied buildings per block on each side of the area report join; sized to keep each task cheap.
TIES_PER_BLOCK = 1000


def count_by(houses: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the ``building_count`` of each group; null keys form their own group."""
    return houses.groupBy(*keys).agg(F.count("*").alias("building_count"))


def year_stats(year_counts: DataFrame) -> DataFrame:
    """Compute the mean and median year from per-year counts. The median is not interpolated."""
    year = F.col(YEAR_COLUMN)
    count = F.col("building_count")
    return year_counts.agg(
        F.coalesce(F.sum(count), F.lit(0)).alias("building_count"),
        weighted_mean(year, count).alias("avg_year"),
        F.bround(weighted_mean(year, count)).cast("int").alias("avg_year_rounded"),
        weighted_median(year, count).alias("median_year"),
    )


def count_by_decade(year_counts: DataFrame) -> DataFrame:
    """Roll up per-year building counts by decade, in ascending order."""
    by_decade = year_counts.groupBy(floor_to_decade(F.col(YEAR_COLUMN)).alias("decade"))
    return by_decade.agg(F.sum("building_count").alias("building_count")).orderBy(
        "decade"
    )


def get_top_groups(counts: DataFrame, key: str, k: int = TOP_GROUPS) -> DataFrame:
    """Return the ``k`` largest groups ranked in ``place``; ties sort by ascending key, nulls last."""
    sort_key = F.struct(
        -F.col("building_count"),
        F.col(key).isNull(),
        F.col(key),
        F.col("building_count"),
    )
    top_groups = counts.select(sort_key.alias("group")).orderBy("group").limit(k)
    ranked = top_groups.select(F.posexplode(F.sort_array(F.collect_list("group"))))
    return ranked.select(
        (F.col("pos") + 1).alias("place"), f"col.{key}", "col.building_count"
    )


def _area_aggregates() -> list[Column]:
    return [
        F.count("*").alias("building_count"),
        F.count("square").alias("measured_count"),
        F.min("square").alias("min_square"),
        F.max("square").alias("max_square"),
    ]


def compute_area_bounds(houses: DataFrame) -> DataFrame:
    """Compute the minimum and maximum area per region. Nulls are ignored; NaN sorts highest."""
    return houses.groupBy("region").agg(*_area_aggregates())


def _filter_at_bounds(houses: DataFrame, materialized_bounds: DataFrame) -> DataFrame:
    bounds = materialized_bounds.select("region", "min_square", "max_square")
    candidates = join_materialized(
        houses.select("region", "full_address", "square"), bounds, ["region"]
    )
    flagged = candidates.select(
        "region",
        "full_address",
        "square",
        (F.col("square") == F.col("min_square")).alias("is_min"),
        (F.col("square") == F.col("max_square")).alias("is_max"),
    )
    return flagged.filter(F.col("is_min") | F.col("is_max"))


def find_extreme_houses(houses: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return buildings at their region's minimum or maximum area, flagged ``is_min``/``is_max``."""
    return materialize(_filter_at_bounds(houses, materialize(bounds)))


def get_houses_at_bound(extremes: DataFrame, bound: str) -> DataFrame:
    """Return the buildings at ``bound`` ('min' or 'max'), sorted by ascending area."""
    area_col = f"{bound}_square"
    at_bound = extremes.filter(F.col(f"is_{bound}"))
    return sort_skew_safe(
        at_bound.select("region", "full_address", F.col("square").alias(area_col)),
        area_col,
    )


def _select_report_side(extremes: DataFrame, bound: str) -> DataFrame:
    """Select one side of the area report join: the buildings at ``bound`` ('min' or 'max')."""
    return extremes.filter(F.col(f"is_{bound}")).select(
        "region",
        F.col("square").alias(f"{bound}_square"),
        F.col("full_address").alias(f"{bound}_square_address"),
    )


def build_pairing_sql(spark: SparkSession) -> str:
    """Build the area report query over ``{rows}``, a materialized table of extreme buildings.

    Each side's ties are salted into blocks, so each pair of blocks can be joined in its own task.
    The rows are read from files, so a retried task assigns them the same IDs.
    """
    join_keys = "region, min_block, max_block"
    salted_sql = "SELECT *, xxhash64(monotonically_increasing_id()) AS salt FROM {rows}"

    def build_side_sql(bound: str, other_bound: str) -> str:
        return f"""SELECT /*+ REPARTITION({get_shuffle_partitions(spark)}, {join_keys}) */
            region, square AS {bound}_square, full_address AS {bound}_square_address,
            pmod(salt, {bound}_blocks) AS {bound}_block,
            explode(sequence(0, {other_bound}_blocks - 1)) AS {other_bound}_block
            FROM ({salted_sql}) JOIN blocks USING (region) WHERE is_{bound}"""

    return f"""WITH blocks AS (
            SELECT region, ceil(count_if(is_min) / {TIES_PER_BLOCK}) AS min_blocks,
                ceil(count_if(is_max) / {TIES_PER_BLOCK}) AS max_blocks
            FROM {{rows}} GROUP BY region
        ), smallest AS ({build_side_sql("min", "max")}), largest AS ({build_side_sql("max", "min")})
        SELECT /*+ MERGE(largest) */
            region, min_square, min_square_address, max_square, max_square_address
        FROM smallest JOIN largest USING ({join_keys})"""


def pair_extremes(extremes: DataFrame) -> DataFrame:
    """Cross join each region's smallest buildings with its largest: m and n ties give m * n rows.

    The report needs the full product, so its size is computed first. A small product uses a plain
    join. A large one uses a salted join, so a region with many ties is written by many tasks.
    """
    tie_counts = extremes.groupBy("region").agg(
        F.count_if("is_min").alias("min_ties"), F.count_if("is_max").alias("max_ties")
    )
    pair_count = (
        tie_counts.agg(
            F.sum(F.col("min_ties").cast("double") * F.col("max_ties"))
        ).first()[0]
        or 0
    )
    if pair_count <= TIES_PER_BLOCK**2:
        return _select_report_side(extremes, "min").join(
            _select_report_side(extremes, "max"), "region"
        )
    return extremes.sparkSession.sql(
        build_pairing_sql(extremes.sparkSession), rows=extremes
    )


@dataclass(frozen=True)
class DailyReports:
    """The four count-based reports, plus the extreme buildings used to build the area report."""

    counts: dict[str, DataFrame]
    extremes: DataFrame

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All five reports, keyed by name."""
        return {**self.counts, AREA_REPORT: pair_extremes(materialize(self.extremes))}

    def as_one_table(self) -> DataFrame:
        """Union all reports in long format: ``report``, ``label``, ``full_address``, ``figure``."""

        def to_long_format(
            df: DataFrame, report: str, label_col: str, value_col: str
        ) -> DataFrame:
            address = (
                F.col("full_address") if "full_address" in df.columns else F.lit(None)
            )
            return df.select(
                F.lit(report).alias("report"),
                F.col(label_col).cast("string").alias("label"),
                address.cast("string").alias("full_address"),
                F.col(value_col).cast("double").alias("figure"),
            )

        year_stats = self.counts["year_stats"].select(
            F.col("avg_year").alias("mean"), F.col("median_year").alias("median")
        )
        sections = [
            to_long_format(
                year_stats.unpivot([], ["mean", "median"], "name", "year"),
                "year",
                "name",
                "year",
            ),
            to_long_format(
                self.counts["top_regions"], "top_region", "region", "building_count"
            ),
            to_long_format(
                self.counts["top_localities"],
                "top_locality",
                "locality_name",
                "building_count",
            ),
            to_long_format(
                self.extremes.filter("is_min"), "min_area", "region", "square"
            ),
            to_long_format(
                self.extremes.filter("is_max"), "max_area", "region", "square"
            ),
            to_long_format(
                self.counts["decade_histogram"], "decade", "decade", "building_count"
            ),
        ]
        return reduce(DataFrame.unionByName, sections)


def build_daily_reports(houses: DataFrame) -> DailyReports:
    """Build all five reports in two scans: one for counts and bounds, one for extreme buildings."""
    keys = [YEAR_COLUMN, "region", "locality_name"]
    grouped = houses.groupingSets([[key] for key in keys], *keys)
    grouping_flags = [(F.grouping(key) == 0).alias(f"by_{key}") for key in keys]
    aggregates = materialize(grouped.agg(*grouping_flags, *_area_aggregates()))
    by_year, by_region, by_locality = (aggregates.filter(f"by_{key}") for key in keys)
    counts = {
        "year_stats": year_stats(by_year),
        "top_regions": get_top_groups(by_region, "region"),
        "top_localities": get_top_groups(by_locality, "locality_name"),
        "decade_histogram": count_by_decade(by_year),
    }
    return DailyReports(counts, _filter_at_bounds(houses, by_region))
