"""Geospatial analysis of buildings: grid density, town centres, neighbours and built-up areas."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housebook.functions.aggregates import total_population
from housebook.functions.geo import (
    haversine_distance_m,
    grid_index,
    has_valid_coordinates,
)
from housebook.operators.cleaning import known_year
from housebook.operators.components import connected_components
from housebook.operators.joins import join_lookup
from housebook.operators.neighbours import count_neighbours
from housebook.operators.quantiles import exact_quantiles
from housebook.sources.scratch import materialize

TOWN_KEYS = ("region", "locality_name")


def filter_valid_coordinates(houses: DataFrame) -> DataFrame:
    """Return the cleaned rows that have a valid latitude and longitude."""
    return houses.filter(has_valid_coordinates(F.col("latitude"), F.col("longitude")))


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        grid_index(F.col("latitude"), cells_per_degree).alias("cell_lat"),
        grid_index(F.col("longitude"), cells_per_degree).alias("cell_lon"),
    ]


def compute_grid_density(houses: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Compute the building count, population and mean valid year of each non-empty grid cell."""
    return (
        filter_valid_coordinates(houses)
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(
            F.count("*").alias("building_count"),
            total_population(),
            F.avg(known_year()).alias("avg_valid_year"),
        )
    )


def compute_town_centres(houses: DataFrame, min_buildings: int = 5) -> DataFrame:
    """Compute the median latitude and longitude of each named town with enough geocoded buildings."""
    town_houses = filter_valid_coordinates(houses).filter(
        F.col("locality_name").isNotNull()
    )
    coordinates = town_houses.unpivot(
        list(TOWN_KEYS), ["latitude", "longitude"], "axis", "degrees"
    )
    medians = exact_quantiles(
        coordinates, [*TOWN_KEYS, "axis"], "degrees", {"median": Fraction(1, 2)}
    )
    return (
        medians.filter(F.col("group_count") >= min_buildings)
        .groupBy(*TOWN_KEYS)
        .agg(
            *(
                F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(
                    f"centre_{axis}"
                )
                for axis in ("latitude", "longitude")
            )
        )
    )


def distance_from_centre_km() -> Column:
    """Return the distance to the town centre in km, for rows joined to ``compute_town_centres``."""
    coordinate_cols = ("latitude", "longitude", "centre_latitude", "centre_longitude")
    return haversine_distance_m(*map(F.col, coordinate_cols)) / 1000


def misplaced_houses(houses: DataFrame, limit_km: float = 50) -> DataFrame:
    """Return the geocoded buildings that are more than ``limit_km`` from their town centre."""
    points = materialize(
        filter_valid_coordinates(houses).select(
            *TOWN_KEYS, "house_id", "latitude", "longitude"
        )
    )
    with_centres = join_lookup(points, compute_town_centres(points), TOWN_KEYS)
    with_distances = with_centres.select(
        *points.columns, distance_from_centre_km().alias("distance_km")
    )
    return with_distances.filter(F.col("distance_km") > limit_km)


def count_nearby_houses(houses: DataFrame, radius_m: float = 50) -> DataFrame:
    """Count each geocoded building's neighbours within the radius, with the nearest one's distance."""
    points = materialize(
        filter_valid_coordinates(houses).select("house_id", "latitude", "longitude")
    )
    with_neighbours = join_lookup(
        points, count_neighbours(points, radius_m), ["latitude", "longitude"]
    )
    return with_neighbours.select(*points.columns, "neighbour_count", "nearest_m")


def built_up_areas(
    houses: DataFrame, cells_per_degree: int = 100, min_buildings: int = 3
) -> DataFrame:
    """Cluster adjacent dense grid cells into areas and return each dense cell with its area.

    An area is identified by its first cell, ordered south to north and then west to east.
    """
    # Cell ids are row-major. Padding columns keep the east and west edges from being adjacent.
    lon_offset = 180 * cells_per_degree + 1
    row_length = 2 * lon_offset + 1
    cell_id = (
        F.col("cell_lat").cast("long") * row_length + F.col("cell_lon") + lon_offset
    )
    cell_counts = (
        filter_valid_coordinates(houses)
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(F.count("*").alias("building_count"))
    )
    dense_cells = materialize(
        cell_counts.filter(F.col("building_count") >= min_buildings).withColumn(
            "node", cell_id
        )
    )

    neighbour_offsets = [1, row_length - 1, row_length, row_length + 1]
    neighbour_id = F.explode(
        F.array(*(F.col("node") + offset for offset in neighbour_offsets))
    )
    candidate_edges = dense_cells.select(
        F.col("node").alias("a"), neighbour_id.alias("b")
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("node").alias("b")), "b", "left_semi"
    )
    with_components = dense_cells.join(connected_components(edges), "node", "left")
    cells = with_components.withColumn("area", F.coalesce("component", "node"))
    area_totals = cells.groupBy("area").agg(
        F.count("*").alias("area_cells"),
        F.sum("building_count").alias("area_buildings"),
    )
    grid_column = F.pmod("area", F.lit(row_length))
    return join_lookup(cells, area_totals, ["area"]).select(
        *cell_counts.columns,
        ((F.col("area") - grid_column) / row_length).cast("int").alias("area_lat"),
        (grid_column - lon_offset).cast("int").alias("area_lon"),
        "area_cells",
        "area_buildings",
    )
