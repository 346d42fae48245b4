"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates are in range, not NaN and not the (0, 0) placeholder."""
    in_range = (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the grid cell index of a coordinate, rounding toward negative infinity."""
    return F.floor(degrees * cells_per_degree).cast("int")


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the great-circle (haversine) distance in metres, or null if any coordinate is null."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    # Floating-point error can push hav_angle slightly above 1 for antipodal points.
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle)))


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to geocentric x, y, z in metres, avoiding antimeridian and pole discontinuities."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }
