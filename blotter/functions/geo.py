"""Coordinate and great-circle distance helpers. Coordinates are in degrees, distances in km."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asin,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def has_coordinates(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are present. The source encodes a missing coordinate as 0."""
    return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)


def is_valid_location(lat: Column, lon: Column) -> Column:
    """Check whether both coordinates are present and within their valid ranges."""
    return has_coordinates(lat, lon) & lat.between(-90, 90) & lon.between(-180, 180)


def haversine_km(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance, or null if any coordinate is null or non-finite."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_central_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(
        lon2 - lon1
    )
    # Floating-point error can push the value outside [0, 1], e.g. for antipodal points.
    clamped = least(greatest(hav_central_angle, lit(0.0)), lit(1.0))
    all_finite = F.abs(lat1 + lon1 + lat2 + lon2) < math.inf
    return when(all_finite, asin(sqrt(clamped)) * 2 * radius)


def station_distance_km() -> Column:
    """Return the distance from an incident to its joined station."""
    return haversine_km(col("lat"), col("lon"), col("station_lat"), col("station_lon"))


def nearest_distance_km(lat: Column, lon: Column, sites: Column) -> Column:
    """Return the distance to the nearest site in an array of (`station_lat`, `station_lon`)."""
    return array_min(
        transform(
            sites,
            lambda site: haversine_km(lat, lon, site.station_lat, site.station_lon),
        )
    )


def unit_vector(lat: Column, lon: Column, prefix: str = "") -> dict[str, Column]:
    """Convert a point to Cartesian x, y and z columns on the unit sphere.

    Chord lengths rank pairs in the same order as great-circle distances, but need no per-pair
    trigonometry and no special handling at the poles or the antimeridian.
    """
    cos_lat = cos(radians(lat))
    return {
        f"{prefix}x": cos_lat * cos(radians(lon)),
        f"{prefix}y": cos_lat * sin(radians(lon)),
        f"{prefix}z": sin(radians(lat)),
    }


def squared_chord(prefix: str) -> Column:
    """Return the squared chord length between a row's unprefixed and prefixed unit vectors."""
    dx, dy, dz = (col(axis) - col(f"{prefix}{axis}") for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)
