"""Geospatial helpers. Latitudes and longitudes are in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.numbers import as_column

EARTH_RADIUS_M = 6_371_000.0


def is_usable_position(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Check that coordinates are within map bounds and not (0, 0), which means "no GPS fix"."""
    lat, lon = as_column(lat), as_column(lon)
    return (
        (lat > -85)
        & (lat < 85)
        & (lon > -180)
        & (lon < 180)
        & ((lat != 0) | (lon != 0))
    )


def distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    lon_term = F.sin(F.radians(F.col(lon_b) - F.col(lon_a)) / 2)
    haversine = (
        lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term**2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_m(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in metres, avoiding longitude wraparound."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return {
        "x": axis_distance * F.cos(F.radians(lon)),
        "y": axis_distance * F.sin(F.radians(lon)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(lat)),
    }


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def map_tile(zoom: int, lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return the Web Mercator tile containing a point, as ``tile_x`` and ``tile_y``."""
    tiles_per_axis = 2**zoom
    return {
        "tile_x": F.floor(tiles_per_axis * (F.col(lon) + 180) / 360),
        "tile_y": F.floor(
            tiles_per_axis * (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
        ),
    }
