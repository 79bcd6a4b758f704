"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from dockcast.functions.numbers import is_finite

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle distance for coordinates in degrees; null unless all are finite."""
    lat_term = F.pow(sin(radians(lat2 - lat1) * 0.5), 2)
    lng_term = F.pow(sin(radians(lng2 - lng1) * 0.5), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lng_term
    # Floating-point error can push the value just outside [0, 1], where the result would be NaN.
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    distance = 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
    return when(is_finite(lat1 + lng1 + lat2 + lng2), distance)


def unit_vector(lat: Column | str, lng: Column | str) -> tuple[Column, Column, Column]:
    """Convert coordinates to a 3D unit vector, avoiding edge cases at the poles and date line."""
    lat_rad, lng_rad = radians(lat), radians(lng)
    return cos(lat_rad) * cos(lng_rad), cos(lat_rad) * sin(lng_rad), sin(lat_rad)
