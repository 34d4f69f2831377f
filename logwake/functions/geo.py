"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check whether the record has valid coordinates; never null. Failed geolocation lookups are logged as (0, 0)."""
    lat, lng = F.col("lat"), F.col("lng")
    is_valid = lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))
    return lat.isNotNull() & lng.isNotNull() & is_valid


def grid_cell() -> list[Column]:
    """Floor the coordinates to whole degrees as ``lat_cell`` and ``lng_cell``; both null if invalid."""
    return [
        F.when(has_valid_coordinates(), F.floor(axis).cast("int")).alias(f"{axis}_cell")
        for axis in ("lat", "lng")
    ]


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Compute the haversine distance in kilometres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlng = F.sin(F.radians(lng2 - lng1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlng
        * sin_half_dlng
    )
    # Clamp to 1: floating-point error can push the value just above it for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
