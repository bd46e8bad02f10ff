"""Geospatial expressions. A position is a struct of ``latitude`` and ``longitude`` in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def position(latitude: Column, longitude: Column) -> Column:
    return F.struct(
        latitude.cast("double").alias("latitude"),
        longitude.cast("double").alias("longitude"),
    )


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in kilometres, or null if either position is null."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # Clamp to 1: for antipodal points, rounding can push the value outside the domain of asin.
    central_angle = 2 * F.asin(F.least(half_chord, F.lit(1.0)))
    return F.when(start.isNotNull() & end.isNotNull(), EARTH_RADIUS_KM * central_angle)


def cartesian_km(point: Column) -> Column:
    """Convert a position to Earth-centred ``[x, y, z]``, avoiding pole and date line edge cases."""
    latitude = F.radians(point["latitude"])
    longitude = F.radians(point["longitude"])
    return F.array(
        EARTH_RADIUS_KM * F.cos(latitude) * F.cos(longitude),
        EARTH_RADIUS_KM * F.cos(latitude) * F.sin(longitude),
        EARTH_RADIUS_KM * F.sin(latitude),
    )
