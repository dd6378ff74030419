"""Distances on the earth, taken as a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Kilometres between two places given in degrees; exactly 0 for the same place, null if any is null."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)

    chord = half_sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half_sine(lng, other_lng)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.when(chord.isNotNull(), 1.0))))
