"""Great-circle distance and distance zones as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftbook.config import DEFAULT_SETTINGS, Settings


def valid_point(lat: Column, lng: Column) -> Column:
    return lat.isNotNull() & lng.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Haversine distance in km (atan2 form), rounded to 2 decimals.

    NULL unless both points are inside the valid latitude/longitude ranges.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    d = 2 * settings.earth_radius_km * F.atan2(F.sqrt(a), F.sqrt(1 - a))
    ok = valid_point(lat1, lng1) & valid_point(lat2, lng2)
    return F.when(ok, F.round(d, 2).cast("decimal(10,2)"))


def distance_zone(km: Column, near: Column, medium: Column,
                  settings: Settings = DEFAULT_SETTINGS) -> Column:
    """'near' / 'medium' / 'far' with inclusive bounds; NULL or 0 thresholds use defaults."""
    near_t = F.when(near.isNull() | (near == 0), F.lit(settings.default_near_km)).otherwise(near)
    med_t = F.when(medium.isNull() | (medium == 0), F.lit(settings.default_medium_km)).otherwise(medium)
    return (
        F.when(km.isNull(), F.lit(None).cast("string"))
        .when(km <= near_t.cast("decimal(10,2)"), "near")
        .when(km <= med_t.cast("decimal(10,2)"), "medium")
        .otherwise("far")
    )
