"""Spatial expressions: grid cells, planar degree distance and haversine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlock.functions.nulls import col_of

# Kilometres per degree used by the planar proximity features.
KM_PER_DEGREE = 111.0
# Mean Earth radius in metres used for haversine distances.
EARTH_RADIUS_M = 6_371_008.8


def cell_index(c: str | Column, size: float) -> Column:
    return F.floor(col_of(c) / F.lit(size)).cast("long")


def grid_cell(lat: str | Column, lon: str | Column, size: float = 0.02, unknown: str = "unknown") -> Column:
    """``floor(lat/size)_floor(lon/size)``, or `unknown` when a coordinate is null."""
    lat, lon = col_of(lat), col_of(lon)
    label = F.concat(cell_index(lat, size).cast("string"), F.lit("_"), cell_index(lon, size).cast("string"))
    return F.when(lat.isNull() | lon.isNull(), F.lit(unknown)).otherwise(label)


def planar_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Euclidean distance in degrees."""
    return F.sqrt((lat1 - lat2) * (lat1 - lat2) + (lon1 - lon2) * (lon1 - lon2))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius EARTH_RADIUS_M."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
