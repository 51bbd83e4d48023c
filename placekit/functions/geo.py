"""Great-circle geometry as Spark column expressions, and over arrays for work on whole batches."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km (unrounded).

    a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2), capped at 1 so that
    rounding noise can never push asin out of its domain.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def distances_km(lat1: np.ndarray, lon1: np.ndarray, lat2: np.ndarray, lon2: np.ndarray) -> np.ndarray:
    """haversine_km over arrays that broadcast against each other."""
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(a, 1)))


def round_km(c: Column) -> Column:
    """Distance rounded half away from zero to two decimals."""
    return F.round(c, 2)


def lat_half_span_deg(radius_km: float | Column) -> Column:
    """Half-height in degrees of the latitude band a circle of this radius covers."""
    r = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    return F.degrees(r / F.lit(EARTH_RADIUS_KM))


def lon_half_span_deg(lat: Column, radius_km: float | Column) -> Column:
    """Half-width in degrees of the longitude band of a circle centred at `lat`.

    asin(sin d / cos lat) in radians, d the angular radius. NULL when the circle
    reaches a pole, where every longitude is in range.
    """
    r = radius_km if isinstance(radius_km, Column) else F.lit(float(radius_km))
    d = r / F.lit(EARTH_RADIUS_KM)
    ratio = F.sin(d) / F.cos(F.radians(lat))
    reaches_pole = (F.abs(lat) + F.degrees(d)) >= 90
    return F.when(~reaches_pole & (ratio < 1), F.degrees(F.asin(ratio)))
