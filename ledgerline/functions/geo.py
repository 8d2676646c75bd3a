"""Great-circle distance between two points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km used for travel distances.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; null when any coordinate is null.

    The nulls are tested first because ``least(1, NULL)`` is 1 and would turn
    a missing coordinate into a distance.
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    missing = lat1.isNull() | lon1.isNull() | lat2.isNull() | lon2.isNull()
    return F.when(missing, F.lit(None).cast("double")).otherwise(dist)
