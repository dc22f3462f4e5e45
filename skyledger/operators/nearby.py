"""Pairs of places within a distance, found through cells instead of comparing all pairs.

Places become points in space, and space is cut into cubes as wide as the
distance.  Two places within it lie in the same or in touching cubes, anywhere
on the globe: poles and the date line need no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(lat: Column, lon: Column, km: float) -> list[Column]:
    lat, lon = F.radians(lat), F.radians(lon)
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(x * (EARTH_RADIUS_KM / km)) for x in point]


def within_distance(left: DataFrame, right: DataFrame, km: float, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """All pairs of ``left`` and ``right`` rows at most ``km`` apart, with ``distance_km``.

    Both have the columns ``lat`` and ``lon``, which the result drops; their
    other columns must differ in name.  Rows without a position have no pairs.
    """
    steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
    x, y, z = _cube(F.col(lat), F.col(lon), km)
    a = left.withColumns({"_x": x, "_y": y, "_z": z}).withColumnsRenamed({lat: "_lat", lon: "_lon"})
    b = right.withColumns({"_x": x, "_y": y, "_z": z})
    for axis in ("_x", "_y", "_z"):
        b = b.withColumn("_step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
    near = a.join(b, ["_x", "_y", "_z"]).withColumn("distance_km", great_circle_km(F.col("_lat"), F.col("_lon"), F.col(lat), F.col(lon)))
    return near.where(F.col("distance_km") <= km).drop("_x", "_y", "_z", "_lat", "_lon", lat, lon)
