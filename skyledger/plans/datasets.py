"""Joined datasets the dashboard reads: facts with their airport attributes.

The airport dimension has one row per IATA code, so each lookup keeps the
row count of the fact it decorates; it is broadcast after ``small_side``
has checked its size and joined as a shuffle join past that bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side
from skyledger.plans.model import DDS_FLIGHT_COLUMNS, DDS_WEATHER_COLUMNS

AIRPORT_ATTRS = ["airport_nm", "city_nm", "region_nm", "country_iso_code", "latitude", "longitude"]


def airport_x_weather(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Weather history rows whose airport is in the dimension, with its attributes."""
    dim = small_side(airports.select(
        "airport_rk", "airport_iata_code", "airport_nm", "city_nm", "region_nm",
        "country_iso_code", "latitude", "longitude", "elevation_ft",
    ))
    return weather.join(dim, "airport_rk").select(
        *DDS_WEATHER_COLUMNS, "airport_iata_code", "airport_nm", "city_nm", "region_nm",
        "country_iso_code", "latitude", "longitude", "elevation_ft",
    )


def flight_x_airport(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flight once with origin and destination airport attributes."""
    def side(prefix: str) -> DataFrame:
        return small_side(airports.select(
            F.col("airport_iata_code").alias(f"_{prefix}_code"),
            *[F.col(a).alias(f"{prefix}_{a}") for a in AIRPORT_ATTRS],
        ))

    j = fact.join(side("origin"), F.col("origin_code") == F.col("_origin_code"), "left")
    j = j.join(side("dest"), F.col("dest_code") == F.col("_dest_code"), "left")
    return j.select(
        *DDS_FLIGHT_COLUMNS,
        *[f"origin_{a}" for a in AIRPORT_ATTRS],
        *[f"dest_{a}" for a in AIRPORT_ATTRS],
    )
