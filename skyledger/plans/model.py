"""Modelled layer: keyed airport dimension, flight fact, weather history.

The airport dimension is small and of bounded size (one row per IATA code
of a directory of a few thousand airports), so it is the one side this
layer broadcasts, after ``small_side`` has checked its size.  Flights and
weather are joined or windowed on keys that spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clean import clean_code, clean_text
from skyledger.operators.broadcast import small_side
from skyledger.operators.sequence import next_in_sequence
from skyledger.plans.staging import FLIGHT_KEY, STG_FLIGHT_COLUMNS, STG_WEATHER_COLUMNS

DDS_AIRPORT_COLUMNS = [
    "airport_rk", "airport_iata_code", "airport_nm", "city_nm", "region_nm",
    "country_iso_code", "airport_icao_code", "latitude", "longitude", "source_id",
    "elevation_ft",
]

DDS_FLIGHT_COLUMNS = ["flight_rk"] + [
    c for c in STG_FLIGHT_COLUMNS if c not in ("dep_minute", "arr_minute")
]

DDS_WEATHER_COLUMNS = [
    "airport_rk", "local_time", "t", "p", "ff", "ww", "c", "vv",
    "valid_from", "valid_to", "is_current",
]


# ---------------------------------------------------------------- airports


def airport_keys(directory: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """``(source_id, airport_rk)`` for every directory id, stable across reloads.

    Without ``previous`` keys, ids are numbered in the order of the first
    extract that lists them, then by id: rebuilding from any prefix of the
    extract history gives the same key to the same id, and ids first seen
    in a later extract get larger keys.  With ``previous`` (an existing
    ``(source_id, airport_rk)`` table), known ids keep their keys and new
    ids are numbered after the largest existing key.

    The numbering is a global window over the distinct ids of the
    directory, a table of fixed, small size, so one partition is fine.
    """
    first_seen = directory.groupBy(F.col("id").alias("source_id")).agg(
        F.min("extract_date").alias("_first")
    )
    order = Window.orderBy("_first", "source_id")
    if previous is None:
        return first_seen.select(
            "source_id", F.row_number().over(order).cast("bigint").alias("airport_rk")
        )
    prev = previous.select("source_id", "airport_rk")
    # The largest existing key is one scalar; new ids are numbered after it.
    base = prev.agg(F.max("airport_rk")).first()[0] or 0
    new = first_seen.join(prev, "source_id", "left_anti")
    new = new.select(
        "source_id",
        (F.lit(base) + F.row_number().over(order)).cast("bigint").alias("airport_rk"),
    )
    return prev.unionByName(new)


def latest_extract(directory: DataFrame) -> DataFrame:
    """Rows of the directory's latest extract_date."""
    latest = directory.agg(F.max("extract_date").alias("_latest"))
    return directory.join(F.broadcast(latest), F.col("extract_date") == F.col("_latest")).drop(
        "_latest"
    )


def airports_by_iata(extract: DataFrame) -> DataFrame:
    """Cleaned directory rows with an IATA code, one per code.

    When several ids share a code, an airport that is not closed wins, then
    the lowest id.
    """
    cleaned = extract.select(
        F.col("id").alias("source_id"),
        clean_code("iata_code").alias("airport_iata_code"),
        clean_text("name").alias("airport_nm"),
        clean_text("municipality").alias("city_nm"),
        clean_text("iso_region").alias("region_nm"),
        clean_code("iso_country").alias("country_iso_code"),
        clean_code("icao_code").alias("airport_icao_code"),
        F.col("latitude_deg").alias("latitude"),
        F.col("longitude_deg").alias("longitude"),
        F.col("elevation_ft"),
        (F.trim(F.col("airport_type")) == "closed").alias("_closed"),
    ).where(F.col("airport_iata_code").isNotNull())
    pick = Window.partitionBy("airport_iata_code").orderBy(F.col("_closed"), F.col("source_id"))
    return (
        cleaned.withColumn("_n", F.row_number().over(pick))
        .where(F.col("_n") == 1)
        .drop("_n", "_closed")
    )


def dds_airport(directory: DataFrame, previous_keys: DataFrame | None = None) -> DataFrame:
    """Airport dimension from the latest extract, keyed by a stable ``airport_rk``."""
    keys = airport_keys(directory, previous_keys)
    dim = airports_by_iata(latest_extract(directory))
    return dim.join(keys, "source_id", "left").select(*DDS_AIRPORT_COLUMNS)


# ----------------------------------------------------------------- flights


def flight_rk(*key: str | Column) -> Column:
    """64-bit surrogate key of a natural flight key.

    A pure function of the key values, so it is the same in every run and on
    any subset of the input.  Each part is hashed together with a NULL flag,
    which keeps a NULL part apart from every text and keeps parts from
    running into each other.
    """
    parts = key or tuple(FLIGHT_KEY)
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    args: list[Column] = []
    for c in cols:
        args += [c, c.isNull()]
    return F.xxhash64(*args)


def flight_keys(stg: DataFrame) -> DataFrame:
    """Natural flight key and its surrogate key, one row per key."""
    return stg.select(*FLIGHT_KEY).distinct().withColumn("flight_rk", flight_rk(*FLIGHT_KEY))


def dds_flights(stg: DataFrame) -> DataFrame:
    """Flight fact: staged flights with their surrogate key."""
    return stg.withColumn("flight_rk", flight_rk(*FLIGHT_KEY)).select(*DDS_FLIGHT_COLUMNS)


def completed_flights(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("cancelled_flg") == 0)


def cancelled_flights(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("cancelled_flg") == 1)


# ----------------------------------------------------------------- weather


def station_airports(airports: DataFrame) -> DataFrame:
    return small_side(
        airports.where(F.col("airport_icao_code").isNotNull()).select(
            "airport_rk", F.col("airport_icao_code").alias("_icao")
        )
    )


def dds_weather(stg: DataFrame, airports: DataFrame) -> DataFrame:
    """Weather history: each observation valid until the next one of its airport."""
    joined = stg.join(
        station_airports(airports), F.col("airport_icao_code") == F.col("_icao")
    ).select("airport_rk", *[c for c in STG_WEATHER_COLUMNS if c != "airport_icao_code"])
    hist = next_in_sequence(joined, ["airport_rk"], "local_time", "valid_to")
    return hist.select(
        "airport_rk", "local_time", "t", "p", "ff", "ww", "c", "vv",
        F.col("local_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def unmatched_stations(stg: DataFrame, airports: DataFrame) -> DataFrame:
    """Stations of staged weather that no airport of the dimension carries."""
    return (
        stg.join(station_airports(airports), F.col("airport_icao_code") == F.col("_icao"), "left_anti")
        .groupBy("airport_icao_code")
        .agg(F.count("*").alias("observation_count"))
    )
