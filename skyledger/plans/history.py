"""Versioned history and dimension maintenance.

The weather history (``dds_weather``) gives every observation an interval
``[valid_from, valid_to)``.  Here are its derived views -- the compact
history that opens a version only when the values change, the open
versions, a point-in-time snapshot -- and the maintenance of the airport
dimension across directory reloads, where a known airport keeps its
surrogate key even when its IATA code changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timeparts import ntz_literal
from skyledger.operators.broadcast import small_side
from skyledger.operators.sequence import next_in_sequence, previous_in_sequence
from skyledger.plans.model import DDS_AIRPORT_COLUMNS, DDS_WEATHER_COLUMNS, airport_keys, airports_by_iata, dds_airport, latest_extract
from skyledger.sources import tables

VALUE_COLUMNS = ["t", "p", "ff", "ww", "c", "vv"]

# Moment of the point-in-time snapshot when the caller names none.
DEFAULT_AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)


def _iata(airports: DataFrame) -> DataFrame:
    return small_side(airports.select("airport_rk", "airport_iata_code"))


def scd2_changes(weather: DataFrame) -> DataFrame:
    """Compact weather history: a version starts only where the values change.

    NULL compares equal to NULL.  The predecessor of each observation comes
    from ``previous_in_sequence`` and the end of each version from
    ``next_in_sequence`` over the versions, so neither sends a whole
    airport's history to one task.
    """
    obs = weather.select("airport_rk", "local_time", *VALUE_COLUMNS)
    prev = previous_in_sequence(obs, ["airport_rk"], "local_time", VALUE_COLUMNS, "_prev")
    changed = F.col("_prev").isNull() | ~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("_prev"))
    versions = prev.where(changed).drop("_prev").withColumn("valid_from", F.col("local_time"))
    versions = next_in_sequence(versions, ["airport_rk"], "valid_from", "valid_to")
    return versions.withColumn("is_current", F.col("valid_to").isNull()).select(*DDS_WEATHER_COLUMNS)


def current_weather(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """The open version (latest report) of every airport, values as stored."""
    cur = weather.where(F.col("is_current")).select("airport_rk", "local_time", *VALUE_COLUMNS)
    return cur.join(_iata(airports), "airport_rk", "left").select(
        "airport_rk", "airport_iata_code", "local_time", *VALUE_COLUMNS
    )


def weather_snapshot_at(weather: DataFrame, airports: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The version in force at ``as_of`` for every airport that had reported by then."""
    at = ntz_literal(as_of)
    live = weather.where(
        (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    ).select("airport_rk", "local_time", *VALUE_COLUMNS)
    return live.join(_iata(airports), "airport_rk", "left").select(
        "airport_rk", "airport_iata_code", "local_time", *VALUE_COLUMNS, at.alias("as_of")
    )


# ------------------------------------------------------- airport dimension


def extract_dates(directory: DataFrame) -> list[dt.date]:
    """The extract dates of a directory, ascending (a handful of values)."""
    return [r[0] for r in directory.select("extract_date").distinct().orderBy("extract_date").collect()]


def issue_airport_keys(directory: DataFrame, root: str) -> DataFrame:
    """Every ``(source_id, airport_rk)`` ever issued, with keys for the directory's new airports.

    The table under ``root`` only grows: an airport that leaves the directory
    keeps its key for its return, and no other airport gets it.
    """
    spark = directory.sparkSession
    version = tables.latest_version(spark, root) or 0
    issued = tables.read_latest(spark, root)
    if issued is None or directory.join(issued, F.col("id") == F.col("source_id"), "left_anti").take(1):
        tables.write_version(airport_keys(directory, issued), root, version + 1)
    return tables.read_latest(spark, root)


def upsert_airports(directory: DataFrame, root: str) -> DataFrame:
    """Bring the airport dimension stored under ``root`` up to the directory's latest extract.

    Returns the stored dimension, with ``key_status`` telling airports that
    were in it before ('kept') from new ones.  Only airports that enter the
    dimension are issued keys, in the order in which they enter.
    """
    spark, root = directory.sparkSession, root.rstrip("/")
    members = airports_by_iata(latest_extract(directory)).select(F.col("source_id").alias("id"))
    keys = issue_airport_keys(latest_extract(directory).join(members, "id", "left_semi"), f"{root}/keys")
    existing = tables.read_latest(spark, f"{root}/dimension")
    if existing is None:
        existing = dds_airport(directory, keys).limit(0)
    merged = merge_airport_dimension(existing, directory, keys)
    version = (tables.latest_version(spark, f"{root}/dimension") or 0) + 1
    return spark.read.parquet(tables.write_version(merged, f"{root}/dimension", version))


def merge_airport_dimension(existing: DataFrame, directory: DataFrame, issued: DataFrame | None = None) -> DataFrame:
    """Upsert the directory's latest extract into an existing dimension.

    The result is the dimension built from the latest extract; ids already in
    ``existing`` keep their ``airport_rk`` (``key_status`` 'kept'), new ids
    are numbered after the largest existing key ('new').  Merging the same
    extract again returns the same rows.  ``issued`` names the keys of
    airports that have left the dimension too, so none is given away.
    """
    keys = (existing if issued is None else issued).select("source_id", "airport_rk")
    merged = dds_airport(directory, previous_keys=keys)
    known = small_side(existing.select("source_id", F.lit("kept").alias("_status")))
    out = merged.join(known, "source_id", "left")
    return out.select(
        *DDS_AIRPORT_COLUMNS, F.coalesce(F.col("_status"), F.lit("new")).alias("key_status")
    )


def surrogate_airport_keys(directory: DataFrame) -> DataFrame:
    """Keys of the first extract's dimension and of the reload from the last extract."""
    dates = extract_dates(directory)
    first = directory.where(F.col("extract_date") == F.lit(dates[0]))
    last = directory.where(F.col("extract_date") == F.lit(dates[-1]))
    b1 = dds_airport(first)
    b2 = dds_airport(last, previous_keys=b1.select("source_id", "airport_rk"))
    one = b1.select("source_id", F.col("airport_iata_code").alias("iata_first"), F.col("airport_rk").alias("rk_first"))
    two = b2.select("source_id", F.col("airport_iata_code").alias("iata_second"), F.col("airport_rk").alias("rk_second"))
    return one.join(two, "source_id", "full").select(
        "source_id", "iata_first", "iata_second", "rk_first", "rk_second"
    )
