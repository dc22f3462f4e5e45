"""Staging layer: typed, cleaned, deduplicated copies of the raw inputs.

Each function is a pure DataFrame transformation of a raw table; writing the
result is left to the caller (see ``skyledger.plans.warehouse``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clean import (
    clean_clock,
    clean_code,
    clean_double,
    clean_int,
    clean_text,
    clock_minute,
    parse_flight_date,
    parse_report_time,
)
from skyledger.functions.timeparts import ntz_literal
from skyledger.operators.dedup import latest_per_key

FLIGHT_KEY = ["carrier_code", "carrier_flight_num", "flight_dt", "origin_code", "dest_code"]
#: The part that a flight is stored in; every copy of a flight has the same one.
FLIGHT_MONTH = "trunc(flight_dt, 'month')"

DELAY_COLUMNS = [
    "dep_delay_min", "arr_delay_min", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
]

STG_FLIGHT_COLUMNS = [
    "carrier_flight_num", "flight_dt", "sched_dep_tm", "actual_dep_tm", "actual_arr_tm",
    "origin_code", "dest_code", "carrier_code", "tail_num", "distance",
    *DELAY_COLUMNS, "cancelled_flg", "cancellation_code", "processed_dttm",
    "dep_minute", "arr_minute",
]

WEATHER_VALUES = ["t", "p", "ff", "ww", "c", "vv"]

# A fixed load time used when the caller does not stamp one, so that runs
# over the same input are reproducible.
DEFAULT_RUN_TS = dt.datetime(2025, 1, 1, 0, 0, 0)


def _run_ts(run_ts: dt.datetime | None) -> Column:
    return ntz_literal(run_ts or DEFAULT_RUN_TS)


def typed_flights(raw: DataFrame) -> DataFrame:
    """Raw flight rows typed and cleaned, one output row per input row.

    Keeps ``ingested_at`` and ``source_file`` for choosing among copies.
    """
    num = clean_int("carrier_flight_num")
    return raw.select(
        num.cast("string").alias("carrier_flight_num"),
        parse_flight_date("flight_dt").alias("flight_dt"),
        clean_clock("sched_dep_tm").alias("sched_dep_tm"),
        clean_clock("actual_dep_tm").alias("actual_dep_tm"),
        clean_clock("actual_arr_tm").alias("actual_arr_tm"),
        clean_code("origin_code").alias("origin_code"),
        clean_code("dest_code").alias("dest_code"),
        clean_code("carrier_code").alias("carrier_code"),
        clean_text("tail_num").alias("tail_num"),
        clean_int("distance").cast("double").alias("distance"),
        *[clean_int(c).alias(c) for c in DELAY_COLUMNS],
        clean_int("cancelled_flg").alias("cancelled_flg"),
        clean_code("cancellation_code").alias("cancellation_code"),
        F.col("ingested_at"),
        F.col("source_file"),
    )


def stage_typed_flights(typed: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One staged row per natural flight key from typed rows, the latest delivery winning.

    The survivor has the latest ``ingested_at``, then the greatest
    ``source_file``; rows still tied are compared on their remaining values.
    Applying it to rows it already staged changes nothing.
    """
    best = latest_per_key(typed, FLIGHT_KEY, ["ingested_at", "source_file"])
    return best.select(
        *[c for c in STG_FLIGHT_COLUMNS if c not in ("processed_dttm", "dep_minute", "arr_minute")],
        _run_ts(run_ts).alias("processed_dttm"),
        clock_minute("actual_dep_tm").alias("dep_minute"),
        clock_minute("actual_arr_tm").alias("arr_minute"),
    ).select(*STG_FLIGHT_COLUMNS)


def stg_flights(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One staged row per natural flight key, the latest delivery winning.

    Cleaning happens before deduplication, so case and padding of codes do
    not split a key.
    """
    return stage_typed_flights(typed_flights(raw), run_ts)


def station_code(station: str | Column = "station", source_file: str | Column = "source_file") -> Column:
    """Station from its column, else from the 'metar/XXXX/' part of the file path."""
    s = clean_code(station)
    from_path = F.upper(F.trim(F.regexp_extract(
        F.col(source_file) if isinstance(source_file, str) else source_file,
        r"metar/([^/]*)/", 1,
    )))
    return F.coalesce(s, F.when(from_path != "", from_path))


def typed_weather(raw: DataFrame) -> DataFrame:
    """Raw weather rows typed, with the reason each rejected row is rejected."""
    typed = raw.select(
        station_code().alias("airport_icao_code"),
        parse_report_time("local_time").alias("local_time"),
        clean_double("t").alias("t"),
        clean_double("p").alias("p"),
        clean_double("ff").alias("ff"),
        clean_text("ww").alias("ww"),
        clean_text("c").alias("c"),
        clean_double("vv").alias("vv"),
        F.col("ingested_at"),
        F.col("source_file"),
        F.col("station").alias("raw_station"),
        F.col("local_time").alias("raw_local_time"),
    )
    no_values = F.lit(True)
    for c in WEATHER_VALUES:
        no_values = no_values & F.col(c).isNull()
    reason = (
        F.when(F.col("airport_icao_code").isNull(), F.lit("no_station"))
        .when(F.col("local_time").isNull(), F.lit("bad_time"))
        .when(no_values, F.lit("no_values"))
    )
    return typed.withColumn("reject_reason", reason)


STG_WEATHER_COLUMNS = ["airport_icao_code", "local_time", *WEATHER_VALUES]


def stg_weather(raw: DataFrame) -> DataFrame:
    """One staged observation per (station, local time), the latest delivery winning."""
    ok = typed_weather(raw).where(F.col("reject_reason").isNull())
    ok = ok.select(*STG_WEATHER_COLUMNS, "ingested_at", "source_file")
    best = latest_per_key(ok, ["airport_icao_code", "local_time"], ["ingested_at", "source_file"])
    return best.select(*STG_WEATHER_COLUMNS)


def weather_rejects(raw: DataFrame) -> DataFrame:
    """Raw weather rows that staging rejects, with the reason (quarantine)."""
    return typed_weather(raw).where(F.col("reject_reason").isNotNull()).select(
        "source_file",
        F.col("raw_station").alias("station"),
        F.col("raw_local_time").alias("local_time"),
        F.col("reject_reason").alias("reason"),
    )
