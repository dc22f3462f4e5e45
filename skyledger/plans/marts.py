"""Data marts: flight lists, traffic report, weather cancellation report.

Marts read only the modelled layer (flight fact, airport dimension, weather
history).  Flights meet weather through equi-joins on ``(airport_rk,
hour)``, or through ``interval_join`` for the report in force, so a hub
airport's flights spread over as many tasks as it has hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timeparts import at_clock, clock_text, date_text, hour_minute_text, hour_of
from skyledger.operators.broadcast import is_small, small_side
from skyledger.operators.intervals import interval_join, join_bucket
from skyledger.plans.model import DDS_FLIGHT_COLUMNS, cancelled_flights, completed_flights
from skyledger.plans.staging import DELAY_COLUMNS

# The four airports the cancellation study looks at.
STUDY_AIRPORTS = ["AVL", "FAY", "BIS", "GFK"]

FLIGHT_LIST_COLUMNS = [
    "flight_id", "carrier_flight_num", "flight_date", "actual_dep_tm", "flight_dttm_local",
    "origin_code", "dest_code", "carrier_code", "tail_num", "distance_m", *DELAY_COLUMNS,
    "processed_dttm",
]

WEATHER_OUT = {
    "t": "temperature",
    "p": "pressure",
    "ff": "wind_speed",
    "ww": "weather_phenomena",
    "c": "cloud_cover",
    "vv": "visibility",
}


def flight_dttm_local(fact_cols: DataFrame | None = None) -> Column:
    return at_clock("flight_dt", "actual_dep_tm")


def _flight_list(flights: DataFrame) -> DataFrame:
    return flights.select(
        F.col("flight_rk").alias("flight_id"),
        "carrier_flight_num",
        F.col("flight_dt").alias("flight_date"),
        "actual_dep_tm",
        flight_dttm_local().alias("flight_dttm_local"),
        "origin_code", "dest_code", "carrier_code", "tail_num",
        F.col("distance").alias("distance_m"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in DELAY_COLUMNS],
        "processed_dttm",
    )


def cancel_flights(fact: DataFrame) -> DataFrame:
    """Cancelled flights with their local departure time and zero-filled delays."""
    return _flight_list(cancelled_flights(fact))


def success_flights(fact: DataFrame) -> DataFrame:
    """Completed flights with their local departure time and zero-filled delays."""
    return _flight_list(completed_flights(fact))


# ------------------------------------------------------------ traffic report

DEP_ARR_COLUMNS = [
    "airport_code", "airport_name", "city", "country", "hour_display", "departure_count",
    "arrival_count", "total_operations", "avg_dep_delay", "avg_arr_delay",
]


def _traffic(fact: DataFrame, airports: DataFrame, roll_overnight: bool) -> DataFrame:
    done = completed_flights(fact)
    dep_ts = at_clock("flight_dt", "actual_dep_tm")
    arr_ts = at_clock("flight_dt", "actual_arr_tm")
    if roll_overnight:
        dep_k = F.col("actual_dep_tm").cast("int")
        arr_k = F.col("actual_arr_tm").cast("int")
        arr_ts = F.when(arr_k < dep_k, arr_ts + F.expr("INTERVAL 1 DAY")).otherwise(arr_ts)
    deps = done.groupBy(
        F.col("origin_code").alias("_dcode"), hour_of(dep_ts).alias("_dhour")
    ).agg(F.count("*").alias("departure_count"), F.avg("dep_delay_min").alias("avg_dep_delay"))
    arrs = done.groupBy(
        F.col("dest_code").alias("_acode"), hour_of(arr_ts).alias("_ahour")
    ).agg(F.count("*").alias("arrival_count"), F.avg("arr_delay_min").alias("avg_arr_delay"))
    both = deps.join(
        arrs, (F.col("_dcode") == F.col("_acode")) & (F.col("_dhour") == F.col("_ahour")), "full"
    )
    dim = small_side(
        airports.select(
            F.col("airport_iata_code").alias("_code"),
            F.col("airport_nm").alias("airport_name"),
            F.col("city_nm").alias("city"),
            F.col("country_iso_code").alias("country"),
        )
    )
    code = F.coalesce(F.col("_dcode"), F.col("_acode"))
    hour = F.coalesce(F.col("_dhour"), F.col("_ahour"))
    dc = F.coalesce(F.col("departure_count"), F.lit(0)).cast("bigint")
    ac = F.coalesce(F.col("arrival_count"), F.lit(0)).cast("bigint")
    rows = both.select(
        code.alias("airport_code"),
        date_text(hour).alias("hour_display"),
        dc.alias("departure_count"),
        ac.alias("arrival_count"),
        (dc + ac).alias("total_operations"),
        "avg_dep_delay",
        "avg_arr_delay",
        hour.alias("hour_local"),
    )
    return rows.join(dim, F.col("airport_code") == F.col("_code"), "left").drop("_code")


def dep_arr_report(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and local hour of completed flights.

    The arrival hour uses the flight date as is (an overnight arrival keeps
    the departure date); ``dep_arr_report_hourly`` corrects that.
    """
    rows = _traffic(fact, airports, roll_overnight=False)
    return rows.orderBy(
        F.col("total_operations").desc(),
        F.col("hour_display").asc_nulls_last(),
        F.col("airport_code").asc(),
    ).select(*DEP_ARR_COLUMNS)


def dep_arr_report_hourly(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Traffic per airport and real local hour, overnight arrivals on the next day."""
    rows = _traffic(fact, airports, roll_overnight=True)
    return rows.orderBy(
        F.col("total_operations").desc(),
        F.col("hour_display").asc_nulls_last(),
        F.col("airport_code").asc(),
        F.col("hour_local").asc_nulls_last(),
    ).select(*DEP_ARR_COLUMNS, "hour_local")


# ------------------------------------------------------ flights with weather


def _origin_rk(fact: DataFrame, airports: DataFrame) -> DataFrame:
    dim = small_side(
        airports.select(F.col("airport_iata_code").alias("_ocode"), F.col("airport_rk").alias("_ork"))
    )
    return fact.join(dim, F.col("origin_code") == F.col("_ocode"), "left").drop("_ocode")


def _weather_by_hour(weather: DataFrame) -> DataFrame:
    return weather.select(
        F.col("airport_rk").alias("_wrk"),
        hour_of("local_time").alias("_whour"),
        F.col("local_time").alias("weather_time"),
        *[F.col(k).alias(v) for k, v in WEATHER_OUT.items()],
    )


def weather_flights(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Every flight with each origin report of its departure hour (or none)."""
    f = _origin_rk(fact, airports).withColumn("flight_dttm_local", flight_dttm_local())
    w = _weather_by_hour(weather)
    return _pair_by_hour(f, w, "flight_dttm_local").select(
        *DDS_FLIGHT_COLUMNS, "flight_dttm_local", "weather_time", *WEATHER_OUT.values())


def _pair_by_hour(flights: DataFrame, hourly: DataFrame, at: str) -> DataFrame:
    """Flights with each report of their origin and hour, or none."""
    matchable = F.col("_ork").isNotNull() & F.col(at).isNotNull()
    f = flights.withColumn("_join_hour", join_bucket(F.col(at), matchable, flights.columns))
    return f.join(hourly, (F.col("_ork") == F.col("_wrk")) & (F.col("_join_hour") == F.col("_whour")), "left")


def _weather_in_force(flights: DataFrame, airports: DataFrame, weather: DataFrame, at: Column, max_age: dt.timedelta | None = None) -> DataFrame:
    w = weather.select(
        "airport_rk", "valid_from", "valid_to",
        F.col("local_time").alias("weather_time"),
        *[F.col(k).alias(v) for k, v in WEATHER_OUT.items()],
    )
    if max_age is not None:
        expiry = F.col("valid_from") + F.lit(max_age) + F.expr("interval 1 microsecond")
        w = w.withColumn("valid_to", F.least("valid_to", expiry))
    # The open versions are at most one per airport of the dimension.
    return interval_join(
        flights, w, "_ork", "airport_rk", at, "valid_from", "valid_to",
        ["weather_time", *WEATHER_OUT.values()], open_bounded=is_small(airports),
    )


def weather_flights_asof(fact: DataFrame, airports: DataFrame, weather: DataFrame, max_age: dt.timedelta | None = None) -> DataFrame:
    """Every flight once, with the origin report in force at its departure, unless that is older than ``max_age``."""
    f = _origin_rk(fact, airports).withColumn("flight_dttm_local", flight_dttm_local())
    at = at_clock("flight_dt", F.coalesce(F.col("actual_dep_tm"), F.col("sched_dep_tm")))
    j = _weather_in_force(f, airports, weather, at, max_age)
    return j.select(*DDS_FLIGHT_COLUMNS, "flight_dttm_local", "weather_time", *WEATHER_OUT.values())


# ------------------------------------------------ weather cancellation report

CANCEL_REPORT_COLUMNS = [
    "airport_code", "airport_name", "city", "cancellation_reason", "flight_date", "dep_time",
    "hour_of_day", *WEATHER_OUT.values(), "cancellation_count", "total_weather_delay_min",
    "avg_delay_per_flight",
]


def _study_weather_cancellations(fact: DataFrame, airports: DataFrame, clock: Column) -> DataFrame:
    dim = small_side(
        airports.select(
            F.col("airport_iata_code").alias("_ocode"),
            F.col("airport_rk").alias("_ork"),
            F.col("airport_nm").alias("airport_name"),
            F.col("city_nm").alias("city"),
        )
    )
    f = fact.where(
        (F.col("cancelled_flg") == 1)
        & (F.col("cancellation_code") == "B")
        & F.col("origin_code").isin(STUDY_AIRPORTS)
    )
    f = f.join(dim, F.col("origin_code") == F.col("_ocode"))
    return f.withColumn("_clock", clock).withColumn("_dep_ts", at_clock("flight_dt", "_clock"))


def _cancel_report(paired: DataFrame) -> DataFrame:
    g = paired.groupBy(
        F.col("origin_code").alias("airport_code"),
        "airport_name",
        "city",
        "flight_dt",
        clock_text("_clock").alias("dep_time"),
        hour_of("_dep_ts").alias("_hour"),
        *WEATHER_OUT.values(),
    ).agg(
        F.count("*").alias("cancellation_count"),
        F.sum("weather_delay_min").cast("bigint").alias("total_weather_delay_min"),
    )
    out = g.select(
        "airport_code", "airport_name", "city",
        F.lit("Weather").alias("cancellation_reason"),
        date_text("flight_dt").alias("flight_date"),
        "dep_time",
        hour_minute_text("_hour").alias("hour_of_day"),
        *WEATHER_OUT.values(),
        "cancellation_count",
        "total_weather_delay_min",
        (F.col("total_weather_delay_min") / F.col("cancellation_count")).alias("avg_delay_per_flight"),
    )
    return out.orderBy(
        F.col("cancellation_count").desc(),
        F.col("flight_date").asc_nulls_last(),
        F.col("hour_of_day").asc_nulls_last(),
    )


def cancellation_report(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather cancellations at the study airports with the weather of their hour."""
    f = _study_weather_cancellations(fact, airports, F.col("actual_dep_tm"))
    paired = _pair_by_hour(f, _weather_by_hour(weather), "_dep_ts")
    return _cancel_report(paired).select(*CANCEL_REPORT_COLUMNS)


def cancellation_report_asof(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """As ``cancellation_report``, each flight once with the report in force."""
    clock = F.coalesce(F.col("actual_dep_tm"), F.col("sched_dep_tm"))
    f = _study_weather_cancellations(fact, airports, clock)
    paired = _weather_in_force(f, airports, weather, F.col("_dep_ts"))
    return _cancel_report(paired).select(*CANCEL_REPORT_COLUMNS)
