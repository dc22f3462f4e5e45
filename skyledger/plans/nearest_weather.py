"""Flights with the weather of the nearest station that reported shortly before departure.

Most airports have no station of their own.  Which stations could serve an
airport's flights of one hour is worked out once per airport and hour, not per
flight, so a hub's many flights meet one short list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clean import clean_code
from skyledger.functions.timeparts import at_clock, hour_of
from skyledger.operators.broadcast import small_side
from skyledger.operators.intervals import join_bucket
from skyledger.operators.nearby import within_distance
from skyledger.plans.marts import WEATHER_OUT
from skyledger.plans.model import latest_extract
from skyledger.plans.staging import FLIGHT_KEY


def station_places(directory: DataFrame) -> DataFrame:
    """Where the directory's latest extract puts every weather station; of several airports with its code, an open one, then the lowest id."""
    coded = latest_extract(directory).select(
        clean_code("icao_code").alias("station_code"), F.col("latitude_deg").alias("latitude"), F.col("longitude_deg").alias("longitude"),
        (F.trim("airport_type") == "closed").alias("closed"), "id").where("station_code is not null")
    best = Window.partitionBy("station_code").orderBy("closed", "id")
    return coded.withColumn("n", F.row_number().over(best)).where("n = 1").select("station_code", "latitude", "longitude")


def _reports_by_hour(reports: DataFrame, max_age: dt.timedelta) -> DataFrame:
    """Per station and hour, the times of the reports that can be the latest for some minute of it: all within it, and the last before."""
    hour = hour_of("local_time")
    served = reports.select("station_code", "local_time", F.explode(F.sequence(hour, hour_of(F.col("local_time") + F.lit(max_age)), F.expr("interval 1 hour"))).alias("hour"))
    before = F.col("local_time") < F.col("hour")
    times = served.groupBy("station_code", "hour").agg(
        F.collect_list(F.when(~before, F.col("local_time"))).alias("within"), F.max(F.when(before, F.col("local_time"))).alias("last"))
    return times.select("station_code", "hour", F.array_compact(F.array_append("within", F.col("last"))).alias("times"))


def weather_flights_nearest(fact: DataFrame, airports: DataFrame, directory: DataFrame, reports: DataFrame,
                            km: float = 150, max_age: dt.timedelta = dt.timedelta(hours=3)) -> DataFrame:
    """Every flight once, with the latest report of the nearest station that reported within ``max_age`` before departure.

    ``reports`` are staged ones.  Stations lie at most ``km`` from the origin
    airport; of equally near ones the lowest code counts.  Flights without such
    a station, a known origin or a departure time have no weather.
    """
    reports = reports.withColumnRenamed("airport_icao_code", "station_code")
    places = airports.select(F.col("airport_iata_code").alias("near_code"), "latitude", "longitude")
    near = small_side(within_distance(places, station_places(directory), km))

    at = at_clock("flight_dt", F.coalesce("actual_dep_tm", "sched_dep_tm"))
    # Reports by hour and the lists made of them outgrow the files they come from, so none of them may be broadcast by file size.
    known = F.col("origin_code").isNotNull() & F.col("at").isNotNull()
    flights = fact.select(*FLIGHT_KEY, "cancelled_flg", at.alias("at")).withColumn("hour", join_bucket(F.col("at"), known, [*FLIGHT_KEY, "at"]))
    asked = flights.where(known).select(F.col("origin_code").alias("near_code"), "hour").distinct().join(near, "near_code")
    lists = asked.join(_reports_by_hour(reports, max_age).hint("merge"), ["station_code", "hour"]).groupBy("near_code", F.col("hour").alias("near_hour")).agg(
        F.collect_list(F.struct("distance_km", "station_code", "times")).alias("stations"))

    def latest(times: Column) -> Column:
        return F.array_max(F.filter(times, lambda t: (t <= F.col("at")) & (t >= F.col("at") - F.lit(max_age))))

    served = F.filter(F.transform("stations", lambda s: F.struct(s["distance_km"].alias("distance_km"), s["station_code"].alias("station_code"), latest(s["times"]).alias("time"))),
                      lambda s: s["time"].isNotNull())
    picked = flights.join(lists.hint("merge"), (F.col("origin_code") == F.col("near_code")) & (F.col("hour") == F.col("near_hour")), "left").select(
        *FLIGHT_KEY, "cancelled_flg", F.array_min(served).alias("s")).select(*FLIGHT_KEY, "cancelled_flg", "s.distance_km", "s.station_code", F.col("s.time").alias("weather_time"))
    # Flights without a station spread over all tasks by their bucket.
    picked = picked.withColumn("bucket", join_bucket(F.col("weather_time"), F.col("station_code").isNotNull(), FLIGHT_KEY))
    values = reports.select(F.col("station_code").alias("code"), "local_time", hour_of("local_time").alias("reported"), *(F.col(k).alias(v) for k, v in WEATHER_OUT.items()))
    same = (F.col("station_code") == F.col("code")) & (F.col("bucket") == F.col("reported")) & (F.col("weather_time") == F.col("local_time"))
    return picked.join(values.hint("merge"), same, "left").select(
        "carrier_code", "carrier_flight_num", "flight_dt", "origin_code", "dest_code", "cancelled_flg", "station_code", "distance_km", "weather_time", *WEATHER_OUT.values())
