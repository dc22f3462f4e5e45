"""Datasets behind the dashboard charts and the report's analyses.

Each function takes modelled tables (the flight fact, the airport dimension,
the weather history) and returns an aggregate.  Every aggregate groups on
the origin airport or finer keys, so Spark's partial (map-side) aggregation
shrinks the data before the shuffle and a hub airport holding a large share
of the flights costs one pre-aggregated row per task, not a hot partition.
Airport attributes come from the dimension, which is broadcast after a size
check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side

REASON_NAMES = {
    # Cancellation codes of the on-time data and their names.
    "A": "Airline/Carrier",
    "B": "Weather",
    "C": "National Air System",
    "D": "Security",
}


def reason_name(code: str | Column = "cancellation_code") -> Column:
    c = F.col(code) if isinstance(code, str) else code
    out = F.lit("Other")
    for k in reversed(list(REASON_NAMES)):
        out = F.when(c == k, F.lit(REASON_NAMES[k])).otherwise(out)
    return out


def snow_flag(ww: str | Column = "ww") -> Column:
    """1 when the present-weather text reports snow ('SN' code or the word), else 0."""
    c = F.col(ww) if isinstance(ww, str) else ww
    return F.when(F.upper(c).contains("SN"), 1).otherwise(0)


def _dim(airports: DataFrame, *cols: str) -> DataFrame:
    return small_side(airports.select("airport_iata_code", *cols))


def airport_map(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Position, flight count and cancellation rate per origin airport."""
    per = fact.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("flight_count"),
        F.sum(F.when(F.col("cancelled_flg") == 1, 1).otherwise(0)).alias("_cancelled"),
    )
    dim = _dim(airports, "latitude", "longitude", "elevation_ft")
    out = per.join(dim, per.airport_code == dim.airport_iata_code, "left")
    return out.select(
        "airport_code", "latitude", "longitude", "elevation_ft", "flight_count",
        (F.col("_cancelled") / F.col("flight_count")).alias("cancel_rate"),
    )


def route_distance(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Mean distance from each origin to each destination city."""
    dim = _dim(airports, "city_nm")
    j = fact.select("origin_code", "dest_code", "distance").join(
        dim, F.col("dest_code") == F.col("airport_iata_code"), "left"
    )
    return j.groupBy("origin_code", F.col("city_nm").alias("dest_city")).agg(
        F.avg("distance").alias("avg_distance")
    )


def longest_routes(route_dist: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the greatest mean distance (a top-k report)."""
    ranked = route_dist.where(F.col("avg_distance").isNotNull()).orderBy(
        F.col("avg_distance").desc(), F.col("origin_code").asc(), F.col("dest_city").asc_nulls_last()
    ).limit(k)
    w = Window.orderBy(
        F.col("avg_distance").desc(), F.col("origin_code").asc(), F.col("dest_city").asc_nulls_last()
    )
    return ranked.select(
        F.row_number().over(w).alias("rank"), "origin_code", "dest_city", "avg_distance"
    )


def monthly_cancellations(cancelled: DataFrame) -> DataFrame:
    """Cancellations per calendar month and origin airport."""
    return cancelled.groupBy(
        F.trunc(F.col("flight_date"), "month").alias("month"),
        F.col("origin_code").alias("airport_code"),
    ).agg(F.count("*").alias("cancel_count"))


def reason_shares(fact: DataFrame) -> DataFrame:
    """Each cancellation reason's share of an origin airport's cancellations."""
    per = (
        fact.where(F.col("cancelled_flg") == 1)
        .groupBy(F.col("origin_code").alias("airport_code"), reason_name().alias("reason"))
        .agg(F.count("*").alias("cancel_count"))
    )
    tot = Window.partitionBy("airport_code")
    return per.withColumn("share", F.col("cancel_count") / F.sum("cancel_count").over(tot))


def route_distribution(fact: DataFrame) -> DataFrame:
    """Flights per route and the route's share of its origin's flights."""
    per = fact.groupBy("origin_code", "dest_code").agg(F.count("*").alias("flight_count"))
    tot = Window.partitionBy("origin_code")
    return per.withColumn("share", F.col("flight_count") / F.sum("flight_count").over(tot))


def delay_histogram(fact: DataFrame, width: int = 5) -> DataFrame:
    """Departure delays of completed flights per origin, in bins of ``width`` minutes."""
    d = fact.where((F.col("cancelled_flg") == 0) & F.col("dep_delay_min").isNotNull())
    b = (F.floor(F.col("dep_delay_min") / F.lit(width)) * F.lit(width)).cast("int")
    return d.groupBy(F.col("origin_code").alias("airport_code"), b.alias("bin_start")).agg(
        F.count("*").alias("flight_count")
    )


def temperature_by_snow(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """Temperature range and mean per airport, with and without snow reported."""
    dim = small_side(airports.select("airport_rk", F.col("airport_iata_code").alias("airport_code")))
    w = weather.select("airport_rk", "t", snow_flag().alias("_snow")).join(dim, "airport_rk")

    def side(flag: int, name: str) -> list[Column]:
        t = F.when(F.col("_snow") == flag, F.col("t"))
        return [F.min(t).alias(f"t_min_{name}"), F.max(t).alias(f"t_max_{name}"), F.avg(t).alias(f"t_avg_{name}")]

    return w.groupBy("airport_code").agg(*side(1, "snow"), *side(0, "no_snow"))


def top_destinations(fact: DataFrame, k: int = 4) -> DataFrame:
    """The k busiest destinations of every origin (ties by code)."""
    per = fact.groupBy("origin_code", "dest_code").agg(F.count("*").alias("flight_count"))
    w = Window.partitionBy("origin_code").orderBy(F.col("flight_count").desc(), F.col("dest_code").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("origin_code", "rank", "dest_code", "flight_count")
    )


def hub_concentration(fact: DataFrame, k: int = 4) -> DataFrame:
    """Share of each origin's flights going to its k busiest destinations."""
    dist = route_distribution(fact)
    w = Window.partitionBy("origin_code").orderBy(F.col("flight_count").desc(), F.col("dest_code").asc())
    ranked = dist.withColumn("_rank", F.row_number().over(w))
    return ranked.groupBy("origin_code").agg(
        F.count("*").alias("destination_count"),
        F.sum(F.when(F.col("_rank") <= k, F.col("share")).otherwise(0.0)).alias("top_share"),
    )
