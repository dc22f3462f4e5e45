"""Daily departures and arrivals of every airport, forecast some weeks ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import scratch_dir


def operations_forecast(fact: DataFrame, horizon: int = 28, weeks: int = 8) -> DataFrame:
    """Forecast and actual operations per airport for each of the last ``horizon`` dates.

    The forecast is the airport's mean on that weekday over the ``weeks``
    before the horizon (fewer for an airport that opened later), which follows
    the season yet evens out single days.  ``last_week_count`` is the plain
    alternative to judge it by: the same weekday of the last week.
    """
    spark, path = fact.sparkSession, scratch_dir(fact.sparkSession, "operations")
    flown = fact.where("cancelled_flg = 0 and flight_dt is not null")
    codes = F.array_compact(F.array_distinct(F.array("origin_code", "dest_code")))
    flown.select(F.explode(codes).alias("airport_code"), "flight_dt").groupBy("airport_code", "flight_dt").agg(
        F.count("*").alias("operations")).write.parquet(path)
    daily = spark.read.parquet(path)

    last = F.lit(daily.agg(F.max("flight_dt")).first()[0]).cast("date")
    start, weekday = F.date_sub(last, horizon - 1), F.weekday("flight_dt").alias("weekday")
    past = daily.where(F.col("flight_dt") < start)
    airports = past.groupBy("airport_code").agg(F.min("flight_dt").alias("opened"))
    count = lambda days: F.sum(F.when(F.col("flight_dt") >= F.date_sub(start, days), F.col("operations")).otherwise(0))
    usual = past.groupBy("airport_code", weekday).agg(count(7).alias("last_week"), count(7 * weeks).alias("recent"))

    dates = airports.select("airport_code", "opened", F.explode(F.sequence(start, last)).alias("flight_dt"))
    rows = dates.withColumn("weekday", weekday).join(usual, ["airport_code", "weekday"], "left").join(daily, ["airport_code", "flight_dt"], "left")
    open_weeks = F.least(F.lit(weeks), F.ceil(F.date_diff(start, F.col("opened")) / 7))
    none = F.lit(0).cast("long")
    return rows.select(
        "airport_code", "flight_dt", F.coalesce("operations", none).alias("actual_count"), F.coalesce("last_week", none).alias("last_week_count"),
        (F.coalesce("recent", none) / open_weeks).alias("forecast_count"))
