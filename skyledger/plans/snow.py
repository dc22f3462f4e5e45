"""Spells of snow at each airport, and the flights that fell into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.timeparts import at_clock, truncate
from skyledger.operators.broadcast import is_small, small_side
from skyledger.operators.intervals import interval_join
from skyledger.plans.dashboard import snow_flag
from skyledger.session import scratch_dir


def _numbered_runs(df: DataFrame, by: list[str], at: str) -> DataFrame:
    """Number the unbroken runs of equal ``snow`` within ``by``, in ``at`` order."""
    order = Window.partitionBy(*by).orderBy(at)
    turns = df.withColumn("_turn", F.coalesce((F.col("snow") != F.lag("snow").over(order)).cast("int"), F.lit(0)))
    return turns.withColumn("run", F.sum("_turn").over(order)).drop("_turn")


def snow_runs(weather: DataFrame) -> DataFrame:
    """Unbroken runs of snow reports: airport_rk, spell_start, spell_end, report_count, t_min, min_visibility.

    Runs are found within each airport's days first; only those, a few a day,
    are then put in order per airport and merged over midnight.
    """
    reports = weather.select(
        "airport_rk", "local_time", "valid_to", "t", "vv", snow_flag().alias("snow"), truncate("local_time", "day").alias("day"))
    of_day = _numbered_runs(reports, ["airport_rk", "day"], "local_time").groupBy("airport_rk", "day", "run", "snow").agg(
        F.min("local_time").alias("start"), F.max_by("valid_to", "local_time").alias("stop"), F.count("*").alias("reports"),
        F.min("t").alias("t"), F.min("vv").alias("vv")).drop("run")
    return _numbered_runs(of_day, ["airport_rk"], "start").where("snow = 1").groupBy("airport_rk", "run").agg(
        F.min("start").alias("spell_start"), F.max_by("stop", "start").alias("spell_end"), F.sum("reports").alias("report_count"),
        F.min("t").alias("t_min"), F.min("vv").alias("min_visibility")).drop("run")


def snow_spells(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Every spell of snow with its length, severity and the flights scheduled during it.

    A spell lasts until the report that ends it, whatever the gaps between
    reports; one that no report has ended is open.
    """
    spark, path = fact.sparkSession, scratch_dir(fact.sparkSession, "snow-spells")
    codes = small_side(airports.select("airport_rk", F.col("airport_iata_code").alias("airport_code")))
    snow_runs(weather).join(codes, "airport_rk").drop("airport_rk").write.parquet(path)
    spells = spark.read.parquet(path)

    snowy = small_side(spells.select(F.col("airport_code").alias("origin_code")).distinct())
    flights = fact.where("cancelled_flg in (0, 1)").join(snowy, "origin_code", "left_semi").select(
        "origin_code", "cancelled_flg", at_clock("flight_dt", "sched_dep_tm").alias("departs")).where("departs is not null")
    hit = interval_join(flights, spells, "origin_code", "airport_code", F.col("departs"), "spell_start", "spell_end", ["spell_start"],
                        open_bounded=is_small(airports)).where("spell_start is not null")
    counts = hit.groupBy(F.col("origin_code").alias("airport_code"), "spell_start").agg(
        F.count("*").alias("flights"), F.sum("cancelled_flg").alias("cancelled"))
    none = F.lit(0).cast("long")
    return spells.join(counts, ["airport_code", "spell_start"], "left").select(
        "airport_code", "spell_start", "spell_end", "report_count", "t_min", "min_visibility",
        F.coalesce("flights", none).alias("flight_count"), F.coalesce("cancelled", none).alias("cancel_count"),
        (F.col("cancelled") / F.col("flights")).alias("cancel_rate"))
