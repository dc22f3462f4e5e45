"""Analyses of traffic, delays, seasonality and weather risk per origin airport.

Every aggregate groups on the origin airport (or finer), so Spark combines
partial aggregates map-side and a hub airport holding a large share of all
flights costs one partial row per task, never a hot partition.  Where a
statistic needs the distribution of a value (mode, exact percentile), the
fact is first reduced to a histogram ``(airport, value, count)`` whose size
is bounded by the number of distinct values, and the statistic is taken from
that histogram with Spark's frequency-weighted aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.timeparts import month_text
from skyledger.operators.broadcast import small_side
from skyledger.plans.dashboard import REASON_NAMES, reason_name, reason_shares, snow_flag
from skyledger.plans.marts import STUDY_AIRPORTS

REASONS = [*REASON_NAMES.values(), "Other"]

# Meteorological seasons by calendar month.
SEASON_OF_MONTH = {
    12: "winter", 1: "winter", 2: "winter",
    3: "spring", 4: "spring", 5: "spring",
    6: "summer", 7: "summer", 8: "summer",
    9: "autumn", 10: "autumn", 11: "autumn",
}

WEATHER_MEASURES = ["temperature", "pressure", "wind_speed", "visibility"]


def _is(flag: int) -> Column:
    return F.when(F.col("cancelled_flg") == flag, 1).otherwise(0)


def _decided(fact: DataFrame) -> DataFrame:
    """Flights whose cancellation flag is known (0 or 1)."""
    return fact.where(F.col("cancelled_flg").isin(0, 1))


def season(month: Column) -> Column:
    out = F.lit(None).cast("string")
    for m, name in SEASON_OF_MONTH.items():
        out = F.when(month == m, F.lit(name)).otherwise(out)
    return out


def _stack(df: DataFrame, keep: list[str], name_col: str, pairs: dict[str, list[Column]], cols: list[str]) -> DataFrame:
    """Unpivot: one output row per entry of ``pairs`` (name -> values of ``cols``)."""
    rows = F.array(*[
        F.struct(F.lit(name).alias(name_col), *[v.alias(c) for v, c in zip(vals, cols)])
        for name, vals in pairs.items()
    ])
    return df.select(*keep, F.inline(rows))


# ------------------------------------------------------------- cancellations


def reason_share_range(fact: DataFrame) -> DataFrame:
    """Lowest and highest share of each reason over airports with cancellations.

    One pass groups cancellations per airport with a count per reason, so an
    airport without a reason has share 0 without any cross join; a global
    aggregate over the per-airport rows (one per airport) gives the range.
    """
    c = fact.where(F.col("cancelled_flg") == 1).withColumn("_reason", reason_name())
    per = c.groupBy("origin_code").agg(
        F.count("*").alias("_total"),
        *[F.sum(F.when(F.col("_reason") == r, 1).otherwise(0)).alias(f"_n{i}") for i, r in enumerate(REASONS)],
    )
    shares = per.select(*[(F.col(f"_n{i}") / F.col("_total")).alias(f"_s{i}") for i in range(len(REASONS))])
    rng = shares.agg(
        F.count("*").alias("airport_count"),
        *[F.min(f"_s{i}").alias(f"_min{i}") for i in range(len(REASONS))],
        *[F.max(f"_s{i}").alias(f"_max{i}") for i in range(len(REASONS))],
    )
    out = _stack(
        rng, ["airport_count"], "reason",
        {r: [F.col(f"_min{i}"), F.col(f"_max{i}")] for i, r in enumerate(REASONS)},
        ["min_share", "max_share"],
    )
    return out.select("reason", "min_share", "max_share", "airport_count")


def seasonal_peaks(cancelled: DataFrame) -> DataFrame:
    """Months and seasons ranked by cancellations per origin airport."""
    c = cancelled.where(F.col("flight_date").isNotNull())
    months = c.groupBy(
        F.col("origin_code").alias("airport_code"),
        F.lit("month").alias("period_type"),
        month_text("flight_date").alias("period"),
    ).agg(F.count("*").alias("cancel_count"))
    seasons = c.groupBy(
        F.col("origin_code").alias("airport_code"),
        F.lit("season").alias("period_type"),
        season(F.month("flight_date")).alias("period"),
    ).agg(F.count("*").alias("cancel_count"))
    w = Window.partitionBy("airport_code", "period_type").orderBy(F.col("cancel_count").desc())
    return months.unionByName(seasons).withColumn("rank", F.dense_rank().over(w))


def airport_monthly_kpis(fact: DataFrame) -> DataFrame:
    """Monthly traffic, cancellations and mean departure delay per origin."""
    done_delay = F.when(F.col("cancelled_flg") == 0, F.col("dep_delay_min"))
    g = fact.groupBy(
        F.col("origin_code").alias("airport_code"), F.trunc("flight_dt", "month").alias("month")
    ).agg(
        F.count("*").alias("flight_count"),
        F.sum(_is(1)).cast("bigint").alias("cancel_count"),
        F.sum(F.when((F.col("cancelled_flg") == 1) & (F.col("cancellation_code") == "B"), 1).otherwise(0))
        .cast("bigint").alias("weather_cancel_count"),
        F.avg(done_delay).alias("avg_dep_delay"),
    )
    return g.select(
        "airport_code", "month", "flight_count", "cancel_count", "weather_cancel_count",
        (F.col("cancel_count") / F.col("flight_count")).alias("cancel_rate"),
        "avg_dep_delay",
    )


def hourly_cancellation_rate(fact: DataFrame) -> DataFrame:
    """Cancellation rate per origin and scheduled departure hour ('2400' is hour 0)."""
    f = _decided(fact).where(F.col("sched_dep_tm").isNotNull())
    hour = (F.substring("sched_dep_tm", 1, 2).cast("int") % 24).alias("sched_hour")
    g = f.groupBy(F.col("origin_code").alias("airport_code"), hour).agg(
        F.count("*").alias("flight_count"), F.sum(_is(1)).cast("bigint").alias("cancel_count")
    )
    return g.withColumn("cancel_rate", F.col("cancel_count") / F.col("flight_count"))


# -------------------------------------------------------------------- delays


def _completed_dep_delays(fact: DataFrame) -> DataFrame:
    return fact.where((F.col("cancelled_flg") == 0) & F.col("dep_delay_min").isNotNull())


def delay_histogram_exact(fact: DataFrame) -> DataFrame:
    """``(airport_code, delay, n)``: how many completed flights had each delay."""
    return _completed_dep_delays(fact).groupBy(
        F.col("origin_code").alias("airport_code"), F.col("dep_delay_min").alias("delay")
    ).agg(F.count("*").alias("n"))


def delay_profile(fact: DataFrame) -> DataFrame:
    """Share within ten minutes, most common delay, exact 99th percentile and max.

    Built on the per-airport delay histogram: the mode is the value with the
    greatest count (ties to the smaller value) and the percentile is Spark's
    exact, linearly interpolated ``percentile`` weighted by the counts.
    """
    h = delay_histogram_exact(fact)
    in_0_10 = F.when((F.col("delay") >= 0) & (F.col("delay") <= 10), F.col("n")).otherwise(0)
    g = h.groupBy("airport_code").agg(
        F.sum("n").alias("flight_count"),
        F.sum(in_0_10).alias("_n_0_10"),
        F.max(F.struct(F.col("n"), (-F.col("delay")).alias("_neg"))).alias("_mode"),
        F.percentile(F.col("delay"), F.lit(0.99), F.col("n")).alias("p99_delay"),
        F.max("delay").alias("max_delay"),
    )
    return g.select(
        "airport_code",
        F.col("flight_count").cast("bigint").alias("flight_count"),
        (F.col("_n_0_10") / F.col("flight_count")).alias("share_0_10"),
        (-F.col("_mode._neg")).cast("int").alias("modal_delay"),
        F.col("p99_delay").cast("double").alias("p99_delay"),
        F.col("max_delay").cast("int").alias("max_delay"),
    )


def delay_quantiles_approx(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of departure delay per origin, one pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    the aggregate combines map-side; its rank error is about 1/accuracy and
    every returned value is a delay that occurred.
    """
    f = _completed_dep_delays(fact)
    g = f.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("flight_count"),
        F.percentile_approx("dep_delay_min", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "airport_code", "flight_count",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def delay_extremes(fact: DataFrame) -> DataFrame:
    """Smallest and largest departure and arrival delays of completed flights."""
    f = fact.where(F.col("cancelled_flg") == 0)
    return f.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.min("dep_delay_min").alias("min_dep_delay"),
        F.max("dep_delay_min").alias("max_dep_delay"),
        F.min("arr_delay_min").alias("min_arr_delay"),
        F.max("arr_delay_min").alias("max_arr_delay"),
    )


CAUSES = {
    "carrier_min": "carrier_delay_min",
    "weather_min": "weather_delay_min",
    "nas_min": "nas_delay_min",
    "security_min": "security_delay_min",
    "late_aircraft_min": "late_aircraft_delay_min",
}


def delay_cause_totals(fact: DataFrame) -> DataFrame:
    """Delay minutes by cause of completed flights per origin."""
    f = fact.where(F.col("cancelled_flg") == 0)
    any_cause = F.lit(False)
    for c in CAUSES.values():
        any_cause = any_cause | F.col(c).isNotNull()
    return f.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("flight_count"),
        F.sum(F.when(any_cause, 1).otherwise(0)).cast("bigint").alias("delayed_count"),
        *[F.sum(c).cast("bigint").alias(name) for name, c in CAUSES.items()],
    )


# ------------------------------------------------------------- weather risk


def _matched(weather_flights_asof: DataFrame) -> DataFrame:
    return _decided(weather_flights_asof).where(F.col("weather_time").isNotNull())


def weather_cancel_risk(weather_flights_asof: DataFrame, cold_below: float = -7.0) -> DataFrame:
    """Cancellation rate per origin under snow and cold, from the weather in force."""
    f = _matched(weather_flights_asof)
    cold = F.when(F.col("temperature") < cold_below, 1).when(F.col("temperature").isNotNull(), 0)
    g = f.groupBy(
        F.col("origin_code").alias("airport_code"),
        snow_flag("weather_phenomena").alias("snow_flg"),
        cold.alias("cold_flg"),
    ).agg(F.count("*").alias("flight_count"), F.avg("cancelled_flg").alias("cancel_rate"))
    return g


def weather_correlation(weather_flights_asof: DataFrame) -> DataFrame:
    """Pearson correlation of cancellation with each weather measure per origin.

    Built from ``covar_samp`` and ``stddev_samp`` over the pairs where the
    measure is present (Spark's streaming central-moment aggregates, which
    merge map-side and stay stable over many rows).  ``corr`` itself would
    divide by zero under ANSI mode when a variable is constant; here that
    case, and fewer than two pairs, give NULL.
    """
    f = _matched(weather_flights_asof)
    y = F.col("cancelled_flg").cast("double")
    aggs = []
    for m in WEATHER_MEASURES:
        x = F.col(m)
        aggs += [
            F.count(x).alias(f"{m}_n"),
            F.covar_samp(x, y).alias(f"{m}_cov"),
            F.stddev_samp(x).alias(f"{m}_sx"),
            F.stddev_samp(F.when(x.isNotNull(), y)).alias(f"{m}_sy"),
            # A constant's deviation can be a rounding remainder instead of 0.
            ((F.min(x) < F.max(x)) & (F.min(F.when(x.isNotNull(), y)) < F.max(F.when(x.isNotNull(), y)))).alias(f"{m}_varies"),
        ]
    g = f.groupBy(F.col("origin_code").alias("airport_code")).agg(*aggs)

    def corr(m: str) -> Column:
        sx, sy = F.col(f"{m}_sx"), F.col(f"{m}_sy")
        ok = F.col(f"{m}_varies") & (sx > 0) & (sy > 0)
        r = F.col(f"{m}_cov") / (sx * sy)
        return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))

    return _stack(
        g, ["airport_code"], "measure",
        {m: [F.col(f"{m}_n"), corr(m)] for m in WEATHER_MEASURES},
        ["pair_count", "corr"],
    )


def snow_days(weather: DataFrame) -> DataFrame:
    """``(airport_rk, obs_date, is_snow)`` per airport and local date with reports."""
    return weather.groupBy("airport_rk", F.to_date("local_time").alias("obs_date")).agg(
        F.max(snow_flag()).alias("is_snow")
    )


def snow_day_cancellations(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> DataFrame:
    """Flights and cancellations per origin on snow days, other days and unknown days.

    The per-day snow table has one row per airport and day; it is joined on
    ``(airport_rk, date)``, so the hub's flights spread over its days.
    """
    dim = small_side(airports.select(F.col("airport_iata_code").alias("_code"), F.col("airport_rk").alias("_rk")))
    f = _decided(fact).join(dim, F.col("origin_code") == F.col("_code"), "left")
    days = snow_days(weather)
    j = f.join(
        days, (F.col("_rk") == F.col("airport_rk")) & (F.col("flight_dt") == F.col("obs_date")), "left"
    )
    kind = F.when(F.col("is_snow") == 1, "snow").when(F.col("is_snow") == 0, "no_snow").otherwise("unknown")
    g = j.groupBy(F.col("origin_code").alias("airport_code"), kind.alias("day_kind")).agg(
        F.count("*").alias("flight_count"), F.sum(_is(1)).cast("bigint").alias("cancel_count")
    )
    return g.withColumn("cancel_rate", F.col("cancel_count") / F.col("flight_count"))


def study_airport_summary(
    fact: DataFrame, temperature_by_snow: DataFrame, airports: tuple[str, ...] | list[str] = tuple(STUDY_AIRPORTS)
) -> DataFrame:
    """Headline figures of the study airports, one row each even without flights."""
    spark = fact.sparkSession
    wanted = spark.createDataFrame([(a,) for a in airports], "airport_code string")
    f = fact.where(F.col("origin_code").isin(list(airports)))
    traffic = f.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("flight_count"),
        F.sum(_is(1)).alias("_cancelled"),
    )
    shares = reason_shares(f)
    weather_share = shares.groupBy("airport_code").agg(
        F.sum(F.when(F.col("reason") == "Weather", F.col("share")).otherwise(0.0)).alias("weather_share")
    )
    temps = temperature_by_snow.select("airport_code", "t_avg_snow", "t_avg_no_snow")
    out = (
        wanted.join(F.broadcast(traffic), "airport_code", "left")
        .join(F.broadcast(weather_share), "airport_code", "left")
        .join(F.broadcast(temps.where(F.col("airport_code").isin(list(airports)))), "airport_code", "left")
    )
    return out.select(
        "airport_code",
        F.coalesce(F.col("flight_count"), F.lit(0)).cast("bigint").alias("flight_count"),
        (F.col("_cancelled") / F.col("flight_count")).alias("cancel_rate"),
        "weather_share", "t_avg_snow", "t_avg_no_snow",
    )


# ------------------------------------------------------- routes and carriers


def route_delay_profile(fact: DataFrame) -> DataFrame:
    """Arrival delays per route of completed flights: mean, exact p90 and late share.

    The exact, interpolated percentile is taken from the route's delay
    histogram, whose size is bounded by the distinct delay values.
    """
    f = fact.where((F.col("cancelled_flg") == 0) & F.col("arr_delay_min").isNotNull())
    h = f.groupBy("origin_code", "dest_code", F.col("arr_delay_min").alias("delay")).agg(
        F.count("*").alias("n")
    )
    g = h.groupBy("origin_code", "dest_code").agg(
        F.sum("n").alias("flight_count"),
        F.sum(F.col("delay") * F.col("n")).alias("_total"),
        F.sum(F.when(F.col("delay") >= 15, F.col("n")).otherwise(0)).alias("_late"),
        F.percentile(F.col("delay"), F.lit(0.9), F.col("n")).alias("p90_arr_delay"),
    )
    return g.select(
        "origin_code", "dest_code", F.col("flight_count").cast("bigint").alias("flight_count"),
        (F.col("_total") / F.col("flight_count")).alias("avg_arr_delay"),
        F.col("p90_arr_delay").cast("double").alias("p90_arr_delay"),
        (F.col("_late") / F.col("flight_count")).alias("late_share"),
    )


def carrier_cancellation_shares(fact: DataFrame) -> DataFrame:
    """Cancellations per carrier and origin, with the carrier-caused and weather shares."""
    c1 = F.col("cancelled_flg") == 1
    g = fact.groupBy("carrier_code", F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("flight_count"),
        F.sum(F.when(c1, 1).otherwise(0)).cast("bigint").alias("cancel_count"),
        F.sum(F.when(c1 & (F.col("cancellation_code") == "A"), 1).otherwise(0)).alias("_a"),
        F.sum(F.when(c1 & (F.col("cancellation_code") == "B"), 1).otherwise(0)).alias("_b"),
    )
    has = F.col("cancel_count") > 0
    return g.select(
        "carrier_code", "airport_code", "flight_count", "cancel_count",
        (F.col("cancel_count") / F.col("flight_count")).alias("cancel_rate"),
        F.when(has, F.col("_a") / F.col("cancel_count")).alias("carrier_share"),
        F.when(has, F.col("_b") / F.col("cancel_count")).alias("weather_share"),
    )


def tail_rotation_delays(fact: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often a late inbound aircraft makes its next departure late, per origin.

    A rotation is a completed flight whose aircraft (``tail_num``) had landed
    at its origin with the leg before, on the same day; legs are ordered by actual departure
    minute, then by the flight key.  The window is one aircraft-day, a group
    that the aircraft's own schedule keeps to a few legs.
    """
    legs = fact.where(
        (F.col("cancelled_flg") == 0) & F.col("tail_num").isNotNull() & F.col("flight_dt").isNotNull()
        & F.col("actual_dep_tm").isNotNull()
    ).withColumn("_dep", F.col("actual_dep_tm").cast("int"))
    w = Window.partitionBy("tail_num", "flight_dt").orderBy(
        "_dep", "carrier_code", "carrier_flight_num", "origin_code", "dest_code"
    )
    legs = legs.withColumn("_prev_arr", F.lag("arr_delay_min").over(w)).withColumn(
        "_connects", F.lag("dest_code").over(w) == F.col("origin_code")
    )
    rot = legs.where(F.col("_connects") & F.col("_prev_arr").isNotNull() & F.col("dep_delay_min").isNotNull())
    after_late = F.col("_prev_arr") >= late_minutes
    late = F.col("dep_delay_min") >= late_minutes
    g = rot.groupBy(F.col("origin_code").alias("airport_code")).agg(
        F.count("*").alias("rotation_count"),
        F.sum(F.when(after_late, 1).otherwise(0)).cast("bigint").alias("after_late_count"),
        F.sum(F.when(after_late & late, 1).otherwise(0)).alias("_ll"),
        F.sum(F.when(~after_late & late, 1).otherwise(0)).alias("_ol"),
    )
    on_time = F.col("rotation_count") - F.col("after_late_count")
    return g.select(
        "airport_code", "rotation_count", "after_late_count",
        F.when(F.col("after_late_count") > 0, F.col("_ll") / F.col("after_late_count")).alias("late_after_late_share"),
        F.when(on_time > 0, F.col("_ol") / on_time).alias("late_after_on_time_share"),
    )
