"""The route network: what a hub means to the airports that depend on it.

Both analyses first reduce the flights to routes or to daily counts per route,
with map-side aggregation; everything after that grows with the number of
airports and days, not with the number of flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.plans.dashboard import top_destinations


def hub_closure_impact(fact: DataFrame) -> DataFrame:
    """For every route, the share of airports that its origin would lose with the destination.

    An airport is within reach over one route or two in sequence.  It is lost
    with a hub when no route leads there directly and the hub is the only
    place to change.
    """
    routes = fact.where("cancelled_flg = 0 and origin_code != dest_code").groupBy("origin_code", "dest_code").agg(
        F.count("*").alias("flights"))
    first = routes.select("origin_code", F.col("dest_code").alias("via"))
    second = routes.select(F.col("origin_code").alias("via"), F.col("dest_code").alias("reached"))
    changes = first.join(second, "via").where("origin_code != reached").select("origin_code", "reached", "via", F.lit(False).alias("direct"))
    direct = routes.select("origin_code", F.col("dest_code").alias("reached"), F.lit(None).cast("string").alias("via"), F.lit(True).alias("direct"))
    reach = changes.unionByName(direct).groupBy("origin_code", "reached").agg(
        F.bool_or("direct").alias("direct"), F.min("via").alias("low"), F.max("via").alias("high"))

    # The only place to change on the way to an airport; NULL where there is another way.
    sole = F.when(~F.col("direct") & (F.col("low") == F.col("high")), F.col("low"))
    none = F.lit(0).cast("long")
    tied = reach.select("origin_code", sole.alias("hub_code"), none.alias("flights"), F.lit(1).cast("long").alias("airports"))
    flown = routes.select("origin_code", F.col("dest_code").alias("hub_code"), "flights", none.alias("airports"))
    per_hub = tied.unionByName(flown).groupBy("origin_code", "hub_code").agg(
        F.sum("flights").alias("flight_count"), F.sum("airports").alias("lost_count"))
    return per_hub.withColumn("reachable_count", F.sum("lost_count").over(Window.partitionBy("origin_code"))).where("hub_code is not null").select(
        "origin_code", "hub_code", "flight_count", "reachable_count", "lost_count",
        (F.col("lost_count") / F.col("reachable_count")).alias("lost_share"))


def _correlation(x: Column, y: Column) -> tuple[Column, Column]:
    """(pairs, Pearson correlation) as aggregates over the rows that have both values; NULL for a constant."""
    both = x.isNotNull() & y.isNotNull()
    x, y = F.when(both, x), F.when(both, y)
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.covar_samp(x, y) / (F.stddev_samp(x) * F.stddev_samp(y))
    return F.count(x), F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def hub_disruption_spread(fact: DataFrame, k: int = 4) -> DataFrame:
    """How far an origin's daily cancellations follow those of its ``k`` busiest destinations.

    The daily cancellation rate of all flights leaving the hub is correlated
    with that of the origin's flights to the hub, and of its other flights.
    """
    decided = fact.where("cancelled_flg in (0, 1) and flight_dt is not null and origin_code is not null")
    by_route = decided.groupBy("origin_code", "dest_code", "flight_dt").agg(F.count("*").alias("n"), F.sum("cancelled_flg").alias("c"))
    by_origin = by_route.groupBy("origin_code", "flight_dt").agg(F.sum("n").alias("all_n"), F.sum("c").alias("all_c"))
    hubs = top_destinations(fact, k).where("origin_code is not null and dest_code is not null").select("origin_code", F.col("dest_code").alias("hub_code"))

    days = hubs.join(by_origin, "origin_code", "left").join(
        by_route.withColumnRenamed("dest_code", "hub_code"), ["origin_code", "hub_code", "flight_dt"], "left").join(
        by_origin.select(F.col("origin_code").alias("hub_code"), "flight_dt", (F.col("all_c") / F.col("all_n")).alias("hub_rate")),
        ["hub_code", "flight_dt"], "left")
    others = F.col("all_n") - F.coalesce("n", F.lit(0))
    elsewhere = F.when(others > 0, (F.col("all_c") - F.coalesce("c", F.lit(0))) / others)
    (to_hub_days, to_hub), (elsewhere_days, other) = (
        _correlation(F.col("hub_rate"), rate) for rate in (F.col("c") / F.col("n"), elsewhere))
    return days.groupBy("origin_code", "hub_code").agg(
        to_hub_days.alias("days_to_hub"), to_hub.alias("corr_to_hub"), elsewhere_days.alias("days_elsewhere"), other.alias("corr_elsewhere"))
