"""The tables behind the dashboard's seven charts, made from a stored warehouse.

``refresh_dashboard`` makes them whole.  ``update_dashboard`` keeps them current
from monthly summaries of the flights (``skyledger.plans.summaries``) and tells
what each delivery changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side
from skyledger.plans import dashboard as D
from skyledger.plans.summaries import summary_table, update_summaries
from skyledger.plans.warehouse import stored_tables
from skyledger.sources import tables

#: The charts and the columns that tell their rows apart.
CHART_KEYS = {
    "airport_map": ["airport_code"],
    "route_distance": ["origin_code", "dest_city"],
    "monthly_cancellations": ["month", "airport_code"],
    "reason_shares": ["airport_code", "reason"],
    "route_distribution": ["origin_code", "dest_code"],
    "delay_histogram": ["airport_code", "bin_start"],
    "temperature_by_snow": ["airport_code"],
}


def refresh_dashboard(spark: SparkSession, warehouse_root: str, charts_root: str) -> DataFrame:
    """Write a new version of every chart table; return ``(chart, row_count)``.

    Only the warehouse's stored tables are read, as they are now.  Readers
    take the latest committed version of a chart (``tables.read_latest``), so
    they never meet a half-written one.
    """
    flights, airports, weather = stored_tables(spark, warehouse_root)
    cancelled = tables.read_table(spark, f"{warehouse_root.rstrip('/')}/dm/cancel_flights")
    charts = {
        "airport_map": D.airport_map(flights, airports),
        "route_distance": D.route_distance(flights, airports),
        "monthly_cancellations": D.monthly_cancellations(cancelled),
        "reason_shares": D.reason_shares(flights),
        "route_distribution": D.route_distribution(flights),
        "delay_histogram": D.delay_histogram(flights),
        "temperature_by_snow": D.temperature_by_snow(weather, airports),
    }
    rows = [(name, _write(chart, f"{charts_root.rstrip('/')}/{name}").count()) for name, chart in charts.items()]
    return spark.createDataFrame(rows, "chart string, row_count bigint")


def _write(chart: DataFrame, path: str) -> DataFrame:
    spark = chart.sparkSession
    return spark.read.parquet(tables.write_version(chart, path, (tables.latest_version(spark, path) or 0) + 1))


def charts_from_summaries(spark: SparkSession, summaries_root: str, airports: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The seven charts, those of flights from the monthly summaries alone."""
    routes, reasons, delays = (summary_table(spark, summaries_root, name).read() for name in ("routes", "reasons", "delays"))
    airport, total = F.col("origin_code").alias("airport_code"), lambda c: F.sum(c).alias(c)

    def share(df: DataFrame, count: str, of: str) -> DataFrame:
        return df.withColumn("share", F.col(count) / F.sum(count).over(Window.partitionBy(of)))

    places = small_side(airports.select("airport_iata_code", "latitude", "longitude", "elevation_ft"))
    cities = small_side(airports.select("airport_iata_code", F.col("city_nm").alias("dest_city")))
    bin_start = (F.floor(F.col("dep_delay_min") / 5) * 5).cast("int").alias("bin_start")
    return {
        "airport_map": routes.groupBy(airport).agg(total("flight_count"), total("cancel_count")).join(
            places, F.col("airport_code") == F.col("airport_iata_code"), "left").select(
            "airport_code", "latitude", "longitude", "elevation_ft", "flight_count", (F.col("cancel_count") / F.col("flight_count")).alias("cancel_rate")),
        "route_distance": routes.join(cities, F.col("dest_code") == F.col("airport_iata_code"), "left").groupBy("origin_code", "dest_city").agg(
            F.try_divide(F.sum("distance_sum"), F.sum("distance_count")).alias("avg_distance")),
        "monthly_cancellations": reasons.groupBy("month", airport).agg(total("cancel_count")),
        "reason_shares": share(reasons.groupBy(airport, "reason").agg(total("cancel_count")), "cancel_count", "airport_code"),
        "route_distribution": share(routes.groupBy("origin_code", "dest_code").agg(total("flight_count")), "flight_count", "origin_code"),
        "delay_histogram": delays.groupBy(airport, bin_start).agg(total("flight_count")),
        "temperature_by_snow": D.temperature_by_snow(weather, airports),
    }


def _differ(column: str, kind: str) -> Column:
    """Whether a value changed; doubles less than 1e-9 apart are the same."""
    was, now = F.col(f"was.{column}"), F.col(f"now.{column}")
    same = was.eqNullSafe(now)
    return ~(same | F.coalesce(F.abs(was - now) < 1e-9, F.lit(False)) if kind == "double" else same)


def compare_tables(before: DataFrame, after: DataFrame, key: list[str]) -> tuple[int, int, int, int]:
    """Rows after, and how many were added, removed and changed; NULL equals NULL, also in keys."""
    side = lambda df, name: df.select(F.struct(*df.columns).alias(name))
    on = F.lit(True)
    for k in key:
        on = on & F.col(f"was.{k}").eqNullSafe(F.col(f"now.{k}"))
    changed = F.lit(False)
    for column, kind in after.dtypes:
        if column not in key:
            changed = changed | _differ(column, kind)
    was, now = F.col("was").isNotNull(), F.col("now").isNotNull()
    return tuple(side(before, "was").join(side(after, "now"), on, "full").agg(
        F.count_if(now), F.count_if(now & ~was), F.count_if(was & ~now), F.count_if(was & now & changed)).first())


def update_dashboard(spark: SparkSession, warehouse_root: str, charts_root: str) -> DataFrame:
    """Bring the chart tables up to the stored warehouse; return what changed in each.

    Only flight months whose stored files changed are summarized again, and
    only charts that differ get a new version.  Returns chart, row_count (now),
    added_count, removed_count and changed_count.
    """
    root, charts_root = warehouse_root.rstrip("/"), charts_root.rstrip("/")
    update_summaries(spark, f"{root}/dds/dds_flights", f"{charts_root}/summaries")
    _, airports, weather = stored_tables(spark, root)
    rows = []
    for name, chart in charts_from_summaries(spark, f"{charts_root}/summaries", airports, weather).items():
        path = f"{charts_root}/{name}"
        before = tables.read_latest(spark, path)
        counts = compare_tables(chart.limit(0) if before is None else before, chart, CHART_KEYS[name])
        if before is None or any(counts[1:]):
            _write(chart, path)
        rows.append((name, *counts))
    return spark.createDataFrame(rows, "chart string, row_count bigint, added_count bigint, removed_count bigint, changed_count bigint")
