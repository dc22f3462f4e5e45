"""Monthly summaries of the stored flights, from which charts and delay percentiles of any period follow.

Sums, counts and sketches of months can be put together, so a delivery makes
only its own months' summaries anew.  Beside the summaries lies a digest of the
stored files that each month was made from, which tells the months that changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.plans.dashboard import reason_name
from skyledger.plans.staging import FLIGHT_MONTH
from skyledger.sources import tables
from skyledger.sources.parts import NO_PART, PartedTable

#: Size of the delay sketches; a percentile is then off by less than half a percent of all ranks.
SKETCH_SIZE = 800


def routes(months: DataFrame) -> DataFrame:
    """Flights, cancellations and distances per month and route."""
    return months.groupBy("month", "origin_code", "dest_code").agg(
        F.count("*").alias("flight_count"), F.count_if(F.col("cancelled_flg") == 1).alias("cancel_count"),
        F.sum("distance").alias("distance_sum"), F.count("distance").alias("distance_count"))


def reasons(months: DataFrame) -> DataFrame:
    """Cancellations per month, origin and reason."""
    return months.where("cancelled_flg = 1").groupBy("month", "origin_code", reason_name().alias("reason")).agg(F.count("*").alias("cancel_count"))


def delays(months: DataFrame) -> DataFrame:
    """Completed flights per month, origin and departure delay."""
    return months.where("cancelled_flg = 0 and dep_delay_min is not null").groupBy("month", "origin_code", "dep_delay_min").agg(F.count("*").alias("flight_count"))


def delay_sketches(months: DataFrame) -> DataFrame:
    """Number and sketch of the departure delays of completed flights per month and origin."""
    known = months.where("cancelled_flg = 0 and dep_delay_min is not null and month is not null")
    return known.groupBy("month", "origin_code").agg(
        F.count("*").alias("flight_count"), F.kll_sketch_agg_bigint(F.col("dep_delay_min").cast("long"), F.lit(SKETCH_SIZE)).alias("sketch"))


SUMMARIES: dict[str, Callable[[DataFrame], DataFrame]] = {"routes": routes, "reasons": reasons, "delays": delays, "delay_sketches": delay_sketches}


def with_month(flights: DataFrame) -> DataFrame:
    return flights.withColumn("month", F.expr(FLIGHT_MONTH))


def summary_table(spark: SparkSession, root: str, name: str) -> PartedTable:
    return PartedTable(spark, f"{root.rstrip('/')}/{name}", "month")


def update_summaries(spark: SparkSession, flights_path: str, root: str) -> list[str]:
    """Bring all summaries under ``root`` up to the flights stored by month at ``flights_path``; return the months made anew."""
    version, text = tables.latest_text(spark, f"{root.rstrip('/')}/made_from")
    made_from = dict(line.split("\t") for line in text.split("\n")) if text else {}
    files = {p: tables.fingerprint(spark, f"{flights_path.rstrip('/')}/{tables.PART}={p}") for p in tables.parts_in(spark, flights_path)}
    digests = {p: hashlib.sha256(f.encode()).hexdigest() for p, f in files.items()}
    changed = sorted(p for p in digests.keys() | made_from.keys() if digests.get(p) != made_from.get(p))
    if changed or not version:
        values = [None if p == NO_PART else dt.date.fromisoformat(p) for p in changed]
        months = with_month(tables.read_parts(spark, flights_path, values))
        for name, summarize in SUMMARIES.items():
            summary_table(spark, root, name).replace(summarize(months), values)
        tables.write_text(spark, f"{root.rstrip('/')}/made_from/{version + 1}", "\n".join("\t".join(d) for d in sorted(digests.items())))
    return changed


def delay_quantiles(sketches: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of departure delays per airport for every period of whole months.

    Periods begin and end in months of which any airport has a sketch.  For
    each first month, an airport's sketches are merged one month after the
    other, so every further month costs one merge.
    """
    months = F.array(*(F.lit(m) for m in sorted(r[0] for r in sketches.select("month").distinct().collect())))
    by_airport = Window.partitionBy("origin_code").orderBy("month")
    # A month's merge also answers the periods that end before the airport's next month with flights.
    rows = sketches.withColumn("until", F.lead("month").over(by_airport)).withColumn("from_month", F.explode(F.filter(months, lambda m: m <= F.col("month"))))
    upto = Window.partitionBy("origin_code", "from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = rows.select("origin_code", "from_month", "month", "until", F.sum("flight_count").over(upto).alias("flight_count"),
                         F.kll_merge_agg_bigint("sketch").over(upto).alias("sketch"))
    found = merged.withColumn("p", F.kll_sketch_get_quantile_bigint("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))))
    ends = F.filter(months, lambda m: (m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return found.select(F.col("origin_code").alias("airport_code"), "from_month", F.explode(ends).alias("to_month"), "flight_count",
                        *(F.col("p")[i].cast("int").alias(name) for i, name in enumerate(("p50", "p90", "p99"))))
