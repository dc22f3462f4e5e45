"""Data-quality reports over the raw inputs and the staging rules.

They answer what staging did and why: which values failed to parse, which
deliveries were superseded, which keys came more than once, which stations
or airport codes the dimension cannot place.  Each report is an aggregate
grouped on a key that spreads over many tasks, computed in two steps where
a distinct count is needed (first group on the finer key, then count), so
no group's rows are ever collected into one buffer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clean import clean_clock, clean_code, clean_int, clean_text, parse_flight_date
from skyledger.functions.timeparts import hour_of
from skyledger.operators.broadcast import small_side
from skyledger.plans.dashboard import snow_flag
from skyledger.plans.model import airports_by_iata, latest_extract
from skyledger.plans.staging import (
    FLIGHT_KEY,
    WEATHER_VALUES,
    typed_flights,
    typed_weather,
)

# Raw flight columns that staging parses, by rule.
DATE_COLUMNS = ["flight_dt"]
CLOCK_COLUMNS = ["sched_dep_tm", "actual_dep_tm", "wheels_off_tm", "wheels_on_tm", "sched_arr_tm", "actual_arr_tm"]
INTEGER_COLUMNS = [
    "carrier_flight_num", "cancelled_flg", "diverted_flg",
    "dep_delay_min", "arr_delay_min", "carrier_delay_min", "weather_delay_min",
    "nas_delay_min", "security_delay_min", "late_aircraft_delay_min",
    "taxi_out_min", "taxi_in_min", "sched_elapsed_min", "actual_elapsed_min", "air_time_min",
    "distance",
]


def _rules() -> dict[str, Column]:
    rules: dict[str, Column] = {}
    for c in DATE_COLUMNS:
        rules[c] = parse_flight_date(c)
    for c in CLOCK_COLUMNS:
        rules[c] = clean_clock(c)
    for c in INTEGER_COLUMNS:
        rules[c] = clean_int(c)
    return rules


def flight_field_errors(raw: DataFrame) -> DataFrame:
    """Raw flight values that are present but fail their column's parse rule.

    Each raw row yields an array of its failing ``(column, value)`` pairs,
    usually empty; the exploded pairs are counted per file, column and value.
    """
    failures = []
    for name, parsed in _rules().items():
        present = clean_text(name).isNotNull()
        failures.append(
            F.when(present & parsed.isNull(), F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")))
        )
    bad = raw.select("source_file", F.filter(F.array(*failures), lambda x: x.isNotNull()).alias("_bad"))
    bad = bad.where(F.size("_bad") > 0).select("source_file", F.inline("_bad"))
    return bad.groupBy("source_file", "column_name", "raw_value").agg(F.count("*").alias("occurrences"))


def flight_load_audit(raw: DataFrame) -> DataFrame:
    """Raw rows per delivery file and how many staged flights each file supplied."""
    arrived = raw.groupBy("source_file").agg(
        F.max("ingested_at").alias("ingested_at"), F.count("*").alias("raw_rows")
    )
    typed = typed_flights(raw)
    winner = typed.groupBy(*FLIGHT_KEY).agg(F.max(F.struct("ingested_at", "source_file")).alias("_w"))
    won = winner.groupBy(F.col("_w.source_file").alias("source_file")).agg(F.count("*").alias("survivor_rows"))
    out = arrived.join(won, "source_file", "left")
    surv = F.coalesce(F.col("survivor_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "source_file", "ingested_at", "raw_rows", surv.alias("survivor_rows"),
        (F.col("raw_rows") - surv).alias("superseded_rows"),
    )


def duplicate_flight_keys(raw: DataFrame) -> DataFrame:
    """Natural keys delivered more than once, and whether the copies disagree."""
    typed = typed_flights(raw)
    values = [c for c in typed.columns if c not in FLIGHT_KEY and c not in ("source_file", "ingested_at")]
    step = typed.groupBy(*FLIGHT_KEY, "source_file", F.struct(*values).alias("_v")).agg(
        F.count("*").alias("_n")
    )
    g = step.groupBy(*FLIGHT_KEY).agg(
        F.sum("_n").alias("raw_count"),
        F.count_distinct("source_file").alias("file_count"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    ).where(F.col("raw_count") >= 2)
    return g.select(
        *FLIGHT_KEY, "raw_count", "file_count",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("values_differ"),
    )


def unknown_airport_codes(fact: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes the dimension does not know, with their flights."""
    roles = fact.select(
        "flight_dt",
        F.inline(F.array(
            F.struct(F.col("origin_code").alias("code"), F.lit("origin").alias("role")),
            F.struct(F.col("dest_code").alias("code"), F.lit("dest").alias("role")),
        )),
    )
    known = small_side(airports.select(F.col("airport_iata_code").alias("code")))
    unknown = roles.join(known, "code", "left_anti")
    return unknown.groupBy("code", "role").agg(
        F.count("*").alias("flight_count"),
        F.min("flight_dt").alias("first_date"),
        F.max("flight_dt").alias("last_date"),
    )


def duplicate_iata_codes(directory: DataFrame) -> DataFrame:
    """IATA codes held by more than one id of the latest extract, and the id kept."""
    ext = latest_extract(directory)
    codes = ext.select(F.col("id"), clean_code("iata_code").alias("iata_code")).where(
        F.col("iata_code").isNotNull()
    )
    grp = codes.groupBy("iata_code").agg(
        F.count("*").alias("id_count"), F.sort_array(F.collect_list("id")).alias("ids")
    ).where(F.col("id_count") > 1)
    kept = airports_by_iata(ext).select(
        F.col("airport_iata_code").alias("iata_code"), F.col("source_id").alias("kept_id")
    )
    return grp.join(kept, "iata_code", "left").select("iata_code", "id_count", "ids", "kept_id")


def weather_gaps(stg: DataFrame) -> DataFrame:
    """Hours each station covered and missed between its first and last report."""
    hours = stg.groupBy("airport_icao_code", hour_of("local_time").alias("_h")).agg(
        F.count("*").alias("_n")
    )
    g = hours.groupBy("airport_icao_code").agg(
        F.min("_h").alias("first_hour"),
        F.max("_h").alias("last_hour"),
        F.count("*").alias("hours_covered"),
        F.sum("_n").alias("report_count"),
    )
    # Whole hours between the two zone-less clock hours, counted on the wall clock.
    span = (
        F.datediff(F.to_date("last_hour"), F.to_date("first_hour")) * 24
        + F.hour("last_hour") - F.hour("first_hour") + 1
    ).cast("bigint")
    return g.select(
        "airport_icao_code", "first_hour", "last_hour", "hours_covered",
        (span - F.col("hours_covered")).alias("missing_hours"),
        "report_count",
    )


def weather_conflicts(raw: DataFrame) -> DataFrame:
    """Station reports delivered with two or more different value tuples."""
    ok = typed_weather(raw).where(F.col("reject_reason").isNull())
    key = ["airport_icao_code", "local_time"]
    step = ok.groupBy(*key, *WEATHER_VALUES).agg(
        F.count("*").alias("_n"), F.max(F.struct("ingested_at", "source_file")).alias("_best")
    )
    g = step.groupBy(*key).agg(
        F.count("*").alias("version_count"),
        F.sum("_n").alias("row_count"),
        F.max("_best").alias("_kept"),
    ).where(F.col("version_count") >= 2)
    return g.select(*key, "version_count", "row_count", F.col("_kept.source_file").alias("kept_source_file"))


def daily_weather_summary(stg: DataFrame) -> DataFrame:
    """Temperature range, snow reports, strongest wind and lowest visibility per station day."""
    return stg.groupBy("airport_icao_code", F.to_date("local_time").alias("obs_date")).agg(
        F.count("*").alias("report_count"),
        F.min("t").alias("t_min"),
        F.max("t").alias("t_max"),
        F.avg("t").alias("t_avg"),
        F.sum(snow_flag()).cast("bigint").alias("snow_reports"),
        F.max("ff").alias("max_wind"),
        F.min("vv").alias("min_visibility"),
    )
