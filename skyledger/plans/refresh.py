"""Bringing a stored warehouse up to date with newly delivered files.

A flight's natural key holds its date, so every copy and revision of a flight
falls into one month: a delivery can only change the months it brings rows of.
Only those are staged anew and compared with what is stored, and only those
that differ are rewritten.  Weather and airports are small next to flights and
are rebuilt whole, as are the marts that aggregate or that join weather.

The raw layer is written last, because it tells which files have been applied:
after a stop, the next run finds the same files new and does the same work
again.  What changed is stored before any table is touched, so a resumed run
still reports it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side
from skyledger.plans import model as M
from skyledger.plans import staging as S
from skyledger.plans import warehouse as W
from skyledger.plans.checks import require_sound
from skyledger.plans.history import issue_airport_keys
from skyledger.session import scratch_dir
from skyledger.sources import tables
from skyledger.sources.raw import SCHEMAS

LOAD = ["source_file", "ingested_at"]
CHANGES = "flight_month date, inserted_count long, revised_count long"


def _new_loads(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """The deliveries (file and load time) of ``raw`` that ``stored`` has no row of."""
    old = stored.select(*(F.col(c).alias(f"old_{c}") for c in LOAD)).distinct()
    same = F.col("source_file").eqNullSafe(F.col("old_source_file")) & F.col("ingested_at").eqNullSafe(F.col("old_ingested_at"))
    return raw.select(*LOAD).distinct().join(old, same, "left_anti")


def _changes(fact: DataFrame, stored: DataFrame) -> DataFrame:
    """(flight_month, inserted_count, revised_count) of the months where ``fact`` differs from ``stored``."""
    values = F.struct(*(c for c in M.DDS_FLIGHT_COLUMNS if c not in ("flight_rk", "processed_dttm")))
    both = fact.select("flight_rk", F.expr(S.FLIGHT_MONTH).alias("flight_month"), values.alias("now")).join(
        stored.select("flight_rk", values.alias("was")), "flight_rk", "left")
    inserted = F.col("was").isNull()
    return both.groupBy("flight_month").agg(
        F.count_if(inserted).alias("inserted_count"), F.count_if(~inserted & (F.col("now") != F.col("was"))).alias("revised_count"),
    ).where("inserted_count + revised_count > 0")


def _report(fact: DataFrame, changes: DataFrame) -> DataFrame:
    months = fact.groupBy(F.expr(S.FLIGHT_MONTH).alias("flight_month")).agg(F.count("*").alias("flight_count"))
    changes = changes.withColumnRenamed("flight_month", "changed_month")
    none = F.lit(0).cast("long")
    return months.join(changes, F.col("flight_month").eqNullSafe(F.col("changed_month")), "left").select(
        "flight_month", "flight_count", F.coalesce("inserted_count", none).alias("inserted_count"), F.coalesce("revised_count", none).alias("revised_count"))


def _replace_months(df: DataFrame, whole: DataFrame, path: str, name: str, months: list) -> None:
    """Replace the months of a mart; a month left without rows can only go by writing the mart whole."""
    if len(tables.values_of(df, W.PARTS[name])) == len(months):
        tables.replace_parts(df, path, W.PARTS[name], name in W.GATHERED)
    else:
        tables.write_table(whole, path, "overwrite", W.PARTS[name], name in W.GATHERED)


def refresh_warehouse(spark: SparkSession, inputs: dict[str, str], out_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply new files to the warehouse under ``out_root``; report what they changed per flight month.

    Takes the arguments of ``build_warehouse`` and ends with the tables that it
    would build from all files.  Flights of unchanged months keep their earlier
    load time.  Without new files nothing is written; without a complete
    warehouse one is built.  Returns flight_month, flight_count (now),
    inserted_count and revised_count.
    """
    root, digest = out_root.rstrip("/"), W.inputs_digest(spark, inputs, run_ts)
    paths = {name: f"{root}/{layer}/{name}" for layer, names in W.TABLES.items() for name in names}
    stored = lambda name: tables.read_table(spark, paths[name])
    notes, log = {tables.built_from(spark, p) for p in paths.values()}, f"{root}/changes/{digest}"
    done, resumed, nothing = f"refreshed {digest}", tables.is_committed(spark, log), spark.createDataFrame([], CHANGES)
    if notes in ({digest}, {done}):
        return _report(stored("dds_flights"), nothing)
    if not resumed and (len(notes) > 1 or None in notes):
        W.build_warehouse(spark, inputs, root, run_ts)
        fact = stored("dds_flights")
        return _report(fact, fact.groupBy(F.expr(S.FLIGHT_MONTH).alias("flight_month")).agg(
            F.count("*").alias("inserted_count"), F.lit(0).cast("long").alias("revised_count")))

    raw = {name: spark.read.schema(schema).parquet(inputs[name]) for name, schema in SCHEMAS.items()}
    flights, weather, directory = raw["flight_records"], raw["weather_observations"], raw["airport_directory"]
    loads = {name: _new_loads(raw[name], stored(name)) for name in ("flight_records", "weather_observations")}
    dates = {name: tables.values_of(new, W.LOAD_DATE) for name, new in loads.items()}
    known = stored("airport_directory")
    if not resumed and not any(dates.values()) and not directory.exceptAll(known).take(1) and not known.exceptAll(directory).take(1):
        return _report(stored("dds_flights"), nothing)

    typed = S.typed_flights(flights)
    if resumed:
        months = tables.values_of(spark.read.parquet(log), "flight_month")
    else:
        months = tables.values_of(typed.join(small_side(loads["flight_records"]), LOAD, "left_semi"), S.FLIGHT_MONTH)
    scratch = scratch_dir(spark, "refresh")
    S.stage_typed_flights(typed.where(tables.among(F.expr(S.FLIGHT_MONTH), months)), run_ts).write.parquet(scratch)
    staged = spark.read.parquet(scratch)
    if not resumed:
        _changes(M.dds_flights(staged), tables.read_parts(spark, paths["dds_flights"], months)).write.mode("overwrite").parquet(log)
        months = tables.values_of(spark.read.parquet(log), "flight_month")
        staged = staged.where(tables.among(F.expr(S.FLIGHT_MONTH), months))

    for path in paths.values():
        tables.note_built_from(spark, path, f"refreshing {digest}")
    whole = lambda name, df: tables.write_table(df, paths[name], "overwrite", W.PARTS.get(name))
    if months:
        tables.replace_parts(staged, paths["stg_flights"], S.FLIGHT_MONTH)
        tables.replace_parts(M.dds_flights(tables.read_parts(spark, paths["stg_flights"], months)), paths["dds_flights"], S.FLIGHT_MONTH, gathered=True)
    whole("stg_weather", S.stg_weather(weather))
    whole("weather_rejects", S.weather_rejects(weather))
    whole("dds_airport", M.dds_airport(directory, issue_airport_keys(directory, f"{root}/keys/airport")))
    whole("dds_weather", M.dds_weather(stored("stg_weather"), stored("dds_airport")))
    whole("unmatched_stations", M.unmatched_stations(stored("stg_weather"), stored("dds_airport")))

    tables_now = W.stored_tables(spark, root)
    require_sound(*tables_now)
    changed = W.marts(tables.read_parts(spark, paths["dds_flights"], months), tables_now.airports, tables_now.weather)
    for name, mart in W.marts(*tables_now).items():
        if name not in W.PARTS:
            whole(name, mart)
        elif months:
            _replace_months(changed[name], mart, paths[name], name, months)

    for name, load_dates in dates.items():
        if load_dates:
            tables.replace_parts(raw[name].where(tables.among(F.expr(W.LOAD_DATE), load_dates)), paths[name], W.LOAD_DATE, name in W.GATHERED)
    whole("airport_directory", directory)
    for path in paths.values():
        tables.note_built_from(spark, path, done)
    return _report(tables_now.flights, spark.read.parquet(log))
