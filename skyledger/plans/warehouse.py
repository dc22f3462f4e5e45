"""Scheduled runs: write every layer once, resumably, and publish the datasets.

``build_warehouse`` turns the three raw inputs into the raw (ods), staged
(stg), modelled (dds) and mart (dm) tables.  Each table is written whole and
committed before the next step reads it back, which cuts the lineage between
layers (a lost executor recomputes from the last written table, not from the
raw files) and makes the run resumable: a restart skips tables that were
committed from the same input files and load time, and writes all others.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans import marts as MT
from skyledger.plans import model as M
from skyledger.plans import staging as S
from skyledger.plans.checks import require_sound
from skyledger.plans.datasets import airport_x_weather, flight_x_airport
from skyledger.plans.history import issue_airport_keys
from skyledger.sources import tables
from skyledger.sources.raw import SCHEMAS

MART_NAMES = ["cancel_flights", "success_flights", "dep_arr_report", "cancellation_report", "weather_flights"]

#: The tables of a warehouse by layer.
TABLES = {
    "ods": ["flight_records", "airport_directory", "weather_observations"],
    "stg": ["stg_flights", "stg_weather", "weather_rejects"],
    "dds": ["dds_airport", "dds_flights", "dds_weather", "unmatched_stations"],
    "dm": MART_NAMES,
}


def marts(fact: DataFrame, airports: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The five marts by name."""
    return {
        "cancel_flights": MT.cancel_flights(fact),
        "success_flights": MT.success_flights(fact),
        "dep_arr_report": MT.dep_arr_report(fact, airports),
        "cancellation_report": MT.cancellation_report(fact, airports, weather),
        "weather_flights": MT.weather_flights(fact, airports, weather),
    }


def _counts(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def build_marts(
    fact: DataFrame, airports: DataFrame, weather: DataFrame, out_root: str, replace: bool = False
) -> DataFrame:
    """Write the five marts under ``out_root``; return ``(mart, row_count)``.

    By default an existing mart makes the write fail and stays untouched; with
    ``replace`` each mart is overwritten whole.
    """
    spark = fact.sparkSession
    mode = "overwrite" if replace else "errorifexists"
    rows = []
    for name, df in marts(fact, airports, weather).items():
        path = f"{out_root.rstrip('/')}/{name}"
        tables.write_table(df, path, mode)
        rows.append((name, tables.read_table(spark, path).count()))
    return _counts(spark, rows, "mart string, row_count bigint")


LOAD_DATE = "to_date(ingested_at)"
#: The tables stored in parts, and the expression that names a row's part; all others are stored whole.
PARTS = {
    "flight_records": LOAD_DATE,
    "weather_observations": LOAD_DATE,
    "stg_flights": S.FLIGHT_MONTH,
    "dds_flights": S.FLIGHT_MONTH,
    "cancel_flights": "trunc(flight_date, 'month')",
    "success_flights": "trunc(flight_date, 'month')",
}
#: Those whose rows come part by part: from a table with the same parts, or as delivered.
GATHERED = {"flight_records", "dds_flights", "cancel_flights", "success_flights"}


class Stored(NamedTuple):
    """The modelled tables of a built warehouse, read from where they are stored."""

    flights: DataFrame
    airports: DataFrame
    weather: DataFrame


def stored_tables(spark: SparkSession, out_root: str) -> Stored:
    """Open the warehouse that ``build_warehouse`` wrote under ``out_root``."""
    return Stored(*(tables.read_table(spark, f"{out_root.rstrip('/')}/dds/{name}") for name in ("dds_flights", "dds_airport", "dds_weather")))


def inputs_digest(spark: SparkSession, inputs: dict[str, str], run_ts: dt.datetime | None) -> str:
    """A digest of the input files and the load time, to tell whether a table is up to date."""
    source = "\n".join([*(tables.fingerprint(spark, inputs[n]) for n in sorted(inputs)), str(run_ts)])
    return hashlib.sha256(source.encode()).hexdigest()


def build_warehouse(
    spark: SparkSession,
    inputs: dict[str, str],
    out_root: str,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Build every layer under ``out_root``; return ``(layer, table_name, row_count)``.

    ``inputs`` maps ``flight_records``, ``airport_directory`` and
    ``weather_observations`` to their Parquet paths.  Running again under the
    same ``out_root`` rebuilds all tables when an input file or ``run_ts`` has
    changed, and none otherwise.  Airports keep the keys issued by any earlier
    run.  The marts are built only from modelled tables that pass all error
    checks (``skyledger.plans.checks``).
    """
    root = out_root.rstrip("/")
    digest = inputs_digest(spark, inputs, run_ts)
    written: list[tuple[str, str, str]] = []

    def step(layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{root}/{layer}/{name}"
        if tables.built_from(spark, path) != digest:
            tables.write_table(build(), path, "overwrite", PARTS.get(name), name in GATHERED)
            tables.note_built_from(spark, path, digest)
        written.append((layer, name, path))
        return tables.read_table(spark, path)

    raw = {
        name: step("ods", name, lambda n=name: spark.read.schema(SCHEMAS[n]).parquet(inputs[n]))
        for name in TABLES["ods"]
    }
    stg_f = step("stg", "stg_flights", lambda: S.stg_flights(raw["flight_records"], run_ts))
    stg_w = step("stg", "stg_weather", lambda: S.stg_weather(raw["weather_observations"]))
    step("stg", "weather_rejects", lambda: S.weather_rejects(raw["weather_observations"]))
    airports = step("dds", "dds_airport", lambda: M.dds_airport(
        raw["airport_directory"], issue_airport_keys(raw["airport_directory"], f"{root}/keys/airport")))
    fact = step("dds", "dds_flights", lambda: M.dds_flights(stg_f))
    weather = step("dds", "dds_weather", lambda: M.dds_weather(stg_w, airports))
    step("dds", "unmatched_stations", lambda: M.unmatched_stations(stg_w, airports))
    require_sound(fact, airports, weather)
    for name, df in marts(fact, airports, weather).items():
        step("dm", name, lambda d=df: d)

    rows = [(layer, name, tables.read_table(spark, path).count()) for layer, name, path in written]
    return _counts(spark, rows, "layer string, table_name string, row_count bigint")


#: The datasets of the dashboard: their layer, and the stored table that each shows.
DATASETS = {
    "airport": ("dds", "dds_airport"),
    "flights": ("dds", "dds_flights"),
    "weather": ("dds", "dds_weather"),
    "cancel_flights": ("dm", "cancel_flights"),
    "cancellation_report": ("dm", "cancellation_report"),
    "dep_arr_report": ("dm", "dep_arr_report"),
    "successful_flights": ("dm", "success_flights"),
}
JOINED = {"airport_x_weather": ("weather", airport_x_weather), "flight_x_airport": ("flights", flight_x_airport)}


def publish_datasets(spark: SparkSession, out_root: str) -> DataFrame:
    """Register the nine dashboard datasets as views of the warehouse stored under ``out_root``; return their row counts.

    Nothing is computed anew but the two joined views.  The views show the
    tables as they are now; publish again after a rebuild.
    """
    for name, (layer, table) in DATASETS.items():
        tables.read_table(spark, f"{out_root.rstrip('/')}/{layer}/{table}").createOrReplaceTempView(name)
    for name, (fact, join) in JOINED.items():
        join(spark.table(fact), spark.table("airport")).createOrReplaceTempView(name)
    counts = None
    for name in [*DATASETS, *JOINED]:
        layer = DATASETS.get(name, ("join",))[0]
        count = spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("dataset"), F.lit(layer).alias("layer"), "row_count")
        counts = count if counts is None else counts.unionByName(count)
    return counts
