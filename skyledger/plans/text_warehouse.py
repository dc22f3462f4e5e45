"""A warehouse from delivered text files of flights, weather and airports.

Every record of every file lands in a raw table or in the quarantine, and the
report tells per file how many of its records the staged tables rest on.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.broadcast import small_side
from skyledger.operators.dedup import latest_per_key
from skyledger.plans import staging as S
from skyledger.plans import warehouse as W
from skyledger.sources import tables
from skyledger.sources.landing import land_text_files
from skyledger.sources.raw import SCHEMAS

#: The folder of each input's deliveries and the raw table that it becomes.
INPUTS = {"flights": "flight_records", "weather": "weather_observations", "airports": "airport_directory"}


class Landed(NamedTuple):
    records: DataFrame
    quarantine: DataFrame


def land_inputs(spark: SparkSession, folder: str, loads: DataFrame, root: str) -> dict[str, Landed]:
    """Land the three folders of deliveries and write the raw inputs of a warehouse from them.

    ``loads`` gives the load time (``ingested_at``) of every flight and weather
    file.  An airport file is named after its extract's date.
    """
    out = {}
    for name, table in INPUTS.items():
        schema, path = SCHEMAS[table], f"{root}/inputs/{table}"
        columns = [c for c in schema.names if c not in ("source_file", "ingested_at", "extract_date")]
        out[name] = Landed(*land_text_files(spark, f"{folder}/{name}", columns, f"{root}/landed/{name}"))
        run = str(tables.latest_text(spark, f"{root}/landed/{name}/runs")[0])
        if tables.built_from(spark, path) == run:
            continue
        if name == "airports":
            rows = out[name].records.withColumn("extract_date", extract_date("source_file"))
        else:
            rows = out[name].records.join(small_side(loads.withColumnRenamed("source_file", "file")), F.col("source_file") == F.col("file"), "left")
        tables.write_table(rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema)), path, "overwrite")
        tables.note_built_from(spark, path, run)
    return out


def extract_date(file: str) -> Column:
    return F.regexp_extract(file, r"(\d{4}-\d{2}-\d{2})", 1)


def _survivors(spark: SparkSession, root: str, airports: DataFrame) -> dict[str, DataFrame]:
    """By input, the source_file of every row of its staged or modelled table."""
    flights, weather = (tables.read_table(spark, f"{root}/inputs/{INPUTS[name]}") for name in ("flights", "weather"))
    order = ["ingested_at", "source_file"]
    reports = S.typed_weather(weather).where("reject_reason is null").select("airport_icao_code", "local_time", *order)
    latest = airports.agg(F.max_by("source_file", extract_date("source_file"))).first()[0]
    return {
        "flights": latest_per_key(S.typed_flights(flights).select(*S.FLIGHT_KEY, *order), S.FLIGHT_KEY, order),
        "weather": latest_per_key(reports, ["airport_icao_code", "local_time"], order),
        "airports": tables.read_table(spark, f"{root}/dds/dds_airport").select(F.lit(latest).cast("string").alias("source_file")),
    }


def warehouse_from_files(spark: SparkSession, folder: str, loads: DataFrame, out_root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Build a warehouse under ``out_root`` from the text files in the subfolders of ``folder`` named in ``INPUTS``.

    Returns input, source_file, delivered_count and quarantined_count (its
    records) and used_count (rows of the staged flights or weather, or of the
    airport dimension, that come from it).  Running again lands only new files.
    """
    root = out_root.rstrip("/")
    landed = land_inputs(spark, folder, loads, root)
    W.build_warehouse(spark, {t: f"{root}/inputs/{t}" for t in INPUTS.values()}, root, run_ts)
    report = None
    for name, survivors in _survivors(spark, root, landed["airports"].records).items():
        marks = [df.select("source_file", *(F.lit(int(i == k)).alias(c) for k, c in enumerate(("landed", "quarantined", "used"))))
                 for i, df in enumerate((*landed[name], survivors))]
        total = lambda c: F.sum(c).cast("long")
        part = marks[0].unionByName(marks[1]).unionByName(marks[2]).groupBy("source_file").agg(
            (total("landed") + total("quarantined")).alias("delivered_count"), total("quarantined").alias("quarantined_count"), total("used").alias("used_count"),
        ).select(F.lit(name).alias("input"), "*")
        report = part if report is None else report.unionByName(part)
    return report
