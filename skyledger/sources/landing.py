"""Landing delivered text files by column name, with a quarantine for broken records.

Deliveries lie in one folder per file (``source_file=...``), each with a
header line.  Files may order their columns differently, and layouts change
over the years: a layout maps the column names of a file to those of the table.
Each file is read by its own header.  A record with fewer or more fields than
its header is kept as text in the quarantine, so nothing delivered is lost.
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources import tables

#: Stands for an empty field without quotes, which is NULL; "" is empty text.
_NULL = "\u0001null"
QUARANTINE = "source_file string, record string, reject_reason string"


class Layout(NamedTuple):
    """One way in which files were written: ``columns`` maps a file's column names to the table's."""

    number: int
    columns: dict[str, str]


def _headers(spark: SparkSession, folder: str, layouts: list[Layout], landed: set[str]) -> dict[str, list[str]]:
    """Header line -> the new files that begin with it; file names are handled on the driver."""
    lines = spark.read.schema("value string, source_file string").text(folder)
    if landed:
        lines = lines.where(~F.col("source_file").isin(list(landed)))
    names = F.array_sort(F.split("value", ","))
    is_header = F.lit(False)
    for layout in layouts:
        is_header = is_header | (names == F.array(*(F.lit(c) for c in sorted(layout.columns))))
    found: dict[str, list[str]] = {}
    for file, header in lines.groupBy("source_file").agg(F.min(F.when(is_header, F.col("value")))).collect():
        found.setdefault(header, []).append(file)
    if unknown := found.get(None):
        raise ValueError(f"{len(unknown)} files have no header with the columns expected, such as {min(unknown)}")
    return found


def land_text_files(spark: SparkSession, folder: str, columns: list[str], out_root: str,
                    layouts: list[Layout] | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the files under ``folder`` that ``out_root`` does not hold yet; return the raw table and the quarantine.

    The raw table has ``columns`` (text, as delivered; NULL where a file's
    layout lacks one), source_file and layout; the quarantine has source_file,
    record and reject_reason ('too_few_fields' or 'too_many_fields').  A file is
    known by its name.  Without ``layouts`` all files have the table's columns.
    A later run may name more columns; files landed before have NULL there.
    """
    layouts = layouts or [Layout(1, {c: c for c in columns})]
    by_names = {tuple(sorted(x.columns)): x for x in layouts}
    run, text = tables.latest_text(spark, f"{out_root}/runs")
    landed = set(json.loads(text or "[]"))
    headers = _headers(spark, folder, layouts, landed)
    for i, (header, files) in enumerate(sorted(headers.items())):
        order = header.split(",")
        layout = by_names[tuple(sorted(order))]
        place = {table: file for file, table in layout.columns.items()}
        rows = (
            spark.read.schema(", ".join(f"`{c}` string" for c in [*order, "_record", "source_file"]))
            .option("header", True).option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_record").option("nullValue", _NULL).option("emptyValue", "")
            .csv(folder).where(F.col("source_file").isin(files))
        )
        # Parsed once: what a later query selects must not change which records count as broken.
        part = f"run={run + 1}/part={i}"
        rows.write.mode("overwrite").parquet(f"{out_root}/parsed/{part}")
        rows = spark.read.parquet(f"{out_root}/parsed/{part}")
        values = [(F.col(place[c]) if c in place else F.lit(None).cast("string")).alias(c) for c in columns]
        rows.where("_record is null").select(*values, "source_file", F.lit(layout.number).alias("layout")).write.mode("overwrite").parquet(f"{out_root}/raw/{part}")
        fields = F.regexp_count(F.regexp_replace("_record", r'"(?:[^"]|"")*+"', ""), F.lit(",")) + 1
        reason = F.when(fields < len(order), "too_few_fields").otherwise("too_many_fields")
        rows.where("_record is not null").select("source_file", F.col("_record").alias("record"), reason.alias("reject_reason")).write.mode(
            "overwrite").parquet(f"{out_root}/quarantine/{part}")
    if headers:
        run += 1
        tables.write_text(spark, f"{out_root}/runs/{run}", json.dumps(sorted(landed.union(*headers.values()))))
    schema = ", ".join(f"`{c}` string" for c in [*columns, "source_file"]) + ", layout int"
    return _all_runs(spark, f"{out_root}/raw", run, schema), _all_runs(spark, f"{out_root}/quarantine", run, QUARANTINE)


def _all_runs(spark: SparkSession, root: str, last: int, schema: str) -> DataFrame:
    """What the complete runs wrote; an interrupted one is not listed, and the next run replaces it."""
    paths = [f"{root}/run={r}/*" for r in range(1, last + 1)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
