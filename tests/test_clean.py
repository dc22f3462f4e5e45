"""Cleaning expressions: the values they give, and that the JVM compiles them."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from skyledger.functions import clean
from skyledger.plans.staging import typed_flights, typed_weather
from skyledger.sources import raw

JVM_COMPILES_UP_TO = 8000  # bytes of bytecode in a method


@pytest.mark.parametrize("schema,typed", [(raw.FLIGHT_SCHEMA, typed_flights), (raw.WEATHER_SCHEMA, typed_weather)])
def test_typing_stays_small_enough_to_be_compiled(spark, tmp_path, capsys, schema, typed):
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "raw"))
    typed(spark.read.schema(schema).parquet(str(tmp_path / "raw"))).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= JVM_COMPILES_UP_TO


@pytest.mark.parametrize("parse,given,expected", [
    (clean.clean_int, [" 93.00 ", "-5", "93.01", "2147483648", "", "M", None], ["93", "-5", None, None, None, None, None]),
    (clean.clean_double, ["10.0+", "-.5", "3.", "10++", "1e5", "NaN", " "], ["10.0", "-0.5", "3.0", None, None, None, None]),
    (clean.clean_clock, ["7", "75", "930", "2359", "2400", "2401", "12345", "1260", ""],
     ["0007", None, "0930", "2359", "2400", None, None, None, None]),
    (clean.parse_flight_date, ["2024-02-29", "2023-02-29", "2/9/2024 12:00:00 AM", "2024-2-9", "13/1/2024", "2024"],
     ["2024-02-29", None, "2024-02-09", None, None, None]),
    (clean.parse_report_time, ["31.01.2024 23:59", "31.02.2024 10:00", "2024-03-10 02:30", "2024-03-10 24:00", "2024-03-10"],
     ["2024-01-31 23:59:00", None, "2024-03-10 02:30:00", None, None]),
])
def test_values(spark, parse, given, expected):
    rows = spark.createDataFrame(list(enumerate(given)), "i int, v string").select("i", parse("v").cast("string").alias("v"))
    assert [r.v for r in rows.orderBy(F.col("i")).collect()] == expected
