"""Results built from local wall clocks do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from skyledger import jobs
from skyledger.functions.clean import clean_clock
from skyledger.functions.timeparts import at_clock, hour_minute_text, hour_of, ntz_literal

ZONES = ["UTC", "America/New_York", "Asia/Kolkata"]


def test_wall_clock_helpers_in_a_daylight_saving_gap(spark):
    try:
        for zone in ZONES:
            spark.conf.set("spark.sql.session.timeZone", zone)
            # 02:30 on 2024-03-10 does not exist in New York; it must stay 02:30.
            df = spark.createDataFrame([(dt.date(2024, 3, 10), "230"), (dt.date(2024, 3, 10), "2400")], "d date, c string")
            ts = at_clock("d", clean_clock("c"))
            got = df.select(hour_of(ts).cast("string"), hour_minute_text(ts),
                            ntz_literal(dt.datetime(2024, 3, 10, 2, 30)).cast("string")).collect()
            assert [tuple(r) for r in got] == [
                ("2024-03-10 02:00:00", "02:30", "2024-03-10 02:30:00"),
                ("2024-03-11 00:00:00", "00:00", "2024-03-10 02:30:00"),
            ], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", ["cancellation_report_asof", "dep_arr_report_hourly", "weather_snapshot_at", "stg_flights"])
def test_queries_ignore_the_session_zone(spark, odd_dir, name):
    base = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [tuple(r) for r in getattr(jobs, name)(spark, odd_dir).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(other, base)
