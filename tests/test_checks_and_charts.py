"""Warehouse checks on damaged tables, and chart tables that follow the warehouse."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows, rows_of_spark
from skyledger import jobs
from skyledger.plans import charts as C
from skyledger.plans import checks as K
from skyledger.plans import warehouse as W
from skyledger.sources import tables
from skyledger.sources.raw import table_path

AT = dt.datetime(2024, 1, 1)


def hour(h: int) -> dt.datetime:
    return AT + dt.timedelta(hours=h)


def test_every_kind_of_damage_is_counted(spark):
    fact = spark.createDataFrame(
        [(1, "AAA", "BBB", 0, None), (1, "AAA", "BBB", 1, None), (None, None, "CCC", None, None), (2, "XXX", "AAA", 1, "B"), (3, "AAA", "BBB", 7, "A")],
        "flight_rk long, origin_code string, dest_code string, cancelled_flg int, cancellation_code string")
    airports = spark.createDataFrame([(1, "AAA"), (2, "BBB"), (2, None), (3, "BBB")], "airport_rk long, airport_iata_code string")
    weather = spark.createDataFrame(
        [(1, hour(0), hour(1)), (1, hour(1), None), (2, hour(0), None), (2, hour(30), hour(40)), (9, hour(0), None), (None, hour(0), None)],
        "airport_rk long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = {r.check_name: (r.severity, r.checked_rows, r.failed_rows) for r in K.check_tables(fact, airports, weather).collect()}
    assert got == {
        "flight_key": ("error", 5, 3), "airport_key": ("error", 4, 2), "airport_code": ("error", 4, 3),
        "weather_airport": ("error", 6, 2), "weather_interval": ("error", 6, 2),
        "no_status": ("warning", 5, 2), "unknown_origin": ("warning", 5, 2), "unknown_destination": ("warning", 5, 1), "no_reason": ("warning", 2, 1),
    }
    with pytest.raises(K.UnsoundWarehouse, match="flight_key fails for 3 rows"):
        K.require_sound(fact, airports, weather)
    empty = K.check_tables(*(df.limit(0) for df in (fact, airports, weather))).collect()
    assert [(r.checked_rows, r.failed_rows) for r in empty] == [(0, 0)] * 9


def test_charts_from_stored_tables_equal_those_from_raw_and_follow_a_rebuild(spark, small_dir, tmp_path):
    root, charts = str(tmp_path / "wh"), str(tmp_path / "charts")
    inputs = {n: table_path(small_dir, n) for n in W.TABLES["ods"]}
    W.build_warehouse(spark, inputs, root)
    counts = {r.chart: r.row_count for r in C.refresh_dashboard(spark, root, charts).collect()}
    assert len(counts) == 7
    for name, n in counts.items():
        chart, raw = tables.read_latest(spark, f"{charts}/{name}"), getattr(jobs, name)(spark, small_dir)
        assert chart.count() == n
        assert_same_rows(rows_of_spark(chart, raw.columns), rows_of_spark(raw, raw.columns))
    inputs["flight_records"] = str(tmp_path / "none")
    spark.read.parquet(table_path(small_dir, "flight_records")).limit(0).write.parquet(inputs["flight_records"])
    W.build_warehouse(spark, inputs, root)
    again = {r.chart: r.row_count for r in C.refresh_dashboard(spark, root, charts).collect()}
    assert again == dict.fromkeys(counts, 0) | {"temperature_by_snow": counts["temperature_by_snow"]}
