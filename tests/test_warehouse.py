"""Warehouse runs: complete, resumable, and strict about existing marts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from skyledger import jobs
from skyledger.plans import warehouse as W
from skyledger.sources import tables
from skyledger.sources.raw import table_path


def _inputs(d):
    return {n: table_path(d, n) for n in ("flight_records", "airport_directory", "weather_observations")}


def test_rerun_and_restart_give_the_same_tables(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = sorted(map(tuple, W.build_warehouse(spark, _inputs(small_dir), root).collect()))
    assert {r[0] for r in first} == {"ods", "stg", "dds", "dm"}
    assert len(first) == 15
    # An interrupted run: raw tables committed, the staged flight write cut off
    # before its commit (a stray part file and no commit marker).
    partial = tmp_path / "partial"
    for name, path in _inputs(small_dir).items():
        spark.read.parquet(path).write.parquet(str(partial / "ods" / name))
    spark.range(3).write.parquet(str(partial / "stg" / "stg_flights"))
    os.remove(partial / "stg" / "stg_flights" / "_SUCCESS")
    again = sorted(map(tuple, W.build_warehouse(spark, _inputs(small_dir), str(partial)).collect()))
    assert again == first
    stg = spark.read.parquet(f"{root}/stg/stg_flights")
    assert stg.count() == jobs.stg_flights(spark, small_dir).count()


def test_marts_fail_on_existing_tables_unless_replaced(spark, small_dir, tmp_path):
    fact = jobs.dds_flights(spark, small_dir)
    airports = jobs.dds_airport(spark, small_dir)
    weather = jobs.dds_weather(spark, small_dir)
    out = str(tmp_path / "dm")
    counts = dict(map(tuple, W.build_marts(fact, airports, weather, out).collect()))
    assert set(counts) == set(W.MART_NAMES)
    with pytest.raises(AnalysisException):
        W.build_marts(fact, airports, weather, out)
    again = dict(map(tuple, W.build_marts(fact, airports, weather, out, replace=True).collect()))
    assert again == counts
    assert spark.read.parquet(f"{out}/cancel_flights").count() == counts["cancel_flights"]


def test_published_datasets_are_nine_views(spark, small_dir):
    rows = jobs.publish_datasets(spark, small_dir).collect()
    assert len(rows) == 9
    for r in rows:
        assert spark.table(r.dataset).count() == r.row_count
        assert "/flight_records.parquet" not in "".join(spark.table(r.dataset).inputFiles())


def test_published_datasets_follow_a_rebuild(spark, small_dir, tmp_path):
    inputs, root = _inputs(small_dir), str(tmp_path / "wh")
    W.build_warehouse(spark, inputs, root)
    before = {r.dataset: r.row_count for r in W.publish_datasets(spark, root).collect()}
    inputs["flight_records"] = str(tmp_path / "fewer")
    spark.read.parquet(_inputs(small_dir)["flight_records"]).where("flight_dt like '2024-0%'").write.parquet(inputs["flight_records"])
    W.build_warehouse(spark, inputs, root)
    after = {r.dataset: r.row_count for r in W.publish_datasets(spark, root).collect()}
    assert after["weather"] == before["weather"] and 0 < after["flights"] == after["flight_x_airport"] < before["flights"]


def test_changed_input_and_load_time_reach_the_marts(spark, small_dir, tmp_path):
    inputs, root = _inputs(small_dir), str(tmp_path / "wh")
    flights = spark.read.parquet(inputs["flight_records"])
    inputs["flight_records"] = str(tmp_path / "flights")
    names = sorted(r[0] for r in flights.select("source_file").distinct().collect())
    flights.where(flights.source_file.isin(names[::2])).coalesce(1).write.parquet(inputs["flight_records"])
    count = lambda: {r.table_name: r.row_count for r in W.build_warehouse(spark, inputs, root, run_ts).collect()}
    run_ts = dt.datetime(2024, 5, 1)
    first = count()
    written = os.stat(f"{root}/dm/success_flights/_SUCCESS").st_mtime_ns
    assert count() == first and os.stat(f"{root}/dm/success_flights/_SUCCESS").st_mtime_ns == written
    flights.where(flights.source_file.isin(names[1::2])).coalesce(1).write.mode("append").parquet(inputs["flight_records"])
    second = count()
    assert second["flight_records"] == flights.count() > first["flight_records"]
    assert second["success_flights"] > first["success_flights"]
    run_ts = dt.datetime(2024, 6, 1)
    count()
    assert spark.read.parquet(f"{root}/stg/stg_flights").select("processed_dttm").distinct().collect() == [(run_ts,)]


def test_rows_that_lie_by_part_are_written_as_they_are_read(spark, tmp_path):
    """The rows are made up: ten a month, sorted by origin."""
    source, copy = str(tmp_path / "source"), str(tmp_path / "copy")
    rows = spark.range(120).selectExpr("id", "add_months(date'2024-01-01', int(id % 12)) as day", "char(65 + id div 12) as origin_code")
    month = "trunc(day, 'month')"
    tables.write_table(rows, source, part=month)
    before = spark.conf.get(tables.OPEN_FILES)
    started = max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=-1)
    tables.write_table(tables.read_table(spark, source).where("origin_code != 'C'"), copy, part=month, gathered=True)
    status = spark.sparkContext.statusTracker()
    assert all(len(status.getJobInfo(j).stageIds) == 1 for j in status.getJobIdsForGroup(None) if j > started)  # no shuffle
    assert spark.conf.get(tables.OPEN_FILES) == before
    assert sorted(tables.read_table(spark, copy).collect()) == sorted(rows.where("origin_code != 'C'").collect())
    for part in (tmp_path / "copy").glob("part=*"):
        origins = [r[0] for f in part.glob("*.parquet") for r in spark.read.parquet(str(f)).select("origin_code").collect()]
        assert origins == sorted(origins) and len(origins) == 9
