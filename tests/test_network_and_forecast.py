"""Hubs, snow spells and traffic forecasts on small known cases and by their laws."""

from __future__ import annotations

import datetime as dt
import os

from compare import data_root
from skyledger import jobs
from skyledger.plans.network import hub_closure_impact
from skyledger.plans.snow import snow_runs
from skyledger.plans.traffic_forecast import operations_forecast


def test_an_airport_is_lost_only_where_the_hub_is_the_sole_way(spark):
    routes = ["AB", "AB", "AD", "BC", "DC", "BE", "AA", "BA"]
    fact = spark.createDataFrame([(r[0], r[1], 0) for r in routes] + [("A", "C", 1), (None, "C", 0)], "origin_code string, dest_code string, cancelled_flg int")
    got = {(r.origin_code, r.hub_code): tuple(r[2:]) for r in hub_closure_impact(fact).collect()}
    assert got[("A", "B")] == (2, 4, 1, 0.25)
    assert got[("A", "D")] == (1, 4, 0, 0.0)
    assert got[("B", "A")] == (1, 4, 1, 0.25)  # D
    assert set(got) == {("A", "B"), ("A", "D"), ("B", "C"), ("D", "C"), ("B", "E"), ("B", "A")}


def test_snow_runs_go_on_over_midnight_and_gaps(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    reports = [(at(1, 20), "SN"), (at(1, 23), "-SN BR"), (at(4, 1), "Light snow"), (at(4, 2), None), (at(4, 3), "SN")]
    ends = [r[0] for r in reports[1:]] + [None]
    weather = spark.createDataFrame(
        [(1, t, end, float(-i), None, ww) for i, ((t, ww), end) in enumerate(zip(reports, ends))],
        "airport_rk long, local_time timestamp_ntz, valid_to timestamp_ntz, t double, vv double, ww string")
    got = sorted(snow_runs(weather).select("spell_start", "spell_end", "report_count", "t_min").collect())
    assert [tuple(r) for r in got] == [(at(1, 20), at(4, 2), 3, -2.0), (at(4, 3), None, 1, -4.0)]


def test_the_traffic_forecast_beats_last_week_and_covers_every_date(spark):
    out = jobs.operations_forecast(spark, os.path.join(data_root(), "sf0.01")).cache()
    n, airports, dates, forecast, naive = out.selectExpr(
        "count(*)", "count(distinct airport_code)", "count(distinct flight_dt)",
        "sum(pow(forecast_count - actual_count, 2))", "sum(pow(last_week_count - actual_count, 2))").first()
    assert dates == 28 and n == 28 * airports
    assert forecast <= naive
    assert out.where("forecast_count is null or forecast_count < 0").count() == 0
    out.unpersist()


def test_the_traffic_forecast_counts_idle_days_and_new_airports(spark):
    day = lambda n: dt.date(2024, 3, 1) + dt.timedelta(days=n)
    flown = [("A", "B", day(n), 0) for n in range(70)] + [("C", None, day(n), 0) for n in range(35, 42)] + [("A", "B", day(50), 1)]
    fact = spark.createDataFrame(flown, "origin_code string, dest_code string, flight_dt date, cancelled_flg int")
    rows = operations_forecast(fact).collect()
    assert {tuple(r[2:]) for r in rows if r.airport_code != "C"} == {(1, 1, 1.0)}
    assert {tuple(r[2:]) for r in rows if r.airport_code == "C"} == {(0, 1, 1.0)}
    assert operations_forecast(fact.limit(0)).count() == 0


def test_held_out_probabilities_add_up_to_the_cancellations(spark):
    d = os.path.join(data_root(), "sf0.01")
    bins = jobs.forecast_calibration(spark, d).collect()
    held_out = jobs.dds_flights(spark, d).where("cancelled_flg in (0, 1) and day(flight_dt) % 5 = 0")
    assert tuple(held_out.selectExpr("count(*)", "sum(cancelled_flg)").first()) == (sum(r.flight_count for r in bins), sum(r.cancel_count for r in bins))
    assert all(r.bin / 20 - 1e-9 <= r.mean_predicted <= (r.bin + 1) / 20 + 1e-9 for r in bins)
