"""Marts whose keys are hashed: checked against the fact and brute-force joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from skyledger import jobs
from skyledger.plans import analysis as A


def test_weather_flights_asof_keeps_every_flight_once(spark, odd_dir):
    fact = jobs.dds_flights(spark, odd_dir)
    got = jobs.weather_flights_asof(spark, odd_dir)
    assert got.count() == fact.count() == got.select("flight_rk").distinct().count()


def test_weather_flights_pairs_each_report_of_the_hour(spark, small_dir):
    got = jobs.weather_flights(spark, small_dir)
    fact = jobs.dds_flights(spark, small_dir)
    per_flight = got.groupBy("flight_rk").agg(F.count("weather_time").alias("n"))
    assert per_flight.count() == fact.count()
    w = jobs.dds_weather(spark, small_dir)
    a = jobs.dds_airport(spark, small_dir).select("airport_iata_code", "airport_rk")
    f = fact.join(a, fact.origin_code == a.airport_iata_code, "left").withColumn(
        "dep", F.expr("cast(flight_dt as timestamp_ntz) + make_dt_interval(0, 0, "
                      "cast(substr(actual_dep_tm, 1, 2) as int) * 60 + cast(substr(actual_dep_tm, 3, 2) as int), 0)"))
    brute = f.join(w, (f.airport_rk == w.airport_rk)
                   & (F.date_format("dep", "yyyy-MM-dd HH") == F.date_format(w.local_time, "yyyy-MM-dd HH")), "left") \
        .groupBy("flight_rk").agg(F.count(w.local_time).alias("n"))
    assert_same_rows([tuple(r) for r in per_flight.collect()], [tuple(r) for r in brute.collect()])


def test_approximate_quantiles_are_within_one_percent_in_rank(spark, small_dir):
    fact = jobs.dds_flights(spark, small_dir)
    got = {r.airport_code: r for r in A.delay_quantiles_approx(fact).collect()}
    delays = {}
    for r in fact.where("cancelled_flg = 0 and dep_delay_min is not null").select("origin_code", "dep_delay_min").collect():
        delays.setdefault(r[0], []).append(r[1])
    for code, vals in delays.items():
        row, n = got[code], len(vals)
        assert row.flight_count == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x >= v for x in vals) >= (1 - q - 0.01) * n


@pytest.mark.parametrize("module, name", [(jobs.W, "build_marts"), (jobs.N, "hub_disruption_spread"), (jobs.NW, "weather_flights_nearest")])
def test_flights_read_several_times_are_staged_once(spark, small_dir, monkeypatch, module, name):
    read = []
    monkeypatch.setattr(module, name, lambda fact, *others: read.extend(fact.inputFiles()))
    getattr(jobs, name)(spark, small_dir)
    assert read and not any("flight_records" in file for file in read)
