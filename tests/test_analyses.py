"""Analyses on a few made-up flights with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from skyledger.plans import analysis as A


def test_a_constant_measure_has_no_correlation(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("AVL", i % 3 == 0, at, 0.1, float(i % 3 == 0), 0.1 * i, None) for i in range(412)]
    flights = spark.createDataFrame(
        rows, "origin_code string, c boolean, weather_time timestamp_ntz, temperature double, pressure double, wind_speed double, visibility double"
    ).selectExpr("*", "cast(c as int) cancelled_flg")
    got = {r.measure: (r.pair_count, r["corr"]) for r in A.weather_correlation(flights).collect()}
    assert got["temperature"] == (412, None) and got["visibility"] == (0, None)
    assert abs(got["pressure"][1] - 1) < 1e-9 and abs(got["wind_speed"][1]) < 0.01


def test_only_connecting_legs_are_rotations(spark):
    day = dt.date(2024, 1, 1)
    legs = [
        ("N1", "0800", "AVL", "ATL", 0, 30), ("N1", "1100", "ATL", "ORD", 20, 0), ("N1", "1500", "ORD", "AVL", 0, 0),
        ("N2", "0800", "AVL", "ATL", 0, 40), ("N2", "1100", "BIS", "ORD", 50, 0),  # BIS is not where N2 had landed
    ]
    rows = [(t, day, d, o, a, late, arr, 0, "XX", str(i)) for i, (t, d, o, a, late, arr) in enumerate(legs)]
    fact = spark.createDataFrame(
        rows, "tail_num string, flight_dt date, actual_dep_tm string, origin_code string, dest_code string, dep_delay_min int, arr_delay_min int, "
        "cancelled_flg int, carrier_code string, carrier_flight_num string")
    got = {r.airport_code: tuple(r)[1:] for r in A.tail_rotation_delays(fact).collect()}
    assert got == {"ATL": (1, 1, 1.0, None), "ORD": (1, 0, None, 0.0)}
