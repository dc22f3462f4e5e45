"""Pairs of near places and the nearest reporting station, against a search through all."""

from __future__ import annotations

import datetime as dt
import math
import random
from bisect import bisect_right

import pytest

from compare import assert_same_rows
from skyledger import jobs
from skyledger.operators.nearby import within_distance
from skyledger.plans.nearest_weather import station_places
from skyledger.plans.staging import stg_weather
from skyledger.sources.raw import read_airports, read_network_weather, read_weather


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))


def test_near_pairs_are_found_everywhere_on_the_globe(spark):
    draw = random.Random(5)
    around = [(0, 0), (89.9, 10), (-89.5, 170), (45, 180), (45, -180), (60, -100)]
    places = lambda n: [(i, max(-90.0, min(90.0, lat + draw.uniform(-3, 3))), lon + draw.uniform(-3, 3)) for i in range(n) for lat, lon in [draw.choice(around)]]
    left, right = places(120), places(120)
    frame = lambda rows, name: spark.createDataFrame([*rows, (-1, None, 1.0)], f"{name} int, latitude double, longitude double")
    got = within_distance(frame(left, "a"), frame(right, "b"), 150)
    want = [(a[0], b[0], km(a[1:], b[1:])) for a in left for b in right if km(a[1:], b[1:]) <= 150]
    assert len(want) > 100
    assert_same_rows([tuple(r) for r in got.select("a", "b", "distance_km").collect()], want, digits=4)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_every_flight_has_the_nearest_station_that_reported(spark, request, folder):
    d = request.getfixturevalue(folder)
    reports = {}
    for r in stg_weather(read_weather(spark, d).unionByName(read_network_weather(spark, d))).collect():
        reports.setdefault(r.airport_icao_code, {})[r.local_time] = tuple(r[2:])
    times = {s: sorted(x) for s, x in reports.items()}
    stations = {r.station_code: (r.latitude, r.longitude) for r in station_places(read_airports(spark, d)).collect() if r.station_code in reports}
    near = {}
    for a in jobs.dds_airport(spark, d).collect():
        found = sorted((km((a.latitude, a.longitude), place), s) for s, place in stations.items())
        near[a.airport_iata_code] = [(x, s) for x, s in found if x <= 150]
    want, columns = [], ["carrier_code", "carrier_flight_num", "flight_dt", "origin_code", "dest_code", "cancelled_flg"]
    for f in jobs.dds_flights(spark, d).collect():
        clock = f.actual_dep_tm or f.sched_dep_tm
        row = (None,) * 9
        if clock and f.flight_dt:
            at = dt.datetime.combine(f.flight_dt, dt.time()) + dt.timedelta(hours=int(clock[:2]), minutes=int(clock[2:]))
            for x, s in near.get(f.origin_code, []):
                i = bisect_right(times[s], at)
                if i and at - times[s][i - 1] <= dt.timedelta(hours=3):
                    row = (s, x, times[s][i - 1], *reports[s][times[s][i - 1]])
                    break
        want.append((*(f[c] for c in columns), *row))
    got = [tuple(r) for r in jobs.weather_flights_nearest(spark, d).collect()]
    assert sum(r[6] is not None for r in want) > len(want) / 10
    assert_same_rows(got, want, digits=5)
