"""Charts and delay percentiles from monthly summaries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from compare import assert_same_rows, rows_of_spark
from skyledger import jobs
from skyledger.plans import charts as C
from skyledger.plans import dashboard as D
from skyledger.plans import warehouse as W
from skyledger.plans.staging import FLIGHT_MONTH
from skyledger.sources import tables


def test_only_changed_months_are_summarized_and_charts_equal_a_full_build(spark, odd_dir, tmp_path):
    fact, airports, weather = (df.cache() for df in (jobs.dds_flights(spark, odd_dir), jobs.dds_airport(spark, odd_dir), jobs.dds_weather(spark, odd_dir)))
    root, charts = tmp_path / "wh", tmp_path / "charts"
    path = f"{root}/dds/dds_flights"
    tables.write_table(airports, f"{root}/dds/dds_airport")
    tables.write_table(weather, f"{root}/dds/dds_weather")
    before_march = fact.where("flight_dt < '2024-03-10' or flight_dt is null")
    tables.write_table(before_march, path, part=FLIGHT_MONTH)
    first = {r.chart: r for r in C.update_dashboard(spark, str(root), str(charts)).collect()}
    assert all(r.row_count == r.added_count and r.removed_count == r.changed_count == 0 for r in first.values())
    written = lambda: {p for p in charts.glob("summaries/routes/rows/*/part=*")}
    parts = written()
    tables.replace_parts(fact.where("flight_dt >= '2024-03-01' and flight_dt < '2024-05-01'"), path, FLIGHT_MONTH)
    second = {r.chart: r for r in C.update_dashboard(spark, str(root), str(charts)).collect()}
    assert {p.name for p in written() - parts} == {"part=2024-03-01", "part=2024-04-01"}

    now = fact.where("flight_dt < '2024-05-01' or flight_dt is null")
    whole = {
        "airport_map": D.airport_map(now, airports), "route_distance": D.route_distance(now, airports), "reason_shares": D.reason_shares(now),
        "monthly_cancellations": D.monthly_cancellations(W.MT.cancel_flights(now)), "route_distribution": D.route_distribution(now),
        "delay_histogram": D.delay_histogram(now), "temperature_by_snow": D.temperature_by_snow(weather, airports),
    }
    assert set(whole) == set(second)
    for name, want in whole.items():
        got = tables.read_latest(spark, f"{charts}/{name}")
        assert got.count() == second[name].row_count == first[name].row_count + second[name].added_count - second[name].removed_count
        assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want, want.columns))
    assert second["temperature_by_snow"][2:] == (0, 0, 0) and second["airport_map"].changed_count > 0
    parts = written()
    assert {sum(r[2:]) for r in C.update_dashboard(spark, str(root), str(charts)).collect()} == {0} and written() == parts


def test_changes_between_tables_are_counted_by_key(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, n int, x double")
    before = table(("a", 1, 1.0), ("b", 1, None), (None, 1, 1.0), ("gone", 1, 1.0))
    after = table(("a", 1, 1.0 + 1e-12), ("b", 1, 2.0), (None, 2, 1.0), ("new", None, None))
    assert C.compare_tables(before, after, ["k"]) == (4, 1, 1, 2)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_percentiles_of_every_period_are_within_a_hundredth_of_the_ranks(spark, request, folder):
    d = request.getfixturevalue(folder)
    known = jobs.dds_flights(spark, d).where("cancelled_flg = 0 and dep_delay_min is not null and flight_dt is not null")
    delays = {}
    for code, day, delay in known.select("origin_code", "flight_dt", "dep_delay_min").collect():
        delays.setdefault((code, day.replace(day=1)), []).append(delay)
    months = sorted({m for _, m in delays})
    want = {}
    for code in {c for c, _ in delays}:
        for i, first in enumerate(months):
            found = []
            for last in months[i:]:
                found = sorted(found + delays.get((code, last), []))
                if found:
                    want[code, first, last] = found
    got = jobs.delay_quantiles_by_period(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        found = want[r.airport_code, r.from_month, r.to_month]
        n = len(found)
        assert r.flight_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in found and bisect_right(found, v) >= (q - 0.01) * n and n - bisect_left(found, v) >= (1 - q - 0.01) * n
