"""Laws of the surrogate keys and of the dimension merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same_rows
from skyledger.plans import history as H
from skyledger.plans import model as M
from skyledger.plans import staging as S
from skyledger.sources.raw import read_airports, read_flights


def test_flight_keys_are_a_function_of_the_key(spark, odd_dir):
    stg = S.stg_flights(read_flights(spark, odd_dir))
    keys = M.flight_keys(stg)
    assert keys.count() == keys.select("flight_rk").distinct().count() == stg.count()
    subset = M.flight_keys(stg.where(F.col("origin_code") < "M"))
    joined = subset.join(keys, M.FLIGHT_KEY + ["flight_rk"], "left_anti")
    assert joined.count() == 0


def test_flight_key_tells_null_from_text_and_swapped_parts(spark):
    df = spark.createDataFrame(
        [("AA", "1", None), ("AA", "1", ""), ("AA", "1", "NULL"), ("1", "AA", None), ("AA1", "", None)],
        "a string, b string, c string",
    )
    vals = [r[0] for r in df.select(M.flight_rk("a", "b", "c")).collect()]
    assert len(set(vals)) == len(vals)


def test_airport_keys_survive_a_reload(spark, small_dir):
    keys = H.surrogate_airport_keys(read_airports(spark, small_dir)).collect()
    first = [r for r in keys if r.rk_first is not None]
    second = [r for r in keys if r.rk_second is not None]
    assert len({r.rk_first for r in first}) == len(first)
    assert len({r.rk_second for r in second}) == len(second)
    both = [r for r in keys if r.rk_first is not None and r.rk_second is not None]
    assert both and all(r.rk_first == r.rk_second for r in both)
    assert any(r.iata_first != r.iata_second for r in both)
    top = max(r.rk_first for r in first)
    assert all(r.rk_second > top for r in second if r.rk_first is None)


def test_dimension_merge_is_idempotent(spark, small_dir):
    directory = read_airports(spark, small_dir)
    first_date = H.extract_dates(directory)[0]
    existing = M.dds_airport(directory.where(F.col("extract_date") == first_date))
    once = H.merge_airport_dimension(existing, directory)
    twice = H.merge_airport_dimension(once.drop("key_status"), directory)
    cols = [c for c in once.columns if c != "key_status"]
    assert_same_rows([tuple(r) for r in twice.select(*cols).collect()], [tuple(r) for r in once.select(*cols).collect()])
    assert {r[0] for r in twice.select("key_status").distinct().collect()} == {"kept"}
    fresh = M.dds_airport(directory).drop("airport_rk")
    assert_same_rows([tuple(r) for r in once.select(*fresh.columns).collect()], [tuple(r) for r in fresh.collect()])


def test_an_airport_returns_to_its_key_and_none_is_reused(spark, small_dir, tmp_path):
    directory = read_airports(spark, small_dir)
    latest = M.latest_extract(directory)
    ids = [r[0] for r in M.airports_by_iata(latest).select("source_id").orderBy("source_id").limit(6).collect()]
    seen: dict[int, int] = {}
    for members in (ids[:4], ids[:3], ids[:3] + ids[4:], ids):
        got = {r.source_id: r.airport_rk for r in H.upsert_airports(latest.where(F.col("id").isin(members)), str(tmp_path / "a")).collect()}
        assert set(got) == set(members) and len(set(got.values())) == len(got)
        assert all(seen.get(i, k) == k for i, k in got.items())
        assert not {k for i, k in got.items() if i not in seen} & set(seen.values())
        seen |= got
