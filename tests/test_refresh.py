"""A refreshed warehouse equals one built from all files, also after a stop."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from compare import assert_same_rows
from skyledger.plans import refresh as R
from skyledger.plans import warehouse as W
from skyledger.sources import tables
from skyledger.sources.raw import read_table, table_path


@pytest.fixture
def delivered(spark, small_dir, tmp_path):
    """The inputs with the first half year's loads, and a function that adds the others."""
    names = ("flight_records", "weather_observations")
    inputs = {n: str(tmp_path / n) for n in names} | {"airport_directory": table_path(small_dir, "airport_directory")}

    def add(condition: str) -> None:
        for n in names:
            read_table(spark, small_dir, n).where(condition).coalesce(1).write.mode("append").parquet(inputs[n])

    add("ingested_at < '2024-07-01'")
    return inputs, lambda: add("ingested_at >= '2024-07-01'")


def files(root: str) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def stored_rows(spark, root: str, layer: str, name: str):
    df = tables.read_table(spark, f"{root}/{layer}/{name}")
    return [tuple(r) for r in df.select(*sorted(df.columns)).collect()]


def test_refresh_ends_with_the_tables_of_a_full_build(spark, delivered, tmp_path, monkeypatch):
    inputs, add_the_rest = delivered
    root, full = str(tmp_path / "wh"), str(tmp_path / "full")
    first = R.refresh_warehouse(spark, inputs, root).collect()
    assert all(r.inserted_count == r.flight_count for r in first)
    january = files(f"{root}/dds/dds_flights/part=2024-01-01")
    add_the_rest()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:  # after the flights were replaced, before the marts are
        m.setattr(R, "require_sound", stop)
        with pytest.raises(RuntimeError):
            R.refresh_warehouse(spark, inputs, root)
    report = {r.flight_month: r for r in R.refresh_warehouse(spark, inputs, root).collect()}

    W.build_warehouse(spark, inputs, full)
    for layer, names in W.TABLES.items():
        for name in names:
            assert_same_rows(stored_rows(spark, root, layer, name), stored_rows(spark, full, layer, name))
    assert sum(r.flight_count for r in report.values()) == W.stored_tables(spark, full).flights.count()
    assert sum(r.flight_count - r.inserted_count for r in report.values()) == sum(r.flight_count for r in first)
    assert report[dt.date(2024, 1, 1)][2:] == (0, 0)
    assert files(f"{root}/dds/dds_flights/part=2024-01-01") == january

    before = files(root)
    again = R.refresh_warehouse(spark, inputs, root).collect()
    assert {r.inserted_count + r.revised_count for r in again} == {0}
    os.utime(next(Path(inputs["flight_records"]).glob("*.parquet")))  # touched, but the same rows
    R.refresh_warehouse(spark, inputs, root).collect()
    assert files(root) == before


def test_a_month_left_without_cancellations_leaves_the_mart(spark, tmp_path):
    path = str(tmp_path / "cancel_flights")
    month = lambda *days: spark.createDataFrame([(dt.date(2024, m, 1), m) for m in days], "flight_date date, n int")
    tables.write_table(month(1, 2), path, part=W.PARTS["cancel_flights"])
    R._replace_months(month(), month(1), path, "cancel_flights", [dt.date(2024, 2, 1)])
    assert [r.n for r in tables.read_table(spark, path).collect()] == [1]
