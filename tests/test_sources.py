"""Readers: declared layouts and scan spreading."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from skyledger.sources import raw, tables


@pytest.fixture
def small_row_groups(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("parquet.block.row.count.limit", "2000")
    yield
    conf.unset("parquet.block.row.count.limit")


def test_one_airport_is_found_in_a_small_share_of_the_row_groups(spark, tmp_path, small_row_groups):
    flights = spark.range(120_000).selectExpr("id", "id % 3 as month", "concat('A', lpad(pmod(xxhash64(id), 60), 2, '0')) as origin_code")
    tables.write_table(flights, str(tmp_path / "t"), part="month")
    groups = [m.row_group(i) for f in (tmp_path / "t").rglob("*.parquet") for m in [pq.ParquetFile(f).metadata] for i in range(m.num_row_groups)]
    ranges = [g.column(2).statistics for g in groups]
    assert len(groups) >= 60
    for code in ("A00", "A31", "A59"):
        assert sum(r.min <= code <= r.max for r in ranges) <= len(groups) / 8
    found = tables.read_table(spark, str(tmp_path / "t")).where("origin_code = 'A31'")
    assert found.count() == flights.where("origin_code = 'A31'").count()


def test_scans_are_spread_over_the_cores(spark, small_dir):
    df = raw.read_flights(spark, small_dir)
    assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert df.count() == spark.read.parquet(raw.table_path(small_dir, "flight_records")).count()
