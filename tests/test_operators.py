"""Custom operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows
from skyledger.operators import dedup
from skyledger.operators.dedup import latest_per_key
from skyledger.operators.intervals import interval_join
from skyledger.operators.sequence import next_in_sequence, previous_in_sequence


def ts(d, h, m=0):
    return dt.datetime(2024, 1, d, h, m)


def test_interval_join_matches_range_join(spark):
    # Intervals per key: closed ones, a long gap spanning days, and an open last one.
    iv = spark.createDataFrame(
        [
            (1, ts(1, 8), ts(1, 9, 30), "a"),
            (1, ts(1, 9, 30), ts(3, 2), "b"),
            (1, ts(3, 2), None, "c"),
            (2, ts(1, 10), ts(1, 10, 5), "d"),
            (2, ts(1, 10, 5), None, None),
        ],
        "k int, s timestamp_ntz, e timestamp_ntz, v string",
    )
    # Left rows: before the first interval, on boundaries, inside the gap, NULL key and time.
    left = spark.createDataFrame(
        [
            (1, 1, ts(1, 7)), (2, 1, ts(1, 8)), (3, 1, ts(1, 9, 30)), (4, 1, ts(2, 12)),
            (5, 1, ts(3, 2)), (6, 1, ts(9, 0)), (7, 2, ts(1, 10, 4)), (8, 2, ts(1, 23)),
            (9, None, ts(1, 8)), (10, 1, None), (11, 3, ts(1, 8)),
        ],
        "id int, k int, at timestamp_ntz",
    )
    got = interval_join(left, iv, "k", "k", F.col("at"), "s", "e", ["v"]).select("id", "v")
    brute = left.alias("l").join(
        iv.alias("r"),
        (F.col("l.k") == F.col("r.k")) & (F.col("r.s") <= F.col("l.at"))
        & (F.col("r.e").isNull() | (F.col("l.at") < F.col("r.e"))),
        "left",
    ).select("id", "v")
    assert got.count() == left.count()
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in brute.collect()])


def _seq_rows(spark):
    # Several keys over several days, including a key with a single row.
    data = [(k, ts(d, h), float(k * 100 + d * 10 + h) if h % 3 else None)
            for k in (1, 2) for d in (1, 2, 5) for h in (0, 7, 13, 23)]
    data.append((3, ts(4, 4), 1.0))
    return spark.createDataFrame(data, "k int, t timestamp_ntz, x double")


def test_next_and_previous_match_windows(spark):
    df = _seq_rows(spark)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lead("t").over(w).alias("nxt"),
                     F.lag(F.struct("x")).over(w).alias("prev"))
    got = next_in_sequence(df, ["k"], "t", "nxt")
    got = previous_in_sequence(got, ["k"], "t", ["x"], "prev").select("k", "t", "nxt", "prev")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_latest_per_key_prefers_latest_then_file_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [
            ("a", 1, "f1", "old"), ("a", 2, "f1", "new"), ("a", 2, "f0", "older-file"),
            (None, 1, "f1", "n1"), (None, 1, "f2", "n2"), ("b", 1, "f1", "same"), ("b", 1, "f1", "same"),
        ],
        "k string, ing int, src string, v string",
    )
    got = latest_per_key(df, ["k"], ["ing", "src"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("a", 2, "f1", "new"), (None, 1, "f2", "n2"), ("b", 1, "f1", "same")], key=str
    )


def test_latest_per_key_sorts_only_what_was_brought_together(spark):
    df = spark.range(10).selectExpr("string(id % 3) k", "id ing", "string(id) v")
    plan = latest_per_key(df, ["k"], ["ing"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" in plan.split("Exchange")[0] and "Sort" not in plan.split("Exchange")[1]


def test_latest_per_key_deals_larger_inputs_to_more_tasks(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "rows")
    spark.range(4000).select((F.col("id") % 1000).alias("k"), F.col("id").alias("ing")).write.parquet(path)
    monkeypatch.setattr(dedup, "TASK_BYTES", 400)
    got = latest_per_key(spark.read.parquet(path), ["k"], ["ing"])
    assert got.rdd.getNumPartitions() > 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(map(tuple, got.collect())) == [(k, 3000 + k) for k in range(1000)]
