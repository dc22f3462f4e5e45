"""Point-in-interval joins (as-of lookups) expressed as equi-joins.

Spark has no as-of join, and a join on ``key`` alone with a range condition
compares every left row with every interval of its key: with one hot
airport that is a quadratic, single-task join.  Here each closed interval
``[start, end)`` is expanded into the hour buckets it touches, so the join
becomes an equi-join on ``(key, hour)`` followed by the range check; a left
row meets only the few intervals that overlap its hour.  The number of
expanded rows is bounded by intervals plus key-hours spanned, because the
intervals of one key do not overlap.

Open intervals (``end`` NULL, the current version of a key) are not
expanded.  They are at most one per key and are looked up by a second join
on ``key`` alone.  When the caller has checked that the keys come from a small
dimension (``open_bounded``), that side is broadcast; otherwise it is an
ordinary join, whose skewed partitions Spark splits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.timeparts import ntz_literal, truncate


def join_bucket(at: Column, matchable: Column, columns: Sequence[str], bucket: str = "hour") -> Column:
    """The time bucket of ``at`` to join on, for rows that can match.

    The others get one of many buckets around the year 1000, where no data lies:
    an outer join then keeps them without a match, and their NULL keys spread
    over all tasks instead of meeting in one.
    """
    apart = F.make_dt_interval(hours=F.pmod(F.xxhash64(*columns), F.lit(50_000)).cast("int"))
    return F.when(matchable, truncate(at, bucket)).otherwise(ntz_literal(dt.datetime(1000, 1, 1)) + apart)


def interval_join(
    left: DataFrame,
    intervals: DataFrame,
    left_key: str,
    right_key: str,
    at: Column,
    start: str,
    end: str,
    payload: Sequence[str],
    bucket: str = "hour",
    open_bounded: bool = False,
) -> DataFrame:
    """Left rows with ``payload`` of the interval of their key holding ``at``.

    ``at`` is an expression over ``left``.  Every left row is kept exactly
    once when the intervals of a key do not overlap; rows with a NULL key,
    a NULL ``at`` or no covering interval get NULL payload columns.
    """
    payload = list(payload)
    step = F.expr(f"INTERVAL 1 {bucket.upper()}")
    pay = F.struct(*[F.col(c) for c in payload]).alias("_iv_pay")

    closed = intervals.where(F.col(end).isNotNull()).select(
        F.col(right_key).alias("_iv_key"),
        F.col(start).alias("_iv_start"),
        F.col(end).alias("_iv_end"),
        F.explode(
            F.sequence(
                truncate(F.col(start), bucket),
                truncate(F.col(end), bucket),
                step,
            )
        ).alias("_iv_bucket"),
        pay,
    )
    current = intervals.where(F.col(end).isNull()).select(
        F.col(right_key).alias("_iv_ckey"),
        F.col(start).alias("_iv_cstart"),
        F.struct(*[F.col(c) for c in payload]).alias("_iv_cpay"),
    )

    lcols = left.columns
    matchable = F.col(left_key).isNotNull() & F.col("_iv_at").isNotNull()
    l = left.withColumn("_iv_at", at).withColumn("_iv_lbucket", join_bucket(F.col("_iv_at"), matchable, lcols, bucket))
    cond = (
        (F.col(left_key) == F.col("_iv_key"))
        & (F.col("_iv_lbucket") == F.col("_iv_bucket"))
        & (F.col("_iv_start") <= F.col("_iv_at"))
        & (F.col("_iv_at") < F.col("_iv_end"))
    )
    m = l.join(closed, cond, "left").drop("_iv_key", "_iv_start", "_iv_end", "_iv_bucket")
    ccond = (
        F.col("_iv_pay").isNull()
        & (F.col(left_key) == F.col("_iv_ckey"))
        & (F.col("_iv_cstart") <= F.col("_iv_at"))
    )
    m = m.join(F.broadcast(current) if open_bounded else current, ccond, "left")
    chosen = F.coalesce(F.col("_iv_pay"), F.col("_iv_cpay"))
    return m.select(*lcols, *[chosen[c].alias(c) for c in payload])
