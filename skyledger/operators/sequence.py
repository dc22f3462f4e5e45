"""Successor of each row within a key, computed without one task per key.

A plain ``lead(ts) over (partition by key order by ts)`` sends every row of a
key to one task.  When one airport holds a large share of all rows that task
becomes the whole job.  ``next_in_sequence`` splits each key into time
buckets (days by default): the successor inside a bucket comes from a window
over ``(key, bucket)``, and the last row of a bucket takes the first
timestamp of the next non-empty bucket of the same key, found by a window
over the small per-bucket table.  The big side is shuffled once, on
``(key, bucket)``, and the join back reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.timeparts import truncate


def next_in_sequence(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    out: str,
    bucket: str = "day",
) -> DataFrame:
    """Add column ``out``: the next greater ``ts`` of the same ``by`` key, NULL for the last.

    ``ts`` is assumed unique within a key (it is part of the table key where
    this is used).
    """
    by = list(by)
    b = "_seq_bucket"
    d = df.withColumn(b, truncate(F.col(ts), bucket))
    inner = Window.partitionBy(*by, b).orderBy(F.col(ts))
    d = d.withColumn("_seq_next_in", F.lead(F.col(ts)).over(inner))

    firsts = d.groupBy(*by, b).agg(F.min(ts).alias("_seq_first"))
    later = Window.partitionBy(*by).orderBy(F.col(b))
    firsts = firsts.withColumn("_seq_next_bucket", F.lead("_seq_first").over(later)).drop(
        "_seq_first"
    )

    joined = d.join(firsts, on=[*by, b], how="left")
    return joined.withColumn(
        out, F.coalesce(F.col("_seq_next_in"), F.col("_seq_next_bucket"))
    ).select(*df.columns, out)


def previous_in_sequence(
    df: DataFrame,
    by: Sequence[str],
    ts: str,
    cols: Sequence[str],
    out: str,
    bucket: str = "day",
) -> DataFrame:
    """Add column ``out``: ``struct(cols)`` of the row before it in ``ts`` order within ``by``.

    NULL for the first row of a key.  Like ``next_in_sequence`` the rows of a
    key are split into time buckets: inside a bucket ``lag`` gives the
    predecessor, and the first row of a bucket takes the last row of the
    previous non-empty bucket from a window over the per-bucket table.
    """
    by = list(by)
    b = "_seq_bucket"
    payload = F.struct(*[F.col(c) for c in cols])
    d = df.withColumn(b, truncate(F.col(ts), bucket)).withColumn("_seq_pay", payload)
    inner = Window.partitionBy(*by, b).orderBy(F.col(ts))
    d = d.withColumn("_seq_prev_in", F.lag("_seq_pay").over(inner)).withColumn(
        "_seq_first", F.lag(F.col(ts)).over(inner).isNull()
    )

    lasts = d.groupBy(*by, b).agg(F.max_by("_seq_pay", F.col(ts)).alias("_seq_last"))
    earlier = Window.partitionBy(*by).orderBy(F.col(b))
    lasts = lasts.withColumn("_seq_prev_bucket", F.lag("_seq_last").over(earlier)).drop("_seq_last")

    joined = d.join(lasts, on=[*by, b], how="left")
    prev = F.when(F.col("_seq_first"), F.col("_seq_prev_bucket")).otherwise(F.col("_seq_prev_in"))
    return joined.withColumn(out, prev).select(*df.columns, out)
