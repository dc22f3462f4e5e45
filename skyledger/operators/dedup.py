"""Keep one row per key: the latest delivery wins.

Rows are brought together by a hash of their key and only then sorted, by that
hash first, as comparing hashes is cheaper than comparing several texts.  Larger
inputs are dealt to more tasks, so that a task sorts about the same number of
rows however many there are.  A key has few copies (one per delivery
that brings it); one with very many is sorted by one task, on disk if need be.
Grouping treats NULL key parts as equal, which is what the staging rules ask for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stored bytes of the input for each task that sorts; rows take about ten times as much in memory.
TASK_BYTES = 16 << 20


def _tasks(df: DataFrame) -> int:
    """How many tasks the rows need by the size of the tables they come from; 0 when Spark does not know it."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size()))
    return -(-size // TASK_BYTES) if size < 1 << 50 else 0


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Rows still tied on ``order`` are compared on their remaining columns, so
    the choice is deterministic; when tied rows are identical (the staging
    promise) any of them is the answer.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    hashed, tasks = df.withColumn("_key_hash", F.xxhash64(*keys)), _tasks(df)
    # Without a number, Spark makes the configured number of shares and joins small ones.
    more = [tasks] if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    out = hashed.repartition(*more, "_key_hash").groupBy("_key_hash", *keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *df.columns
    )
