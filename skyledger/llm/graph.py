"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import scratch_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger (or the smaller) neighbours of every node to its smallest neighbour."""
    sides = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        sides = sides.unionAll(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("m"))
    if larger:
        least = least.select("u", F.least("u", "m").alias("m"))
    tied = sides.join(least, "u").where("v > u" if larger else "v != m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not larger:
        tied = tied.unionAll(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return tied.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: (id, root), root being its smallest node.

    ``edges`` has columns a and b (long); loops and repeated edges are
    harmless.  Rounds of tying neighbours to their smallest one turn each
    component into a star within about log(longest path) rounds.  Each round
    is written to the shared scratch folder, so a lost executor costs one
    round at most, and no node's neighbours are gathered in one place.
    """
    spark, root = edges.sparkSession, scratch_dir(edges.sparkSession, "components")
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before, turn = None, 0
    while True:
        path = f"{root}/{turn}"
        now.write.parquet(path)
        now = spark.read.parquet(path)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, turn = state, turn + 1
        now = _stars(_stars(now, larger=True), larger=False)
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).unionAll(now.select("b", "b").distinct())
