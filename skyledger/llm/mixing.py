"""Mixing sources of documents to target weights, in blocks of fixed length.

Each source's words are laid end to end and packed into blocks.  Every output
shard draws how many blocks it takes from each source, from a multinomial over
what the sources still owe.  A source's draws run through a pseudorandom
permutation of its blocks, over again once all are taken, so no block is taken
twice before the others.  The output is a join on (source, block).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.text import chunks
from skyledger.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents whose places are summed in one task.
BUCKET_ROWS = 50_000


class Source(NamedTuple):
    number: int
    name: str | None
    words: int
    target: float


class Mix(NamedTuple):
    """``placed``: doc_id, number (of the source), size, at (its first word's place in the source).

    ``draws``: shard, number, draw and block, one row per block taken.
    """

    sources: list[Source]
    placed: DataFrame
    draws: DataFrame


def targets(words: list[int], weights: list[float], repeats: int) -> list[float]:
    """Share all words by weight; none gets over ``repeats`` times its own, the excess goes to the others by weight."""
    caps, total = [float(repeats * w) for w in words], float(sum(words))
    out, free = [0.0] * len(words), set(range(len(words)))
    while free:
        unit = (total - sum(out[i] for i in range(len(words)) if i not in free)) / sum(weights[i] for i in free)
        over = {i for i in free if unit * weights[i] > caps[i]}
        for i in over or free:
            out[i] = caps[i] if over else unit * weights[i]
        free -= over or free
    return out


def shard_counts(quotas: list[int], shard_blocks: int, seed: int) -> Iterator[tuple[int, int, int, int]]:
    """(shard, source, first draw, draws) until every source has given its quota of blocks."""
    left, done, draw, shard = np.array(quotas, np.int64), np.zeros(len(quotas), np.int64), np.random.default_rng(seed), 0
    while left.sum():
        size = min(shard_blocks, int(left.sum()))
        counts = np.minimum(draw.multinomial(size, left / left.sum()), left)
        while (short := size - int(counts.sum())):
            owed = left - counts
            counts += np.minimum(draw.multinomial(short, owed / owed.sum()), owed)
        yield from ((shard, i, int(done[i]), int(n)) for i, n in enumerate(counts) if n)
        left, done, shard = left - counts, done + counts, shard + 1


def permuted(i: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1, chosen by ``key``, sends i; each row has its own n and key.

    A four-round Feistel network on the smallest even number of bits that
    holds n; results beyond n go through it again.
    """
    half = (np.ceil(np.log2(np.maximum(n, 2) + 1) / 2)).astype(np.uint64)
    low, out = (np.uint64(1) << half) - np.uint64(1), i.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        a, b = out[todo] >> half[todo], out[todo] & low[todo]
        for turn in range(4):
            f = (b + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            a, b = b, a ^ ((f >> np.uint64(32)) & low[todo])
        out[todo] = (a << half[todo]) | b
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), repeats: int = 3, block_words: int = 128,
             shard_blocks: int = 65_536, seed: int = 17) -> Mix:
    """Decide which blocks of which source go to which shard.

    ``docs`` needs doc_id, text and source.  Sources in order of code points,
    null last, get ``weights`` in turn.  Together they give as many words as
    there are, none more than ``repeats`` times its own.  Null and blank texts
    have no words.  The sources' totals and each shard's counts are handled on
    the driver; they grow with sources and shards, not with documents.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "mix")
    docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    totals = sorted(sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0]))
    wanted = targets([r[1] for r in totals], [weights[i % len(weights)] for i in range(len(totals))], repeats)
    sources = [Source(i, r[0], r[1], t) for i, (r, t) in enumerate(zip(totals, wanted))]
    buckets = -(-sum(r[2] for r in totals) // BUCKET_ROWS) or 1

    numbers = spark.createDataFrame([(s.number, s.name) for s in sources], "number int, name string")
    rows = sizes.join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "number", "size", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets)).alias("bucket"))
    sums = rows.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
    before = sums.withColumn("before", F.sum("words").over(Window.partitionBy("number").orderBy("bucket")) - F.col("words")).drop("words")
    own = F.sum("size").over(Window.partitionBy("number", "bucket").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
    rows.withColumn("upto", own).join(before, ["number", "bucket"]).select(
        "doc_id", "number", "size", (F.col("before") + F.col("upto") - F.col("size")).alias("at")).write.parquet(f"{path}/placed")

    blocks = [-(-s.words // block_words) for s in sources]
    quotas = [min(repeats * n, round(s.target / (s.words / n))) if n else 0 for s, n in zip(sources, blocks)]
    counts = [(shard, i, first, n, blocks[i]) for shard, i, first, n in shard_counts(quotas, shard_blocks, seed)]

    @F.pandas_udf("long")
    def block_of(draw: pd.Series, n: pd.Series, number: pd.Series) -> pd.Series:
        i, n = draw.to_numpy(), n.to_numpy()
        return pd.Series(permuted(i % n, n, (number.to_numpy() << 8) + i // n + seed))

    draws = spark.createDataFrame(counts, "shard int, number int, first long, n long, blocks long").repartition("shard", "number").select(
        "shard", "number", "blocks", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("draw"))
    draws.select("shard", "number", "draw", block_of("draw", "blocks", "number").alias("block")).write.parquet(f"{path}/draws")
    return Mix(sources, spark.read.parquet(f"{path}/placed"), spark.read.parquet(f"{path}/draws"))


_TEXT_WORD = re.compile(r"[^ \t-\r]+")


def _pieces(block_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        out = []
        for doc, number, at, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "number", "at", "text"))):
            words, i = _TEXT_WORD.findall(text or ""), 0
            while i < len(words):
                n = min(len(words) - i, block_words - (at + i) % block_words)
                out.append((number, (at + i) // block_words, at + i, doc, n, " ".join(words[i : i + n])))
                i += n
        types = {"number": pa.int32(), "block": pa.int64(), "at": pa.int64(), "doc_id": pa.int64(), "n": pa.int32(), "text": pa.string()}
        yield pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], t) for k, t in enumerate(types.values())], names=list(types))


def mixed_blocks(docs: DataFrame, mix: Mix, block_words: int = 128) -> DataFrame:
    """The mix itself, one row per block taken: shard, source, draw, n_words, doc_ids, doc_words and text.

    ``doc_words`` says how many words of the block each of ``doc_ids`` gives.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(mix.placed.where("size > 0"), "doc_id")
    pieces = texts.select("doc_id", "number", "at", "text").mapInArrow(
        partial(_pieces, block_words), "number int, block long, at long, doc_id long, n int, text string")
    blocks = pieces.groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("at", "doc_id", "n", "text"))).alias("pieces"))
    names = docs.sparkSession.createDataFrame([(s.number, s.name) for s in mix.sources], "number int, source string")
    return mix.draws.join(blocks, ["number", "block"]).join(F.broadcast(names), "number").select(
        "shard", "source", "draw", F.aggregate("pieces", F.lit(0), lambda a, p: a + p["n"]).alias("n_words"),
        F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.n").alias("doc_words"), F.array_join("pieces.text", " ").alias("text"))


def words_taken(blocks: DataFrame, mix: Mix) -> DataFrame:
    """doc_id, number, size and taken: the words of each document that the mixed ``blocks`` hold, repeats counted."""
    parts = blocks.select(F.explode(F.arrays_zip("doc_ids", "doc_words")).alias("part")).select("part.*")
    taken = parts.groupBy(F.col("doc_ids").alias("doc_id")).agg(F.sum("doc_words").alias("taken"))
    return mix.placed.select("doc_id", "number", "size").join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
