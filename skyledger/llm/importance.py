"""Choosing documents that resemble a target text, by importance resampling.

Two generative models count hashed word 1- and 2-grams: one over the target
documents, one over the whole corpus.  A document's weight is the log ratio of
its probability under the two, and documents are drawn without replacement in
proportion to it: the largest weights plus Gumbel noise win.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import chunks, words
from skyledger.session import scratch_dir

BUCKET_BITS = 14


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every 1- and 2-gram."""
    w = words(texts)
    row, n = np.repeat(np.arange(len(w.first) - 1), np.diff(w.first)), len(w.key)
    pair = np.flatnonzero(row[1:] == row[:-1]) if n else np.zeros(0, np.int64)
    key = np.concatenate([w.key, w.key[pair] * np.uint64(0x9E3779B97F4A7C15) + w.key[pair + 1] * np.uint64(3)])
    return np.concatenate([row, row[pair]]), ((key * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for part in chunks(batches):
        total += np.bincount(_buckets(part.column("text"))[1], minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often every bucket occurs in the texts of ``docs``."""
    rows = docs.select(F.col("text").cast("string")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts, table = np.zeros(1 << BUCKET_BITS), rows.toArrow()
    counts[table.column("bucket").to_numpy()] = table.column("n").to_numpy()
    return counts


def log_ratio(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of each bucket's probability in the target over that in the corpus.

    The target's counts are smoothed towards the corpus, so a small target
    says little about buckets it has hardly seen.
    """
    n = len(corpus)
    usual = (corpus + 1) / (corpus.sum() + n)
    return np.log((target + n * usual) / (target.sum() + n)) - np.log(usual)


def _weigh(ratio: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        row, bucket = _buckets(part.column("text"))
        weight = np.bincount(row, ratio[bucket], minlength=part.num_rows)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(weight)], names=["doc_id", "log_weight"])


def largest(rows: DataFrame, column: str, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value of a column, by histograms that narrow down on it."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    inside = rows
    while k > 0 and low is not None and low < high:
        width = (high - low) / 1000
        bins = {r[0]: (r[1], r[2], r[3]) for r in inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*"), F.min(column), F.max(column)).collect()}
        for b in sorted(bins, reverse=True):
            n, low, high = bins[b]
            if n >= k:
                break
            k -= n
        inside = rows.where(F.col(column).between(low, high))
        if n <= few:
            return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - 1]
    return low if k > 0 else float("inf")


def resample(docs: DataFrame, target: DataFrame, share: float = 0.8) -> DataFrame:
    """Draw ``share`` of ``docs`` (doc_id, text) so that they resemble the texts of ``target``.

    Returns doc_id, log_weight, draw (log_weight plus noise that depends on
    doc_id alone) and selected.  Texts without words weigh 0.  Rows whose draw
    equals that of the last one selected are selected too.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "importance")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ratio = log_ratio(gram_counts(target), gram_counts(texts))
    even = (F.pmod(F.xxhash64(F.lit("gumbel"), "doc_id"), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = texts.mapInArrow(partial(_weigh, ratio), "doc_id long, log_weight double")
    weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(even))).write.parquet(path)
    weighed = spark.read.parquet(path)
    k = round(share * weighed.count())
    return weighed.withColumn("selected", F.col("draw") >= largest(weighed, "draw", k) if k else F.lit(False))
