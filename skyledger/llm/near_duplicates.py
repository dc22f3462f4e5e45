"""Similarity join of documents on word n-grams, through a MinHash LSH forest.

A document's signature is cut into several strings of hashes, one per tree of
the forest; documents that share a node share a prefix of that string.
Prefixes start at full length and are shortened until two documents at the
similarity threshold meet in some tree with the wanted recall.  Documents that
meet are then compared exactly, on their sets of word n-grams.

Documents with the same words in the same order are one class from the start:
only one of them is compared.  Documents tied through shared nodes are
compared in blocks of bounded size, so neither a node nor a group of copies
ever has to fit in one task, and links are counted where they are found
instead of being written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.graph import components
from skyledger.llm.text import chunks, mix, powers, shingles, words
from skyledger.session import scratch_dir

SHINGLE_WORDS = 5
TREES = 16
TREE_DEPTH = 8
#: Words and texts in one side of a comparison, about; two sides and their n-grams take some hundred megabytes.
BLOCK_WORDS, BLOCK_TEXTS = 150_000, 1_000


def prefix_length(similarity: float, recall: float, trees: int = TREES, depth: int = TREE_DEPTH) -> int:
    """The longest prefix at which two documents of this similarity meet in some tree with this recall."""
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


def _signatures(size: int, depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    draw = np.random.default_rng(11)
    factors = draw.integers(1, 1 << 31, TREES * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for part in chunks(batches):
        w = words(part.column("text"))
        counts = np.diff(w.first)
        some = np.flatnonzero(counts)
        nodes = np.zeros((part.num_rows, TREES), np.uint64)
        digest = np.zeros((part.num_rows, 2), np.uint64)
        if len(some):
            place = np.arange(len(w.key)) - np.repeat(w.first[:-1], counts)
            for k, prime in enumerate((0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)):
                digest[some, k] = np.add.reduceat(mix(w.key + np.uint64(k)) * powers(prime, int(counts.max()))[place], w.first[some])
            runs = shingles(w, size)
            high, low = (runs.key >> np.uint64(32)).astype(np.uint32), runs.key.astype(np.uint32)
            for k, factor in enumerate(factors):
                least = np.minimum.reduceat(high * factor + low, runs.first[some]).astype(np.uint64)
                nodes[some, k // depth] = mix(nodes[some, k // depth] + least + np.uint64(1))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts), *(pa.array(digest[:, k].view(np.int64)) for k in range(2)),
             pa.FixedSizeListArray.from_arrays(pa.array(nodes.view(np.int64).ravel()), TREES).cast(pa.list_(pa.int64()))],
            names=["doc_id", "n_words", "d0", "d1", "nodes"])


def alike(first: np.ndarray, grams: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Which texts of ``left`` and ``right`` have n-gram sets of at least this Jaccard similarity."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    by = np.lexsort((grams, row))
    row, grams = row[by], grams[by]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
    row, grams = row[new], grams[new]
    size = np.bincount(row, minlength=len(first) - 1)
    _, gram, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times[gram] > 1
    row, gram = row[shared], gram[shared]
    _, gram = np.unique(gram, return_inverse=True)
    by = np.argsort(gram, kind="stable")
    row, gram = row[by], gram[by]
    both = np.zeros((len(left), len(right)), np.float32)
    step = 4096
    for lo in range(0, int(gram[-1]) + 1 if len(gram) else 0, step):
        i, j = np.searchsorted(gram, [lo, lo + step])
        has = np.zeros((len(size), step), np.float32)
        has[row[i:j], gram[i:j] - lo] = 1
        both += has[left] @ has[right].T
    union = size[left][:, None] + size[right][None, :] - both
    return (both >= similarity * union - 1e-6) & (both > 0)


def _compare(size: int, similarity: float, group: pa.Table) -> pa.Table:
    """Links and ties between the texts of one comparison, each pair of texts once."""
    ids, keep = np.unique(group.column("doc_id").to_numpy(), return_index=True)
    group = group.take(pa.array(keep))
    side, other, copies = (group.column(c).to_numpy() for c in ("block", "other", "copies"))
    runs = shingles(words(group.column("text").combine_chunks()), size)
    left = np.flatnonzero(side <= other)
    right = left if (side == other).all() else np.flatnonzero(side > other)
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(left) and len(right):
        near = alike(runs.first, runs.key, left, right, similarity)
        if left is right:
            np.fill_diagonal(near, False)
        links[left] += near @ copies[right]
        if left is not right:
            links[right] += near.T @ copies[left]
        while True:  # the smallest text reachable over links within this comparison
            was = root.copy()
            for a, b, m in ((left, right, near), (right, left, near.T)):
                hit = m.any(axis=1)
                root[a[hit]] = np.minimum(root[a[hit]], np.where(m[hit], root[b][None, :], len(ids)).min(axis=1))
            if (root == was).all():
                break
    return pa.table({"id": pa.array(ids), "links": pa.array(links), "root": pa.array(ids[root])})


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.99, size: int = SHINGLE_WORDS) -> DataFrame:
    """The class and the number of links of every document.

    ``docs`` needs doc_id (long) and text.  Two documents are linked when the
    Jaccard similarity of their sets of ``size``-word runs is at least
    ``similarity``; a text of fewer words is one run.  Returns doc_id,
    class_id (the smallest doc_id reachable over links), n_copies (other
    documents with the same words) and n_links (all documents linked to it,
    copies included).  A document without words is a class of its own.
    """

    def compare(group: pa.Table) -> pa.Table:
        return _compare(size, similarity, group)

    spark, root = docs.sparkSession, scratch_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    depth = prefix_length(similarity, recall)
    texts.mapInArrow(
        partial(_signatures, size, depth), "doc_id long, n_words long, d0 long, d1 long, nodes array<long>").write.parquet(f"{root}/signatures")
    signed = spark.read.parquet(f"{root}/signatures")

    worded = signed.where("n_words > 0")
    worded.groupBy("d0", "d1").agg(
        F.min(F.struct("doc_id", "n_words", "nodes")).alias("least"), F.count("*").alias("copies")
    ).select("d0", "d1", "least.*", "copies").write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")

    in_tree = distinct.select("doc_id", F.posexplode("nodes").alias("tree", "node"))
    heads = in_tree.groupBy("tree", "node").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    tied = components(in_tree.join(heads, ["tree", "node"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b")))

    member = tied.join(distinct.select(F.col("doc_id").alias("id"), "n_words", "copies"), "id")
    blocks = member.groupBy("root").agg(F.ceil(F.greatest(F.sum("n_words") / BLOCK_WORDS, F.count("*") / BLOCK_TEXTS)).cast("int").alias("blocks"))
    member = member.join(blocks, "root").select(
        F.col("id").alias("doc_id"), "root", "copies", "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    sides = texts.join(member, "doc_id").select(
        "doc_id", "root", "copies", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    found = sides.groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        compare, "id long, links long, root long")
    found.write.parquet(f"{root}/links")
    found = spark.read.parquet(f"{root}/links")

    classes = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = distinct.select("d0", "d1", F.col("doc_id").alias("id"), "copies").join(linked, "id", "left").join(classes, "id", "left")
    known = known.select("d0", "d1", F.coalesce("root", "id").alias("class_id"), "copies", F.coalesce("links", F.lit(0)).alias("links"))
    return worded.select("doc_id", "d0", "d1").join(known, ["d0", "d1"]).select(
        "doc_id", "class_id", (F.col("copies") - 1).alias("n_copies"), (F.col("copies") - 1 + F.col("links")).alias("n_links"),
    ).unionAll(signed.where("n_words = 0").select("doc_id", "doc_id", F.lit(0).cast("long"), F.lit(0).cast("long")))
