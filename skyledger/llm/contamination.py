"""Benchmark passages inside training documents, found with a positional index.

The documents are stored as an inverted index: for each block of documents,
every term with the positions where it stands.  A benchmark item is searched
as windows of consecutive words.  The search starts from the postings of a
window's rarest term in the block and keeps the places where every other
term's postings, shifted by its offset, agree: exactly for a phrase match, or
within ``slop`` words for a proximity match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import chunks, words
from skyledger.session import scratch_dir

INDEX = "block long, doc_ids binary, first binary, terms binary, counts binary, positions binary"
MATCHES = "block long, row int, doc_id long, n_words long, matches array<struct<start:int,stop:int,item:string,exact:boolean>>"
#: Text of one index block; about 60,000 words, so positions take two bytes.
BLOCK_BYTES = 320_000


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    block = TaskContext.get().partitionId() << 32
    for part in chunks(batches, limit=BLOCK_BYTES):
        w = words(part.column("text"))
        order = np.argsort(w.key, kind="stable")
        key = w.key[order]
        opens = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        wide = np.uint16 if len(key) < 1 << 16 else np.uint32
        cells = [part.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64), w.first.astype(np.int64), key[opens],
                 np.diff(np.append(opens, len(key))).astype(np.uint32), order.astype(wide)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int64()), *(pa.array([c.tobytes()], pa.binary()) for c in cells)],
            names=["block", "doc_ids", "first", "terms", "counts", "positions"])
        block += 1


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the positional index of ``docs`` (doc_id, text) to ``path`` and read it back."""
    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_index, INDEX).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Windows(NamedTuple):
    """Search windows: ``at[w]`` are a window's terms as places in ``terms``, -1 beyond its length."""

    terms: np.ndarray
    at: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list


def make_windows(ids: list, texts: list, size: int) -> Windows:
    """All windows of ``size`` consecutive words; an item of fewer words is one window."""
    w = words(pa.array(texts, pa.string()))
    terms, at = np.unique(w.key, return_inverse=True)
    found, length, item = [], [], []
    for r in range(len(texts)):
        own = at[w.first[r] : w.first[r + 1]]
        for i in range(max(len(own) - size + 1, min(len(own), 1))):
            found.append(np.pad(own[i : i + size], (0, max(0, size - len(own))), constant_values=-1))
            length.append(min(size, len(own)))
            item.append(r)
    return Windows(terms, np.array(found, np.int64).reshape(-1, size), np.array(length, np.int64), np.array(item, np.int64), ids)


def match_block(q: Windows, first: np.ndarray, terms: np.ndarray, counts: np.ndarray, positions: np.ndarray,
                slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(window, start word, exact) of every match in one index block."""
    none = np.zeros(0, np.int64)
    if not len(terms) or not len(q.at):
        return none, none, none.astype(bool)
    rank = np.searchsorted(terms, q.terms)
    rank[terms[np.minimum(rank, len(terms) - 1)] != q.terms] = len(terms)
    often = np.append(counts, 0).astype(np.int64)[rank]
    per_term = np.where(q.at < 0, 1 << 40, often[q.at])
    alive = np.flatnonzero(per_term.min(axis=1) > 0)
    if not len(alive):
        return none, none, none.astype(bool)
    order = np.argsort(per_term[alive], axis=1, kind="stable")
    rarest = q.at[alive, order[:, 0]]
    n, opens = often[rarest], np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    row = np.repeat(np.arange(len(alive)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + opens[rank[rarest]][row]
    base = positions[at].astype(np.int64)
    doc = np.searchsorted(first, base, side="right") - 1
    base -= order[row, 0]
    fits = (base >= first[doc]) & (base + q.length[alive][row] <= first[doc + 1])
    row, base, doc = row[fits], base[fits], doc[fits]
    exact = np.ones(len(row), bool)
    postings = (np.repeat(np.arange(len(terms)), counts) << 32) | positions.astype(np.int64)
    for k in range(1, q.at.shape[1]):
        col = order[row, k]
        term = q.at[alive[row], col]
        due = base + col
        want = (rank[term] << 32) | due
        i = np.searchsorted(postings, want)
        after, before = postings[np.minimum(i, len(postings) - 1)], postings[np.maximum(i - 1, 0)]
        here = after == want
        top = (rank[term] << 32) | np.minimum(due + slop, first[doc + 1] - 1)
        low = (rank[term] << 32) | np.maximum(due - slop, first[doc])
        near = here | ((after >= want) & (after <= top)) | ((before <= want) & (before >= low))
        exact &= here | (term < 0)
        keep = near | (term < 0)
        row, base, doc, exact = row[keep], base[keep], doc[keep], exact[keep]
    return alive[row], base, exact


def _search(q: Windows, slop: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            first, terms, counts = (np.frombuffer(b[c], t) for c, t in (("first", np.int64), ("terms", np.uint64), ("counts", np.uint32)))
            ids = np.frombuffer(b["doc_ids"], np.int64)
            wide = np.uint16 if first[-1] < 1 << 16 else np.uint32
            window, start, exact = match_block(q, first, terms, counts, np.frombuffer(b["positions"], wide), slop)
            item, stop = q.item[window], start + q.length[window]
            doc = np.searchsorted(first, start, side="right") - 1
            by = np.lexsort((start, item, exact, doc))
            item, start, stop, exact, doc = item[by], start[by], stop[by], exact[by], doc[by]
            apart = np.ones(len(by), bool)  # overlapping windows of one item make one match
            apart[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (exact[1:] != exact[:-1]) | (start[1:] > stop[:-1])
            opens = np.flatnonzero(apart)
            closes = np.append(opens[1:], len(by))[: len(opens)] - 1
            runs = pa.StructArray.from_arrays(
                [pa.array((start[opens] - first[doc[opens]]).astype(np.int32)), pa.array((stop[closes] - first[doc[opens]]).astype(np.int32)),
                 pa.array([q.names[i] for i in item[opens]], pa.string()), pa.array(exact[opens])],
                names=["start", "stop", "item", "exact"])
            offsets = np.searchsorted(doc[opens], np.arange(len(ids) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), b["block"])), pa.array(np.arange(len(ids), dtype=np.int32)), pa.array(ids),
                 pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(offsets), runs)],
                names=["block", "row", "doc_id", "n_words", "matches"])


def find_passages(index: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 2, slice_items: int = 20_000) -> DataFrame:
    """Phrase and proximity matches of benchmark items in indexed documents.

    Returns one row per document: doc_id, n_words and ``matches``, an array of
    (start, stop, item, exact) in words of the document, stop exclusive.
    Items (``item_id``, ``text``) without words match nothing; items that
    repeat are searched once each.  Benchmarks are small next to the corpus;
    one of more than ``slice_items`` items is searched in slices, each a pass
    over the index, so the terms sent to the tasks stay bounded.
    """
    found, ids, texts = [], [], []

    def search() -> None:
        q = make_windows(ids, texts, size)
        found.append(index.mapInArrow(partial(_search, q, slop), MATCHES))

    for r in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        ids.append(r[0])
        texts.append(r[1])
        if len(ids) >= slice_items:
            search()
            ids, texts = [], []
    if ids or not found:
        search()
    if len(found) == 1:
        return found[0].drop("block", "row")
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every.groupBy("block", "row", "doc_id", "n_words").agg(F.flatten(F.collect_list("matches")).alias("matches")).drop("block", "row")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10, slop: int = 2) -> DataFrame:
    """How much of each document repeats benchmark items, word for word.

    One row per document: doc_id, n_words, n_hit (words inside an exact
    match), items (distinct ids of the items matched exactly, sorted) and
    near_items (those matched only within ``slop`` words).  A null or empty
    text has no words and no match.
    """
    index = build_index(docs, scratch_dir(docs.sparkSession, "text-index"))
    rows = find_passages(index, benchmark, size, slop)
    exact = F.array_sort(F.filter("matches", lambda m: m["exact"]))
    covered = F.aggregate(
        exact, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda a, m: F.struct(F.greatest(a["upto"], m["stop"]).alias("upto"),
                              (a["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(a["upto"], m["start"]))).alias("n")),
        lambda a: a["n"])
    items = lambda m: F.array_sort(F.array_distinct(F.array_compact(F.transform(m, lambda x: x["item"]))))
    return rows.select(
        "doc_id", "n_words", covered.cast("long").alias("n_hit"), items(exact).alias("items"),
        items(F.filter("matches", lambda m: ~m["exact"])).alias("near_items"),
    ).withColumn("near_items", F.array_except("near_items", "items"))
