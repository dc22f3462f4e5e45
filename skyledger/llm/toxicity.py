"""Toxicity of documents, from the votes of their nearest labelled examples.

Examples and documents are TF-IDF vectors over all terms of the examples.  A
term's inverse document frequency is scaled by how surely it tells the two
labels apart, so that a few insults in a long text outweigh its subject.  The
examples form an inverted index cut into blocks; for each term the index keeps
its largest weight in every block, which bounds the cosine of all examples
there.  Blocks are scored from the highest bound down, until no bound can beat
the neighbours already found, so the neighbours are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import Words, chunks, words

BLOCK = 64
#: Examples of each label to learn from; the index is sent to every task.
EXAMPLES = 3000
#: Added to the strength of every term, so that none is without weight.
LEAST_STRENGTH = 0.05


class ExampleIndex(NamedTuple):
    """Term t has the cells ``cells[t]`` to ``cells[t + 1]``, one for each block it occurs in.

    Cell c has the postings ``opens[c]`` to ``opens[c + 1]``.
    """

    terms: np.ndarray
    idf: np.ndarray
    cells: np.ndarray
    block: np.ndarray
    largest: np.ndarray
    opens: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    label: np.ndarray
    votes: np.ndarray
    ids: np.ndarray
    base: float


def weighted_terms(w: Words, terms: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of every known term of every text, each text's weights of length one."""
    rows = len(w.first) - 1
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    at = np.minimum(np.searchsorted(terms, w.key), len(terms) - 1)
    known = np.flatnonzero(terms[at] == w.key)
    row = np.searchsorted(w.first, known, side="right") - 1
    cell, times = np.unique(row * len(terms) + at[known], return_counts=True)
    row, term = np.divmod(cell, len(terms))
    weight = (1 + np.log(times)) * idf[term]
    norm = np.sqrt(np.bincount(row, weight**2, minlength=rows))
    return row, term, weight / norm[row]


def label_strength(term: np.ndarray, toxic: np.ndarray, terms: int, examples: np.ndarray) -> np.ndarray:
    """How surely each term tells the labels apart: the likelihood ratio of its counts against independence.

    ``term`` and ``toxic`` describe every (text, term) pair once; ``examples`` counts the texts without and with the label.
    """
    seen = np.stack([np.bincount(term, toxic == k, minlength=terms) for k in (0, 1)])
    table = np.stack([seen, examples[:, None] - seen])  # texts with and without the term, by label
    due = table.sum(axis=1, keepdims=True) * (examples / max(examples.sum(), 1))[:, None]
    return np.maximum(2 * (table * np.log(np.maximum(table, 1e-9) / np.maximum(due, 1e-9))).sum(axis=(0, 1)), 0)


def fit_examples(examples: DataFrame) -> ExampleIndex:
    """Index a bounded sample of examples: doc_id, text, toxic (0 or 1) and weight (the rows each stands for)."""
    t = examples.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int"), "weight").toArrow().sort_by("doc_id")
    toxic, votes, ids = (t.column(c).to_numpy() for c in ("toxic", "weight", "doc_id"))
    parts = [words(p.column("text")) for p in chunks(t.combine_chunks().to_batches())]
    first = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.first) for p in parts] or [np.zeros(0, np.int64)]))]).astype(np.int64)
    w = Words(first, np.concatenate([p.key for p in parts] or [np.zeros(0, np.uint64)]))
    terms = np.unique(w.key)
    row, term, _ = weighted_terms(w, terms, np.ones(len(terms)))
    strength = label_strength(term, toxic[row], len(terms), np.bincount(toxic, minlength=2))
    idf = (np.log((1 + len(ids)) / (1 + np.bincount(term, minlength=len(terms)))) + 0.1) * (strength + LEAST_STRENGTH)
    row, term, weight = weighted_terms(w, terms, idf)
    base = float((votes * toxic).sum() / max(votes.sum(), 1e-9))
    heaviest = np.full(len(ids), len(terms))
    by = np.argsort(weight, kind="stable")
    heaviest[row[by]] = term[by]
    place = np.empty(len(ids), np.int32)  # alike examples share blocks, which makes the bounds tight
    order = np.lexsort((ids, heaviest))
    place[order] = np.arange(len(ids))
    example = place[row]
    by = np.lexsort((example, term))
    example, term, weight = example[by], term[by], weight[by].astype(np.float32)
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (example[1:] // BLOCK != example[:-1] // BLOCK)
    opens = np.flatnonzero(new)
    largest = np.maximum.reduceat(weight, opens) if len(opens) else weight
    return ExampleIndex(terms, idf, np.searchsorted(term[opens], np.arange(len(terms) + 1)), example[opens] // BLOCK, largest,
                        np.append(opens, len(term)), example, weight, toxic[order], votes[order], ids[order], base)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    upto = np.cumsum(size)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(start - upto + size, size)


def nearest(index: ExampleIndex, term: np.ndarray, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` examples with the largest cosine above zero, and those cosines; ties go to the lower place."""
    size = index.cells[term + 1] - index.cells[term]
    cell, weight = _ranges(index.cells[term], size), np.repeat(weight, size)
    block = index.block[cell]
    bounds = np.bincount(block, weight * index.largest[cell])
    order = np.argsort(-bounds, kind="stable")
    best, cosine, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
    while done < len(order):
        least = cosine[-1] - 1e-9 if len(cosine) == k else 0
        now = order[done : done + step]
        now = now[(bounds[now] > 0) & (bounds[now] >= least)]
        if not len(now):
            break
        wanted = np.zeros(len(bounds), bool)
        wanted[now] = True
        some = np.flatnonzero(wanted[block])
        start = index.opens[cell[some]]
        size = index.opens[cell[some] + 1] - start
        at = _ranges(start, size)
        scores = np.bincount(index.example[at], np.repeat(weight[some], size) * index.weight[at])
        hit = np.flatnonzero(scores > max(least, 0))
        best, cosine = np.append(best, hit), np.append(cosine, scores[hit])
        top = np.lexsort((best, -cosine.round(9)))[:k]
        best, cosine = best[top], cosine[top]
        done, step = done + step, step * 2
    return best, cosine


def _score(index: ExampleIndex, k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        row, term, weight = weighted_terms(words(part.column("text")), index.terms, index.idf)
        first = np.searchsorted(row, np.arange(part.num_rows + 1))
        score, evidence = np.full(part.num_rows, index.base), [[] for _ in range(part.num_rows)]
        known: dict[bytes, tuple] = {}
        for r in np.unique(row):
            cut = slice(first[r], first[r + 1])
            name = term[cut].tobytes() + weight[cut].tobytes()
            if name not in known:
                best, cosine = nearest(index, term[cut], weight[cut], k)
                vote = cosine * index.votes[best]
                known[name] = (float((vote * index.label[best]).sum() / vote.sum()), index.ids[best[:3]].tolist()) if len(best) else (index.base, [])
            score[r], evidence[r] = known[name]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.clip(score, 0, 1)), pa.array(evidence, pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])


def toxicity(docs: DataFrame, index: ExampleIndex, neighbours: int = 15) -> DataFrame:
    """doc_id, score (0 to 1: the share of toxic votes, weighted by cosine) and evidence.

    ``evidence`` lists the nearest examples' doc_ids.  A text that shares no
    term with any example, null and empty ones too, scores the share of toxic
    rows among all that the examples stand for.  Long texts count whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_score, index, neighbours), "doc_id long, score double, evidence array<long>")
