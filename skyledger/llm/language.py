"""Language identification by the nearest of several centroids per language.

A text becomes a unit vector of TF-IDF weights of its character n-grams
(1 to 3 bytes of lower-cased text, hashed).  Each language is described by a
few centroids found by clustering its examples.  A text gets the language of
the centroid with the largest cosine and is rejected when even that one is
much farther than any example was.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.sample import sample_by_label
from skyledger.llm.text import TERM, chunks, text_bytes

UNKNOWN = "und"
BUCKET_BITS = 12
#: Texts with fewer n-grams than this are never rejected: their distance says little.
LEAST_GRAMS = 60


class LanguageModel(NamedTuple):
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed n-gram counts, one row per text."""
    body, at = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    code = np.where(TERM[body] & ~((body >= 48) & (body <= 57)), body, 32).astype(np.uint32)
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    out = np.zeros((len(at) - 1) << BUCKET_BITS, np.int64)
    gram = np.zeros(len(code), np.uint32)
    for n in range(1, 4):
        m = len(code) - n + 1
        if m <= 0:
            break
        gram = gram[:m] * np.uint32(257) + code[n - 1 :]
        whole = (row[:m] == row[n - 1 :]) & ((code[:m] != 32) | (code[n - 1 :] != 32))
        bucket = (gram[whole] * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - BUCKET_BITS)
        out += np.bincount((row[:m][whole] << BUCKET_BITS) + bucket, minlength=len(out))
    return out.reshape(-1, 1 << BUCKET_BITS)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors; a text without n-grams stays zero."""
    v = np.log1p(counts.astype(np.float32)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of up to ``k`` clusters by cosine, started from mutually distant rows."""
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[(x @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        own = (x @ centers.T).argmax(axis=1)
        sums = np.stack([x[own == c].sum(axis=0) if (own == c).any() else centers[c] for c in range(len(centers))])
        centers = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centers


def fit_languages(labelled: DataFrame, per_language: int = 1500, clusters: int = 4, slack: float = 0.5) -> LanguageModel:
    """Learn from about ``per_language`` rows of each language of ``labelled`` (doc_id, text, lang).

    Rows with a null language or without text are left out.  A text is
    rejected below ``slack`` times the smallest cosine that an example had to
    its own nearest centroid.
    """
    rows = sample_by_label(labelled.where("lang is not null and length(text) > 0").select("doc_id", "text", "lang"), "lang", per_language)
    table = rows.select("doc_id", "text", "lang").toArrow().sort_by("doc_id")
    size = 1 << BUCKET_BITS
    if not table.num_rows:
        return LanguageModel(np.zeros(size, np.float32), np.zeros((0, size), np.float32), [], np.zeros(0))
    counts = np.concatenate([gram_counts(part.column("text")).astype(np.uint16) for part in chunks(table.combine_chunks().to_batches())])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    langs = np.array(table.column("lang").to_pylist())
    centroids, names, floors = [], [], []
    for lang in sorted(set(langs)):
        own = counts[langs == lang]
        x = vectors(own, idf)
        c = cluster(x, clusters)
        near = x @ c.T
        long_enough = own.sum(axis=1) >= LEAST_GRAMS
        centroids.append(c)
        names += [str(lang)] * len(c)
        floors += [slack * float(near.max(axis=1)[long_enough].min()) if long_enough.any() else 0.0] * len(c)
    return LanguageModel(idf, np.concatenate(centroids), names, np.array(floors))


def _identify(model: LanguageModel, keep: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        texts = part.column("text")
        counts = gram_counts(pc.fill_null(texts, ""))
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if model.languages:
            near = np.clip(vectors(counts, model.idf) @ model.centroids.T, 0, 1)
            best = near.argmax(axis=1)
            score = near[np.arange(len(best)), best].astype(float)
            rejected = ~letters | ((score < model.floors[best]) & (counts.sum(axis=1) >= LEAST_GRAMS))
            names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters)]
        else:
            score, rejected, names = np.zeros(len(letters)), np.ones(len(letters), bool), [UNKNOWN] * len(letters)
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in keep), pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(rejected)],
            names=[*keep, "lang_pred", "lang_score", "lang_rejected"])


def identify(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with lang_pred, lang_score (0 to 1) and lang_rejected.

    A null text or one without a letter is ``und``, scores 0 and is rejected.
    """
    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    types = docs.select(*keep).schema.simpleString().removeprefix("struct<").removesuffix(">")
    return docs.mapInArrow(partial(_identify, model, keep), f"{types}, lang_pred string, lang_score double, lang_rejected boolean")
