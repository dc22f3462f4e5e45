"""Words of many texts at once, as numpy arrays over an Arrow batch.

Texts are cut at the byte level.  Both kinds of word treat every byte of a
non-ASCII character alike, so cutting UTF-8 bytes and cutting characters give
the same words.  A word is represented by a 64-bit key that ignores the case
of A-Z; equal words have equal keys, and two different words share one with a
chance of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Bytes of words made of digits, letters and all non-ASCII characters.
TERM = (_BYTES >= 0x80) | np.isin(_BYTES, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Bytes of words made of everything but ASCII white space.
SPACED = ~np.isin(_BYTES, list(b" \t\n\x0b\x0c\r"))

_PRIME = 0x9E3779B97F4A7C15
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_FOLDED]
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64, kept for the next call."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        full = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        full[0] = 1
        have = _powers[base] = np.multiply.accumulate(full)
    return have[:n]


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all bits."""
    keys = keys ^ (keys >> np.uint64(32))
    keys = keys * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(29))


class Words(NamedTuple):
    """``first[r]`` to ``first[r + 1]`` are the words of row r."""

    first: np.ndarray
    key: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text starts (and the last ends); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return body, at - at[0]


def word_bounds(body: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs on into the next text."""
    inside = np.zeros(len(body) + 2, bool)
    inside[1:-1] = table[body]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    cut = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(body))]
    opens[cut] = inside[cut + 1]
    closes[cut - 1] = inside[cut]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(texts: pa.Array, table: np.ndarray = TERM) -> Words:
    """The words of every text, keyed; null and empty texts have none."""
    body, at = text_bytes(texts)
    start, end = word_bounds(body, at, table)
    total = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(_VALUES[body] * powers(_PRIME, len(body)), out=total[1:])
    inverse = powers(pow(_PRIME, -1, 1 << 64), len(body) + 1)
    return Words(np.searchsorted(start, at), mix((total[end] - total[start]) * inverse[start]))


def shingles(w: Words, size: int) -> Words:
    """Keys of every run of ``size`` words; a text of fewer words is one run."""
    n, counts = len(w.key), np.diff(w.first)
    padded = np.concatenate([w.key, np.zeros(size, np.uint64)])
    key = np.zeros(n, np.uint64)
    for k in range(size):
        key = (key + padded[k : k + n]) * np.uint64(_PRIME)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) + np.repeat(w.first[:-1] - first[:-1], runs)
    out = key[at]
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        short = np.uint64(0)
        with np.errstate(over="ignore"):
            for k in w.key[w.first[r] : w.first[r + 1]]:
                short = (short + k) * np.uint64(_PRIME)
        out[first[r]] = short
    return Words(first, mix(out))


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES,
           rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds at most ``rows`` rows and ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        upto = np.concatenate([[0], np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))])
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(upto, upto[i] + limit, side="right")) - 1)
            j = min(j, i + rows)
            yield batch.slice(i, j - i)
            i = j
