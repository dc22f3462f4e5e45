"""Distinct stretches of many texts, so that a tokenizer meets each only once.

A text is cut before every space and line break that follows neither white
space nor the sign that stands for it in some vocabularies, and before a
punctuation mark that follows a letter from A to Z.  Tokenizers whose tokens
never reach across such a place give every stretch the same tokens alone as
within its text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skyledger.llm.text import text_bytes

_ACROSS = re.compile(r"\S[ \n]|[A-Za-z][,.;:!?]")
_BYTES = np.arange(256)
_LETTER, _MARK = np.isin(_BYTES & ~32, range(65, 91)) & (_BYTES < 128), np.isin(_BYTES, list(b",.;:!?"))
#: The last byte but one of white space beyond ASCII, and of the sign U+2581; a few other characters share them, after which texts stay whole.
_WIDE_SPACE = np.isin(_BYTES, [0xC2, 0x80, 0x81, 0x9A, 0x96])


class Stretches(NamedTuple):
    """Row r consists of stretches ``first[r]`` to ``first[r + 1] - 1``; stretch i is ``names[at[i]]`` and begins at byte ``begin[i]`` of all texts."""

    names: list[str]
    at: np.ndarray
    first: np.ndarray
    begin: np.ndarray


def can_cut(tokens: Iterable[str]) -> bool:
    """Whether no token reaches across a place where texts are cut; white space as in texts."""
    return not any(_ACROSS.search(t) for t in tokens)


def stretches(texts: pa.Array, cut: bool = True) -> Stretches:
    """The stretches of every text, or each text as one; null and empty texts have none."""
    body, at = text_bytes(texts)
    begins = np.zeros(len(body) + 1, bool)
    begins[at[:-1]] = True
    begins[-1] = False
    if cut and len(body) > 1:
        gap = np.flatnonzero((body[1:] == 32) | (body[1:] == 10)) + 1
        before = body[gap - 1]
        apart = np.where(before < 0x80, (before > 32) & (before < 127), ~_WIDE_SPACE[body[gap - 2]])
        begins[gap[apart]] = True
        begins[1:-1] |= _MARK[body[1:]] & _LETTER[body[:-1]]
    begins = np.flatnonzero(begins)
    offsets = np.append(begins, len(body)).astype(np.int64)
    known = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(body)).dictionary_encode()
    return Stretches(known.dictionary.to_pylist(), known.indices.to_numpy(), np.searchsorted(begins, at), offsets)


class Located(NamedTuple):
    """Tokens of several texts behind one another: ids, the byte after which each ends, and the number of tokens of every text."""

    ids: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def ends_by_width(width: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Where tokens of these widths end, each text's counted from its begin."""
    total = np.concatenate([[0], np.cumsum(width)])
    return total[1:] - np.repeat(total[np.cumsum(counts) - counts], counts)


class Memory:
    """The tokens that each of ``encoders`` found in the stretches met lately; all are forgotten when they grow too many."""

    def __init__(self, *encoders: Callable[[list[str]], Located], most: int = 300_000, most_tokens: int = 4_000_000):
        self.encoders, self.most, self.most_tokens = encoders, most, most_tokens
        self._forget()

    def _forget(self) -> None:
        none = np.zeros(0, np.int32)
        self.number: dict[str, int] = {}
        self.found = [Located(none, none, np.zeros(1, np.int64)) for _ in self.encoders]

    def __call__(self, s: Stretches) -> list[tuple[Located, np.ndarray]]:
        """By encoder: the tokens of all rows, with ends counted over the bytes of all rows, and whether each row has tokens in all its stretches."""
        if len(self.number) + len(s.names) > self.most or max(f.counts[-1] for f in self.found) > self.most_tokens:
            self._forget()
        if new := [n for n in s.names if n not in self.number]:
            self.number |= zip(new, range(len(self.number), len(self.number) + len(new)))
            for k, (old, encode) in enumerate(zip(self.found, self.encoders)):
                more = encode(new)
                self.found[k] = Located(np.concatenate([old.ids, more.ids]), np.concatenate([old.ends, more.ends.astype(np.int32)]),
                                        np.concatenate([old.counts, old.counts[-1] + np.cumsum(more.counts)]))
        numbers = np.fromiter(map(self.number.__getitem__, s.names), np.int64, len(s.names))[s.at]
        return [self._taken(s, numbers, *f) for f in self.found]

    def _taken(self, s: Stretches, numbers: np.ndarray, ids: np.ndarray, ends: np.ndarray, upto: np.ndarray) -> tuple[Located, np.ndarray]:
        begin, counts = upto[numbers], upto[numbers + 1] - upto[numbers]
        first = np.concatenate([[0], np.cumsum(counts)])
        taken = np.arange(first[-1]) + np.repeat(begin - first[:-1], counts)
        whole = np.diff(np.concatenate([[0], np.cumsum(counts == 0)])[s.first]) == 0
        return Located(ids[taken], ends[taken] + np.repeat(s.begin[:-1], counts), np.diff(first[s.first])), whole
