"""Fill-in-the-middle: texts cut in three and put in another order, so that a model learns to write the middle.

Cuts are drawn in lines or in characters, but texts are cut as bytes.  Most
characters are one byte, so an index of the exceptions is enough to go from one
to the other: for every wider character its place and its surplus bytes.
Between two of them, positions differ by a constant.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.text import chunks, text_bytes

#: Stand before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class WideCharacters(NamedTuple):
    """Byte and character position of every character of several bytes, and the surplus bytes of all before each (and in total)."""

    byte: np.ndarray
    char: np.ndarray
    surplus: np.ndarray

    @classmethod
    def of(cls, body: np.ndarray) -> WideCharacters:
        byte = np.flatnonzero(body >= 0xC0)
        lead = body[byte]
        surplus = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        return cls(byte, byte - surplus[:-1], surplus)

    def to_byte(self, char: np.ndarray) -> np.ndarray:
        return char + self.surplus[np.searchsorted(self.char, char)]

    def to_char(self, byte: np.ndarray) -> np.ndarray:
        """For bytes that begin a character, or the end."""
        return byte - self.surplus[np.searchsorted(self.byte, byte)]


def _cuts(body: np.ndarray, at: np.ndarray, wide: WideCharacters, unit: str, draws: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Units of every text, and the bytes after which its prefix and its middle end."""
    begin, end = at[:-1], at[1:]
    if unit == "char":
        first = wide.to_char(at)
        n = np.diff(first)
        cut = np.sort([d % (n + 1) for d in draws], axis=0)
        return n, wide.to_byte(first[:-1] + cut)
    breaks = np.flatnonzero(body == 10) + 1
    before, within = np.searchsorted(breaks, begin, side="right"), np.searchsorted(breaks, end, side="right")
    whole = within - before
    last = np.where(whole > 0, breaks[np.maximum(within - 1, 0)] if len(breaks) else 0, begin)
    n = whole + (last < end)  # a last line may lack its line break
    cut = np.sort([d % (n + 1) for d in draws], axis=0)
    inner = breaks[np.clip(before + cut - 1, 0, len(breaks) - 1)] if len(breaks) else np.zeros_like(cut)
    return n, np.where(cut == 0, begin, np.where(cut > whole, end, inner))


def _reorder(unit: str, share: int, suffix_first: int, marks: Sequence[bytes], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = marks
    for part in chunks(batches):
        body, at = text_bytes(part.column("text"))
        h1, h2, h3, h4 = (part.column(f"h{i}").to_numpy(zero_copy_only=False) for i in range(1, 5))
        wide = WideCharacters.of(body)
        n, cut = _cuts(body, at, wide, unit, [h1, h2])
        sizes = np.diff(wide.to_char(np.stack([at[:-1], *cut])), axis=0)
        data, forms, outputs = body.tobytes(), [], []
        for r, (i, j, k, q) in enumerate(zip(at[:-1].tolist(), *cut.tolist(), at[1:].tolist())):
            text = data[i:q]
            if not text or any(mark in text for mark in marks) or h3[r] % 100 >= share:
                forms.append("plain")
                outputs.append(text)
            elif h4[r] % 100 < suffix_first:
                forms.append("spm")
                outputs.append(b"".join((s, data[k:q], p, data[i:j], m, data[j:k])))
            else:
                forms.append("psm")
                outputs.append(b"".join((p, data[i:j], s, data[k:q], m, data[j:k])))
        plain = np.array([f == "plain" for f in forms], bool)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(n), pa.array(forms, pa.string()), pa.array(sizes[0], mask=plain), pa.array(sizes[1], mask=plain),
             pa.array(outputs, pa.binary()).cast(pa.string())], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def _check_marks(marks: Sequence[str]) -> None:
    """No mark may begin inside another: a text could then seem to hold one where a part ends."""
    joined = [(a, b) for i, a in enumerate(marks) for j, b in enumerate(marks) if i != j and a in b]
    touching = [(a, b) for a in marks for b in marks for k in range(1, min(len(a), len(b))) if a[-k:] == b[:k]]
    if len(marks) != 3 or not all(marks) or joined or touching:
        raise ValueError(f"marks must be three texts that neither hold nor overlap one another: {marks}")


def fill_in_middle(docs: DataFrame, unit: str = "line", share: int = 100, suffix_first: int = 50, seed: int = 7,
                   marks: Sequence[str] = MARKS) -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and output of every document.

    The cuts lie between units (``line`` or ``char``) and are drawn from a
    hash of seed and doc_id, so a rerun gives the same.  Of ``share`` percent
    of the documents, ``suffix_first`` percent begin with the suffix (form
    ``spm``), the others with the prefix (``psm``).  All others keep their
    text, as do null and empty texts, which count as empty, and those that hold
    a mark (``plain``; prefix_chars and middle_chars are null).  Texts of any
    length are cut whole.
    """
    _check_marks(marks)
    if unit not in ("line", "char"):
        raise ValueError(f"unknown unit {unit!r}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws)
    return texts.mapInArrow(partial(_reorder, unit, share, suffix_first, [m.encode() for m in marks]), SCHEMA)


def restored_text(output: Column, form: Column, marks: Sequence[str] = MARKS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, "|".join(f"\\Q{m}\\E" for m in marks))
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)
