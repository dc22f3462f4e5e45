"""Which tokens of two tokenizers stand for the same bytes, and which of them belong together corpus-wide.

Each tokenizer tells which characters a token covers.  Where a character is
split among tokens, the bytes that they stand for tell the exact places.  Both
then lie on one byte axis: the places where tokens of both end cut a text into
groups, and every stretch between two ends belongs to one pair of tokens.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.infill import WideCharacters
from skyledger.llm.pieces import PieceEncoder, piece_encoder
from skyledger.llm.stretches import Located, Memory, can_cut, stretches
from skyledger.llm.text import CHUNK_BYTES, chunks
from skyledger.session import scratch_dir

#: Bytes that a byte-level vocabulary writes as the character of the same number; the others follow from character 256 on.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary."""
    others = [b for b in range(256) if b not in _PLAIN]
    return {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteLevelEncoder:
    """Encodes stretches of text by a byte-level BPE vocabulary; special tokens in a text are plain text."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        known, names = byte_characters(), {i: n for n, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.bytes = [bytes(known[c] for c in names.get(i, "") if c in known) for i in range(max(names) + 1)]
        self.cut = can_cut(b.decode("latin-1") for b in self.bytes)
        self.width = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, texts: list[str]) -> Located:
        """Ids and ends of all texts' tokens; the characters covered give the ends, save where tokens split a character."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        ids = [f.ids for f in found]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        ids = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
        spans = np.fromiter(chain.from_iterable(chain.from_iterable(f.offsets for f in found)), np.int64, 2 * len(ids))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        start, stop = spans.reshape(-1, 2).T + np.repeat(np.cumsum(sizes) - sizes, counts)
        wide = WideCharacters.of(np.frombuffer("".join(texts).encode(), np.uint8))
        ends = wide.to_byte(stop)
        split = np.append(start[1:] < stop[:-1], False) if len(ids) else np.zeros(0, bool)
        whole = np.maximum.accumulate(np.where(split, -1, np.arange(len(ids))))  # the last token before that ends with its character
        total = np.cumsum(self.width[ids])
        ends = np.where(split, total + np.where(whole >= 0, ends[whole] - total[whole], 0), ends) if len(ids) else ends
        return Located(ids, ends - np.repeat(wide.to_byte(np.cumsum(sizes) - sizes), counts), counts)


def faithful(encode: Callable[[list[str]], Located], tokens: list[bytes], texts: list[str]) -> Located:
    """As ``encode``, but texts that their tokens do not stand for byte by byte have none."""
    found = encode(texts)
    sizes = np.fromiter((len(t.encode()) for t in texts), np.int64, len(texts))
    covered = (found.counts > 0).all() and (found.ends[np.cumsum(found.counts) - 1] == sizes).all()
    if covered and b"".join(map(tokens.__getitem__, found.ids.tolist())) == "".join(texts).encode():
        return found
    first, ids = np.concatenate([[0], np.cumsum(found.counts)]).tolist(), found.ids.tolist()
    good = np.fromiter((b"".join(map(tokens.__getitem__, ids[i:j])) == t.encode() for i, j, t in zip(first, first[1:], texts)), bool, len(texts))
    return _kept(found, good)


@lru_cache(maxsize=2)
def _encoders(vocabulary: str, model: bytes) -> tuple[ByteLevelEncoder, PieceEncoder, Memory]:
    """Both encoders and what they found lately; one set per Python worker."""
    a, b = ByteLevelEncoder(vocabulary), piece_encoder(model)
    return a, b, Memory(partial(faithful, a.encode, a.bytes), partial(faithful, b.locate, b.bytes))


def _kept(found: Located, rows: np.ndarray) -> Located:
    use = np.repeat(rows, found.counts)
    return Located(found.ids[use], found.ends[use], np.where(rows, found.counts, 0))


@lru_cache(maxsize=2)
def _numerals(n: int) -> np.ndarray:
    """Every number below n behind each of the three separators."""
    return np.array([[f"{mark}{i}" for i in range(n)] for mark in ",;|"], object)


def _group_texts(a: Located, b: Located, group_a: np.ndarray, group_b: np.ndarray, a_upto: np.ndarray, b_upto: np.ndarray) -> list[str]:
    """Every row's groups, such as ``1,2|3;4|5``; ``a_upto[g]`` and ``b_upto[g]`` tokens lie in groups before g."""
    opens = lambda group: np.diff(group, prepend=-1) > 0
    names = _numerals(int(max(a.ids.max(initial=0), b.ids.max(initial=0))) // 50_000 * 50_000 + 50_000)
    cells = np.empty(len(a.ids) + len(b.ids), object)
    cells[np.arange(len(a.ids)) + b_upto[group_a]] = names[opens(group_a).astype(int), a.ids]
    cells[np.arange(len(b.ids)) + a_upto[group_b + 1]] = names[2 * opens(group_b), b.ids]
    at = np.concatenate([[0], np.cumsum(a.counts + b.counts)]).tolist()
    cells = cells.tolist()
    return ["".join(cells[i:j])[1:] for i, j in zip(at, at[1:])]


def _align(vocabulary: Broadcast, model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    left, right, remember = _encoders(vocabulary.value, model.value)
    task, most = TaskContext.get(), len(left.bytes) * len(right.bytes)
    for number, part in enumerate(chunks(batches, limit=CHUNK_BYTES // 2)):
        texts = pc.fill_null(part.column("text"), "")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        (a, whole_a), (b, whole_b) = remember(stretches(texts, left.cut and right.cut))
        a, b = _kept(a, whole_a & whole_b), _kept(b, whole_a & whole_b)
        rows = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))])
        by_a, by_b = np.zeros((2, rows[-1] + 1), bool)
        by_a[a.ends] = by_b[b.ends] = True
        # How many tokens, groups and links end up to each byte.
        n_a, n_b, n_both, n_any = (np.cumsum(by) for by in (by_a, by_b, by_a & by_b, by_a | by_b))
        ends, shared = np.flatnonzero(by_a | by_b), np.flatnonzero(by_a & by_b)
        groups = _group_texts(a, b, n_both[a.ends - 1], n_both[b.ends - 1], *(np.concatenate([[0], n[shared]]) for n in (n_a, n_b)))
        pair = a.ids[n_a[ends - 1]].astype(np.int64) * len(right.bytes) + b.ids[n_b[ends - 1]]
        n_groups, n_links = np.diff(n_both[rows]), np.diff(n_any[rows])
        cell, times = np.unique(np.repeat(np.arange(part.num_rows), n_links) * most + pair, return_counts=True)
        row, pair = np.divmod(cell, most)
        lists = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
        block = np.full(part.num_rows, ((task.partitionId() if task else 0) << 33) + number)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *map(pa.array, (block, a.counts, b.counts, n_groups, n_links)), pa.array(groups, pa.string()),
             pa.ListArray.from_arrays(lists, pa.array(pair)), pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))],
            names=["doc_id", "block", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """The tokens of every text by both tokenizers, in groups that stand for the same bytes.

    ``vocabulary`` is the content of a byte-level BPE file (tokenizer a),
    ``model`` that of a SentencePiece model (b).  Both encode the text behind
    one space.  Returns doc_id, n_a, n_b (tokens), n_groups, ``groups`` (ids,
    such as ``1,2|3;4|5``), n_links (pairs of tokens whose bytes overlap), the
    distinct ``pairs`` of ids, each as a's id * b's vocabulary size + b's id,
    with their ``times``, and ``block``, a number that neighbouring documents
    share.  Null and empty texts have no tokens, nor have texts that one of the
    tokenizers does not give back byte for byte.
    """
    context = docs.sparkSession.sparkContext
    a, b = context.broadcast(vocabulary), context.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _align(a, b, batches), "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, "
                            "groups string, pairs array<long>, times array<int>")


def _strengths(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
    """count_sum and n_best of one block's rows, from the counts of all its pairs."""
    order = np.argsort(known.column("pair").to_numpy())
    pair, total, best = (known.column(c).to_numpy()[order] for c in ("pair", "total", "best"))
    rows = rows.combine_chunks()
    pairs = pc.list_flatten(rows.column("pairs")).to_numpy()
    times = pc.list_flatten(rows.column("times")).to_numpy().astype(np.int64)
    at = np.searchsorted(pair, pairs)
    first = np.concatenate([[0], np.cumsum(pc.list_value_length(rows.column("pairs")).to_numpy())])
    sums = lambda values: np.diff(np.concatenate([[0], np.cumsum(values)])[first])
    strength = [sums(times * total[at]), sums(times * (total[at] == best[at]))] if len(pairs) else [np.zeros(rows.num_rows, np.int64)] * 2
    return rows.drop_columns(["block", "pairs", "times"]).append_column("count_sum", pa.array(strength[0])).append_column("n_best", pa.array(strength[1]))


def link_strengths(aligned: DataFrame, b_size: int) -> DataFrame:
    """Adds count_sum and n_best to rows of ``align_tokens``, in place of block, pairs and times.

    A pair's count is the number of links between its ids in all rows;
    count_sum adds it up over a row's links, and n_best counts the links whose
    pair is the most frequent one of its b id.  ``aligned`` is read twice, so
    pass a stored table.  Counts reach the rows by block: each block asks once
    for every pair it holds, so that no task meets all rows of a common pair.
    """
    spark, path = aligned.sparkSession, scratch_dir(aligned.sparkSession, "asked")
    aligned.select("block", F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy("block", F.col("p.pairs").alias("pair")).agg(
        F.sum("p.times").alias("n")).write.parquet(path)
    asked = spark.read.parquet(path)
    totals = asked.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % b_size)
    best = totals.groupBy("b").agg(F.max("total").alias("best"))  # at most one row per token of b
    known = asked.select(F.col("block").alias("asking"), "pair").join(totals.join(F.broadcast(best), "b").select("pair", "total", "best"), "pair")
    kept = [f for f in aligned.schema if f.name not in ("block", "pairs", "times")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", count_sum long, n_best long"
    return aligned.groupBy("block").cogroup(known.groupBy("asking")).applyInArrow(_strengths, schema)
