"""SentencePiece encoding that keeps every piece's place in the original bytes, and decoding.

The library normalises a text through the longest prefixes in the model's
character map and notes where each character came from, so every piece can be
traced back to source bytes.  A character outside the vocabulary becomes one
piece per byte, which the library places as a whole; here each gets its byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from skyledger.llm.stretches import Located, Memory, can_cut, ends_by_width, stretches
from skyledger.llm.text import chunks

SPACE = "▁"  # stands for a space in pieces


class PieceEncoder:
    """Encodes stretches of text; the space that the model puts before a text is left to the caller."""

    def __init__(self, model: bytes):
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        self.lead = " " if rules.add_dummy_prefix else ""
        ids = range(self.whole.vocab_size())
        self.is_byte = np.array([self.whole.is_byte(i) for i in ids])
        names = [self.whole.id_to_piece(i) for i in ids]
        #: The bytes that every piece stands for.
        self.bytes = [bytes([int(n[3:5], 16)]) if b else n.replace(SPACE, " ").encode() for n, b in zip(names, self.is_byte)]
        self.width = np.array([len(b) for b in self.bytes], np.int64)
        # A character map or trimming may look beyond a stretch, and an unknown character has no width of its own.
        self.cut = bool(self.lead) and self.is_byte.sum() == 256 and not (
            rules.precompiled_charsmap or rules.remove_extra_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix)
        self.cut = self.cut and can_cut(n.replace(SPACE, " ") for n, b in zip(names, self.is_byte) if not b)
        if self.cut:
            rules.add_dummy_prefix = False
            self.bare = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.remember = Memory(self.encode)

    def encode(self, texts: list[str]) -> Located:
        """Ids and ends of all texts' pieces; where every character stands for itself, their own bytes tell the ends."""
        if not self.cut:
            return self.locate(texts)
        found = self.bare.encode([t.encode() for t in texts], return_type=int, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.int32, counts.sum())
        return Located(ids, ends_by_width(self.width[ids], counts), counts)

    def locate(self, texts: list[str]) -> Located:
        """The same, by the spans that the library gives; of a character's byte pieces, only the last is given any."""
        found = (self.bare if self.cut else self.whole).encode([t.encode() for t in texts], return_type="offset_mapping", num_threads=1)
        counts = np.fromiter((len(f["ids"]) for f in found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(f["ids"] for f in found), np.int32, counts.sum())
        start, stop = np.fromiter(chain.from_iterable(chain.from_iterable(f["offsets"] for f in found)), np.int64, 2 * len(ids)).reshape(-1, 2).T
        place, inner = np.arange(len(ids)), self.is_byte[ids] & (start == stop)
        last = np.maximum.accumulate(np.where(inner, -1, place))
        return Located(ids, np.where(inner, start + place - last, stop), counts)


@lru_cache(maxsize=4)
def piece_encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and Python worker."""
    return PieceEncoder(model)


def _encode(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encoder = piece_encoder(model.value)
    for part in chunks(batches):
        texts = pc.fill_null(part.column("text"), "")
        if encoder.cut:
            texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(encoder.lead, texts, ""))
        s = stretches(texts, encoder.cut)
        found = encoder.remember(s)[0][0]
        first = np.concatenate([[0], np.cumsum(found.counts)])
        ends = found.ends - np.repeat(s.begin[s.first[:-1]], np.diff(first)) - (len(encoder.lead) if encoder.cut else 0)
        offsets = pa.array(first.astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (found.ids, ends))], names=["doc_id", "ids", "ends"])


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids and ends of every document's text, encoded whole as the library does, without begin or end ids.

    ``model`` is the content of a SentencePiece model file.  Piece i stands for
    the source bytes from ``ends[i - 1]`` (0 for the first) up to ``ends[i]``.
    Null and empty texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(lambda batches: _encode(shared, batches), "doc_id long, ids array<int>, ends array<int>")


def _decode(model: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = piece_encoder(model.value).whole
    for batch in batches:
        for i in range(0, batch.num_rows, 200):
            part = batch.slice(i, 200)
            ids = part.column("ids").fill_null([])
            values, at = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())])
            texts = [whole.decode(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds the text ``decoded`` to a table with ``ids``; null ids give empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(lambda batches: _decode(shared, batches), f"{fields}, decoded string")
