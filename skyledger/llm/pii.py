"""Personal data in texts: strict patterns, and a linear-chain tagger for the rest.

Emails, IP addresses, card and phone numbers in their usual form are found by
pattern.  A conditional random field over word shapes, trained from
``pii_examples``, adds what the patterns miss, such as card numbers with a
mistyped digit, phone numbers without a country code, and secret tokens.

The tagger treats words with neither a digit nor an ``@`` as ordinary text.
Given that, the words between two of them can be decoded on their own, and the
result is the best labelling of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.pii_examples import EXAMPLES
from skyledger.llm.text import chunks, text_bytes

KINDS = ["email", "ip", "card", "phone", "secret"]
PATTERN_KINDS = KINDS[:4]
#: Ordinary text, then the first and the further words of each kind.
LABELS = ["O", *(f"{side}-{kind}" for kind in KINDS for side in "BI")]

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_TELLING = np.isin(np.arange(256), list(b"0123456789@"))

Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Every address, from the left; each ``@`` is looked at once, whatever surrounds it."""
    done, at = 0, text.find("@")
    while at >= 0:
        head = text[done:at]
        start = done + len(head.rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end(), "email"
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """Spans in the usual form of their kind, by start, then kind."""
    found = list(emails(text))
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    for pattern, kind, low, high in ((_CARD, "card", 14, 19), (_PHONE, "phone", 10, 15)):
        for m in pattern.finditer(text):
            digits = _digits(m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def features(word: str, before: str, after: str) -> list[str]:
    """Shape features of a word and its neighbours."""
    core = word.strip("\"'.,;:!?()[]<>{}*#$%&|")[:64]
    shape = re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", core)))
    digits, side = sum(c.isdigit() for c in core), lambda w: re.sub(r"(.)\1+", r"\1", re.sub("[0-9]", "9", re.sub("[^\\W\\d]", "a", w[:32])))
    return [
        "bias", f"shape={shape if len(shape) < 18 else 'long'}", f"short={re.sub(r'(.)(?=\1)', '', shape)[:12]}", f"digits={min(digits, 20)}",
        f"size={min(len(core), 24)}", f"hex={len(core) >= 24 and not core.lower().strip('0123456789abcdef')}", f"at={'@' in core[1:]}",
        f"plus={word.lstrip('(').startswith('+')}", f"open={word[:1] == '('}", f"dots={core.count('.')}", f"dashes={core.count('-')}",
        f"before={side(before)}", f"after={side(after)}",
    ]


class Run(NamedTuple):
    """Neighbouring words that each hold a digit or an ``@``."""

    spans: list[tuple[int, int]]
    features: list[list[str]]


def runs(text: str) -> list[Run]:
    """The stretches of a text that can hold personal data."""
    found, now = [], Run([], [])
    words = [(m.start(), m.end(), m[0]) for m in _WORD.finditer(text)]
    telling = [bool(re.search("[0-9@]", w)) for _, _, w in words]
    for i, (start, end, word) in enumerate(words):
        if telling[i]:
            now.spans.append((start, end))
            now.features.append(features(word, words[i - 1][2] if i else "", words[i + 1][2] if i + 1 < len(words) else ""))
        elif now.spans:
            found.append(now)
            now = Run([], [])
    return found + [now] * bool(now.spans)


class Tagger(NamedTuple):
    """``emit[feature, label]`` and ``move[label, next label]``; runs begin and end next to ordinary text."""

    known: dict[str, int]
    emit: np.ndarray
    move: np.ndarray


_BARRED = np.zeros((len(LABELS), len(LABELS)))
for _i, _to in enumerate(LABELS):
    if _to[0] == "I":
        _BARRED[[k for k, _from in enumerate(LABELS) if _from[1:] != _to[1:]], _i] = -1e4


def _scores(tagger: Tagger, run: Run) -> np.ndarray:
    return np.stack([tagger.emit[[tagger.known[f] for f in fs if f in tagger.known]].sum(axis=0) for fs in run.features])


def labelled_runs() -> list[tuple[Run, list[int]]]:
    """The example table as runs with their labels."""
    out = []
    for line in EXAMPLES.strip().split("\n"):
        text, spans = "", []
        for plain, kind, body in re.findall(r"([^\[]*)(?:\[(\w+):([^\]]*)\])?", line):
            text += plain
            if kind:
                spans.append((len(text), len(text) + len(body), kind))
            text += body
        for run in runs(text):
            labels = []
            for start, end in run.spans:
                k = next((s for s in spans if s[0] < end and start < s[1]), None)
                labels.append(LABELS.index(f"{'B' if start <= k[0] else 'I'}-{k[2]}") if k else 0)
            out.append((run, labels))
    return out


def train(examples: list[tuple[Run, list[int]]], rounds: int = 150, rate: float = 0.2, decay: float = 0.002) -> Tagger:
    """Fit the tagger by gradient ascent on the examples' conditional likelihood."""
    known = {f: i for i, f in enumerate(dict.fromkeys(f for run, _ in examples for fs in run.features for f in fs))}
    n = len(LABELS)
    tagger = Tagger(known, np.zeros((len(known), n)), np.zeros((n, n)))
    sums = [np.zeros_like(tagger.emit), np.zeros_like(tagger.move)]
    ids = [[[known[f] for f in fs] for fs in run.features] for run, _ in examples]
    for _ in range(rounds):
        emit, move = -decay * tagger.emit, -decay * tagger.move
        step = tagger.move + _BARRED
        for at, (_, labels) in zip(ids, examples):
            score = np.stack([tagger.emit[i].sum(axis=0) for i in at])
            ahead, behind = [step[0] + score[0]], [step[:, 0]]
            for s in score[1:]:
                ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + step, axis=0) + s)
            for s in score[:0:-1]:
                behind.append(np.logaddexp.reduce(step + (s + behind[-1])[None, :], axis=1))
            behind = behind[::-1]
            total = np.logaddexp.reduce(ahead[-1] + behind[-1])
            for k, i in enumerate(at):
                share = -np.exp(ahead[k] + behind[k] - total)
                share[labels[k]] += 1
                emit[i] += share
                if k:
                    move -= np.exp(ahead[k - 1][:, None] + step + (score[k] + behind[k])[None, :] - total)
                    move[labels[k - 1], labels[k]] += 1
                else:
                    move[0] += share
            move[:, 0] -= np.exp(ahead[-1] + behind[-1] - total)
            move[labels[-1], 0] += 1
        for weights, slope, seen in zip((tagger.emit, tagger.move), (emit, move), sums):
            seen += slope**2
            weights += rate * slope / np.sqrt(seen + 1e-8)
    return tagger


def decode(tagger: Tagger, found: list[Run]) -> list[np.ndarray]:
    """The best labels of every run (Viterbi), all runs of a batch side by side, longest first."""
    order = sorted(range(len(found)), key=lambda r: -len(found[r].spans))
    sizes = np.array([len(found[r].spans) for r in order])
    if not len(sizes):
        return []
    score = [_scores(tagger, found[r]) for r in order]
    step, back = tagger.move + _BARRED, []
    best = np.stack([s[0] for s in score]) + step[0]
    for t in range(1, sizes[0]):
        live = int((sizes > t).sum())
        ways = best[:live, :, None] + step
        back.append(ways.argmax(axis=1))
        best[:live] = ways.max(axis=1) + np.stack([s[t] for s in score[:live]])
    last, out = (best + step[:, 0]).argmax(axis=1), [np.zeros(0, int)] * len(found)
    for k, r in enumerate(order):
        path = [last[k]]
        for t in range(sizes[k] - 2, -1, -1):
            path.append(back[t][k, path[-1]])
        out[r] = np.array(path[::-1])
    return out


def tagged_spans(text: str, run: Run, labels: np.ndarray) -> list[Span]:
    """Labelled stretches of a run, without the punctuation around them."""
    out: list[list] = []
    for (start, end), label in zip(run.spans, labels):
        if label and LABELS[label][0] == "I" and out:
            out[-1][1] = end
        elif label:
            out.append([start, end, LABELS[label][2:]])
    trimmed = []
    for start, end, kind in out:
        body = text[start:end]
        start += len(body) - len(re.sub(r"^[^\w+(]+", "", body))
        end -= len(body) - len(re.sub(r"\W+$", "", body))
        if start < end:
            trimmed.append((start, end, kind))
    return trimmed


def find_spans(tagger: Tagger, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans found by pattern, and those that the tagger adds beside them."""
    found = [runs(t) for t in texts]
    labels = iter(decode(tagger, [r for own in found for r in own]))
    out = []
    for text, own in zip(texts, found):
        base, more = pattern_spans(text), []
        ends = np.maximum.accumulate([b[1] for b in base]) if base else np.zeros(0)
        starts = np.array([b[0] for b in base])
        for run in own:
            for span in tagged_spans(text, run, next(labels)):
                earlier = int(np.searchsorted(starts, span[1])) if base else 0
                if not earlier or ends[earlier - 1] <= span[0]:
                    more.append(span)
        out.append((base, more))
    return out


_SPANS = "array<struct<start:int,stop:int,kind:string>>"


def _personal_data(tagger: Tagger, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
    as_rows = lambda spans: [dict(zip(("start", "stop", "kind"), s)) for s in spans]
    for part in chunks(batches):
        body, at = text_bytes(part.column("text"))
        seen = np.concatenate([[0], np.cumsum(_TELLING[body])])
        telling = np.flatnonzero(seen[at[1:]] > seen[at[:-1]])
        base, more = [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)]
        for r, (b, m) in zip(telling, find_spans(tagger, part.column("text").take(pa.array(telling)).to_pylist())):
            base[r], more[r] = as_rows(b), as_rows(m)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(base, kind), pa.array(more, kind)], names=["doc_id", "patterned", "tagged"])


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id with its personal data: ``patterned`` and ``tagged``, arrays of (start, stop, kind).

    Positions count characters, stop exclusive.  Tagged spans never overlap
    patterned ones.  A null or empty text has neither.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(partial(_personal_data, train(labelled_runs())), f"doc_id long, patterned {_SPANS}, tagged {_SPANS}")
