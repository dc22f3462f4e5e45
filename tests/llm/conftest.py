"""Small tables of made-up documents."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, n_words long, block long, weight double"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents; some extra columns carry names that the operators use themselves."""

    def make(texts, langs=None, sources=None):
        rows = [(i, t, langs[i] if langs else "xx", sources[i] if sources else "s", len(t or ""), 9.0, -1, -1, -1.0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """``prose(n, seed)``: n words drawn from a small invented vocabulary."""
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ru", "te", "sa", "no") for b in ("n", "ra", "sti", "wen", "mo", "ldé", "x9")]

    def make(n, seed, extra=()):
        return " ".join(random.Random(seed).choices([*vocabulary, *extra], k=n))

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, one word, one long word, symbols only, and characters beyond ASCII."""
    return [None, "", " \n\t\n", "word", "a" * 5000, "!!! ... ###", "Ünïcödé 文字 текст", "\u00a0\u2028x\u0000y"]
