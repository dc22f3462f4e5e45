"""Near duplicates, graph components and benchmark passages against brute force."""

from __future__ import annotations

import re

import pytest

from skyledger.llm.contamination import contamination
from skyledger.llm.graph import components
from skyledger.llm.near_duplicates import near_duplicates, prefix_length

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def roots(nodes, edges):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (300, 301), (301, 300)]
    got = {r.id: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = roots({n for e in edges for n in e} - {200}, [e for e in edges if e[0] != e[1]])
    assert got == want


def test_prefixes_shorten_as_recall_rises():
    lengths = [prefix_length(0.8, recall) for recall in (0.5, 0.9, 0.99, 0.9999)]
    assert lengths == sorted(lengths, reverse=True) and lengths[0] > lengths[-1] >= 1


def test_links_and_classes_equal_all_pairs(make_docs, prose, odd_texts):
    texts = list(odd_texts) + [prose(120, s) for s in range(12)]
    for i in range(25):  # near copies of one text, at different distances
        changed = prose(120, 1).split()
        for k in range(i // 3):
            changed[(k * 37) % 120] = f"new{i}x{k}"
        texts.append(" ".join(changed))
    texts += [texts[10]] * 4 + [texts[10].upper() + "!"] + ["one two three", "One two, three", "one two four"]
    got = {r.doc_id: r for r in near_duplicates(make_docs(texts)).collect()}
    grams = [{tuple(w[k : k + 5]) for k in range(max(len(w) - 4, min(1, len(w))))} for w in map(words, texts)]
    edges = [(a, b) for a in range(len(texts)) for b in range(a) if grams[a] & grams[b] and 5 * len(grams[a] & grams[b]) >= 4 * len(grams[a] | grams[b])]
    root = roots(range(len(texts)), edges)
    assert len(got) == len(texts)
    assert {i: r.class_id for i, r in got.items()} == root
    assert {i: r.n_links for i, r in got.items()} == {i: sum(i in e for e in edges) for i in range(len(texts))}


@pytest.mark.parametrize("slice_items", [20_000, 2])
def test_benchmark_words_equal_a_window_search(spark, make_docs, prose, odd_texts, slice_items, monkeypatch):
    items = [(1, prose(30, 100)), (2, prose(12, 101)), (3, "Short item, here"), (4, ""), (5, None), (6, prose(30, 100)), (None, prose(11, 102))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    inside = prose(30, 100).split()
    texts = list(odd_texts) + [
        prose(300, 1), prose(40, 2) + " " + " ".join(inside[5:20]) + ", " + prose(40, 3), " ".join(inside[:9]), "a SHORT item: here; short item here",
        " ".join(inside[:5] + ["extra"] + inside[5:10]) + " " + prose(20, 4), (prose(12, 101) + "\n") * 30]
    import skyledger.llm.contamination as C
    whole = C.find_passages
    monkeypatch.setattr(C, "find_passages", lambda *a: whole(*a, slice_items=slice_items))
    got = {r.doc_id: r for r in contamination(make_docs(texts), benchmark).collect()}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for item, body in items:
            b = words(body)
            for window in {tuple(b[k : k + 10]) for k in range(max(len(b) - 9, min(1, len(b))))}:
                for k in range(len(w) - len(window) + 1):
                    if tuple(w[k : k + len(window)]) == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {str(item)} - {"None"}
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found)), text
    assert "1" in got[len(odd_texts) + 4].near_items  # one word was put in the middle of ten


def test_empty_tables(spark, make_docs):
    none = make_docs(["x"]).where("false")
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert contamination(none, benchmark).count() == 0
    assert [r.n_hit for r in contamination(make_docs(["a b c"]), benchmark.where("false")).collect()] == [0]
