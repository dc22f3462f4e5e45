"""Quality rules, license scan, site lines and source mixing against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import mixing
from skyledger.llm.boilerplate import drop_common_lines
from skyledger.llm.license_rules import RULES
from skyledger.llm.licenses import detect, scan_licenses
from skyledger.llm.quality import clean_lines

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures_equal_plain_counts(make_docs, prose, odd_texts):
    menu = "Home | News | Sport | Contact | About\n"
    texts = [*odd_texts, prose(200, 1) + ".", menu * 30, "same words here " * 40, prose(60, 2) + ".\n" + menu + "All rights reserved.\n" + prose(60, 2) + ".\n"]
    for r in clean_lines(make_docs(texts)).collect():
        text = texts[r.doc_id] or ""
        w, lines = SPACED.findall(text), [x for x in text.split("\n") if SPACED.search(x)]
        seen = Counter(zip(w, w[1:], w[2:]))
        repeated = {k + i for k in range(len(w) - 2) if seen[tuple(w[k : k + 3])] > 1 for i in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text))), text[:50]
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated)), text[:50]
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    kept = {r.doc_id: r for r in clean_lines(make_docs(texts)).collect()}
    assert [i for i, r in kept.items() if r.kept] == [len(odd_texts)]
    assert kept[len(texts) - 1].clean_text == prose(60, 2) + ".\n" + prose(60, 2) + "."


def test_licenses_by_priority_and_containment(make_docs, odd_texts):
    texts = [*odd_texts, "Released under the MIT License. The MIT license, mit-license!", "GNU General Public License, version 3", "a general public", "Licensed under CC BY-NC 4.0."]
    got = {r.doc_id: r for r in scan_licenses(make_docs(texts)).collect()}
    n = len(odd_texts)
    assert all((r.n_base, r.first_word, r.base_labels, r.labels, r.score) == (0, None, "", "", 0.0) for i, r in got.items() if i < n or i == n + 2)
    assert (got[n].n_words, got[n].n_base, got[n].first_word, got[n].last_word, got[n].labels) == (10, 3, 3, 8, "mit")
    assert (got[n + 1].base_labels, got[n + 1].labels) == ("gpl", "gpl,gpl-3.0")
    assert (got[n + 3].labels, got[n + 3].n_base) == ("cc-by-nc", 0)
    found = [(r.label, r.start, r.stop) for r in detect(make_docs(texts)).where(f"doc_id = {n} and not base").collect()]
    assert sorted(found) == [("mit", 0, 5), ("mit", 6, 8), ("mit", 7, 10)]  # a statement, a mention, and a tag "license: ..."
    assert len(RULES) > 200 and scan_licenses(make_docs(texts).where("false")).count() == 0


def test_wrapped_notices_count_like_others(make_docs):
    plain, wrapped = scan_licenses(make_docs(["Ours. All rights reserved. End", "Ours. All rights\nreserved. End"])).orderBy("doc_id").collect()
    assert plain.labels and (wrapped.labels, wrapped.score) == (plain.labels, plain.score)


def test_common_lines_go_and_copies_stay(make_docs, prose, odd_texts):
    pages = [f"Home News About\n{prose(40, s)}\nContact us" for s in range(20)] + [prose(30, 99)] * 50
    texts = pages + odd_texts
    sources = ["a"] * len(pages) + [None] * len(odd_texts)
    got = drop_common_lines(make_docs(texts, sources=sources), max_share=0.5).collect()
    for r in got:
        assert r.text == (prose(40, r.doc_id) if r.doc_id < 20 else texts[r.doc_id])
        assert r.lines_dropped == (2 if r.doc_id < 20 else 0)
    assert len(got) == len(texts)


def test_common_lines_go_from_pages_of_little_else(make_docs, prose):
    notice = prose(12, 7)
    pages = [f"{notice}\n{prose(4 if s % 2 else 40, s)}" for s in range(20)] + [notice]
    got = {r.doc_id: r for r in drop_common_lines(make_docs(pages)).collect()}
    assert [got[i].text for i in range(21)] == [prose(4 if s % 2 else 40, s) for s in range(20)] + [""]
    assert all(r.lines_dropped == 1 for r in got.values())


def test_long_lines_go_at_a_lower_share(make_docs, prose):
    spread, local, short = prose(51, 1), prose(60, 2), prose(50, 3)
    own = [prose(70, 100 + s) for s in range(600)]
    extra = lambda s: spread if s % 50 == 0 else local if s % 40 == 1 else short if s % 50 == 2 else None
    texts = [f"{extra(s)}\n{own[s]}" if extra(s) else own[s] for s in range(600)]
    sources = ["a" if s % 40 == 1 else f"s{s // 50}" if s % 50 == 0 else "a" for s in range(600)]  # ``spread`` is once in each of 12 sources
    for r in drop_common_lines(make_docs(texts, sources=sources)).where("doc_id % 50 in (0, 2) or doc_id % 40 = 1").collect():
        assert r.text == (texts[r.doc_id] if extra(r.doc_id) == short else own[r.doc_id])


def test_near_copies_count_as_one_page(make_docs, prose):
    shared = "\n".join(prose(40, s) for s in range(5))
    texts = [f"{shared}\n{prose(3, 100 + s)}" for s in range(20)] + [prose(40, 200 + s) for s in range(20)] + ["***\n---"] * 20
    got = drop_common_lines(make_docs(texts)).collect()
    assert all(r.text == texts[r.doc_id] and r.lines_dropped == 0 for r in got) and len(got) == 60


def test_targets_share_all_words_up_to_a_limit():
    assert mixing.targets([100, 100, 100], [1, 2, 3], 3) == pytest.approx([50, 100, 150])
    assert mixing.targets([10, 1000, 0], [1, 1, 5], 3) == pytest.approx([30, 980, 0])
    assert mixing.targets([], [], 3) == []


def test_permutation_hits_every_block_once():
    for n in (1, 2, 3, 100, 4097):
        out = mixing.permuted(np.arange(n), np.full(n, n), np.full(n, 5))
        assert sorted(out) == list(range(n))


def test_mix_takes_targets_and_keeps_the_words(make_docs, prose, odd_texts):
    texts = [prose(20 + 13 * (s % 40), s) for s in range(150)] + odd_texts
    sources = [f"s{i % 3}" for i in range(150)] + [None] * len(odd_texts)
    docs = make_docs(texts, sources=sources)
    mix = mixing.plan_mix(docs, block_words=16, shard_blocks=100)
    mixed = mixing.mixed_blocks(docs, mix, 16)
    taken = {r.doc_id: r for r in mixing.words_taken(mixed, mix).collect()}
    assert {i: r["size"] for i, r in taken.items()} == {i: len(SPACED.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r.taken <= 3 * r["size"] for r in taken.values())
    for s in mix.sources:
        assert abs(sum(r.taken for r in taken.values() if r.number == s.number) - s.target) <= 16 + 0.01 * s.target
    words = Counter()
    for b in mixed.collect():
        assert len(SPACED.findall(b.text)) == b.n_words <= 16
        words.update(SPACED.findall(b.text))
    assert sum(words.values()) == sum(r.taken for r in taken.values())
    assert set(words) <= {w for t in texts for w in SPACED.findall(t or "")}
    turned = docs.repartition(5)
    plan = mixing.plan_mix(turned, block_words=16, shard_blocks=100)
    again = mixing.words_taken(mixing.mixed_blocks(turned, plan, 16), plan)
    assert {r.doc_id: r.taken for r in again.collect()} == {i: r.taken for i, r in taken.items()}
    none = docs.where("false")
    plan = mixing.plan_mix(none)
    assert mixing.words_taken(mixing.mixed_blocks(none, plan), plan).count() == 0
