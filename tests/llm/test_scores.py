"""Models that are learned: held-out accuracy on made-up texts, and exact parts against brute force."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import importance, language, pii, toxicity
from skyledger.llm.text import words


def test_languages_of_held_out_texts(make_docs, odd_texts):
    draw = np.random.default_rng(1)
    say = {"aa": "the and of with this that from have".split(), "bb": "der und das nicht mit über für schön".split()}
    langs = ["aa", "bb"] * 60
    texts = [" ".join(draw.choice(say[lang], 40)) for lang in langs]
    docs = make_docs(texts, langs)
    model = language.fit_languages(docs.where("doc_id < 80"))
    got = language.identify(docs.where("doc_id >= 80"), model, ["doc_id", "score"]).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0 <= r.lang_score <= 1 and not r.lang_rejected and r.score == 9.0 for r in got)
    odd = language.identify(make_docs([*odd_texts, "жзийклмнопрстуфхцчшщ " * 20]), model, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.lang_pred == "und" for r in odd] == [True, True, True, False, False, True, False, False, False]
    assert odd[-1].lang_rejected and not odd[3].lang_rejected
    unlearned = language.identify(docs, language.fit_languages(docs.where("false")), ["doc_id"])
    assert {r.lang_pred for r in unlearned.collect()} == {"und"}


@pytest.fixture(scope="module")
def insults(make_docs, prose):
    """Made-up texts; those labelled 1 hold a few of the words ``bad0`` to ``bad4``."""
    bad = [f"bad{i}" for i in range(5)]
    texts = [prose(60, s) + (" " + " ".join(np.random.default_rng(s).choice(bad, 3)) if s % 4 == 0 else "") for s in range(400)]
    return make_docs(texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int")).withColumn("weight", F.lit(1.0))


def test_toxic_texts_are_found_and_others_left_alone(insults, make_docs, odd_texts):
    index = toxicity.fit_examples(insults.where("doc_id < 300"))
    got = toxicity.toxicity(insults.where("doc_id >= 300"), index).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got)
    assert all(e % 4 == 0 for r in got if r.doc_id % 4 == 0 for e in r.evidence)
    assert all(r.evidence for r in got)
    assert all(0 <= r.score < 0.3 and not r.evidence for r in toxicity.toxicity(make_docs(odd_texts), index).collect())
    assert toxicity.toxicity(insults.limit(3), toxicity.fit_examples(insults.where("false"))).count() == 3


def plain_cosines(examples, text):
    """Cosines of a text with (text, label) examples, term by term, without an index."""
    counts = [Counter(t.split()) for t, _ in examples]
    n = Counter(y for _, y in examples)
    scale = {}
    for term in set().union(*counts):
        seen = Counter(y for c, (_, y) in zip(counts, examples) if term in c)
        total, strength = sum(seen.values()), 0.0
        for y in (0, 1):
            for got, rows in ((seen[y], total), (n[y] - seen[y], len(examples) - total)):
                strength += 2 * got * math.log(got * len(examples) / (rows * n[y])) if got else 0
        scale[term] = (math.log((1 + len(examples)) / (1 + total)) + 0.1) * (strength + toxicity.LEAST_STRENGTH)
    def vector(c):
        v = {t: (1 + math.log(k)) * scale[t] for t, k in c.items() if t in scale}
        return {t: x / math.sqrt(sum(y * y for y in v.values())) for t, x in v.items()}
    query = vector(Counter(text.split()))
    return [sum(x * query.get(t, 0) for t, x in vector(c).items()) for c in counts]


def test_neighbours_equal_a_plain_cosine_search(insults, prose):
    index = toxicity.fit_examples(insults)
    examples = [(r.text, r.toxic) for r in insults.orderBy("doc_id").collect()]
    for text in ("bad1 bad2 bad2 kan", prose(300, 901), prose(5, 902), "bad4 " + prose(40, 903), "unseen"):
        row, term, weight = toxicity.weighted_terms(words(pa.array([text])), index.terms, index.idf)
        best, cosine = toxicity.nearest(index, term, weight, 15)
        every = np.array(plain_cosines(examples, text))
        assert np.allclose(cosine, np.sort(every[every > 0])[::-1][:15], atol=1e-5)
        assert np.allclose(every[index.ids[best]], cosine, atol=1e-5)


def test_patterns_of_personal_data():
    # All of it is made up for the test.
    text = "é a.b@mail.example.com_c@x.org, @x y@z 1.2.3.4.5.6.7.8 256.1.1.1, 4111-1111 1111 1111, 4111111111111112, +1 (202) 555-0143 +12 3."
    spans = [(text[a:b], kind) for a, b, kind in pii.pattern_spans(text)]
    assert spans == [("a.b@mail.example.com", "email"), ("_c@x.org", "email"), ("1.2.3.4", "ip"), ("5.6.7.8", "ip"),
                     ("4111-1111 1111 1111", "card"), ("+1 (202) 555-0143", "phone")]


def test_tagger_learns_its_table_and_adds_spans(make_docs, odd_texts):
    # All of it is made up for the test.
    text = 'Ring 415-555-0177 or pay 4111111111111112 now, token = "0123456789abcdef0123456789abcdef01234567" in 2021, version 2.0.'
    rows = {r.doc_id: r for r in pii.personal_data(make_docs([*odd_texts, text])).collect()}
    last = rows.pop(len(odd_texts))
    assert [(text[s.start : s.stop], s.kind) for s in last.tagged] == [
        ("415-555-0177", "phone"), ("4111111111111112", "card"), ("0123456789abcdef0123456789abcdef01234567", "secret")]
    assert all(not r.patterned and not r.tagged for r in rows.values())


def test_best_labelling_equals_trying_all():
    from itertools import product
    examples = pii.labelled_runs()
    tagger = pii.train(examples, rounds=8)
    step = tagger.move + pii._BARRED
    for run in [r for r, _ in examples if len(r.spans) <= 3][:20]:
        score = pii._scores(tagger, run)
        value = lambda p: step[0, p[0]] + sum(score[i, k] for i, k in enumerate(p)) + sum(step[a, b] for a, b in zip(p, p[1:])) + step[p[-1], 0]
        best = max(product(range(len(pii.LABELS)), repeat=len(run.spans)), key=value)
        assert value(best) == pytest.approx(value(tuple(pii.decode(tagger, [run])[0])))


def test_resampling_prefers_the_target(make_docs, prose, odd_texts):
    good, junk = [prose(80, s) for s in range(60)], [" ".join(["buy", "now", "cheap"] * 25)] * 40
    docs = make_docs(good + junk + odd_texts)
    got = importance.resample(docs, docs.where("doc_id < 30"), share=0.5).collect()
    chosen = {r.doc_id for r in got if r.selected}
    assert len(got) == 108 and len(chosen) == 54 and sum(i < 60 for i in chosen) >= 50
    assert importance.resample(docs.where("false"), docs).count() == 0


def test_largest_value_by_histograms(spark):
    rows = spark.range(5000).select((F.pow(F.col("id") % 1000, 3) * 1.0).alias("v"))
    values = sorted((r.v for r in rows.collect()), reverse=True)
    for k in (1, 7, 2500, 5000):
        assert importance.largest(rows, "v", k, few=10) == values[k - 1]
