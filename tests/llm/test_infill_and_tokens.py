"""Reordered texts and tokens of whole texts, against plain versions that work on one text at a time."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import infill, queries
from skyledger.llm.alignment import align_tokens, byte_characters, link_strengths
from skyledger.llm.pieces import decode_pieces, encode_pieces

FILES = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def texts(odd_texts, prose):
    """Made-up texts: odd ones, prose with line breaks, marks, runs of spaces, special tokens, and characters outside the vocabularies."""
    return [*odd_texts, *(prose(80, i, extra=["\n", "\n\n", " ", "é𓀀b", "12,5"]) for i in range(30)), prose(3000, 1), "a <P> b\nc", "\n", "\n\nx", "x\n",
            "a  b   c \n d\t e", "<|endoftext|> <s> </s> <unk> <0x41>", "▁ a ▁b", "𓀀 𓀀é　 b", "x  y  z", "\r\n;\r\n a;\r b", " lead", "trail "]


def cut_and_reorder(doc_id, text, unit, seed):
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[^\n]*\n|[^\n]+" if unit == "line" else r"(?s).", text)
    i, j = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("unit", ["line", "char"])
def test_texts_are_cut_between_units_and_can_be_restored(make_docs, texts, unit):
    found = infill.fill_in_middle(make_docs(texts), unit, seed=3)
    rows = found.withColumn("restored", infill.restored_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == cut_and_reorder(r.doc_id, text, unit, 3)
        assert r.restored == text


def test_a_share_of_the_texts_is_left_alone(make_docs, prose):
    forms = Counter(r.form for r in infill.fill_in_middle(make_docs([prose(20, i) for i in range(600)]), share=50, suffix_first=0).collect())
    assert set(forms) == {"plain", "psm"} and abs(forms["plain"] - 300) < 60


@pytest.mark.parametrize("marks", [("<P>", "<P>x", "<M>"), ("ab", "bc", "d"), ("a", "a", "b"), ("", "a", "b")])
def test_marks_that_could_be_confused_are_refused(make_docs, marks):
    with pytest.raises(ValueError):
        infill.fill_in_middle(make_docs(["x"]), marks=marks)


@pytest.fixture(scope="module")
def model():
    return (FILES / "piece_bpe_32k.model").read_bytes()


def piece_bytes(name):
    return bytes([int(name[3:5], 16)]) if re.fullmatch("<0x..>", name) else name.replace("▁", " ").encode()


def test_pieces_are_those_of_the_library_and_lie_on_their_source_bytes(make_docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in decode_pieces(encode_pieces(make_docs(texts), model), model).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.decoded == library.decode(r.ids)
        data = text.encode()
        spans = [data[i:j] for i, j in zip([0, *r.ends], r.ends)]
        want = [piece_bytes(library.id_to_piece(i)) for i in r.ids]
        if want and "▁" not in text:
            assert [want[0][1:], *want[1:]] == spans


def test_a_model_with_a_character_map_is_traced_to_the_source(make_docs, model):
    """The map of this made-up model turns the ligature into two letters, and runs of spaces into one."""
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    rules = sentencepiece_model_pb2.ModelProto.FromString(SentencePieceNormalizer(rule_name="nfkc").serialized_model_proto())
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.normalizer_spec.precompiled_charsmap = rules.normalizer_spec.precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = True
    mapped, texts = spec.SerializeToString(), ["ﬁve  nights", "  Ａ b𓀀 ", "", None]
    library = sentencepiece.SentencePieceProcessor(model_proto=mapped)
    for r in encode_pieces(make_docs(texts), mapped).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and r.ends == sorted(r.ends)
        assert not r.ids or r.ends[-1] <= len(text.encode())


def aligned_plainly(text, tokenizer, a_bytes, library, b_bytes):
    """Ids, groups and links of one text, byte by byte."""
    data = (" " + text).encode()
    a, b = tokenizer.encode(" " + text, add_special_tokens=False).ids, library.encode(text)
    if not text or b"".join(a_bytes[i] for i in a) != data or b"".join(b_bytes[i] for i in b) != data:
        return [], [], "", Counter()
    owner = [[k for k, i in enumerate(ids) for _ in table[i]] for ids, table in ((a, a_bytes), (b, b_bytes))]
    ends = [set(accumulate(len(table[i]) for i in ids)) for ids, table in ((a, a_bytes), (b, b_bytes))]
    groups, begin = [], 0
    for end in sorted(ends[0] & ends[1]):
        groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(o[begin:end]))) for ids, o in zip((a, b), owner)))
        begin = end
    return a, b, ";".join(groups), Counter((a[i], b[j]) for i, j in set(zip(*owner)))


def test_aligned_tokens_share_their_bytes_and_count_across_all_texts(spark, make_docs, texts, model, tmp_path):
    vocabulary = (FILES / "byte_bpe_50k.json").read_text("utf-8")
    tokenizer, library = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    tokenizer.encode_special_tokens = True
    known = byte_characters()
    a_bytes = {i: bytes(known[c] for c in n) for n, i in tokenizer.get_vocab().items()}
    b_bytes = [piece_bytes(library.id_to_piece(i)) for i in range(library.vocab_size())]
    align_tokens(make_docs(texts).repartition(3), vocabulary, model).write.parquet(str(tmp_path / "aligned"))
    rows = link_strengths(spark.read.parquet(str(tmp_path / "aligned")), len(b_bytes)).collect()
    want = [aligned_plainly(t or "", tokenizer, a_bytes, library, b_bytes) for t in texts]
    total = sum((w[3] for w in want), Counter())
    best = {}
    for (_, b), n in total.items():
        best[b] = max(best.get(b, 0), n)
    assert len(rows) == len(texts) and any(not w[0] and t for w, t in zip(want, texts))
    for r in rows:
        a, b, groups, links = want[r.doc_id]
        assert (r.n_a, r.n_b, r.groups, r.n_links) == (len(a), len(b), groups, links.total())
        assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        assert r.count_sum == sum(n * total[p] for p, n in links.items())
        assert r.n_best == sum(n for p, n in links.items() if total[p] == best[p[1]])


def test_queries_give_digests_of_every_row(spark, make_docs, texts, tmp_path):
    for i, some in enumerate((texts, [])):
        folder = tmp_path / str(i)
        make_docs(some).write.parquet(str(folder / "documents.parquet"))
        sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
        for r in queries.infilled_texts(spark, str(folder)).collect():
            assert r.restored_sha256 == sha(texts[r.doc_id] or "")
        library = sentencepiece.SentencePieceProcessor(model_file=str(FILES / "piece_bpe_32k.model"))
        found = queries.encoded_pieces(spark, str(folder)).collect()
        for r in found:
            ids = library.encode(texts[r.doc_id] or "")
            assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids)))
        aligned = queries.aligned_tokens(spark, str(folder)).collect()
        assert len(found) == len(aligned) == len(some) and all((r.groups_sha256 == "") == (r.n_a == 0) for r in aligned)
