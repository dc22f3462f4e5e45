"""Corpus preparation over stored tables: each function takes (spark, data_dir).

``data_dir`` holds ``documents.parquet`` and, for some, ``benchmark.parquet``
or ``labels.parquet``.  Each applies one operator to the whole table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import alignment, boilerplate, contamination, importance, infill, language, licenses, mixing, near_duplicates, pieces, pii, quality, toxicity
from skyledger.llm.sample import fold, sample_by_label
from skyledger.session import scratch_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    docs = read(spark, data_dir, "documents")
    mix = mixing.plan_mix(docs)
    sources = spark.createDataFrame([(s.number, s.words, s.target) for s in mix.sources], "number int, source_size long, target double")
    return mixing.words_taken(mixing.mixed_blocks(docs, mix), mix).join(F.broadcast(sources), "number").select("doc_id", "size", "source_size", "target", "taken")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.clean_lines(read(spark, data_dir, "documents")).drop("clean_text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def language_model(docs: DataFrame) -> language.LanguageModel:
    """Centroids learned from the documents whose language is given, one fold of three held out."""
    return language.fit_languages(docs.where(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, and whether it was held out from learning."""
    docs = read(spark, data_dir, "documents")
    found = language.identify(docs, language_model(docs), ["doc_id"])
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document, for word 5-grams at similarity 0.8."""
    return near_duplicates.near_duplicates(read(spark, data_dir, "documents"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw of the documents that read most like those labelled as good."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    return importance.resample(docs, docs.select("doc_id", "text").join(labels.where("quality = 1"), "doc_id", "left_semi"))


def site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return boilerplate.drop_common_lines(read(spark, data_dir, "documents")).select("doc_id", "lines_dropped", "text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.personal_data(read(spark, data_dir, "documents"))
    kinds = F.array(*(F.lit(k) for k in pii.KINDS))
    ordered = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["stop"], s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    kind = F.col("patterned.kind")
    counts = [(F.size(kind) - F.size(F.array_remove(kind, k))).cast("long").alias(f"n_{k}") for k in pii.PATTERN_KINDS]
    return found.select("doc_id", *counts, _sha256(ordered(F.col("patterned"))).alias("base_sha256"), ordered(F.concat("patterned", "tagged")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled ones, one fold of four held out."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    chosen = sample_by_label(labels.where((fold("doc_id", 4) != 2) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "toxic", toxicity.EXAMPLES)
    index = toxicity.fit_examples(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    return toxicity.toxicity(docs, index).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = contamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(F.concat_ws(",", "items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut by lines and reordered for learning to fill in the middle, with digests of the result and of the text restored from it."""
    found = infill.fill_in_middle(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
                        _sha256(infill.restored_text(F.col("output"), F.col("form"))).alias("restored_sha256"))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, which TOKENIZER_DIR names unless given."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document, and how common its links are."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    aligned = alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers).read_text("utf-8"), model)
    path = scratch_dir(spark, "aligned")
    digest = F.when(F.col("n_a") > 0, _sha256(F.col("groups"))).otherwise("")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    found = alignment.link_strengths(spark.read.parquet(path), len(pieces.piece_encoder(model).bytes))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def encoded_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers).read_bytes()
    found = pieces.decode_pieces(pieces.encode_pieces(read(spark, data_dir, "documents"), model).select("doc_id", "ids"), model)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), _sha256(ids).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))
