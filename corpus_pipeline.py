"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps;
the last returns the mixed blocks of text.  ``run`` writes every stage's
result as Parquet in the shared scratch folder and reads it as the next
stage's input, so a lost run can be looked at and resumed by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import boilerplate, contamination, language, mixing, near_duplicates
from skyledger.llm.queries import language_model, read
from skyledger.session import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages learned; the predicted language fills an absent one."""
    found = language.identify(docs, language_model(docs), docs.columns).where("not lang_rejected")
    return found.select(*(F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else F.col(c) for c in docs.columns))


def without_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    cleaned = boilerplate.drop_common_lines(docs)
    return cleaned.select(*(F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every class of near duplicates."""
    return docs.join(near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = contamination.contamination(docs, read(spark, data_dir, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blocks of text from all sources, mixed to their target weights."""
    return mixing.mixed_blocks(docs, mixing.plan_mix(docs))


STAGES = [
    ("language", known_language),
    ("site_lines", without_site_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    root, docs = scratch_dir(spark, "corpus"), read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
