"""Licenses named or quoted in documents, by ordered signature rules.

A document without any licensing word is done after one look.  For the others
each rule runs only where its keyword occurs.  Where detections overlap, one
that lies inside another of the same or a higher priority is dropped.
Everything is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.license_rules import MENTION, NOTICE, RULES, SCORES

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Some word that every text a rule can match contains.
GATE = (r"(?i)licen[cs]e|copyright|rights[^a-z]+reserved|public[^a-z]+domain|permission|redistribut|warranty|waived|endorse|advertising|altered|"
        r"cc[^a-z0-9]+by|cc0|gpl|mpl|cddl|eupl|bsd|wtfpl|cecill|openrail|mulan|mit[^a-z0-9]+(?:no|0)|apache|creative[^a-z]+commons|eclipse|mozilla|boost|perl")


def spaced_words(text: Column) -> Column:
    """The words of a text, A-Z in lower case, each between single spaces."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(lower, NOT_WORD, " ")), F.lit(" "))


def detect(docs: DataFrame) -> DataFrame:
    """Every license found: doc_id, priority, label, base, start, stop (words, stop exclusive).

    Base phrases are kept wherever they stand; of the other detections, only
    those that none of the same or a higher priority contains.
    """
    spark = docs.sparkSession
    rules = spark.createDataFrame(
        [(i, r.priority, r.label, r.keyword, f"(?<= )(?:{r.pattern})(?= )", r.base) for i, r in enumerate(RULES)],
        "rule int, priority int, label string, keyword string, pattern string, base boolean")
    keywords = F.array(*(F.lit(k) for k in sorted({r.keyword for r in RULES})))
    texts = docs.where(F.col("text").rlike(GATE)).select("doc_id", spaced_words(F.col("text")).alias("words"))
    hits = texts.select("doc_id", "words", F.explode(F.filter(keywords, lambda k: F.contains("words", F.concat(F.lit(" "), k, F.lit(" "))))).alias("keyword"))
    hits = hits.join(F.broadcast(rules), "keyword").where("words rlike pattern")  # the rules are a fixed table

    # The text between matches gives their places, in words.
    parts = hits.select("doc_id", "rule", "priority", "label", "base", F.expr("regexp_extract_all(words, pattern, 0)").alias("found"),
                        F.posexplode(F.expr("split(words, pattern, -1)")).alias("i", "gap"))
    size = lambda c: F.coalesce(F.regexp_count(c, F.lit("[^ ]+")), F.lit(0))
    parts = parts.select("doc_id", "rule", "priority", "label", "base", "i", size(F.col("gap")).alias("gap"), size(F.get("found", F.col("i"))).alias("own"))
    upto = Window.partitionBy("doc_id", "rule").orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = parts.withColumn("stop", F.sum(F.col("gap") + F.col("own")).over(upto)).where("own > 0")
    parts = parts.withColumn("start", F.col("stop") - F.col("own"))

    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("stop"), "priority", "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.coalesce(*(F.when(F.col("priority") == p, F.max(F.when(~F.col("base") & (F.col("priority") <= p), F.col("stop"))).over(earlier))
                         for p in range(NOTICE, MENTION + 1)), F.lit(0))
    return parts.withColumn("reach", reach).where("base or stop > reach").select("doc_id", "priority", "label", "base", "start", "stop")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    ``n_base``, ``first_word`` and ``last_word`` count and place the base
    phrases.  ``labels`` are all licenses found, ``score`` is the strength of
    the strongest detection, 0 without one.  Null and empty texts have no
    words and no licenses.
    """
    joined = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    base = lambda c: F.when(F.col("base"), F.col(c))
    score = F.max(F.element_at(F.create_map(*(F.lit(x) for kv in SCORES.items() for x in kv)), F.col("priority")))
    found = detect(docs).groupBy("doc_id").agg(
        F.count_if("base").alias("n_base"), F.min(base("start")).alias("first_word"), F.max(base("start")).alias("last_word"),
        joined(base("label")).alias("base_labels"), joined("label").alias("labels"), score.alias("score"))
    none = F.lit("")
    return docs.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words")).join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
