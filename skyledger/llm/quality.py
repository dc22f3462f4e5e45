"""Quality rules that judge lines first and documents by what their lines leave.

Each line is tested for sentence punctuation, navigation and boilerplate.
Lines that fail are removed, and a document that loses too much of its text is
rejected.  Everything is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
#: Phrases of notices and page furniture, matched in any case.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|we use cookies|enable javascript|"
    r"javascript is (?:disabled|required)|subscribe to our newsletter|click here|read more$|share this (?:page|post|article)|lorem ipsum|"
    r"skip to (?:main )?content|powered by \w+$|follow us on"
)
SENTENCE_END = r"""[.!?…。！？:;]["'»”’)\]]*\s*$"""
SYMBOLS = "[#*$%&|<>]"


def word_list(text: Column) -> Column:
    """The stretches between ASCII white space; none for null and blank texts."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def line_passes(line: Column) -> Column:
    """Whether a line reads as text: it is a sentence or long, is no menu and no notice."""
    words, marks = F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), F.regexp_count(line, F.lit(SYMBOLS))
    menu = (marks >= 3) & (marks * 4 > words)
    return (line.rlike(SENTENCE_END) | (words >= 8)) & ~menu & ~line.rlike(BOILERPLATE)


def repeated_words(windows: str) -> Column:
    """Words covered by three-word windows that occur twice or more, given (key, place) sorted by key."""
    key = lambda i: F.get(windows, i)["key"]
    again = F.filter(windows, lambda x, i: F.coalesce(key(i - 1) == x["key"], F.lit(False)) | F.coalesce(key(i + 1) == x["key"], F.lit(False)))
    return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["place"], x["place"] + 1, x["place"] + 2)))))


def clean_lines(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, max_loss: float = 0.6) -> DataFrame:
    """Measures, verdict and cleaned text of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (fewer than ``min_words`` words, or more than
    ``max_repeated`` of them in repeated three-word windows), kept_words,
    kept (not base_failed, and the failing lines hold at most ``max_loss`` of
    the words) and clean_text.  Null and empty texts have no words and fail.
    """
    worded = lambda x: x.rlike(r"[^\x20\x09-\x0D]")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", word_list(F.col("text")).alias("words"), F.filter(F.split("text", "\n"), worded).alias("lines"))
    at = lambda i: F.get("words", i)
    rows = rows.select(
        "doc_id", "text", "lines", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.when(F.size("words") > 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2)))).alias("keys"))
    twice = F.size(F.array_distinct("keys")) < F.size("keys")
    rows = rows.withColumn("windows", F.when(twice, F.sort_array(F.transform("keys", lambda k, i: F.struct(k.alias("key"), i.alias("place"))))))
    rows = rows.select(
        "doc_id", "n_words", "word_chars", F.regexp_count("text", F.lit(SYMBOLS)).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.col("windows").isNotNull(), repeated_words("windows")).otherwise(0).alias("n_repeat_words"),
        F.array_join(F.filter("lines", line_passes), "\n").alias("clean_text"))
    rows = rows.withColumn("kept_words", F.regexp_count("clean_text", F.lit(r"[^\x20\x09-\x0D]+")))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.select(
        "doc_id", *(F.col(c).cast("long").alias(c) for c in counts), failed.alias("base_failed"), F.col("kept_words").cast("long").alias("kept_words"),
        (~failed & (F.col("kept_words") >= (1 - max_loss) * F.col("n_words"))).alias("kept"), "clean_text")
