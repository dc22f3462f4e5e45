"""Removing lines that a site repeats on many of its pages.

For every host, the share of its pages that contain a line is compared with
``max_share``; lines above it are menus, footers and notices, and are cut from
the host's pages.  A line of over fifty words is hardly ever repeated by
chance, so a much lower share is enough for it, of one host's pages or of all.
A group of near copies counts as one page, so a document does not lose its
text for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.near_duplicates import near_duplicates
from skyledger.session import scratch_dir

#: A character of a word, as the search for near copies sees words.
WORD_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: A line of more words is a passage.
PASSAGE_WORDS = 50
PASSAGE = rf"^[\x20\x09-\x0D]*+(?:[^\x20\x09-\x0D]++[\x20\x09-\x0D]++){{{PASSAGE_WORDS}}}[^\x20\x09-\x0D]"
#: Pages a passage is on at least before its share counts; looser copies of one document stay below it.
PASSAGE_PAGES = 10


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def common_lines(docs: DataFrame, host: str, max_share: float, min_pages: int, passage_share: float) -> DataFrame:
    """(host, common): keys of the lines on more than ``max_share`` of a host's pages, and of its common passages.

    A passage is common on more than ``passage_share`` of the host's pages or
    of all pages.  Near copies of a page count as one page, with the lines of
    all of them.  The shares bound the number of common lines of a host, so
    the arrays stay short whatever the number of pages.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "line-counts")
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\r")) != "")
    keyed = F.transform(lines, lambda x: F.struct(_line_key(x).alias("key"), x.rlike(PASSAGE).alias("passage")))
    pages = docs.select(
        F.col("doc_id").cast("long"), F.col(host).alias("host"), keyed.alias("keys"),
        F.when(~F.coalesce(F.col("text").rlike(WORD_CHARACTER), F.lit(False)), F.xxhash64("text")).alias("wordless"))
    # Texts without words are in no group of near copies; equal ones are one page.
    pages = pages.join(near_duplicates(docs).select("doc_id", "class_id"), "doc_id").withColumn("page", F.coalesce("wordless", "class_id"))
    # A null line stands for the page itself, so its count is the host's number of pages.
    none = F.array(F.lit(None).cast("struct<key:bigint,passage:boolean>"))
    seen = pages.select("host", "page", F.explode(F.concat(F.coalesce("keys", F.slice(none, 1, 0)), none)).alias("line"))
    seen.select("host", "page", "line.key", "line.passage").distinct().write.parquet(f"{path}-seen")
    seen = spark.read.parquet(f"{path}-seen")
    seen.groupBy("host", "key", "passage").agg(F.count("*").alias("n")).where(f"key is null or n >= {int(min(min_pages, PASSAGE_PAGES))}").write.parquet(path)
    counts = spark.read.parquet(path)
    total = counts.where("key is null").select(F.col("host").alias("of"), F.col("n").alias("pages"))
    often = lambda pages: (F.col("n") >= PASSAGE_PAGES) & (F.col("n") > passage_share * pages)
    common = counts.where("key is not null").join(total, F.col("host").eqNullSafe(F.col("of"))).where(
        (F.col("n") >= min_pages) & (F.col("n") > max_share * F.col("pages")) | F.col("passage") & often(F.col("pages")))

    passages, n_pages = seen.where("passage"), seen.where("key is null").select("page").distinct().count()
    spread = passages.select("page", "key").distinct().groupBy("key").agg(F.count("*").alias("n")).where(often(F.lit(n_pages)))
    common = common.select("host", "key").unionAll(passages.join(spread, "key", "left_semi").select("host", "key"))
    common.groupBy("host").agg(F.collect_set("key").alias("common")).write.parquet(f"{path}-common")
    return spark.read.parquet(f"{path}-common")


def drop_common_lines(docs: DataFrame, host: str = "source", max_share: float = 0.05, min_pages: int = 3, passage_share: float = 0.001) -> DataFrame:
    """``docs`` with the common lines of each page's host cut from ``text``, and ``lines_dropped``.

    ``docs`` needs doc_id, text and the host's column.  Common lines go
    whatever share of a page they make up; a page of nothing else becomes an
    empty text.  Pages without a host form a host of their own.  Null and empty
    texts stay as they are.  An earlier column ``lines_dropped`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "lines_dropped"]
    common = common_lines(docs, host, max_share, min_pages, passage_share).select(F.col("host").alias("_host"), F.col("common").alias("_common"))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("_common", _line_key(x)))
    rows = docs.select(*columns).join(common, F.col(host).eqNullSafe(F.col("_host")), "left")
    rows = rows.withColumn("_kept", F.when(F.col("_common").isNotNull(), kept))
    dropped = F.coalesce(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1 - F.size("_kept"), F.lit(0))
    return rows.withColumn("_dropped", F.when(F.col("_kept").isNotNull(), dropped).otherwise(0).cast("long")).select(
        *(F.when(F.col("_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in columns),
        F.col("_dropped").alias("lines_dropped"))
