"""Bounded samples of labelled documents, and the split that holds some back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def sample_by_label(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """About ``rows`` rows of every label (all, where a label has fewer), with ``weight``.

    ``weight`` is how many rows each sampled row stands for.  The choice
    depends on doc_id alone, so reruns agree.
    """
    totals = labelled.groupBy(label).agg(F.count("*").alias("total"))
    chosen = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30) < rows / F.col("total")
    return labelled.join(F.broadcast(totals), label).where(chosen).withColumn("weight", F.greatest(F.lit(1.0), F.col("total") / rows)).drop("total")
