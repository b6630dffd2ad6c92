"""Keyword sheets: the query lists of the batch search report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.operators.numbering import dense_index


def merge_keywords(*sheets: DataFrame) -> DataFrame:
    """Append keyword sheets into one numbered query list, keeping repeats.

    Each sheet has ``source_no``, ``row_no`` and a ``keyword`` column (a
    column named ``KEYWORD`` is accepted too).  ``qid`` runs 0..n-1 in
    ``(source_no, row_no)`` order; keywords are unchanged and nulls kept.
    """
    def project(df: DataFrame) -> DataFrame:
        name = "keyword" if "keyword" in df.columns else "KEYWORD"
        return df.select("source_no", "row_no", F.col(name).alias("keyword"))
    merged = reduce(DataFrame.unionByName, [project(s) for s in sheets])
    return dense_index(merged, ["source_no", "row_no"], "qid").select(
        "qid", "source_no", "row_no", "keyword")


def keyword_queries(merged: DataFrame) -> DataFrame:
    """``(qid, text)`` for every keyword row with a non-null keyword."""
    return (merged.where(F.col("keyword").isNotNull())
            .select("qid", F.col("keyword").alias("text")))


def count_distinct_keywords(keywords: DataFrame) -> DataFrame:
    """Exact number of different keywords; null counts as one value if present."""
    return keywords.select("keyword").distinct().agg(F.count(F.lit(1)).alias("n"))
