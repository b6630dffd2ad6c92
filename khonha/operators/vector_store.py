"""Stored product name vectors: selection, bilingual checks, coverage and search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.functions.vectors import cosine, has_width
from khonha.operators.search import cosine_top_k


def latest_vectors(vectors: DataFrame) -> DataFrame:
    """Per ``(product_id, lang)`` the row with the greatest ``encoded_at``.

    Ties go to the lexicographically greatest vector.  ``max_by`` merges
    partially per map task, so re-encoded products cost no sorted group.
    """
    order = F.struct("encoded_at", "vector")
    return (vectors.groupBy("product_id", "lang")
            .agg(F.max_by(F.struct("vector", "encoded_at"), order).alias("_v"))
            .select("product_id", "lang", "_v.vector", "_v.encoded_at"))


def usable_vectors(vectors: DataFrame, width: int = 64) -> DataFrame:
    """Latest vectors that are non-null and exactly ``width`` long."""
    return latest_vectors(vectors).where(has_width("vector", width))


def store_top_k(vectors: DataFrame, k: int = 10, query_lang: str = "en",
                corpus_lang: str = "th", width: int = 64, **search_options) -> DataFrame:
    """Exact top-k of each product's ``query_lang`` vector among ``corpus_lang`` ones."""
    usable = usable_vectors(vectors, width)
    queries = usable.where(F.col("lang") == query_lang).select(
        F.col("product_id").alias("query_id"), "vector")
    corpus = usable.where(F.col("lang") == corpus_lang).select(
        F.col("product_id").alias("cid"), "vector")
    return cosine_top_k(queries, corpus, k, "query_id", "cid", **search_options).select(
        "query_id", "rank", "cid", "score")


def name_vector_agreement(vectors: DataFrame, width: int = 64) -> DataFrame:
    """Cosine between each product's stored Thai and English name vectors."""
    usable = usable_vectors(vectors, width)
    th = usable.where(F.col("lang") == "th").select(
        "product_id", F.col("vector").alias("th"), F.col("encoded_at").alias("th_at"))
    en = usable.where(F.col("lang") == "en").select(
        "product_id", F.col("vector").alias("en"), F.col("encoded_at").alias("en_at"))
    return th.join(en, "product_id").select(
        "product_id", cosine("th", "en").alias("score"), "th_at", "en_at")


def vector_coverage(eligible: DataFrame, vectors: DataFrame, width: int = 64) -> DataFrame:
    """Sellable products lacking a usable vector in Thai or English."""
    usable = usable_vectors(vectors, width)
    flags = (usable.groupBy("product_id")
             .agg(F.max((F.col("lang") == "th").cast("int")).alias("_th"),
                  F.max((F.col("lang") == "en").cast("int")).alias("_en")))
    joined = eligible.select("product_id").join(flags, "product_id", "left")
    return (joined.select("product_id",
                          F.coalesce(F.col("_th") == 1, F.lit(False)).alias("has_th"),
                          F.coalesce(F.col("_en") == 1, F.lit(False)).alias("has_en"))
            .where(~F.col("has_th") | ~F.col("has_en")))
