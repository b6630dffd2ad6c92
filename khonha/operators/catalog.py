"""Catalog operators: sellable products, corpora and name-vector backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.functions.text import absent_to_null, clean_text, product_prompt
from khonha.operators.encoders import Encoder, HashingEncoder
from khonha.sources.versions import VersionedTable

PRODUCT_COLUMNS = [
    "product_id", "merchant_id", "product_name_en", "product_name_th",
    "product_description_th", "product_description_en", "product_photo",
]


def sellable(catalog: DataFrame):
    """A row qualifies with a photo and a positive price (null price does not)."""
    return F.col("product_photo").isNotNull() & (F.col("product_price") > 0)


def latest_rows(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order``.

    ``max_by`` aggregates partially before the shuffle, so a key with many
    rows costs one small record per map task, not a sorted group.  Each column
    is picked by itself, so those that a caller drops are never read; rows
    that are equal in ``key`` and ``order`` have to be copies.
    """
    return df.groupBy(key).agg(*[F.max_by(c, order).alias(c) for c in columns if c != key])


def eligible_products(catalog: DataFrame) -> DataFrame:
    """The sellable catalog: one current qualifying row per product id."""
    return latest_rows(catalog.where(sellable(catalog)), "product_id", "updated_at",
                       PRODUCT_COLUMNS + ["updated_at"]).select(*PRODUCT_COLUMNS)


def distinct_products(catalog: DataFrame) -> DataFrame:
    """Distinct sellable rows over the seven product columns."""
    return catalog.where(sellable(catalog)).select(*PRODUCT_COLUMNS).distinct()


def name_corpus(eligible: DataFrame) -> DataFrame:
    """``(product_id, text)`` with the raw Thai name; null names left out."""
    return (eligible.where(F.col("product_name_th").isNotNull())
            .select("product_id", F.col("product_name_th").alias("text")))


def prompt_corpus(eligible: DataFrame, keep_zero: bool = False) -> DataFrame:
    """``(product_id, text)`` with the cleaned one-sentence product prompt."""
    prompt = product_prompt("product_name_en", "product_name_th",
                            "product_description_en", "product_description_th")
    return eligible.select("product_id", clean_text(prompt, keep_zero).alias("text"))


def corpus_by_text_id(corpus: DataFrame) -> DataFrame:
    """Key a ``(product_id, text)`` corpus by the id as decimal text (``cid``)."""
    return corpus.select(F.col("product_id").cast("string").alias("cid"), "text")


def build_corpus(eligible: DataFrame, input_type: str = "name") -> DataFrame:
    """The search corpus ``(cid, text)``: raw Thai names or cleaned prompts."""
    if input_type == "name":
        return corpus_by_text_id(name_corpus(eligible))
    if input_type == "name_desc":
        return corpus_by_text_id(prompt_corpus(eligible))
    raise ValueError(f"unknown input_type {input_type!r}")


def product_prompts(catalog: DataFrame) -> DataFrame:
    """One prompt per catalog snapshot ``(product_id, updated_at)``."""
    return (catalog.dropDuplicates(["product_id", "updated_at"])
            .select("product_id", "updated_at",
                    product_prompt("product_name_en", "product_name_th",
                                   "product_description_en",
                                   "product_description_th").alias("prompt")))


def backfill_name_vectors(catalog: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Thai and English name vectors for every product's latest snapshot.

    No eligibility filter and no cleaning; a name that is null or '' gives a
    null vector, and ' ' is embedded.
    """
    encoder = encoder or HashingEncoder()
    latest = latest_rows(catalog, "product_id", "updated_at",
                         ["product_id", "product_name_th", "product_name_en", "updated_at"])
    return latest.select(
        "product_id",
        encoder.vector(absent_to_null("product_name_th")).alias("th_vector"),
        encoder.vector(absent_to_null("product_name_en")).alias("en_vector"))


def switch_encoder(corpus: DataFrame, encoder: Encoder, table: VersionedTable) -> DataFrame:
    """Embed a ``(cid, text)`` corpus and make it the table's new version.

    Returns the table: product_id, encoder (its name), n_tokens (characters of
    the text) and vector.  Equal texts are encoded once.
    """
    texts = corpus.select("text").distinct()
    vectors = texts.select("text", encoder.vector(F.col("text")).alias("vector"))
    table.publish(corpus.join(vectors, "text").select(
        F.col("cid").cast("bigint").alias("product_id"), F.lit(encoder.name).alias("encoder"),
        F.length("text").cast("bigint").alias("n_tokens"), "vector"))
    return table.read()
