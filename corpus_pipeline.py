"""From raw documents to token ids: filter, deduplicate, mix, encode.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  ``run`` writes every result as Parquet and reads it
again for the next stage, so a lost executor never costs more than one stage.

Null texts count as empty, null ids and sources as values of their own.
Repeated rows are near duplicates of each other, so one of them stays; rows
without words are no duplicates.  Further columns of any name are carried up to
the last stage, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khonha.llm.bpe import WORD_TOKENIZER, encode_documents, tokenizer_path
from khonha.llm.jobs import MIXTURE_WEIGHTS, mixture_levels
from khonha.llm.mixing import mix_sources
from khonha.llm.near_duplicates import drop_near_duplicates
from khonha.llm.quality import CUT, fit_quality, score_quality
from khonha.session import scratch_path

DUPLICATE_PERCENT = 80  # shared shingles from which two documents are near duplicates
MIXED_SHARE = 0.8  # of the tokens that reach the mixing stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality ranking places below its cut."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    score = max(docs.columns, key=len) + "_"  # a name that no column has
    scored = score_quality(docs, fit_quality(docs, labels), score_col=score)
    return scored.where(F.col(score) >= CUT).drop(score)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, DUPLICATE_PERCENT)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw most of the tokens to the target weights, each document once at most."""
    return mix_sources(docs, mixture_levels(), MIXTURE_WEIGHTS, MIXED_SHARE, seed=17).drop("epoch")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_documents(docs.select("doc_id", "text"), tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("mixture", mix),
          ("tokens", encode)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``; returns the token table."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
