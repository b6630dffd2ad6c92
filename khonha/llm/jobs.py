"""One ``(spark, folder)`` function per operator over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from khonha.llm.bpe import WORD_TOKENIZER, encode_documents, tokenizer_path
from khonha.llm.chat import render_conversations
from khonha.llm.licenses import scan_licenses
from khonha.llm.mixing import mix_sources, word_count
from khonha.llm.near_duplicates import duplicate_classes
from khonha.llm.neighbours import nearest_vectors
from khonha.llm.prefix_counts import SPACED_TOKENIZER, count_tokens
from khonha.llm.quality import CUT, fit_quality, held_out, score_quality
from khonha.llm.token_shards import read_token_shards, write_token_shards
from khonha.llm.warc import archive_pages
from khonha.session import scratch_path

END_OF_DOCUMENT = 2
CONTEXT_TOKENS = 512


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet token shards and list them from the files.

    doc_id, start (tokens before the document), n_tokens with its end token,
    and ids_crc32 of the ids read back.
    """
    path = scratch_path(spark, "token-shards")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    write_token_shards(docs, path, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    return read_token_shards(spark, path)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests show both sides unchanged.

    doc_id, n_tokens, ids_sha256 and decoded_sha256 (lowercase hex).
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, tokenizer_path(WORD_TOKENIZER), decoded_col="decoded").select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every document in bytes and tokens, and where a context ends.

    doc_id, n_bytes, n_tokens, over_limit (more than 512 tokens) and
    fitting_chars, the longest prefix that fits 512 tokens.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(SPACED_TOKENIZER), CONTEXT_TOKENS).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"), "fitting_chars")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document; one document of each class is kept."""
    return duplicate_classes(_table(spark, folder, "documents"), percent=85)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out.

    doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3).
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= CUT).cast("int").alias("predicted"))


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source of a document; sources 0 to 9 are web crawls."""
    number = F.try_to_number(F.regexp_extract("source", r"(\d{1,9})$", 1), F.lit("999999999"))
    return {"domain": F.when(number < 10, "web").otherwise("curated"),
            "language": F.col("lang"), "source": F.col("source")}


MIXTURE_WEIGHTS = [{"web": 0.6, "curated": 0.4}, {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}, {}]


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Draw as many tokens as the documents hold, to target weights, in up to 3 epochs.

    doc_id, domain, lang, source, epoch and n_tokens (words) of every draw.
    """
    docs = _table(spark, folder, "documents")
    levels = mixture_levels()
    return mix_sources(docs, levels, MIXTURE_WEIGHTS, share=1.0, seed=17, max_epochs=3).select(
        "doc_id", levels["domain"].alias("domain"), "lang", "source", "epoch",
        word_count(F.col("text")).alias("n_tokens"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat-formatted text of every conversation that no longer one contains."""
    return render_conversations(_table(spark, folder, "conversations"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License mentions of every document.

    doc_id, n_words, n_base (places of the base phrases), first_word and
    last_word (smallest and largest start), base_labels, labels (those of the
    signature rules too), and score, the priority of the surest detection.
    """
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    found = F.transform("detections", lambda d: d["label"])
    return scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", found)), ",").alias("labels"),
        (F.coalesce(F.array_max(F.transform("detections", lambda d: d["priority"])), F.lit(0))
         / 100).cast("double").alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every 20th embedding.

    query_id, rank (from 1), vec_id and score.
    """
    vectors = _table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 20 == 0).withColumnRenamed("id", "vec_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all web pages to WARC files, repeated ones as revisits, and list the files' records.

    page_id, payload_bytes, payload_digest, record_type, refers_to and problem.
    """
    return archive_pages(_table(spark, folder, "pages"), scratch_path(spark, "page-archives"))
