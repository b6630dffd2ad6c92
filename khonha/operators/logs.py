"""Search-log operators: interactions, flags and relevance judgments.

The log is the largest input and one search term can hold a large share of
it.  Every grouping here aggregates partially before its shuffle (counts and
``collect_set`` merge per map task), so a hot term costs one task a small
partial result rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.functions.text import absent_to_null, clean_text, equal_flag, implication_flag
from khonha.operators.numbering import dense_index

INTERACTION_COLUMNS = [
    "search_term", "product_id", "product_name_en", "product_name_th", "shop_name",
    "c_product_name_th", "c_product_name_en",
]


def join_search_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each logged search joined to every catalog row of the product it opened.

    ``menu_id`` is compared as a number, so '007' matches 7; non-numeric or
    null ids match nothing and raise nothing.  The catalog is not filtered.
    """
    left = (log.select("search_term", "shop_name",
                       F.col("menu_id").try_cast("bigint").alias("_pid"))
            .where(F.col("_pid").isNotNull()))
    right = catalog.select("product_id", "product_name_en", "product_name_th")
    return (left.join(right, left["_pid"] == right["product_id"], "inner")
            .select("search_term", "product_id", "product_name_en",
                    "product_name_th", "shop_name"))


def clean_interactions(joined: DataFrame) -> DataFrame:
    """Drop rows with a null Thai name, make ids decimal text, add cleaned names.

    A cleaned name is null when the name is null or ''; '0' becomes ''.
    """
    return (joined.where(F.col("product_name_th").isNotNull())
            .select("search_term", F.col("product_id").cast("string").alias("product_id"),
                    "product_name_en", "product_name_th", "shop_name",
                    clean_text(absent_to_null("product_name_th")).alias("c_product_name_th"),
                    clean_text(absent_to_null("product_name_en")).alias("c_product_name_en")))


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """Rows equal in every column, shop included, kept once."""
    return interactions.select(*INTERACTION_COLUMNS).distinct()


def interactions_from_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The distinct interactions that judgments come from, without cleaned names.

    Cleaned names follow from the raw ones, so leaving them out merges no rows.
    """
    joined = join_search_log(log, catalog).where(F.col("product_name_th").isNotNull())
    return joined.withColumn("product_id", F.col("product_id").cast("string")).distinct()


def implication_flags(interactions: DataFrame) -> DataFrame:
    """Flag interactions whose term occurs literally in the Thai name."""
    return interactions.select(
        "search_term", "product_id", "product_name_th", "shop_name",
        implication_flag("search_term", "product_name_th").alias("implication_flag"))


def shop_search_flags(interactions: DataFrame) -> DataFrame:
    """Flag interactions where the term equals the shop name (nulls equal)."""
    return interactions.select(
        "search_term", "product_id", "shop_name",
        equal_flag("search_term", "shop_name").alias("search_shop_flag"))


def count_shop_searches(flags: DataFrame) -> DataFrame:
    """Sum of the shop-search flag; 0 when there are no rows."""
    return flags.agg(F.coalesce(F.sum("search_shop_flag"), F.lit(0))
                     .cast("bigint").alias("n"))


def relevance_sets(interactions: DataFrame, min_count: int = 10) -> DataFrame:
    """Per raw search term: opened products and the interaction count.

    ``count`` counts interaction rows, not distinct products, so a product
    logged under ten shop names passes.  Null terms are left out.
    """
    return (interactions.where(F.col("search_term").isNotNull())
            .groupBy("search_term")
            .agg(F.sort_array(F.collect_set(F.col("product_id").cast("bigint")))
                 .alias("product_ids"),
                 F.count(F.lit(1)).alias("count"))
            .where(F.col("count") >= min_count))


def build_qrels(sets: DataFrame) -> DataFrame:
    """Number the judged terms 0.. in code-point order: ``(qid, text, n_relevant)``
    plus the ``product_ids`` array of each term's judgments."""
    return (dense_index(sets, ["search_term"], "qid")
            .select("qid", F.col("search_term").alias("text"),
                    F.size("product_ids").cast("bigint").alias("n_relevant"),
                    "product_ids", "count"))


def judgments(qrels: DataFrame) -> DataFrame:
    """One ``(qid, cid)`` row per judged product; ``cid`` is the id as text."""
    return qrels.select("qid", F.explode("product_ids").alias("_pid")).select(
        "qid", F.col("_pid").cast("string").alias("cid"))


def build_eval_set(qrels: DataFrame) -> DataFrame:
    """One row per kept term and judged product: ``qid, search_term, cid, count``."""
    return qrels.select("qid", F.col("text").alias("search_term"),
                        F.explode("product_ids").alias("_pid"), "count").select(
        "qid", "search_term", F.col("_pid").cast("string").alias("cid"), "count")


def assign_query_ids(log: DataFrame) -> DataFrame:
    """Dense ids 0.. over the distinct non-null search terms, in code-point order."""
    terms = log.where(F.col("search_term").isNotNull()).select("search_term").distinct()
    return dense_index(terms, ["search_term"], "qid").select("search_term", "qid")
