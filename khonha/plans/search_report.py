"""The batch search report: for every keyword, the best sellable products.

One lazy plan: keyword numbering, the sellable catalog, the corpus, query
and corpus vectors, blocked exact top-k, the catalog lookup of each hit and
the fold into aligned lists.  No table passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.operators.catalog import eligible_products, name_corpus, prompt_corpus
from khonha.operators.encoders import Encoder
from khonha.operators.keywords import keyword_queries, merge_keywords
from khonha.operators.search import collect_results, enrich_hits, semantic_search
from khonha.sources.sinks import export_report, save_table

REPORT_COLUMNS = ["index", "keyword", "corpus_ids", "scores", "product_name_ths",
                  "merchant_ids"]


def corpus_for(eligible: DataFrame, input_type: str) -> DataFrame:
    """``(product_id, text)`` corpus: raw Thai names or cleaned prompts."""
    if input_type == "name":
        return name_corpus(eligible)
    if input_type == "name_desc":
        return prompt_corpus(eligible)
    raise ValueError(f"unknown input_type {input_type!r}")


def fold_report(queries: DataFrame, hits: DataFrame, eligible: DataFrame) -> DataFrame:
    """Queries ``(qid, text)`` with their hits folded into aligned lists.

    Every query keeps a row; a query without hits gets empty lists.
    """
    lists = collect_results(enrich_hits(hits, eligible))
    empty = {"corpus_ids": "array<bigint>", "scores": "array<double>",
             "product_name_ths": "array<string>", "merchant_ids": "array<bigint>"}
    joined = queries.join(lists, "qid", "left")
    return joined.select(
        "qid", "text",
        *[F.coalesce(F.col(c), F.array().cast(t)).alias(c) for c, t in empty.items()])


def search_report(keywords: DataFrame, catalog: DataFrame, encoder: Encoder | None = None,
                  k: int = 10, input_type: str = "name") -> DataFrame:
    """For each keyword row, the k best sellable products with scores and names.

    ``index`` numbers keyword rows from 0 in ``(source_no, row_no)`` order;
    rows with a null keyword get no report row.  Repeated keywords are
    separate queries.  ``input_type`` is ``'name'`` (raw Thai names) or
    ``'name_desc'`` (cleaned prompts); ``product_name_ths`` is always the raw
    Thai name.  Ties go to the smaller product id.
    """
    merged = merge_keywords(keywords)
    queries = keyword_queries(merged)
    eligible = eligible_products(catalog)
    hits = semantic_search(queries, corpus_for(eligible, input_type), encoder, k)
    report = fold_report(queries, hits, eligible)
    return report.select(F.col("qid").alias("index"), F.col("text").alias("keyword"),
                         "corpus_ids", "scores", "product_name_ths", "merchant_ids")


def run_search_report(keywords: DataFrame, catalog: DataFrame, table: str,
                      table_path: str | None = None, export_path: str | None = None,
                      encoder: Encoder | None = None, k: int = 10,
                      input_type: str = "name") -> DataFrame:
    """Build the report, overwrite ``table`` and optionally export it as CSV.

    The table carries an ``input_type`` column so name and prompt reports
    can share it; ``table_path`` stores it outside the warehouse folder.
    Returns the saved table.
    """
    report = search_report(keywords, catalog, encoder, k, input_type)
    save_table(report.withColumn("input_type", F.lit(input_type)), table, path=table_path)
    saved = keywords.sparkSession.table(table)
    if export_path:
        export_report(saved.drop("input_type"), export_path)
    return saved
