"""Offline evaluation from the search log: judgments, searches and metrics.

Judged queries are the raw search terms logged at least ten times; the
products they led to are the relevant ones.  Queries are searched once at
the deepest cut any metric needs (MAP@100) and every metric reads that one
hit table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.operators.catalog import eligible_products, name_corpus
from khonha.operators.encoder_search import search_with_encoders
from khonha.operators.encoders import Encoder, HashingEncoder
from khonha.operators.evaluation import mean_metrics, per_query_metrics
from khonha.operators.logs import (
    assign_query_ids, build_qrels, interactions_from_log, judgments, relevance_sets,
)
from khonha.operators.runs import METRICS, merge_runs, save_run
from khonha.operators.search import semantic_search
from khonha.plans.search_report import corpus_for, fold_report
from khonha.sources.files import read_labelled_csv


@dataclass
class EvalSet:
    """Everything one evaluation needs, derived lazily from log and catalog."""

    interactions: DataFrame
    qrels: DataFrame        # qid, text, n_relevant, product_ids, count
    judgments: DataFrame    # qid, cid (product id as text)
    eligible: DataFrame

    def queries(self) -> DataFrame:
        return self.qrels.select("qid", "text")


def build_eval(log: DataFrame, catalog: DataFrame, min_count: int = 10) -> EvalSet:
    interactions = interactions_from_log(log, catalog)
    qrels = build_qrels(relevance_sets(interactions, min_count))
    return EvalSet(interactions, qrels, judgments(qrels), eligible_products(catalog))


def eval_hits(ev: EvalSet, encoder: Encoder | None = None, k: int = 100,
              input_type: str = "name") -> DataFrame:
    """Hits of every judged term against the sellable corpus, ``(qid, rank, cid, score)``."""
    return semantic_search(ev.queries(), corpus_for(ev.eligible, input_type),
                           encoder, k, dedupe=False)


def evaluate(ev: EvalSet, encoder: Encoder | None = None, input_type: str = "name",
             ks: Sequence[int] = (10,), map_k: int = 100,
             ap_divide_by: str = "min_k_r") -> DataFrame:
    """Per-query metrics of one encoder on one corpus type."""
    hits = eval_hits(ev, encoder, max(list(ks) + [map_k]), input_type)
    return per_query_metrics(hits, ev.qrels, ev.judgments, ks, map_k, ap_divide_by)


def evaluate_encoders(ev: EvalSet, encoders: Mapping[str, Encoder],
                      input_types: Sequence[str] = ("name", "name_desc"),
                      ks: Sequence[int] = (10,), map_k: int = 100) -> DataFrame:
    """Per-query metrics of every encoder on every corpus type.

    Adds ``encoder`` and ``input_type`` to the columns of :func:`evaluate`.
    Each corpus is searched once for all encoders; their queries and judgments
    are told apart by query ids of their own.
    """
    names, n = F.array(*map(F.lit, encoders)), len(encoders)

    def copies(rows: DataFrame) -> DataFrame:
        numbers = F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        return rows.withColumn("encoder", numbers).withColumn(
            "qid", F.col("qid") * n + F.col("encoder"))

    def one(input_type: str) -> DataFrame:
        hits = search_with_encoders(ev.queries(), corpus_for(ev.eligible, input_type), encoders,
                                    max([*ks, map_k]))
        return per_query_metrics(hits.withColumn("qid", F.col("qid") * n + F.col("encoder")),
                                 copies(ev.qrels), copies(ev.judgments), ks, map_k).withColumns({
            "encoder": names[(F.col("qid") % n).cast("int")], "qid": F.expr(f"qid div {n}"),
            "input_type": F.lit(input_type)})
    return reduce(DataFrame.unionByName, map(one, input_types))


def compare_encoders(ev: EvalSet, encoders: Mapping[str, Encoder],
                     input_types: Sequence[str] = ("name", "name_desc"),
                     ks: Sequence[int] = (10,), map_k: int = 100) -> DataFrame:
    """A leaderboard: mean metrics per encoder and corpus type, one row each."""
    scored = evaluate_encoders(ev, encoders, input_types, ks, map_k)
    return scored.groupBy(F.col("encoder").alias("model"), "input_type").agg(
        *[F.avg(f"`{c}`").alias(c) for c in scored.columns if c.startswith("cos_sim-")])


def compare_by_language(ev: EvalSet, encoders: Mapping[str, Encoder],
                        input_types: Sequence[str] = ("name", "name_desc")) -> DataFrame:
    """Mean metrics per encoder, corpus type and validation language.

    'TH+EN' holds every query and 'EN' those with Latin letters and no Thai.
    Both search the whole corpus, so a query is scored once for both.
    """
    english = F.col("text").rlike("[A-Za-z]") & ~F.col("text").rlike(r"[\u0E00-\u0E7F]")
    queries = ev.qrels.select("qid", F.explode(F.when(english, F.array(F.lit("TH+EN"), F.lit("EN")))
                                               .otherwise(F.array(F.lit("TH+EN"))))
                              .alias("validation_language"))
    scored = evaluate_encoders(ev, encoders, input_types)
    return scored.join(queries, "qid").groupBy("encoder", "input_type", "validation_language").agg(
        F.count("qid").alias("queries"),
        *[F.avg(f"`cos_sim-{m}`").alias(c) for c, m in METRICS.items()])


def publish_runs(ev: EvalSet, encoder: Encoder, label: str, folder: str,
                 input_types: Sequence[str] = ("name", "name_desc")) -> DataFrame:
    """Evaluate ``encoder`` per corpus type, save the runs and read them back.

    Each run becomes ``{folder}/{input_type}/{label}.csv``.  Returns the long
    cells of all runs in those folders, as :func:`merge_runs` gives them.
    """
    spark = ev.eligible.sparkSession
    for t in input_types:
        save_run(mean_metrics(evaluate(ev, encoder, t, (1, 3, 5, 10))), f"{folder}/{t}", label)
    files = {t: spark.read.format("binaryFile").load(f"{folder}/{t}") for t in input_types}
    return merge_runs({t: read_labelled_csv(f.withColumn("path", F.concat(
        F.lit("/"), F.substring_index("path", "/", -1))), "/") for t, f in files.items()})


def daily_hit_rate(log: DataFrame, eligible: DataFrame, encoder: Encoder | None = None,
                   k: int = 10, time_zone: str = "Asia/Bangkok") -> DataFrame:
    """Per local day, how often the opened product is among the ``k`` found for the term.

    Log rows equal in every column are one search.  A search without a known
    product id misses.  Returns day, searches, hits, hit_rate and mrr.
    """
    day = F.to_date(F.convert_timezone(None, F.lit(time_zone), F.col("event_time")))
    opened = F.when(F.col("menu_id").rlike("^[0-9]+$"), F.col("menu_id").try_cast("bigint"))
    # Equal searches of a day are counted first, so a hot term stays small.
    searches = log.where(F.col("search_term").isNotNull()).distinct().groupBy(
        day.alias("day"), "search_term", opened.alias("cid")).agg(F.count(F.lit(1)).alias("n"))
    terms = assign_query_ids(log)
    hits = semantic_search(terms.select("qid", F.col("search_term").alias("text")),
                           name_corpus(eligible), encoder, k, dedupe=False)
    ranks = hits.join(terms, "qid").select("search_term", "cid", "rank")
    total, found = F.sum("n"), F.coalesce(F.sum(F.when(F.col("rank").isNotNull(), F.col("n"))),
                                          F.lit(0))
    return searches.join(ranks, ["search_term", "cid"], "left").groupBy("day").agg(
        total.alias("searches"), found.alias("hits"), (found / total).alias("hit_rate"),
        (F.coalesce(F.sum(F.col("n") / F.col("rank")), F.lit(0.0)) / total).alias("mrr"))


def reverse_eval(ev: EvalSet) -> EvalSet:
    """Swap roles: sellable products query for the judged search terms.

    The judgments are inverted too, so a product's relevant terms are the
    terms that led to it.
    """
    products = name_corpus(ev.eligible).select(
        F.col("product_id").alias("qid"), "text")
    inverted = ev.judgments.select(F.col("cid").cast("bigint").alias("qid"),
                                   F.col("qid").cast("string").alias("cid"))
    inverted = inverted.join(products.select("qid"), "qid", "left_semi")
    counts = inverted.groupBy("qid").agg(F.count(F.lit(1)).alias("n_relevant"))
    qrels = products.join(counts, "qid").select(
        "qid", "text", "n_relevant",
        F.array().cast("array<bigint>").alias("product_ids"), F.lit(0).alias("count"))
    corpus = ev.qrels.select(F.col("qid").alias("product_id"), "text")
    return EvalSet(ev.interactions, qrels, inverted, corpus)


def evaluate_reverse(ev: EvalSet, encoder: Encoder | None = None, k: int = 10,
                     map_k: int = 100) -> DataFrame:
    """Per-product metrics of retrieving search terms from product names."""
    rev = reverse_eval(ev)
    hits = semantic_search(rev.queries(), rev.eligible, encoder or HashingEncoder(),
                           max(k, map_k), dedupe=False)
    return per_query_metrics(hits, rev.qrels, rev.judgments, (k,), map_k)


def log_search_report(ev: EvalSet, encoder: Encoder | None = None, k: int = 10) -> DataFrame:
    """Report rows for the judged terms with the products users chose beside them."""
    hits = eval_hits(ev, encoder, k, "name")
    report = fold_report(ev.queries(), hits, ev.eligible)
    logged = ev.qrels.select("qid", F.col("product_ids").alias("logged_ids"))
    return (report.join(logged, "qid")
            .select("qid", F.col("text").alias("search_term"), "corpus_ids", "scores",
                    "product_name_ths", "merchant_ids", "logged_ids",
                    F.size(F.filter("corpus_ids", lambda c: F.array_contains(
                        F.col("logged_ids"), c))).cast("int").alias("hits_relevant")))


def attach_logged_choice(ev: EvalSet, report: DataFrame) -> DataFrame:
    """Each judged interaction beside the retrieved list of its term.

    The per-term table has one row per judged term; adaptive execution
    broadcasts it when small and splits a hot term's partition otherwise.
    """
    lists = report.select("qid", F.col("search_term").alias("_term"), "corpus_ids")
    rows = ev.interactions.select("search_term", "product_id", "shop_name")
    return (rows.join(lists, rows["search_term"] == lists["_term"], "inner")
            .select("qid", "search_term", "product_id", "shop_name", "corpus_ids",
                    F.array_contains("corpus_ids", F.col("product_id").cast("bigint"))
                    .alias("in_top")))


def unreachable_judgments(ev: EvalSet) -> DataFrame:
    """Per judged query: judged products and those missing from the name corpus."""
    corpus_ids = name_corpus(ev.eligible).select(
        F.col("product_id").cast("string").alias("cid"), F.lit(1).alias("_in"))
    j = ev.judgments.join(corpus_ids, "cid", "left")
    return j.groupBy("qid").agg(
        F.count(F.lit(1)).alias("n_relevant"),
        F.count(F.when(F.col("_in").isNull(), 1)).alias("n_unreachable"))
