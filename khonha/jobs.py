"""Ready-to-run jobs: each reads the input tables from one folder and returns a result.

Every function takes ``(spark, folder)``, where ``folder`` holds the input
tables as ``{name}.parquet`` (``product_catalog``, ``search_history``,
``keyword_lists``, ``queue_messages``, ``embedding_requests``,
``product_vectors``, ``run_files``).  Jobs that write tables, exports or
stream sinks put them in a fresh folder beneath the session's checkpoint
folder (``spark.checkpoint.dir``), which a cluster shares across executors.

Run one from the command line with ``python -m khonha JOB FOLDER``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from khonha.operators import approx as approx_ops
from khonha.operators import catalog as cat
from khonha.operators import keywords as kw
from khonha.operators import logs
from khonha.operators import projection as proj
from khonha.operators import runs as run_ops
from khonha.operators import search as search_ops
from khonha.operators import training as train
from khonha.operators import vector_store as vs
from khonha.operators.batch_training import fit_on_batches
from khonha.operators.batches import assign_batches
from khonha.operators.encoders import (
    HashingEncoder, ProjectedEncoder, load_encoder, save_encoder,
)
from khonha.operators.related_terms import related_terms
from khonha.operators.unopened_hits import unopened_hits
from khonha.operators.evaluation import mean_metrics, per_query_metrics
from khonha.plans import evaluation as ev_plan
from khonha.plans import search_report as report_plan
from khonha.plans import streams
from khonha.session import reliable_checkpoint, scratch_path
from khonha.sources import files as file_ops
from khonha.sources.sinks import export_report, read_exported_csv, save_table
from khonha.sources.tables import scan_table
from khonha.sources.versions import VersionedTable
from khonha.streaming import queue as q_ops
from khonha.streaming.changing_catalog import drain_dated_search
from khonha.streaming.name_vectors import maintain_name_vectors
from khonha.streaming.requests import embed_requests

log = logging.getLogger("khonha.jobs")

EVAL_FOLDERS = {"name": "/runs/eval_10/", "name_desc": "/runs/eval_10_desc/"}
SEED = 42


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, folder, name)


def _glob(folder: str, name: str) -> str:
    # A one-character class turns the file path into a glob, which file
    # streams accept where they reject a plain file.
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _eval(spark: SparkSession, folder: str) -> ev_plan.EvalSet:
    return ev_plan.build_eval(_t(spark, folder, "search_history"),
                              _t(spark, folder, "product_catalog"))


def _eligible(spark, folder):
    return cat.eligible_products(_t(spark, folder, "product_catalog"))


# ---- catalog -------------------------------------------------------------

def eligible_products(spark: SparkSession, folder: str) -> DataFrame:
    return _eligible(spark, folder)


def distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    return cat.distinct_products(_t(spark, folder, "product_catalog"))


def build_corpus_names(spark: SparkSession, folder: str) -> DataFrame:
    return cat.build_corpus(_eligible(spark, folder), "name")


def build_corpus_prompts(spark: SparkSession, folder: str) -> DataFrame:
    return cat.build_corpus(_eligible(spark, folder), "name_desc")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    from khonha.functions.text import clean_text as clean
    names = (_t(spark, folder, "product_catalog").select(F.col("product_name_th").alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    return names.select("name", clean("name").alias("cleaned"))


def product_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return cat.product_prompts(_t(spark, folder, "product_catalog"))


def embed_column(spark: SparkSession, folder: str) -> DataFrame:
    texts = (_t(spark, folder, "product_catalog").select(F.col("product_name_th").alias("text"))
             .where(F.col("text").isNotNull()).distinct())
    return texts.select("text", HashingEncoder().vector(F.col("text")).alias("vector"))


def backfill_name_vectors(spark: SparkSession, folder: str) -> DataFrame:
    vectors = cat.backfill_name_vectors(_t(spark, folder, "product_catalog"))
    path = scratch_path(spark, "name-vectors")
    save_table(vectors, "product_name_vectors", bucket_by="product_id", path=path)
    return spark.table("product_name_vectors")


# ---- search log ----------------------------------------------------------

def join_search_log(spark: SparkSession, folder: str) -> DataFrame:
    return logs.join_search_log(_t(spark, folder, "search_history"),
                                _t(spark, folder, "product_catalog"))


def clean_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return logs.clean_interactions(join_search_log(spark, folder))


def distinct_interactions(spark: SparkSession, folder: str) -> DataFrame:
    return logs.distinct_interactions(clean_interactions(spark, folder))


def implication_flags(spark: SparkSession, folder: str) -> DataFrame:
    return logs.implication_flags(distinct_interactions(spark, folder))


def shop_search_flags(spark: SparkSession, folder: str) -> DataFrame:
    return logs.shop_search_flags(distinct_interactions(spark, folder))


def count_shop_searches(spark: SparkSession, folder: str) -> DataFrame:
    return logs.count_shop_searches(shop_search_flags(spark, folder))


def relevance_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Products opened per frequent search term; logs how many terms were kept.

    The number is counted while the result is written, not by a second run.
    """
    sets = logs.relevance_sets(logs.interactions_from_log(
        _t(spark, folder, "search_history"), _t(spark, folder, "product_catalog")))
    kept, path = Observation("relevance sets"), scratch_path(spark, "relevance-sets")
    sets.observe(kept, F.count(F.lit(1)).alias("terms")).write.parquet(path)
    log.info("search terms kept: %d", kept.get["terms"])
    return spark.read.schema(sets.schema).parquet(path)


def related_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Search terms that lead to the same products, to extend the keyword sheets."""
    return related_terms(logs.interactions_from_log(
        _t(spark, folder, "search_history"), _t(spark, folder, "product_catalog")))


def assign_query_ids(spark: SparkSession, folder: str) -> DataFrame:
    return logs.assign_query_ids(_t(spark, folder, "search_history"))


def build_qrels(spark: SparkSession, folder: str) -> DataFrame:
    return _eval(spark, folder).qrels.select("qid", "text", "n_relevant")


def build_eval_set(spark: SparkSession, folder: str) -> DataFrame:
    """Judged queries and judgments; writes both tables and logs the term count."""
    ev = _eval(spark, folder)
    root = scratch_path(spark, "eval-set")
    save_table(ev.queries(), "eval_queries", path=f"{root}/queries")
    save_table(ev.judgments, "eval_judgments", path=f"{root}/judgments")
    log.info("evaluation terms kept: %d", spark.table("eval_queries").count())
    return logs.build_eval_set(ev.qrels)


def unreachable_judgments(spark: SparkSession, folder: str) -> DataFrame:
    return ev_plan.unreachable_judgments(_eval(spark, folder))


# ---- keywords and keyword search ----------------------------------------

def merge_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.merge_keywords(_t(spark, folder, "keyword_lists"))


def count_distinct_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return kw.count_distinct_keywords(_t(spark, folder, "keyword_lists"))


def _keyword_hits(spark, folder):
    merged = merge_keywords(spark, folder)
    eligible = _eligible(spark, folder)
    hits = search_ops.semantic_search(kw.keyword_queries(merged), cat.name_corpus(eligible))
    return merged, eligible, hits


def semantic_search(spark: SparkSession, folder: str) -> DataFrame:
    return _keyword_hits(spark, folder)[2]


def enrich_hits(spark: SparkSession, folder: str) -> DataFrame:
    _, eligible, hits = _keyword_hits(spark, folder)
    return search_ops.enrich_hits(hits, eligible)


def attach_queries(spark: SparkSession, folder: str) -> DataFrame:
    merged, _, hits = _keyword_hits(spark, folder)
    return search_ops.attach_queries(hits, merged)


def collect_results(spark: SparkSession, folder: str) -> DataFrame:
    return search_ops.collect_results(enrich_hits(spark, folder))


def _report(spark, folder, input_type, export: bool) -> DataFrame:
    root = scratch_path(spark, f"search-report-{input_type}")
    table = "search_report" if input_type == "name" else "search_report_name_desc"
    saved = report_plan.run_search_report(
        _t(spark, folder, "keyword_lists"), _t(spark, folder, "product_catalog"),
        table, f"{root}/table", f"{root}/export" if export else None, input_type=input_type)
    return saved.select(*report_plan.REPORT_COLUMNS)


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report; overwrites the report table and exports it as CSV."""
    return _report(spark, folder, "name", True)


def search_report_prompt(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, "name_desc", False)


def search_report_projected(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword search report with the learned projection on both sides.

    Fits the projection on the training triplets (checkpointed in the shared
    folder), then runs the name report plan with keywords and product names
    embedded by the hashing encoder followed by the fitted map.  Only the
    small fitted matrix reaches the driver; the search itself is the same
    distributed top-k as the plain report.  Overwrites its own table.
    """
    encoder = _fitted_projection(spark, folder)
    saved = report_plan.run_search_report(
        _t(spark, folder, "keyword_lists"), _t(spark, folder, "product_catalog"),
        "search_report_projected", f"{scratch_path(spark, 'search-report-projected')}/table",
        encoder=encoder, input_type="name")
    return saved.select(*report_plan.REPORT_COLUMNS)


def export_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report as CSV (twice, the second overwriting) and read it back."""
    report = report_plan.search_report(_t(spark, folder, "keyword_lists"),
                                       _t(spark, folder, "product_catalog"))
    path = f"{scratch_path(spark, 'report-export')}/csv"
    export_report(report, path)
    export_report(report, path)
    return read_exported_csv(spark, path, [
        ("index", "bigint"), ("keyword", "string"), ("corpus_ids", "string"),
        ("scores", "string"), ("product_name_ths", "string"), ("merchant_ids", "string")])


# ---- evaluation ----------------------------------------------------------

def _metrics(spark, folder) -> DataFrame:
    ev = _eval(spark, folder)
    return ev_plan.evaluate(ev, HashingEncoder(), "name", (10,), 100)


def _metric(spark, folder, column) -> DataFrame:
    return _metrics(spark, folder).select("qid", F.col(f"`{column}`").alias("value"))


def accuracy_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-Accuracy@10")


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-Precision@10")


def recall_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-Recall@10")


def mrr_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-MRR@10")


def ndcg_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-NDCG@10")


def map_at_k(spark: SparkSession, folder: str) -> DataFrame:
    return _metric(spark, folder, "cos_sim-MAP@100")


def retrieval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard of mean metrics: hashing encoders of 64 and 128 buckets on
    names and on prompts, one row per encoder and corpus type."""
    ev = _eval(spark, folder)
    return ev_plan.compare_encoders(ev, {"hashing-trigram-64": HashingEncoder(64),
                                         "hashing-trigram-128": HashingEncoder(128)})


def evaluate_reverse(spark: SparkSession, folder: str) -> DataFrame:
    return ev_plan.evaluate_reverse(_eval(spark, folder))


def log_search_report(spark: SparkSession, folder: str) -> DataFrame:
    return ev_plan.log_search_report(_eval(spark, folder))


def attach_logged_choice(spark: SparkSession, folder: str) -> DataFrame:
    ev = _eval(spark, folder)
    return ev_plan.attach_logged_choice(ev, ev_plan.log_search_report(ev))


def compare_encoders_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Mean metrics of two hashing encoders per corpus type and query language."""
    return ev_plan.compare_by_language(_eval(spark, folder), {
        "hashing-64": HashingEncoder(64), "hashing-128": HashingEncoder(128)})


def daily_search_hit_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Search quality in production: per day, how often search finds the opened product."""
    return ev_plan.daily_hit_rate(_t(spark, folder, "search_history"), _eligible(spark, folder))


# ---- runs ----------------------------------------------------------------

def _files(spark, folder):
    return _t(spark, folder, "run_files")


def read_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    return file_ops.read_labelled_csv(_files(spark, folder), EVAL_FOLDERS["name"])


def merge_runs(spark: SparkSession, folder: str) -> DataFrame:
    return run_ops.runs_from_folders(_files(spark, folder), EVAL_FOLDERS)


def leaderboard_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the saved runs by Accuracy@10 and export every metric column as CSV."""
    cells = merge_runs(spark, folder)
    board = run_ops.leaderboard(cells, with_row=True)
    ranked = board.select("index", *run_ops.RUN_KEYS).join(
        run_ops.wide_runs(cells), run_ops.RUN_KEYS)
    export_report(ranked, f"{scratch_path(spark, 'leaderboard')}/csv")
    return board.drop("row_no")


def publish_runs_to_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the default encoder, save its runs and rank them among all saved runs."""
    new = ev_plan.publish_runs(_eval(spark, folder), HashingEncoder(), "hashing-64",
                               scratch_path(spark, "runs"))
    return run_ops.metric_leaderboard(merge_runs(spark, folder).unionByName(new))


def rank_runs(spark: SparkSession, folder: str) -> DataFrame:
    return run_ops.rank_runs(merge_runs(spark, folder), "cos_sim-MRR@10")


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    return run_ops.best_run(run_ops.leaderboard(merge_runs(spark, folder)))


def filter_runs_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return run_ops.filter_runs(run_ops.leaderboard(merge_runs(spark, folder)), "mini")


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Config documents with their known fields; reasons for malformed files
    are written to a side table ``json_document_errors``."""
    docs = file_ops.read_json_documents(_files(spark, folder), "/configs/")
    save_table(docs.where(~F.col("valid")).select("path", "error"), "json_document_errors",
               path=scratch_path(spark, "json-errors"))
    return docs.select(
        "path", "valid",
        file_ops.json_field("document", "model_name", "string").alias("model_name"),
        file_ops.json_field("document", "batch_size", "integer").alias("batch_size"),
        file_ops.json_field("document", "lang", "string").alias("lang"))


# ---- vector store --------------------------------------------------------

def cosine_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return vs.store_top_k(_t(spark, folder, "product_vectors"))


def approx_top_k_products(spark: SparkSession, folder: str) -> DataFrame:
    usable = vs.usable_vectors(_t(spark, folder, "product_vectors"))
    queries = usable.where(F.col("lang") == "en").select(
        F.col("product_id").alias("query_id"), "vector")
    corpus = usable.where(F.col("lang") == "th").select(
        F.col("product_id").alias("cid"), "vector")
    return approx_ops.approx_top_k(queries, corpus, 10)


def name_vector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return vs.name_vector_agreement(_t(spark, folder, "product_vectors"))


def vector_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return vs.vector_coverage(_eligible(spark, folder), _t(spark, folder, "product_vectors"))


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_distinct_terms(_t(spark, folder, "search_history"))


def approx_frequent_terms(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ops.approx_frequent_terms(_t(spark, folder, "search_history"))


# ---- training ------------------------------------------------------------

def training_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return train.training_pairs(_t(spark, folder, "search_history"),
                                _t(spark, folder, "product_catalog"))


def anchor_groups(spark: SparkSession, folder: str) -> DataFrame:
    return train.anchor_groups(training_pairs(spark, folder))


def train_eval_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Anchors, evaluation terms and the strings that are both (exact match)."""
    anchors = anchor_groups(spark, folder).select(
        F.col("anchor").alias("s"), F.lit(1).alias("_a"), F.lit(0).alias("_e"))
    terms = build_qrels(spark, folder).select(
        F.col("text").alias("s"), F.lit(0).alias("_a"), F.lit(1).alias("_e"))
    per_string = (anchors.unionByName(terms).groupBy("s")
                  .agg(F.max("_a").alias("_a"), F.max("_e").alias("_e")))
    return per_string.agg(F.sum("_a").cast("bigint").alias("anchors"),
                          F.sum("_e").cast("bigint").alias("eval_terms"),
                          F.sum(F.col("_a") * F.col("_e")).cast("bigint").alias("shared"))


def sample_negatives(spark: SparkSession, folder: str) -> DataFrame:
    return train.sample_negatives(training_pairs(spark, folder), _eligible(spark, folder),
                                  SEED).drop("occurrence")


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Products that search ranks high for a training term although nobody opened them."""
    mined = unopened_hits(anchor_groups(spark, folder), cat.name_corpus(_eligible(spark, folder)))
    save_table(mined, "hard_negatives", path=scratch_path(spark, "hard-negatives"))
    return spark.table("hard_negatives")


def draw_balanced_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """One negative per training pair, using the whole sellable catalog evenly."""
    return train.draw_balanced_negatives(training_pairs(spark, folder), _eligible(spark, folder),
                                         SEED)


def build_training_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """The triplet table fine-tuning reads; written as a table first."""
    triplets = train.build_triplets(training_pairs(spark, folder), _eligible(spark, folder), SEED)
    save_table(triplets, "training_triplets", path=scratch_path(spark, "triplets"))
    return spark.table("training_triplets")


def assign_triplet_batches(spark: SparkSession, folder: str) -> DataFrame:
    triplets = train.build_triplets(training_pairs(spark, folder), _eligible(spark, folder), SEED)
    return assign_batches(triplets.select("anchor", "positive", "negative"), 32)


def triplet_loss(spark: SparkSession, folder: str) -> DataFrame:
    negatives = train.sample_negatives(training_pairs(spark, folder), _eligible(spark, folder),
                                       SEED)
    return train.triplet_loss(train.triplet_texts(negatives, _eligible(spark, folder)))


def _triplet_vectors(spark, folder):
    triplets = train.build_triplets(training_pairs(spark, folder), _eligible(spark, folder), SEED)
    return proj.triplet_blocks(triplets)


def _fitted_projection(spark, folder, steps: int = 20) -> ProjectedEncoder:
    result = proj.fit_projection(_triplet_vectors(spark, folder), steps=steps,
                                 checkpoint_dir=scratch_path(spark, "projection"))
    return ProjectedEncoder(HashingEncoder(), tuple(map(tuple, result.matrix.tolist())))


def fit_triplet_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the projection with checkpoints and return its loss log."""
    result = proj.fit_projection(_triplet_vectors(spark, folder), steps=20,
                                 checkpoint_dir=scratch_path(spark, "projection"))
    return proj.loss_log(spark, result)


def train_on_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Fine-tune the encoder on batches of triplets without repeated texts.

    One row per epoch from 0, before training: epoch, triplets, batches,
    mean_loss and map, of which row i is what value i of a vector adds.  The
    map after the last epoch is saved as an encoder.
    """
    triplets = reliable_checkpoint(train.build_triplets(
        training_pairs(spark, folder), _eligible(spark, folder), SEED)
        .where(F.col("negative").isNotNull()))
    root = scratch_path(spark, "batch-training")
    epochs = fit_on_batches(triplets, checkpoint_dir=f"{root}/checkpoints")
    save_encoder(spark, ProjectedEncoder(
        HashingEncoder(), tuple(map(tuple, epochs[-1].matrix.tolist())), "hashing-64-batches",
        unit=False), root)
    n = triplets.count()
    return spark.createDataFrame(
        [(e.number, n, e.batches, e.mean_loss, e.matrix.T.tolist()) for e in epochs],
        "epoch int, triplets long, batches long, mean_loss double, map array<array<double>>")


def release_trained_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear map, save it as a named encoder and embed the catalog with it.

    The catalog is embedded by the encoder read back from storage, into a
    table that names the encoder beside each product's vectors.
    """
    result = proj.fit_projection(_triplet_vectors(spark, folder), steps=20, lr=0.02, unit=False)
    root = scratch_path(spark, "released-encoder")
    save_encoder(spark, ProjectedEncoder(HashingEncoder(), tuple(map(tuple, result.best.tolist())),
                                         "hashing-64-triplets", unit=False), root)
    encoder = load_encoder(spark, root, "hashing-64-triplets")
    vectors = cat.backfill_name_vectors(_t(spark, folder, "product_catalog"), encoder)
    save_table(vectors.select("product_id", F.lit(encoder.name).alias("encoder"), "th_vector",
                              "en_vector"), "released_name_vectors", path=f"{root}-vectors")
    return spark.table("released_name_vectors")


def held_out_triplets(triplets: DataFrame, qrels: DataFrame) -> DataFrame:
    """Triplets whose anchor is not a judged evaluation term.

    Fitting on these keeps every evaluated term out of training, so metrics
    of a fitted encoder are measured on anchors it never saw.
    """
    judged = qrels.select(F.col("text").alias("anchor")).distinct()
    return triplets.join(judged, "anchor", "left_anti")


def _held_out_projection(spark, folder, ev: ev_plan.EvalSet) -> ProjectedEncoder:
    triplets = train.build_triplets(training_pairs(spark, folder), _eligible(spark, folder), SEED)
    result = proj.fit_projection(
        proj.triplet_blocks(held_out_triplets(triplets, ev.qrels)), steps=20,
        checkpoint_dir=scratch_path(spark, "projection"))
    return ProjectedEncoder(HashingEncoder(), tuple(map(tuple, result.matrix.tolist())))


def evaluate_projected_encoder(spark: SparkSession, folder: str) -> DataFrame:
    """Mean metrics before and after the learned projection on held-out anchors.

    The projection is fitted only on triplets whose anchor is not a judged
    term; both encoders are then scored on every judged term.
    """
    ev = _eval(spark, folder)
    encoders = {"hashing-trigram-64": HashingEncoder(),
                "hashing-trigram-64-projected": _held_out_projection(spark, folder, ev)}
    rows = []
    for name, enc in encoders.items():
        means = mean_metrics(per_query_metrics(
            ev_plan.eval_hits(ev, enc, 100), ev.qrels, ev.judgments))
        rows.append(means.withColumn("encoder", F.lit(name)))
    return rows[0].unionByName(rows[1])


def compare_encoders(spark: SparkSession, folder: str) -> DataFrame:
    """Model selection: mean metrics of several encoders on both corpus types.

    Hashing encoders of 64 and 128 buckets and the 64-bucket encoder under a
    projection fitted on held-out anchors, one row per encoder and corpus.
    """
    ev = _eval(spark, folder)
    return ev_plan.compare_encoders(ev, {
        "hashing-trigram-64": HashingEncoder(64),
        "hashing-trigram-128": HashingEncoder(128),
        "hashing-trigram-64-projected": _held_out_projection(spark, folder, ev)})


def fine_tune_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a fit, resume it from its checkpoint, compare with one straight run."""
    import numpy as np
    vecs = _triplet_vectors(spark, folder)
    ck = scratch_path(spark, "projection-resume")
    first = proj.fit_projection(vecs, steps=10, checkpoint_dir=ck, checkpoint_every=2,
                                stop_after=6)
    resumed = proj.fit_projection(vecs, steps=10, checkpoint_dir=ck, checkpoint_every=2)
    straight = proj.fit_projection(vecs, steps=10)
    diff = float(np.abs(resumed.matrix - straight.matrix).max())
    return spark.createDataFrame(
        [(len(first.log), resumed.resumed_from, len(resumed.log), diff)],
        "steps_before_stop int, resumed_from int, steps_after_resume int, "
        "max_abs_difference double")


# ---- queue and endpoint --------------------------------------------------

def parse_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = q_ops.normalise_ids(_t(spark, folder, "queue_messages"))
    return q_ops.parse_messages(msgs).select("message_id", "status", "n_products", "products")


def split_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = q_ops.normalise_ids(_t(spark, folder, "queue_messages"))
    _, rejected = q_ops.split_rejected(q_ops.parse_messages(msgs))
    path = scratch_path(spark, "rejected-messages")
    rejected.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def rejected_message_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How many messages each rejection reason discarded per day."""
    msgs = q_ops.normalise_ids(_t(spark, folder, "queue_messages"))
    parsed = q_ops.parse_messages(msgs).where(F.col("status") == "rejected")
    return q_ops.rejection_summary(parsed)


def embed_message_products(spark: SparkSession, folder: str) -> DataFrame:
    msgs = q_ops.normalise_ids(_t(spark, folder, "queue_messages"))
    accepted, _ = q_ops.split_rejected(q_ops.parse_messages(msgs))
    return q_ops.embed_message_products(accepted).select("message_id", "n_products", "vectors")


def read_queue_messages(spark: SparkSession, folder: str) -> DataFrame:
    return streams.copy_messages(spark, _glob(folder, "queue_messages"),
                                 scratch_path(spark, "queue-read"))


def queue_embedding_worker(spark: SparkSession, folder: str) -> DataFrame:
    replies, _ = streams.drain_queue(spark, _glob(folder, "queue_messages"),
                                     scratch_path(spark, "queue-worker"))
    return replies.select("message_id", "type", "data")


def write_queue_replies(spark: SparkSession, folder: str) -> DataFrame:
    replies, _ = streams.drain_queue(spark, _glob(folder, "queue_messages"),
                                     scratch_path(spark, "queue-replies"))
    return replies.select("message_id", "reply")


def maintain_vectors_from_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The current name vectors of every product that queue messages mention."""
    return maintain_name_vectors(spark, _glob(folder, "queue_messages"),
                                 scratch_path(spark, "queue-vectors"))


def embed_text_requests(spark: SparkSession, folder: str) -> DataFrame:
    return embed_requests(_t(spark, folder, "embedding_requests"))


def stream_text_requests(spark: SparkSession, folder: str) -> DataFrame:
    return streams.drain_requests(spark, _glob(folder, "embedding_requests"),
                                  scratch_path(spark, "request-stream"))


def stream_request_search(spark: SparkSession, folder: str) -> DataFrame:
    corpus = cat.name_corpus(_eligible(spark, folder))
    return streams.drain_request_search(spark, _glob(folder, "embedding_requests"), corpus,
                                        scratch_path(spark, "request-search"))


def search_changing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each request from the catalog as it stood when the request came."""
    root = scratch_path(spark, "changing-catalog")
    catalog = VersionedTable(spark, f"{root}/catalog")
    catalog.publish(_t(spark, folder, "product_catalog"))
    return drain_dated_search(spark, _glob(folder, "embedding_requests"), catalog, root)
