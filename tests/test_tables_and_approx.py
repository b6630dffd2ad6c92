"""Dense numbering, catalog selection on odd rows, and approximate operators' bounds."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators.catalog import eligible_products
from khonha.operators.numbering import dense_index
from khonha.sources.tables import scan_table


def test_dense_index_is_gap_free_and_ordered(spark):
    df = spark.createDataFrame([(f"t{i % 37}", i) for i in range(500)], "term string, n int")
    for parts in (1, 5):
        ids = dense_index(df.repartition(7), ["term", "n"], "qid", partitions=parts).collect()
        assert sorted(r.qid for r in ids) == list(range(500))
        ordered = [(r.term, r.n) for r in sorted(ids, key=lambda r: r.qid)]
        assert ordered == sorted(ordered)


def test_eligible_uses_latest_qualifying_row(spark):
    rows = [
        (1, 9, "en", "old", None, None, "p.jpg", 10.0, "2024-01-01 00:00:00"),
        (1, 9, "en", "new", None, None, None, 10.0, "2024-02-01 00:00:00"),
        (2, 9, "en", "x", None, None, "p.jpg", 0.0, "2024-01-01 00:00:00"),
        (3, 9, "en", "y", None, None, "p.jpg", None, "2024-01-01 00:00:00"),
        (4, 9, "en", "z", None, None, "p.jpg", -1.0, "2024-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "product_id bigint, merchant_id bigint, product_name_en string, "
                                     "product_name_th string, product_description_th string, "
                                     "product_description_en string, product_photo string, "
                                     "product_price double, updated_at string") \
        .withColumn("updated_at", F.to_timestamp("updated_at"))
    got = [(r.product_id, r.product_name_th) for r in eligible_products(df).collect()]
    assert got == [(1, "old")]


def test_jobs_run_on_odd_tables(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables beside the scale folders")
    for job in (jobs.search_report, jobs.build_eval_set, jobs.cosine_top_k,
                jobs.parse_queue_messages, jobs.leaderboard_from_files):
        job(spark, odd).collect()


def test_approx_frequent_terms_bounds(spark, sf001):
    log = scan_table(spark, sf001, "search_history")
    n = log.count()
    exact = Counter(r.search_term for r in log.select("search_term").collect()
                    if r.search_term is not None)
    got = {r.search_term: r.est_count for r in jobs.approx_frequent_terms(spark, sf001).collect()}
    for term, c in exact.items():
        if c >= 0.01 * n:
            assert term in got
        if c < 0.005 * n:
            assert term not in got
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * n


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    log = scan_table(spark, sf001, "search_history")
    exact = log.where(F.col("search_term").isNotNull()).select("search_term").distinct().count()
    row = jobs.approx_distinct_terms(spark, sf001).first()
    assert abs(row.n_terms - exact) <= 0.05 * exact
    assert row.n_rows == log.count()


def test_approx_top_k_recall(spark, sf001):
    exact = Counter()
    for r in jobs.cosine_top_k(spark, sf001).collect():
        exact[r.query_id] += 0
        exact[(r.query_id, r.cid)] = 1
    approx = {(r.query_id, r.cid) for r in jobs.approx_top_k_products(spark, sf001).collect()}
    pairs = [k for k in exact if isinstance(k, tuple)]
    assert sum(1 for p in pairs if p in approx) >= 0.9 * len(pairs)


def test_screened_path_recall_and_exact_scores(spark, sf001):
    from khonha.operators.approx import approx_top_k
    from khonha.operators.vector_store import usable_vectors

    usable = usable_vectors(scan_table(spark, sf001, "product_vectors"))
    queries = usable.where(F.col("lang") == "en").select(
        F.col("product_id").alias("query_id"), "vector")
    corpus = usable.where(F.col("lang") == "th").select(F.col("product_id").alias("cid"), "vector")
    exact = {(r.query_id, r.cid): r.score for r in jobs.cosine_top_k(spark, sf001).collect()}
    screened = approx_top_k(queries, corpus, 10).collect()
    got = {(r.query_id, r.cid): r.score for r in screened}
    assert sum(1 for p in exact if p in got) >= 0.9 * len(exact)
    for p, score in got.items():
        if p in exact:
            assert abs(score - exact[p]) <= 1e-6 * max(1.0, abs(exact[p]))


def test_screening_a_large_block_needs_little_memory():
    from khonha.operators.approx import _screen_kernel

    rng = np.random.default_rng(2)
    schema = pa.schema([("query_id", pa.int64()), ("cid", pa.int64()), ("approx", pa.float64())])

    def block(key, n):
        return pa.table({key: np.arange(n), "codes": list(rng.integers(-9, 9, (n, 4), np.int8))})
    left, right = block("query_id", 3000), block("cid", 20_000)
    tracemalloc.start()
    try:
        found = _screen_kernel(5, "query_id", "cid", schema)(left, right)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.num_rows == 15_000 and peak < 100e6  # all scores at once take 240 MB
