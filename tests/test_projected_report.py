"""The keyword search report under a learned projection of the hashing encoder."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators.catalog import eligible_products, name_corpus
from khonha.operators.encoders import HashingEncoder, ProjectedEncoder
from khonha.operators.keywords import keyword_queries, merge_keywords
from khonha.plans.search_report import search_report
from khonha.sources.tables import scan_table


def _cosines(q, c):
    qn = np.linalg.norm(q, axis=1, keepdims=True)
    cn = np.linalg.norm(c, axis=1, keepdims=True)
    den = qn * cn.T
    dots = q @ c.T
    return np.where(den == 0, 0.0, dots / np.where(den == 0, 1.0, den))


def test_projected_report_matches_brute_force(spark, sf0001):
    rng = np.random.default_rng(7)
    matrix = tuple(map(tuple, rng.normal(size=(16, 64)).tolist()))
    encoder = ProjectedEncoder(HashingEncoder(), matrix)
    keywords = scan_table(spark, sf0001, "keyword_lists")
    catalog = scan_table(spark, sf0001, "product_catalog")
    report = {r["index"]: r for r in search_report(keywords, catalog, encoder).collect()}

    queries = keyword_queries(merge_keywords(keywords)).select(
        "qid", encoder.vector(F.col("text")).alias("v")).collect()
    corpus = name_corpus(eligible_products(catalog)).select(
        "product_id", encoder.vector(F.col("text")).alias("v")).collect()
    ids = np.array([r.product_id for r in corpus])
    c = np.array([r.v for r in corpus], dtype=np.float64)
    q = np.array([r.v for r in queries], dtype=np.float64)
    scores = _cosines(q, c)

    assert set(report) == {r.qid for r in queries}
    k = min(10, len(ids))
    for row, qv in zip(queries, scores):
        got = report[row.qid]
        best = np.sort(qv)[::-1][:k]
        assert len(got["corpus_ids"]) == k
        np.testing.assert_allclose(got["scores"], best, atol=1e-5)
        by_id = dict(zip(ids.tolist(), qv.tolist()))
        for cid, score in zip(got["corpus_ids"], got["scores"]):
            assert abs(by_id[cid] - score) < 1e-5
        assert len(set(got["corpus_ids"])) == k


def test_projected_report_job(spark, sf0001):
    projected = jobs.search_report_projected(spark, sf0001).collect()
    plain = jobs.search_report(spark, sf0001).collect()
    assert sorted(r["index"] for r in projected) == sorted(r["index"] for r in plain)
    for r in projected:
        assert len(r["corpus_ids"]) <= 10
        assert len(r["corpus_ids"]) == len(r["scores"]) == len(r["merchant_ids"])
        assert list(r["scores"]) == sorted(r["scores"], reverse=True)


def test_held_out_triplets_drop_judged_anchors(spark):
    triplets = spark.createDataFrame(
        [("a", "p", "n"), ("b", "p", "n"), (None, "p", "n"), ("a", "q", "m"), ("b", "p", "n")],
        "anchor string, positive string, negative string")
    qrels = spark.createDataFrame([(1, "a"), (2, "a"), (3, "c")], "qid bigint, text string")
    rows = jobs.held_out_triplets(triplets, qrels).collect()
    assert sorted(tuple(r) for r in rows if r.anchor) == [("b", "p", "n"), ("b", "p", "n")]
    assert sum(1 for r in rows if r.anchor is None) == 1


def test_compare_encoders_board(spark, sf001):
    board = jobs.compare_encoders(spark, sf001)
    rows = {(r.model, r.input_type): r.asDict() for r in board.collect()}
    models = ("hashing-trigram-64", "hashing-trigram-128", "hashing-trigram-64-projected")
    assert set(rows) == {(m, t) for m in models for t in ("name", "name_desc")}
    for r in rows.values():
        for k, v in r.items():
            if k.startswith("cos_sim-"):
                assert 0.0 <= v <= 1.0 + 1e-12
    plain = {(r.model, r.input_type): r.asDict() for r in jobs.retrieval_metrics(spark, sf001).collect()}
    for key in (("hashing-trigram-64", "name"), ("hashing-trigram-128", "name_desc")):
        for k, v in plain[key].items():
            if k.startswith("cos_sim-"):
                assert rows[key][k] == pytest.approx(v, abs=1e-12)
