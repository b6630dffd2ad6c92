"""Jobs whose result SQL cannot state: round trips, laws and consistency checks."""

import json

import pytest
from pyspark.sql import functions as F

from khonha import jobs


def test_export_round_trip(spark, sf001):
    exported = {r["index"]: r for r in jobs.export_search_report(spark, sf001).collect()}
    report = {r["index"]: r for r in jobs.search_report(spark, sf001).collect()}
    assert set(exported) == set(report)
    for i, row in report.items():
        back = exported[i]
        assert back.keyword == row.keyword
        for col in ("corpus_ids", "scores", "product_name_ths", "merchant_ids"):
            assert json.loads(back[col]) == list(row[col]), (i, col)


def test_fit_lowers_heldout_loss(spark, sf001):
    log = jobs.fit_triplet_projection(spark, sf001).orderBy("step").collect()
    assert log[-1].heldout_loss < log[0].heldout_loss
    assert log[-1].train_loss < log[0].train_loss
    assert all(r.learning_rate > 0 for r in log[:-1])


def test_leaderboard_means_agree_with_per_query_metrics(spark, sf001):
    board = jobs.retrieval_metrics(spark, sf001)
    row = board.where((F.col("model") == "hashing-trigram-64")
                      & (F.col("input_type") == "name")).first()
    for job, col in ((jobs.accuracy_at_k, "cos_sim-Accuracy@10"),
                     (jobs.ndcg_at_k, "cos_sim-NDCG@10"), (jobs.map_at_k, "cos_sim-MAP@100")):
        mean = job(spark, sf001).agg(F.avg("value")).first()[0]
        assert row[col] == pytest.approx(mean, abs=1e-12)


def test_reverse_metrics_are_bounded(spark, sf001):
    rows = jobs.evaluate_reverse(spark, sf001).collect()
    assert rows
    for r in rows:
        for k, v in r.asDict().items():
            if k.startswith("cos_sim-"):
                assert 0.0 <= v <= 1.0 + 1e-12


def test_resume_matches_straight_fit(spark, sf001):
    row = jobs.fine_tune_checkpoints(spark, sf001).first()
    assert row.resumed_from > 0 and row.max_abs_difference < 1e-9


def test_export_keeps_odd_text(spark):
    import tempfile

    from khonha.sources.sinks import export_report, read_exported_csv

    rows = [(0, "", ["a", None]), (1, " ", []), (2, "a\tb", ["x\ny"]), (3, "x\ny", None),
            (4, "ไทย \"q\"", ["ไทย"]), (5, None, [""])]
    df = spark.createDataFrame(rows, "index bigint, keyword string, names array<string>")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    export_report(df, path)
    back = {r["index"]: r for r in read_exported_csv(
        spark, path, [("index", "bigint"), ("keyword", "string"), ("names", "string")]).collect()}
    for i, keyword, names in rows:
        assert back[i].keyword == keyword
        assert (json.loads(back[i].names) if back[i].names is not None else None) == names
