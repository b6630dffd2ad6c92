"""Quality ranking on held-out labels, and mixtures against their budgets."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from khonha.llm import jobs
from khonha.llm.mixing import mix_sources, share_budget
from khonha.llm.quality import fit_quality, score_quality


def test_held_out_labels_are_predicted(spark, sf001):
    scores = jobs.quality_scores(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = scores.join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert scores.count() == scores.where("score between 0 and 1").count()


def test_odd_texts_and_missing_labels(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "word " * 50_000, "c"), (None, "plain words here", "d"),
         (5, "plain words here", "e"), (5, "plain words here", "e")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, 0), (5, 1), (2, None), (None, 1)],
                                   "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        out = score_quality(docs, fit_quality(docs, some))
        assert out.columns == ["doc_id", "text", "score"]
        rows = out.collect()
        assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
        if some is not labels:
            assert {r.score >= 0.3 for r in rows} == {True}
    assert score_quality(docs.limit(0), fit_quality(docs, labels)).count() == 0


def test_every_label_that_is_not_held_out_counts(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 2 == 0, "plain words here").otherwise("a !!").alias("text"))
    model = fit_quality(docs, docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("quality")))
    used = docs.where("crc32(cast(string(doc_id) as binary)) % 5 != 0")
    marks = used.agg(F.avg(F.when(F.col("doc_id") % 2 == 1, 2 / 28).otherwise(0))).first()[0]
    assert model.mean[4] == pytest.approx(marks, rel=1e-9)


def share_by_hand(budget, children):
    """Give out ``budget`` by weight, again and again, until nobody can take more."""
    got = {name: 0.0 for name in children}
    open_ = set(children)
    while budget > 1e-9 and open_:
        total = sum(children[n][1] for n in open_)
        part = {n: budget * children[n][1] / total for n in open_}
        for n, x in part.items():
            taken = min(x, children[n][0] - got[n])
            got[n] += taken
            budget -= taken
            if children[n][0] - got[n] < 1e-9:
                open_.discard(n)
    return got


@pytest.mark.parametrize("share", [0.2, 0.6, 1.0, 1.9, 5.0])
def test_shortages_go_to_siblings_first(spark, share):
    pick = random.Random(3)
    leaves = {(a, b): pick.choice([5, 50, 500]) for a in "xyz" for b in "pqrs"}
    weights = [{"x": 3.0, "y": 1.0}, {"p": 5.0, "q": 0.5}]
    supply = spark.createDataFrame([(a, b, n) for (a, b), n in leaves.items()],
                                   "a string, b string, tokens long")
    got = {(r.a, r.b): r.budget
           for r in share_budget(supply, ["a", "b"], weights, share, 2).collect()}
    tops = defaultdict(float)
    for (a, _), n in leaves.items():
        tops[a] += 2 * n
    total = min(share, 2) * sum(leaves.values())
    above = share_by_hand(total, {a: (n, weights[0].get(a, 1.0)) for a, n in tops.items()})
    for a, budget in above.items():
        wanted = share_by_hand(budget, {b: (2 * n, weights[1].get(b, 1.0))
                                        for (x, b), n in leaves.items() if x == a})
        assert {b: got[a, b] for b in wanted} == pytest.approx(wanted, abs=1e-6)


def test_each_source_draws_a_prefix_of_its_budget(spark):
    pick = random.Random(4)
    rows = [(i, "w " * pick.randint(0, 30), pick.choice(["hot", "hot", "cold", None]), "x")
            for i in range(3000)] + [(None, None, "hot", "x"), (1, "a", "cold", "y"), (1, "a", "cold", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    out = mix_sources(docs, {"source": F.col("source")}, [{"hot": 1.0, "cold": 9.0}], 1.0, 5,
                      max_epochs=2)
    assert out.columns == ["doc_id", "text", "source", "epoch"]
    drawn, supply = defaultdict(int), defaultdict(int)
    copies = defaultdict(int)
    for r in out.collect():
        drawn[r.source or ""] += len((r.text or "").split())
        copies[r.doc_id] += 1
    for _, text, source, _ in rows:
        supply[source or ""] += len((text or "").split())
    wanted = share_by_hand(sum(supply.values()), {
        s: (2 * n, {"hot": 1.0, "cold": 9.0}.get(s, 1.0)) for s, n in supply.items()})
    for source, budget in wanted.items():
        assert budget - 31 <= drawn[source] <= budget + 1e-6
    assert mix_sources(docs.limit(0), {"source": F.col("source")}, [{}], 1.0, 5).count() == 0


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    assert 0.5 * docs.count() < tokens.count() < docs.count()
    assert tokens.join(docs, "doc_id").count() == tokens.count()
    assert tokens.where("octet_length(token_ids) != 4 * n_tokens").count() == 0


def test_pipeline_stages_take_odd_rows(spark, sf001):
    import corpus_pipeline

    text = "some plain words that stand in a row"
    rows = [(1, text, "en", "source_1", 0.5), (1, text, "en", "source_1", 0.5),
            (None, "another text without an id but with words", None, None, None),
            (2, None, "de", "source_2", None), (3, "", "", "", 1.0), (4, "word " * 30_000, "en", None, 0.0)]
    odd = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, _score double")
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, odd, sf001)
        left = out.collect()
        assert len(left) <= len(rows)
        if name == "tokens":
            assert len(left) == len(rows)
        else:
            assert out.columns == odd.columns
            assert {tuple(r) for r in left} <= set(rows)
        if name == "near_duplicates":
            assert len(left) == len(rows) - 1
        assert stage(spark, odd.limit(0), sf001).count() == 0
