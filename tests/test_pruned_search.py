"""Pruning by clusters gives the rows of the full search and scores fewer pairs."""

import numpy as np
import pytest

from khonha.operators.search import cosine_top_k, top_k_block, top_k_pruned


def grouped(rows, width, groups, seed):
    random = np.random.default_rng(seed)
    centres = np.random.default_rng(0).normal(size=(groups, width))
    return centres[random.integers(groups, size=rows)] + random.normal(size=(rows, width)) / 10


@pytest.mark.parametrize("rows, queries, groups, most", [
    (4_000, 200, 50, 0.3), (4_000, 200, 4_000, 1), (30, 5, 3, 1), (1, 3, 1, 1)])
def test_equal_hits_from_fewer_pairs(rows, queries, groups, most):
    corpus, asked = grouped(rows, 32, groups, 1), grouped(queries, 32, groups, 2)
    corpus[::17], corpus[rows // 2], asked[0] = corpus[0], 0, 0  # ties and zero vectors
    keys = np.random.default_rng(3).permutation(rows)
    hits, pairs = top_k_pruned(asked, keys, corpus, 10)
    for mine, full in zip(hits, top_k_block(asked, keys, corpus, 10), strict=True):
        assert np.array_equal(mine, full)
    assert pairs <= most * rows * queries


def test_both_plans_prune(spark):
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(grouped(900, 8, 9, 5))],
                                 "cid long, vector array<float>")
    queries = rows.where("cid % 90 = 0").withColumnRenamed("cid", "qid")
    full = sorted(cosine_top_k(queries, rows).collect())
    for strategy in ({"strategy": "broadcast"}, {"query_blocks": 2, "corpus_blocks": 3}):
        assert sorted(cosine_top_k(queries, rows, prune=True, **strategy).collect()) == full
