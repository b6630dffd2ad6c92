"""Exact top-k: worked case, ties, blocking independence and brute force."""

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from khonha.operators.search import (
    MAX_BLOCK_HITS, block_layout, cosine_top_k, top_k_block,
)


def vec_df(spark, key, rows):
    return spark.createDataFrame(rows, f"{key} bigint, vector array<float>")


def brute(queries, corpus, k):
    out = []
    for qk, q in queries:
        if q is None:
            continue
        scored = []
        for ck, c in corpus:
            if c is None:
                continue
            q64, c64 = np.asarray(q, float), np.asarray(c, float)
            den = np.sqrt(q64 @ q64 * (c64 @ c64))
            scored.append((0.0 if den == 0 else float(q64 @ c64 / den), ck))
        scored.sort(key=lambda x: (-x[0], x[1]))
        out += [(qk, i + 1, ck, s) for i, (s, ck) in enumerate(scored[:k])]
    return out


def rows(df):
    return sorted((r[0], r[1], r[2], round(r[3], 9)) for r in df.collect())


def test_worked_case(spark):
    q = vec_df(spark, "qid", [(1, [1.0, 0.0])])
    c = vec_df(spark, "cid", [(10, [2.0, 0.0]), (11, [1.0, 0.0]), (12, [3.0, 4.0]),
                              (13, [0.0, 0.0]), (14, [-1.0, 0.0]), (15, None)])
    got = rows(cosine_top_k(q, c, 10))
    assert got == [(1, 1, 10, 1.0), (1, 2, 11, 1.0), (1, 3, 12, 0.6), (1, 4, 13, 0.0),
                   (1, 5, 14, -1.0)]
    assert rows(cosine_top_k(q, c, 1)) == [(1, 1, 10, 1.0)]


def test_unequal_widths_raise(spark):
    q = vec_df(spark, "qid", [(1, [1.0, 0.0])])
    c = vec_df(spark, "cid", [(10, [2.0, 0.0, 1.0])])
    with pytest.raises(Exception):
        cosine_top_k(q, c, 3).collect()


def test_ties_go_to_smaller_key_across_blocks(spark):
    q = vec_df(spark, "qid", [(1, [1.0, 1.0]), (2, [0.0, 0.0])])
    corpus = [(k, [1.0, 1.0]) for k in range(100, 0, -1)]
    c = vec_df(spark, "cid", corpus)
    want = [(1, i + 1, i + 1, 1.0) for i in range(5)] + [(2, i + 1, i + 1, 0.0) for i in range(5)]
    for blocks in (1, 3, 7):
        assert rows(cosine_top_k(q, c, 5, query_blocks=2, corpus_blocks=blocks)) == want


vectors = st.lists(st.integers(-3, 3), min_size=4, max_size=4)


@settings(max_examples=15, deadline=None)
@given(st.lists(vectors, min_size=1, max_size=6), st.lists(vectors, min_size=1, max_size=25),
       st.integers(1, 6), st.integers(1, 4))
def test_matches_brute_force_for_any_blocking(spark, qs, cs, k, blocks):
    queries = [(i, [float(x) for x in v]) for i, v in enumerate(qs)]
    corpus = [(100 + i, [float(x) for x in v]) for i, v in enumerate(cs)]
    got = rows(cosine_top_k(vec_df(spark, "qid", queries), vec_df(spark, "cid", corpus), k,
                            query_blocks=2, corpus_blocks=blocks))
    want = sorted((a, b, c, round(d, 9)) for a, b, c, d in brute(queries, corpus, k))
    assert got == want


def test_kernel_keeps_all_ties_before_cut():
    q = np.array([[1.0, 0.0]])
    keys = np.array([5, 3, 9, 1])
    c = np.array([[1.0, 0.0], [1.0, 0.0], [1.0, 0.0], [0.0, 1.0]])
    qi, rank, ck, score = top_k_block(q, keys, c, 2)
    assert list(ck) == [3, 5] and list(rank) == [1, 2] and list(score) == [1.0, 1.0]


def test_many_blocks_on_stored_vectors_match_numpy(spark, sf001):
    from pyspark.sql import functions as F

    from khonha.operators.vector_store import usable_vectors
    from khonha.sources.tables import scan_table

    usable = usable_vectors(scan_table(spark, sf001, "product_vectors"))
    queries = usable.where(F.col("lang") == "en").select(F.col("product_id").alias("qid"), "vector")
    corpus = usable.where(F.col("lang") == "th").select(F.col("product_id").alias("cid"), "vector")
    q = [(r.qid, list(r.vector)) for r in queries.collect()]
    c = [(r.cid, list(r.vector)) for r in corpus.collect()]
    want = sorted((a, b, cc, round(d, 9)) for a, b, cc, d in brute(q, c, 10))
    for qb, cb in ((1, 1), (3, 5), (2, 9)):
        assert rows(cosine_top_k(queries, corpus, 10, query_blocks=qb, corpus_blocks=cb)) == want


@settings(max_examples=10, deadline=None)
@given(st.lists(vectors, min_size=1, max_size=6), st.lists(vectors, min_size=1, max_size=25),
       st.integers(1, 6), st.integers(1, 5))
def test_broadcast_strategy_matches_brute_force(spark, qs, cs, k, parts):
    queries = [(i, [float(x) for x in v]) for i, v in enumerate(qs)]
    corpus = [(100 + i, [float(x) for x in v]) for i, v in enumerate(cs)]
    c = vec_df(spark, "cid", corpus).repartition(parts)
    got = rows(cosine_top_k(vec_df(spark, "qid", queries), c, k, strategy="broadcast"))
    want = sorted((a, b, cc, round(d, 9)) for a, b, cc, d in brute(queries, corpus, k))
    assert got == want


def test_strategies_agree_on_stored_vectors(spark, sf001):
    from pyspark.sql import functions as F

    from khonha.operators.vector_store import usable_vectors
    from khonha.sources.tables import scan_table

    usable = usable_vectors(scan_table(spark, sf001, "product_vectors"))
    queries = usable.where(F.col("lang") == "en").select(F.col("product_id").alias("qid"), "vector")
    corpus = usable.where(F.col("lang") == "th").select(F.col("product_id").alias("cid"), "vector")
    blocked = rows(cosine_top_k(queries, corpus, 10, strategy="blocked"))
    assert rows(cosine_top_k(queries, corpus.repartition(5), 10, strategy="broadcast")) == blocked


def test_hits_of_earlier_blocks_and_close_scores_are_kept():
    rng = np.random.default_rng(1)
    corpus = rng.integers(-1, 2, (9000, 8)).astype(float)  # many equal and nearly equal scores
    corpus[::2] += 1e-9
    queries, keys = rng.integers(-1, 2, (40, 8)).astype(float), rng.permutation(9000)
    whole, found = top_k_block(queries, keys, corpus, 7), None
    for at in range(0, 9000, 2500):
        part = top_k_block(queries, keys[at:at + 2500], corpus[at:at + 2500], 7, found=found)
        found = part[0], part[2], part[3]
    assert all(np.array_equal(a, b) for a, b in zip(whole, part))
    want = [k for q in queries for _, k in sorted(zip(
        -np.einsum("ij,ij->i", np.tile(q, (9000, 1)), corpus)
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", corpus, corpus) * np.einsum("i,i->", q, q)), 1e-300),
        keys))[:7]]
    assert whole[2].tolist() == want


def test_a_deep_search_gets_smaller_query_blocks():
    few, _ = block_layout(100_000, 1_000_000, 8, k=1)
    many, _ = block_layout(100_000, 1_000_000, 8, k=100)
    assert 100_000 * 100 / many <= MAX_BLOCK_HITS and few < many
