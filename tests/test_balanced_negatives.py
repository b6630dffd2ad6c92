"""Negatives without replacement: every product is used evenly and never against its own pair."""

from collections import Counter

import pytest

from khonha.operators.training import draw_balanced_negatives


def draw(spark, products, n_corpus):
    pairs = spark.createDataFrame([(None if i % 5 == 0 else f"a{i % 3}", f"p{p}", p)
                                   for i, p in enumerate(products)],
                                  "anchor string, positive string, product_id long")
    corpus = spark.createDataFrame([(i,) for i in range(n_corpus)], "product_id long")
    rows = sorted(map(str, draw_balanced_negatives(pairs, corpus).collect()))
    again = draw_balanced_negatives(pairs.orderBy("positive").repartition(3), corpus).collect()
    assert rows == sorted(map(str, again))
    return again


@pytest.mark.parametrize("products, n_corpus", [
    ([i % 7 for i in range(40)], 7),
    ([3] * 20 + [1, 2, 4, 5, 6, 0, 99] * 3, 7),  # half of the pairs share a product
    ([0] * 3, 5),
    ([0], 2),
    ([0, 1] * 6, 2),
    ([0] * 8 + [1, 2], 5),
    ([99, 98], 30),
])
def test_even_use_without_own_product(spark, products, n_corpus):
    rows = draw(spark, products, n_corpus)
    assert Counter(r.product_id for r in rows) == Counter(products)
    used = Counter(r.negative_id for r in rows)
    assert all(r.negative_id != r.product_id for r in rows)
    assert {used[i] for i in range(n_corpus)} <= {len(products) // n_corpus,
                                                  -(-len(products) // n_corpus)}


@pytest.mark.parametrize("products, n_corpus", [([0], 1), ([0, 0], 2), ([5], 0)])
def test_impossible_draws_fail(spark, products, n_corpus):
    with pytest.raises(ValueError):
        draw(spark, products, n_corpus)
