"""Related search terms and unopened hits on small made-up tables."""

import logging

import pytest

from khonha import jobs
from khonha.operators import related_terms as related


def test_terms_of_many_blocks(spark, monkeypatch):
    rows = [(term, str(p), f"s{shop}") for term, products in {
        "Milk ": range(8), "milk": range(8), "นม": range(6), "rice": range(7, 30), "tea": [50],
        "": range(9), None: range(9)}.items() for p in products for shop in range(2)]
    frame = spark.createDataFrame(rows, "search_term string, product_id string, shop_name string")
    expected = [("milk", 1, "นม", 6, 6 / 8), ("milk", 2, "rice", 1, 1 / 30),
                ("rice", 1, "milk", 1, 1 / 30), ("นม", 1, "milk", 6, 6 / 8)]
    for size in (1_000_000, 10):
        monkeypatch.setattr(related, "BLOCK_PRODUCTS", size)
        assert sorted(map(tuple, related.related_terms(frame).collect())) == expected
    assert related.related_terms(frame.limit(0)).count() == 0


def test_the_number_of_kept_terms_is_reported(spark, sf0001, caplog):
    with caplog.at_level(logging.INFO, "khonha.jobs"):
        kept = jobs.relevance_sets(spark, sf0001)
    assert f"search terms kept: {kept.count()}" in caplog.messages
