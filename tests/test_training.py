"""Training data laws, triplet loss, batch packing and the projection fit."""

import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators import training as train
from khonha.operators.catalog import eligible_products
from khonha.sources.tables import scan_table


def test_negatives_laws(spark, sf001):
    pairs = jobs.training_pairs(spark, sf001)
    eligible = eligible_products(scan_table(spark, sf001, "product_catalog"))
    drawn = train.sample_negatives(pairs, eligible, 42)
    rows = drawn.collect()
    ids = {r.product_id for r in eligible.collect()}
    assert all(r.negative_id != r.product_id for r in rows)
    assert all(r.negative_id in ids for r in rows)
    assert len(rows) == pairs.where(F.col("positive").isNotNull()).count()
    again = Counter((r.anchor, r.product_id, r.occurrence, r.negative_id)
                    for r in train.sample_negatives(pairs.repartition(3), eligible, 42).collect())
    assert again == Counter((r.anchor, r.product_id, r.occurrence, r.negative_id) for r in rows)


def test_negatives_need_two_products(spark):
    pairs = spark.createDataFrame([("a", "x", 1)], "anchor string, positive string, product_id bigint")
    one = spark.createDataFrame([(1,)], "product_id bigint")
    with pytest.raises(ValueError):
        train.sample_negatives(pairs, one, 42)


def test_triplets_keep_anchor_counts(spark, sf001):
    triplets = jobs.build_training_triplets(spark, sf001)
    groups = {r.anchor: r.count for r in jobs.anchor_groups(spark, sf001).collect()}
    pairs = jobs.training_pairs(spark, sf001).where(F.col("positive").isNotNull())
    per_anchor = Counter(r.anchor for r in pairs.collect() if r.anchor in groups)
    assert Counter(r.anchor for r in triplets.collect()) == per_anchor


def test_triplet_loss_table(spark):
    # Made-up anchor, positive and negative texts.
    rows = [("นม", "นมสด", "ข้าว"), ("milk", "milk", "rice")]
    t = spark.createDataFrame(rows, "anchor string, positive string, negative string")
    out = train.triplet_loss(t).first()
    assert out.triplets == 2 and out.mean_loss >= 0 and 0 <= out.positive_share <= 1


def test_the_loss_of_light_vectors_shuffles_no_texts(spark):
    rows = spark.createDataFrame([("tea", "milk tea", "rice")] * 3 + [("tea", None, "rice")],
                                 "anchor string, positive string, negative string")
    loss = train.triplet_loss(rows)
    assert "hashpartitioning" not in loss._jdf.queryExecution().toString()
    assert loss.first().triplets == 4
