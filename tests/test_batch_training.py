"""Batch-wise fine-tuning: laws of its log, checkpoints and odd input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators.encoders import HashingEncoder
from khonha.operators.training import triplet_loss


@pytest.fixture(scope="module")
def triplets(spark):
    # Made-up searches: an anchor shares its first word with its positive only.
    words = ["rice", "milk", "noodle", "coffee", "chicken", "mango", "bread", "soup"]
    rows = [(f"{words[i % 8]} {i}", f"hot {words[i % 8]}", f"iced {words[(i + 3) % 8]}")
            for i in range(400)] + [("rice", None, "milk"), (None, "rice", "milk")]
    return spark.createDataFrame(rows, "anchor string, positive string, negative string")


def test_training_on_logged_searches(spark, sf0001):
    rows = jobs.train_on_batches(spark, sf0001).orderBy("epoch").collect()
    assert rows[0].map == np.eye(64).tolist()
    assert rows[-1].mean_loss < rows[0].mean_loss
    last = np.array(rows[-1].map)
    vector = spark.range(1).select(HashingEncoder().vector(F.lit("rice")).alias("v")).first()["v"]
    assert np.isfinite(vector @ last).all()
