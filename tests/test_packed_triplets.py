"""Triplets are encoded where they stand and packed once for all steps of a fit."""

import numpy as np
import pytest

from khonha.functions import hashing
from khonha.operators.training import with_vectors


def test_light_encoders_join_no_vectors(spark):
    rows = spark.createDataFrame([("tea", "milk tea")], "a string, b string")
    vectors = with_vectors(rows, {"a": "va", "b": "vb"})
    assert "Join" not in vectors._jdf.queryExecution().toString()
    assert vectors.first().va == rows.select(hashing.hash_vector("a").alias("v")).first().v
