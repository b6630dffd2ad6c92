"""Vectors of whole Arrow batches equal those of the native expression."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from khonha.functions import hashing
from khonha.operators.encoders import HashingEncoder, project_vector

# Made-up texts, some of them odd.
TEXTS = [None, "", " ", "a", "\0", "İSTANBUL Σ", "😀😀a", "ab\ncd", "ข้าวมันไก่ 35", "tea " * 90]


@pytest.mark.parametrize("width", [16, 64])
def test_batches_equal_the_native_expression(spark, width):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "t string").coalesce(1)
    encoder = HashingEncoder(width)
    for row in rows.select(encoder.vector(F.col("t")).alias("a"),
                           hashing.hash_vector("t", width).alias("b")).collect():
        assert row.a == row.b
    lists = spark.createDataFrame([(TEXTS,), (None,), ([],), (["a"],)], "t array<string>")
    for row in lists.coalesce(1).select(
            encoder.vectors(F.col("t")).alias("a"),
            F.transform("t", lambda t: hashing.hash_vector(t, width)).alias("b")).collect():
        assert row.a == row.b


def test_long_batches_are_hashed_in_parts(monkeypatch):
    texts = pa.array([None if t is None else f" {t.lower()} " for t in TEXTS])
    whole = hashing._hash_batch(texts, 64)
    monkeypatch.setattr(hashing, "MAX_CHARACTERS", 5)
    assert hashing._hash_batch(texts, 64).equals(whole)


def test_projection_of_null_and_zero(spark):
    matrix = np.random.default_rng(1).normal(size=(3, 4))
    rows = spark.createDataFrame([([1.0, 2.0, 3.0, 4.0],), (None,), ([0.0] * 4,)], "v array<float>")
    one, none, zero = (r.v for r in rows.coalesce(1).select(
        project_vector(F.col("v"), matrix).alias("v")).collect())
    assert np.allclose(one, matrix @ [1, 2, 3, 4] / np.sqrt(30)) and none is None
    assert zero == [0.0] * 3
