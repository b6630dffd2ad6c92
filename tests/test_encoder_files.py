"""Encoders read from model files, and tables that switch to a new version at once."""

import os

import pytest
from tiny_model import write_model
from khonha.operators.encoders import OnnxEncoder, embed_column


@pytest.fixture(scope="module")
def encoder(tmp_path_factory):
    return OnnxEncoder(*write_model(tmp_path_factory.mktemp("model")), width=2, name="tiny",
                       batch_size=3)


def test_every_token_of_a_long_text_counts_equally(spark, encoder):
    long = "a " * 128 + "b " * 872  # the model reads 128 tokens at a time
    texts = ["a", long, None, "", "b a", " ".join(reversed(long.split())), "a b b b", "a " * 129]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    vectors = {r.id: r.vector for r in embed_column(rows, "text", encoder).collect()}
    assert vectors[2] is None
    expected = {0: [1, 0], 1: [0.128, 1.744], 3: [0, 0], 4: [0.5, 1], 5: [0.128, 1.744],
                6: [0.25, 1.5], 7: [1, 0]}
    for i, vector in expected.items():
        assert vectors[i] == pytest.approx(vector, abs=1e-6)
