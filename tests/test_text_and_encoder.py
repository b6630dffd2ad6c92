"""Cleaning, prompts, flags and the hashing encoder on small hand-made rows."""

import hashlib

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from khonha.functions.hashing import hash_vector
from khonha.functions.text import clean_text, equal_flag, implication_flag, product_prompt


def python_vector(text, width=64):
    """The encoder written out in plain Python, to check the Spark expression."""
    if text is None:
        return None
    s = " " + text.lower() + " "
    v = [0.0] * width
    for i in range(len(s) - 2):
        h = int(hashlib.md5(s[i:i + 3].encode("utf-8")).hexdigest()[:8], 16)
        v[h % width] += 1.0 if h % (2 * width) < width else -1.0
    return v


def one(spark, expr, ddl, *values):
    return spark.createDataFrame([values], ddl).select(expr.alias("out")).first().out


CLEAN_CASES = [
    ("Coke 100% (500ml)", "Coke 1 5ml"),
    ("ทุเรียนทอด ฿๑๐", "ทุเรียนทอด "),
    ("a\tb\nc", "abc"),
    ("café - x", "caf  x"),
    ("it's ‘ok’", "its ‘ok’"),
    ("ฤฦ", "ฤ"),
    ("﻿นม​😋", "﻿นม"),
    ("000", ""),
]


def test_clean_text_golden(spark):
    df = spark.createDataFrame(CLEAN_CASES + [(None, None)], "x string, want string")
    rows = df.select("want", clean_text("x").alias("got")).collect()
    assert [(r.got, r.want) for r in rows] == [(r.want, r.want) for r in rows]


def test_clean_text_keep_zero(spark):
    assert one(spark, clean_text(F.col("x"), keep_zero=True), "x string", "500ml") == "500ml"


@settings(max_examples=40, deadline=None)
@given(st.text(min_size=0, max_size=30))
def test_clean_text_idempotent_and_shrinking(spark, text):
    cleaned = one(spark, clean_text("x"), "x string", text)
    assert one(spark, clean_text("x"), "x string", cleaned) == cleaned
    assert len(cleaned) <= len(text)


PROMPT_CASES = [
    ("Milk", "นม", "Fresh", "สด",
     "This product is นม or Milk have the following description สด or Fresh."),
    (None, "นม", "", "สด", "This product is นม have the following description สด."),
    ("", "นม", "Fresh", None, "This product is นม have the following description Fresh."),
    (None, "นม", None, "", "This product is นม."),
    ("Milk", None, None, None, "This product is None or Milk."),
    (" ", "นม", " ", None, "This product is นม or   have the following description  ."),
]


def test_product_prompt_golden(spark):
    df = spark.createDataFrame(PROMPT_CASES, "en string, th string, d_en string, "
                                             "d_th string, want string")
    rows = df.select("want", product_prompt("en", "th", "d_en", "d_th").alias("got")).collect()
    for r in rows:
        assert r.got == r.want


def test_flags_golden(spark):
    cases = [("นม", "นมสด", "A", 1, 0), ("milk", "Milk", "milk", 0, 1),
             ("", "นมสด", None, 1, 0), ("a.c", "abc", "A", 0, 0),
             (None, "abc", None, 0, 1)]
    df = spark.createDataFrame(cases, "t string, n string, s string, imp int, shop int")
    rows = df.select("imp", "shop", implication_flag("t", "n").alias("gi"),
                     equal_flag("t", "s").alias("gs")).collect()
    assert [(r.gi, r.gs) for r in rows] == [(r.imp, r.shop) for r in rows]


ENCODER_CASES = ["", " ", "ab", "Abc", "ABC", "นมสด", "😋x", "a\nb", "ข้าวมันไก่ 100%",
                 "ร" * 500, "áe"]


def test_hash_vector_matches_plain_python(spark):
    df = spark.createDataFrame([(t,) for t in ENCODER_CASES] + [(None,)], "x string")
    for r in df.select("x", hash_vector("x").alias("v")).collect():
        want = python_vector(r.x)
        assert (r.v is None and want is None) or list(r.v) == want, r.x


def test_hash_vector_laws(spark):
    got = {r.x: r.v for r in spark.createDataFrame(
        [("",), ("Milk",), ("milk",), ("MILK",)], "x string")
        .select("x", hash_vector("x").alias("v")).collect()}
    assert got[""] == [0.0] * 64
    assert got["Milk"] == got["milk"] == got["MILK"]
    assert all(float(x).is_integer() for x in got["Milk"])


def test_hash_vector_inside_transform(spark):
    df = spark.createDataFrame([(["ab", None, "นม", ""],)], "a array<string>")
    out = df.select(F.transform("a", lambda t: hash_vector(t)).alias("v")).first().v
    assert [None if v is None else list(v) for v in out] == [
        python_vector("ab"), None, python_vector("นม"), python_vector("")]


def test_callable_encoder_batches_and_nulls(spark):
    from khonha.operators.encoders import CallableEncoder
    from khonha.operators.search import semantic_search

    class LengthModel:
        """A stand-in model for the test: vector = (length, count of 'a', 1)."""

        def encode(self, texts):
            import numpy as np
            return np.array([[len(t), t.count("a"), 1.0] for t in texts], dtype=np.float32)

    enc = CallableEncoder(factory=LengthModel, width=3, name="length", batch_size=2)
    df = spark.createDataFrame([("aa",), (None,), ("abc",), ("",), ("aaaa",)], "t string")
    got = {r.t: r.v for r in df.select("t", enc.vector(F.col("t")).alias("v")).collect()}
    assert got[None] is None
    assert list(got["aa"]) == [2.0, 2.0, 1.0] and list(got[""]) == [0.0, 0.0, 1.0]
    queries = spark.createDataFrame([(0, "aa")], "qid bigint, text string")
    corpus = spark.createDataFrame([(1, "aa"), (2, "bb"), (3, "aaaa")],
                                   "product_id bigint, text string")
    hits = semantic_search(queries, corpus, enc, k=2).orderBy("rank").collect()
    assert [h.cid for h in hits] == [1, 3]
