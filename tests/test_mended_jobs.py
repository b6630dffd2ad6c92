"""Exports, searches by text and model loading, on small made-up inputs."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators.catalog import eligible_products, name_corpus
from khonha.operators.encoders import CallableEncoder
from khonha.operators.search import cosine_top_k
from khonha.session import checkpoint_root
from khonha.sources.files import read_labelled_csv
from khonha.sources.tables import scan_table


def test_leaderboard_export_has_one_row_per_run(spark, sf001):
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("leaderboard-*"))
    runs = jobs.merge_runs(spark, sf001).select("input_type", "file_label", "row_no").distinct()
    board = jobs.leaderboard_from_files(spark, sf001)
    exported, = set(root.glob("leaderboard-*")) - before
    rows = spark.read.option("header", True).csv(f"{exported}/csv")
    assert rows.count() == board.count() == runs.count()
    assert rows.select("index").distinct().count() == rows.count()


def test_blank_csv_lines_are_rows(spark):
    files = spark.createDataFrame(
        [("/r/one.csv", bytearray(b"m\n1\n\n3\n")), ("/r/none.csv", bytearray(b""))],
        "path string, content binary")
    rows = read_labelled_csv(files, "/r").orderBy("row_no").collect()
    assert [(r.row_no, r.value) for r in rows] == [(1, "1"), (2, None), (3, "3")]


def test_both_search_plans_keep_text_keys_apart(spark):
    queries = spark.createDataFrame([("abc\0", [1.0, 0.0]), ("abc", [0.0, 1.0]), ("z", [0.0, 0.0])],
                                    "qid string, vector array<float>")
    corpus = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(40)],
                                   "cid long, vector array<float>")
    plans = [sorted(map(tuple, cosine_top_k(queries, corpus, 5, strategy=s).collect()))
             for s in ("broadcast", "blocked")]
    assert plans[0] == plans[1] and len(plans[0]) == 15


def test_name_corpus_reads_no_descriptions(spark, sf001, capsys):
    name_corpus(eligible_products(scan_table(spark, sf001, "product_catalog"))).explain()
    assert "description" not in capsys.readouterr().out.split("ReadSchema")[-1]


def test_a_model_loads_once_per_worker(spark, tmp_path):
    folder = str(tmp_path)

    def factory(size):
        class Model:
            def encode(self, texts):
                return [[float(size)]] * len(texts)

        def load():
            with open(os.path.join(folder, f"{size}-{os.getpid()}"), "a") as f:
                f.write("x")
            return Model()
        return load

    texts = spark.range(0, 400, 1, 40).select(F.col("id").cast("string").alias("text"))
    for size in (1, 2):
        encoder = CallableEncoder(factory=factory(size), width=1)
        got = texts.select(encoder.vector(F.col("text")).alias("v")).distinct().collect()
        assert [r.v for r in got] == [[float(size)]]
    assert {p.read_text() for p in tmp_path.iterdir()} == {"x"}
