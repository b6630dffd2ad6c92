"""Metric-file folders and JSON documents, from hand-made file rows."""

import datetime

from khonha.operators.runs import best_run, leaderboard, merge_runs, rank_runs
from khonha.sources.files import json_field, read_json_documents, read_labelled_csv
from khonha.sources.schemas import BINARY_FILES

T0 = datetime.datetime(2024, 6, 1)


def files(spark, entries):
    rows = [(p, T0, len(b), bytearray(b)) for p, b in entries]
    return spark.createDataFrame(rows, BINARY_FILES)


# Made-up metric files: two encodings, two column orders, a missing metric,
# and files that must be ignored.
FOLDER = [
    ("/r/a.csv", "cos_sim-Accuracy@10,n\n0.5,café\n".encode("iso-8859-1")),
    ("/r/b.csv", "n,cos_sim-Accuracy@10\nไทย,0.7\n".encode("utf-8")),
    ("/r/c.csv", b"n\nx\n"),
    ("/r/d.CSV", b"cos_sim-Accuracy@10\n0.9\n"),
    ("/r/notes.txt", b"cos_sim-Accuracy@10\n0.9\n"),
    ("/r/sub/e.csv", b"cos_sim-Accuracy@10\n0.9\n"),
    ("/r/empty.csv", b""),
    ("/r/gap.csv", b"epoch,cos_sim-Accuracy@10,steps\n1,,7\n"),
]


def test_labelled_csv_aligns_by_name_and_decodes(spark):
    cells = read_labelled_csv(files(spark, FOLDER), "/r/")
    got = sorted(tuple(r) for r in cells.collect())
    assert got == sorted([
        ("a.csv", 1, "cos_sim-Accuracy@10", "0.5"), ("a.csv", 1, "n", "café"),
        ("b.csv", 1, "n", "ไทย"), ("b.csv", 1, "cos_sim-Accuracy@10", "0.7"),
        ("c.csv", 1, "n", "x"),
        ("gap.csv", 1, "epoch", "1"), ("gap.csv", 1, "cos_sim-Accuracy@10", None),
        ("gap.csv", 1, "steps", "7"),
    ])


def test_leaderboard_orders_missing_last(spark):
    cells = merge_runs({"name": read_labelled_csv(files(spark, FOLDER), "/r/")})
    board = [(r["index"], r.file_label, r.acc10)
             for r in leaderboard(cells).orderBy("index").collect()]
    assert board == [(0, "b.csv", 0.7), (1, "a.csv", 0.5), (2, "c.csv", None),
                     (3, "gap.csv", None)]
    assert best_run(leaderboard(cells)).first().file_label == "b.csv"
    ranked = rank_runs(cells, "cos_sim-Accuracy@10").orderBy("index").collect()
    assert [r.file_label for r in ranked] == ["b.csv", "a.csv", "c.csv", "gap.csv"]


def test_json_documents_report_malformed(spark):
    docs = files(spark, [
        ("/c/good.json", b'{"model_name": "m", "batch_size": 32, "lang": "th"}'),
        ("/c/list.json", b'["a", "b"]'),
        ("/c/cut.json", b'{"model_name": "m", "batch'),
        ("/c/typed.json", b'{"model_name": 5, "batch_size": "32", "lang": null}'),
        ("/c/other.txt", b"{}"),
    ])
    parsed = read_json_documents(docs, "/c/")
    rows = {r.path: r for r in parsed.select(
        "path", "valid", "error",
        json_field("document", "model_name", "string").alias("model_name"),
        json_field("document", "batch_size", "integer").alias("batch_size"),
        json_field("document", "lang", "string").alias("lang")).collect()}
    assert set(rows) == {"/c/good.json", "/c/list.json", "/c/cut.json", "/c/typed.json"}
    good = rows["/c/good.json"]
    assert (good.valid, good.model_name, good.batch_size, good.lang) == (True, "m", 32, "th")
    assert rows["/c/list.json"].valid and rows["/c/list.json"].model_name is None
    cut = rows["/c/cut.json"]
    assert cut.valid is False and cut.error and cut.model_name is None
    typed = rows["/c/typed.json"]
    assert (typed.model_name, typed.batch_size, typed.lang) == (None, None, None)


def test_folder_on_disk_reads_like_the_table(spark):
    import os
    import tempfile

    from khonha.sources.tables import read_binary_files

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "sub"))
    for path, body in FOLDER:
        if path.startswith("/r/"):
            full = os.path.join(root, path[len("/r/"):])
            with open(full, "wb") as fh:
                fh.write(body)
    listing = read_binary_files(spark, root)
    from_disk = sorted(tuple(r) for r in read_labelled_csv(listing, "file:" + root + "/").collect())
    from_table = sorted(tuple(r) for r in read_labelled_csv(files(spark, FOLDER), "/r/").collect())
    assert from_disk == from_table
