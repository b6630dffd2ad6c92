"""Periodic runs against a brute-force search; all texts are made up for these tests."""

import hashlib
import random

import pytest

from khonha.llm.periodic_runs import collapse_runs, find_runs, run_report, without_repeats


def every_run(words, least):
    found = []
    for lag in range(1, len(words) // 3 + 1):
        at = lag
        while at < len(words):
            stop = at
            while stop < len(words) and words[stop] == words[stop - lag]:
                stop += 1
            start, length = at - lag, stop - at + lag
            if length >= max(least, 3 * lag) and not any(
                    words[start:stop - q] == words[start + q:stop] for q in range(1, lag)):
                found.append((start, length, lag))
            at = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(pick):
    words = []
    for _ in range(pick.randrange(1, 6)):
        root = [pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(1, 34))]
        size = int(len(root) * pick.choice([0.5, 1, 2, 3, 3.3, 4, 10]))
        words += (root * (size // len(root) + 1))[:size]
    return words


@pytest.mark.parametrize("least", [3, 12, 24, 50])
def test_runs_equal_brute_force(least):
    pick = random.Random(least)
    for _ in range(250):
        words = repetitive(pick)
        runs = every_run(words, least)
        assert find_runs(words, least) == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert without_repeats(words, runs) == [
            w for i, w in enumerate(words) if i not in repeated]


def test_long_repetitive_texts_take_few_steps():
    assert find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert len(find_runs((["a"] * 3_000 + ["b"]) * 5)) == 6


def test_report_and_odd_rows(spark):
    stuck = "so " + "buy now\t" * 15 + "end"
    texts = [None, "", " \n ", "one two three", stuck, stuck, "x y " * 24, "la " * 50_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(None, stuck, "")],
                                 "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(rows) == len(texts) + 1
    empty = hashlib.sha256(b"").hexdigest()
    for i in range(4):
        assert rows[i][1:7] == (0, None, None, None, None, empty)
    assert rows[0].collapsed_sha256 == empty
    assert rows[3].collapsed_sha256 == hashlib.sha256(b"one two three").hexdigest()
    for i in (4, 5, None):
        assert rows[i][1:6] == (1, 1, 30, 2, 15_000)
        assert rows[i].runs_sha256 == hashlib.sha256(b"1,30,2\n").hexdigest()
        assert rows[i].collapsed_sha256 == hashlib.sha256(b"so buy now end").hexdigest()
    assert rows[6][1:6] == (1, 0, 24, 1, 24_000)  # only ASCII white space ends a word
    assert rows[7][1:6] == (1, 0, 50_000, 1, 50_000_000)
    assert run_report(docs.limit(0)).count() == 0
    assert collapse_runs(docs.withColumnRenamed("doc_id", "collapsed")).columns == [
        "text", "runs", "collapsed"]


def test_the_run_with_most_copies_is_reported(spark):
    text = " ".join(["a b c"] * 9 + ["d"] * 24 + ["e"] * 24 + ["f g"] * 12)
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row[1:6] == (4, 27, 24, 1, 24_000)
