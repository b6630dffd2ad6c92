"""Near-duplicate classes against all pairs of small, invented documents."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from khonha.llm.components import connected_components
from khonha.llm.near_duplicates import (duplicate_classes, drop_near_duplicates, may_link,
                                        registers)


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace(
        "\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_classes(rows):
    sets, label = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    lowest = {}
    for (doc_id, _), x in zip(rows, label):
        lowest[x] = min(lowest.get(x, doc_id), doc_id)
    return Counter((d, len(s), lowest[x], d == lowest[x])
                   for (d, _), s, x in zip(rows, sets, label))


@pytest.fixture(scope="module")
def rows():
    pick, out = random.Random(5), []
    for _ in range(25):  # groups of a text and edited copies of it
        base = [f"w{pick.randrange(900)}" for _ in range(pick.choice([3, 40, 200]))]
        for _ in range(pick.choice([1, 2, 15])):
            words = list(base)
            for _ in range(pick.randrange(5)):
                words[pick.randrange(len(words))] = "changed"
            out.append(" ".join(words))
    out += [None, None, "", " \n\t", "one", "ONE", "One two", "É a b c d e", "é a b c d e",
            "long " * 30_000]
    pick.shuffle(out)
    return list(enumerate(out))


def test_classes_equal_all_pairs(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows],
                                 "doc_id long, text string, node string, component int")
    got = duplicate_classes(docs).collect()
    assert Counter(map(tuple, got)) == brute_classes(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in got if r.kept}


def test_one_large_group_is_split_into_blocks(spark):
    words = [f"w{i}" for i in range(120)]
    rows = [(i, " ".join(words[:i % 100] + [f"x{i}"] + words[i % 100 + 1:])) for i in range(700)]
    got = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, got.collect())) == brute_classes(rows)


def test_the_pipeline_drops_pairs_that_share_four_fifths(spark):
    rows = []
    for i in range(20):  # two changed words leave 86 of 106 shingles in common
        words = [f"w{i}x{j}" for j in range(100)]
        rows += [(2 * i, " ".join(words)),
                 (2 * i + 1, " ".join(words[:30] + ["new"] + words[31:60] + ["new"] + words[61:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(0, 40, 2))
    assert duplicate_classes(docs, percent=85).where("kept").count() == 40


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    text = "a b c d e f g"
    rows = [(7, text, "x", 1), (7, text, "x", 1), (None, text.upper(), "y", 2),
            (None, "a text of its own", "z", 3), (7, "another text of the same id", None, 4),
            (8, None, None, 5), (8, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([rows[0], *rows[3:]])
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_a_text_cut_to_exactly_the_threshold_is_linked(spark):
    rows = []
    for i in range(40):  # 100 shingles and the first 85 of them, the longer text first or last
        words = [f"w{i}x{j}" for j in range(104)]
        pair = [" ".join(words), " ".join(words[:89])]
        rows += enumerate(pair if i % 2 else pair[::-1], 2 * i)
    got = duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert sorted((r.n_shingles, r.component_id) for r in got.collect()) == sorted(
        (n, 2 * i) for i in range(40) for n in (85, 100))


def test_odd_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "other words here"),
            (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(map(tuple, duplicate_classes(docs).collect()))
    assert got == Counter([(None, 2, 7, False), (7, 2, 7, True), (7, 2, 7, True), (7, 1, 7, True),
                           (None, 0, None, False)])
    assert duplicate_classes(docs.limit(0)).count() == 0


def test_sketches_merge_and_keep_close_sets():
    some = np.random.default_rng(1).integers(0, 1 << 63, 2000, np.uint64)
    a, b = registers(some[:1200]), registers(some[100:])
    assert (np.maximum(a, b) == registers(some)).all()
    near, far = registers(some[:1150]), registers(some[800:2000])
    for other, size, wanted in ((near, 1150, True), (far, 1200, False)):
        assert may_link(1200, np.array([size]), np.array([(a > other).sum()]),
                        np.array([(a < other).sum()]), 0.85)[0] == wanted


def test_components_of_a_chain(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(5, 3), (3, 5), (9, 9)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long"))
                   .collect()))
    assert got == {i: 100 for i in range(100, 161)} | {5: 3, 3: 3}
