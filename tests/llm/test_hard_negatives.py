"""Hard negatives in packed trees against scores of all pairs, on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from khonha.llm import hard_negatives
from khonha.llm.hard_negatives import LEAF_ROWS, PackedTree, mine_hard_negatives, str_order


def all_pairs(rows, anchors, positives=5, negatives=10):
    usable = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows
              if None not in (i, label, v) and v and None not in v and np.isfinite(v).all()]
    found = []
    for anchor in anchors:
        own = min((r for r in usable if r[0] == anchor), key=lambda r: (r[1], r[2].tolist()),
                  default=None)
        if own is None:
            continue
        ranked = sorted((-int(own[2] @ v), i, label) for i, label, v in usable
                        if i != anchor and len(v) == len(own[2]))
        for score, positive, _ in [r for r in ranked if r[2] == own[1]][:positives]:
            fitting = [(i, -s) for s, i, label in ranked
                       if label != own[1] and 30 * -score <= 100 * -s <= 90 * -score]
            found += [(anchor, positive, rank + 1, i, -score, s)
                      for rank, (i, s) in enumerate(fitting[:negatives])]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*r, "x") for r in rows],
                                  "id long, label int, vector array<float>, rank string")
    return sorted(map(tuple, mine_hard_negatives(frame, F.col("id") % 50 == 0, **options).collect()))


@pytest.mark.parametrize("tree_rows", [300, 16_384])
def test_equal_to_all_pairs(spark, monkeypatch, tree_rows):
    monkeypatch.setattr(hard_negatives, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    random = np.random.default_rng(1)
    centres = random.normal(size=(6, 5))
    rows = [(i, int(random.integers(3)),
             np.float32(centres[i % 6] + random.normal(size=5) / 8).tolist()) for i in range(900)]
    rows += [(i, i % 2, rows[0][2]) for i in range(900, 1300)]  # one frequent vector
    expected = all_pairs(rows, range(0, 1300, 50))
    assert len(expected) > 300
    assert mined(spark, rows) == expected


def test_odd_rows(spark):
    fine = [1.0, 2.0]
    rows = [(0, 1, fine), (1, 1, fine), (2, 2, [0.5, 1.0]), (3, 2, [0.4, 1.0]), (3, 2, [0.4, 1.0]),
            (0, 2, [0.9, 1.0]), (4, None, fine), (5, 1, None), (None, 1, fine), (6, 1, [1.0, None]),
            (7, 1, [1.0, float("nan")]), (8, 1, [float("inf"), 1.0]), (9, 2, [0.5, 1.0, 0.0]),
            (50, 3, fine), (100, 1, [-1.0, -2.0]), (150, 1, [0.0, 0.0]), (10, 2, []), (11, 1, [1e9, 1e9])]
    assert mined(spark, rows) == all_pairs(rows, [0, 50, 100, 150])
    assert mined(spark, []) == []


def test_boxes_outside_the_window_are_left_out():
    random = np.random.default_rng(3)
    vectors = np.concatenate([random.integers(0, 90, (LEAF_ROWS * 8, 3)) + 1000 * c
                              for c in np.eye(3, dtype=int)])
    tree = PackedTree.of(vectors[str_order(vectors)])
    asked = np.array([[5, 1, 0]])
    lower, upper = (side[0] for side in tree.intervals(asked))
    every = tree.vectors @ asked[0]
    looked = []

    def scores(leaf):
        looked.append(leaf)
        return every[leaf * LEAF_ROWS:(leaf + 1) * LEAF_ROWS].astype(float)
    for least, most in ((-np.inf, np.inf), (900, 1400), (6000, 7000)):
        looked.clear()
        rows, seen = tree.best((lower, upper), scores, 10, least, most)
        inside = np.sort(every[(every >= least) & (every <= most)])[::-1]
        assert sorted(every[rows], reverse=True)[:10] == inside[:10].tolist()
        assert seen == len(looked) <= 9 < len(vectors) / LEAF_ROWS
