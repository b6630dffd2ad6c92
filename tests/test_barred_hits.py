"""Pairs that are no hits are left out while a block is searched."""

import numpy as np

from khonha.operators import search


def test_barred_pairs_leave_room_for_the_next_best(monkeypatch):
    monkeypatch.setattr(search, "TILE_COLUMNS", 16)
    monkeypatch.setattr(search, "TILE_CELLS", 64)
    pick = np.random.default_rng(3)
    q, c = pick.normal(size=(9, 6)), pick.normal(size=(100, 6))
    keys = pick.permutation(1000)[:100]
    barred = np.array([(i, key) for i in range(9) for key in keys if pick.random() < i / 8]
                      + [(0, 2000), (1, -1)])
    qi, rank, found, score = search.top_k_block(q, keys, c, 4, barred=(barred[:, 0], barred[:, 1]))
    unit = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (q, c)]
    scores = unit[0] @ unit[1].T
    for i in range(9):
        left = [j for j in range(100) if (i, keys[j]) not in set(map(tuple, barred.tolist()))]
        best = sorted(left, key=lambda j: -scores[i, j])[:4]
        assert found[qi == i].tolist() == keys[best].tolist()
        assert rank[qi == i].tolist() == list(range(1, len(best) + 1))
