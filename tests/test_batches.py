"""Laws of training batches: no text twice, and full wherever that is possible.

All texts are made up for these tests.
"""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from khonha import jobs


def texts(row):
    return {t for t in (row.anchor, row.positive, row.negative) if t is not None}


def check_laws(rows, size):
    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row)
    held = {}
    for batch, members in batches.items():
        assert len(members) <= size
        held[batch] = Counter(t for row in members for t in texts(row))
        assert set(held[batch].values()) <= {1}
    unfilled = sorted((b for b in batches if len(batches[b]) < size),
                      key=lambda b: -len(batches[b]))
    for i, batch in enumerate(unfilled):  # none takes a triplet of a smaller one
        for other in unfilled[i + 1:]:
            assert len(batches[other]) == len(batches[batch]) or not any(
                texts(row).isdisjoint(held[batch]) for row in batches[other])
    return batches, unfilled


def test_batches_of_logged_searches(spark, sf001):
    rows = jobs.assign_triplet_batches(spark, sf001).collect()
    assert len(rows) == jobs.build_training_triplets(spark, sf001).count()
    check_laws(rows, 32)
