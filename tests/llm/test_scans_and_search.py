"""Fingerprints, chats, license scans and vector search against plain Python.

All texts, chat turns and license mentions are made up for these tests.
"""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from khonha.llm import neighbours
from khonha.llm.chat import render_conversations
from khonha.llm.licenses import BASE_PHRASES, scan_licenses, signature_rules
from khonha.llm.neighbours import nearest_vectors
from khonha.llm.spot_signatures import ANCHORS, compare_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def spots(text):
    words = re.sub(r"[^a-zé]+", " ", text.lower()).split()
    starts = [i for i in range(len(words) - 2)
              if words[i] in ANCHORS and not {*words[i + 1:i + 3]} & {*ANCHORS}]
    covered = {j for i in starts for j in range(i, i + 15)}  # a signature and 12 words
    bare = [w for j, w in enumerate(words) if j not in covered]
    return {" ".join(words[i:i + 3]) for i in starts} | {
        " ".join(bare[j:j + 2]) for j in range(len(bare))} or {text}


def overlap(a, b):
    return len(spots(a) & spots(b)) / len(spots(a) | spots(b))


def test_fingerprints_of_edited_copies(spark):
    pick = random.Random(2)
    texts = [" ".join(pick.choice(["the", "of", "was", "cat", "dog", "tree", "Sky,", "é1"])
                      for _ in range(pick.randrange(60))) for _ in range(60)]
    texts += [None, "", "...", texts[0], "the " * 20_000, "menu | link | menu"]
    given = []
    for i, text in enumerate(texts):
        other = texts[i - 1]
        edited = (text or "")[:40] + (other or "")[:20]
        given.append((i, text, edited, other, "x"))
    rows = spark.createDataFrame(
        given, "doc_id long, text string, edited string, other string, text_spots string")
    found = {r.doc_id: r for r in compare_texts(rows).collect()}
    assert len(found) == len(texts)
    for i, text, edited, other, _ in given:
        text, row = text or "", found[i]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(overlap(text, edited))
        assert row.near_next == pytest.approx(overlap(text, other or ""))
    assert found[0].fingerprint == found[texts.index(texts[0], 1)].fingerprint
    assert compare_texts(rows.limit(0)).count() == 0


def test_tables_stay_like_their_edited_copies(spark):
    table = " ".join(f"{a}{b} | 17" for a in "bcdfghjk" for b in ("olt", "ut", "ail", "ing", "ap"))
    prose = "the cat sleeps and the dog barks at night while " * 8
    late = table + " the last row"  # its only signature is in the part that is replaced
    rows = spark.createDataFrame(
        [(i, t, t[:2 * len(t) // 3] + prose[:len(t) // 3], prose) for i, t in enumerate((table, late))],
        "doc_id long, text string, edited string, other string")
    for row in compare_texts(rows).collect():
        assert row.near_edited > 0.3 and row.near_next < 0.05


def test_only_the_longest_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>"), (None, None)]
    chats = {1: talk[:2], 2: talk, 3: talk, 4: [("user", "hi"), ("assistant", "yes")],
             5: talk[:1], 6: [("user", "hi "), ("assistant", "hello")], 7: [("user", "long " * 9_000)]}
    rows = [(c, i, role, text, "x") for c, turns in chats.items()
            for i, (role, text) in enumerate(turns)] + [(None, 0, "user", "hi", "x")]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place string")
    got = {r.conv_id: r for r in render_conversations(turns).collect()}
    assert sorted(got) == [2, 4, 6, 7]
    assert got[2].n_turns == 4
    assert got[2].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                           "<|im_start|>user\nbye < |im_end|><|im_end|>\n<|im_start|>\n<|im_end|>\n")
    assert render_conversations(turns.limit(0)).count() == 0


def detections(words):
    """What remains of all matches: from the strongest on, each that overlaps none before it."""
    text, found = f" {' '.join(words)} ", []
    for label, priority, keyword, pattern in signature_rules():
        if f" {keyword}" in text:
            for match in re.finditer(f"(?<= )(?:{pattern})(?= )", text):
                start = text.count(" ", 0, match.start()) - 1
                found.append((start, start + match[0].count(" ") + 1, priority, label))
    if len(found) > 1000:  # equal mentions behind one another
        return sorted(set(found))
    kept = []
    for new in sorted(found, key=lambda d: (
            -max(e[2] for e in found if d[0] <= e[0] and e[1] <= d[1]), d[0] - d[1], d[0], -d[2], d[3])):
        if not any(k[0] < new[1] and new[0] < k[1] for k in kept):
            kept.append(new)
    return sorted(kept)


def test_license_places_and_labels(spark):
    pick, bits = random.Random(6), ["MIT", "License,", "Apache license", "cc-by", "é", "K", "GNU general",
                                    "public license", "version 2.0", "or", "\n", "4.0", "word",
                                    "BSD", "3-clause", "2-clause", "Creative Commons", "Zero"]
    texts = [" ".join(pick.choice(bits) for _ in range(pick.randrange(25))) for _ in range(200)]
    texts += [None, "", "MIT License " * 3_000, "cc by"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                                 "doc_id long, text string, words int")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        places = [(at, at + len(p)) for p in map(str.split, BASE_PHRASES)
                  for at in range(len(words)) if words[at:at + len(p)] == p]
        assert rows[i].n_words == len(words)
        assert sorted(map(tuple, rows[i].places)) == sorted(places)
        assert [tuple(d) for d in rows[i].detections] == detections(words)
    assert scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("Under the GNU General Public License, version 3 or any later version.", ["gpl-3-or-later"]),
    ("Apache License 2.0 and the MIT License", ["apache-2.0", "mit"]),
    ("SPDX-License-Identifier: CC-BY-SA-4.0", ["cc-by-sa-4.0"]),
    ("Creative Commons Attribution-ShareAlike 4.0", ["cc-by-sa-4.0"]),
    ("A licensed driver admits nothing.", []),
    ("Elastic License 2.0, Business Source License 1.1", ["elastic-2.0", "busl-1.1"]),
    ("Server Side Public License", ["sspl"]),
    ("Apache 2-clause BSD license", ["bsd-2-clause"]),
])
def test_the_containing_detection_wins(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [d.label for d in scan_licenses(docs).first().detections] == labels


def test_every_rule_needs_its_keyword():
    rules = signature_rules()
    assert len(rules) > 500 and len({p for *_, p in rules}) == len(rules)
    for _, _, _, pattern in rules:
        re.compile(pattern)


def test_nearest_vectors_are_found(spark):
    random_ = np.random.default_rng(3)
    data = random_.normal(size=(3000, 16)) * random_.uniform(0.2, 3, (3000, 1))
    data[100:700] = data[100]  # a group of equal vectors
    rows = [(i, x.tolist(), "x") for i, x in enumerate(data)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [float("inf")] * 16]
    rows += [(20 * i + 20_000, v, "x") for i, v in enumerate(odd)]
    vectors = spark.createDataFrame(rows, "id long, vector array<double>, cell string")
    got = {}
    for r in nearest_vectors(vectors, F.col("id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = Counter()
    for query, found in got.items():
        products = data @ data[query]
        products[query] = -np.inf
        best = np.lexsort((np.arange(3000), -products.round(9)))[:10]
        assert [s for _, s in found] == pytest.approx([products[i] for i, _ in found])
        hits.update(found=len({i for i, _ in found} & set(best.tolist())), all=10)
    assert hits["found"] >= 0.9 * hits["all"]
    few = nearest_vectors(vectors.where("id < 4"), F.col("id") == 0, 10).collect()
    assert len(few) == 3
    assert nearest_vectors(vectors.limit(0), F.col("id") == 0).count() == 0


def test_vectors_of_each_width_find_each_other(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUNDLE_ROWS", 40)
    monkeypatch.setattr(neighbours, "BUNDLE_QUERIES", 10)
    rows = [(i, [1.0, i % 7 / 10]) for i in range(400)] + [(i, [1.0, 0.5]) for i in range(5)]
    rows += [(1000, [1.0, 2.0, 3.0]), (1001, [1.0, 0.0, 0.0]), (1020, [9.0])]
    found = {}
    for r in nearest_vectors(spark.createDataFrame(rows, "id long, vector array<double>"),
                             F.col("id") % 20 == 0, 3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    assert found.pop(1000) == [1001]
    assert set(found) == set(range(0, 400, 20))
    assert all(ids == [i for i in (6, 13, 20, 27) if i != query][:3]
               for query, ids in found.items() if query % 7)
