"""Searches and the queue worker do no step more often than they need to."""

import numpy as np

from khonha.operators import search
from khonha.streaming.queue import parse_messages


def test_few_pairs_are_scored_exactly(monkeypatch):
    rng = np.random.default_rng(3)
    queries, corpus = rng.normal(size=(40, 16)), rng.normal(size=(20_000, 16))
    scored, score_pairs = [], search._scores

    def count(q, c, qi, *rest):
        scored.append(len(qi))
        return score_pairs(q, c, qi, *rest)
    monkeypatch.setattr(search, "_scores", count)
    qi, _, keys, score = search.top_k_block(queries, np.arange(20_000), corpus, 50)
    cosines = queries @ corpus.T / np.outer(np.linalg.norm(queries, axis=1),
                                            np.linalg.norm(corpus, axis=1))
    assert (keys.reshape(40, 50) == np.argsort(-cosines, axis=1)[:, :50]).all()
    assert np.allclose(score, cosines[qi, keys])
    assert sum(scored) < 1.2 * len(qi)


def test_a_message_body_is_parsed_once(spark, capsys):
    messages = spark.createDataFrame([("m", '{"data": []}')], "message_id string, body string")
    parse_messages(messages).explain()
    assert capsys.readouterr().out.lower().count("parsejson(body") == 1
