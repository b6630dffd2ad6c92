"""Production jobs: hit rates, published runs, vectors kept from the queue, saved encoders."""

import datetime

import numpy as np
from pyspark.sql import functions as F

from khonha import jobs
from khonha.operators import training as train
from khonha.operators.encoders import HashingEncoder, load_encoder
from khonha.operators.runs import METRICS
from khonha.plans.evaluation import daily_hit_rate
from khonha.sources.schemas import QUEUE_MESSAGES, SEARCH_HISTORY
from khonha.streaming.name_vectors import maintain_name_vectors

DAY = datetime.datetime(2024, 1, 1, 16, 59, tzinfo=datetime.timezone.utc)
LATER = DAY + datetime.timedelta(minutes=1)  # the next day in Bangkok


def test_daily_hit_rate(spark):
    log = spark.createDataFrame([
        ("milk", "0007", None, "u", None, DAY, None), ("milk", "0007", None, "u", None, DAY, None),
        ("milk", "x7", None, "u", None, DAY, None), ("milk", "8", None, "u", None, LATER, None),
        ("milk", None, None, "v", None, LATER, None), (None, "7", None, "u", None, LATER, None),
    ], SEARCH_HISTORY)
    corpus = spark.createDataFrame([(7, "milk"), (8, "milk tea")],
                                   "product_id long, product_name_th string")
    rows = {str(r.day): tuple(r)[1:] for r in daily_hit_rate(log, corpus).collect()}
    assert rows == {"2024-01-01": (2, 1, 0.5, 0.5), "2024-01-02": (2, 1, 0.5, 0.25)}


def test_languages_share_the_values_of_a_query(spark, sf001):
    rows = jobs.compare_encoders_by_language(spark, sf001).collect()
    assert {r.validation_language for r in rows} == {"TH+EN", "EN"} and len(rows) == 8
    whole = {(r.encoder, r.input_type): r for r in rows if r.validation_language == "TH+EN"}
    table = {(r.model, r.input_type): r for r in jobs.retrieval_metrics(spark, sf001).collect()}
    for (encoder, corpus), row in whole.items():
        other = table[encoder.replace("hashing", "hashing-trigram"), corpus]
        assert all(abs(row[c] - other[f"cos_sim-{m}"]) < 1e-12 for c, m in METRICS.items())


def test_published_runs_join_the_leaderboard(spark, sf0001):
    rows = jobs.publish_runs_to_leaderboard(spark, sf0001).collect()
    old = jobs.leaderboard_from_files(spark, sf0001).orderBy("index").collect()
    kept = [r for r in sorted(rows) if r.file_label != "hashing-64.csv"]
    assert len(rows) == len(old) + 2
    assert [(r.file_label, r.input_type, r.epoch, r.accuracy10) for r in kept] == \
        [(r.file_label, r.input_type, r.epoch, r.acc10) for r in old]


def test_vectors_follow_the_latest_mention_across_restarts(spark, tmp_path):
    # Made-up messages; the last one was sent first.
    sent = [('{"data":[{"product_id":"042","product_name_th":"a"},{"product_id":"x"}]}', DAY),
            ('{"data":[{"product_id":42,"product_name_th":"b"},{"product_id":42}]}', LATER),
            ('{"data":[{"product_id":7,"product_name_en":"c"}, null]}', LATER),
            ('{"data":[{"product_id":42,"product_name_th":"d"},{"product_id":7,'
             '"product_name_en":12}]}', DAY - datetime.timedelta(1))]
    source, workdir = str(tmp_path / "queue"), str(tmp_path / "work")
    expected = [{}, {42: ("a", None)}, {42: (None, None)}, {42: (None, None)},
                {42: (None, None), 7: (None, "12")}]
    for i, (body, at) in enumerate(sent, 1):
        spark.createDataFrame([(str(i), body, at, 1)], QUEUE_MESSAGES).coalesce(1).write.mode(
            "append").parquet(source)
        for _ in range(2):  # the second call finds nothing new
            rows = maintain_name_vectors(spark, source, workdir).collect()
            wanted = spark.createDataFrame([(k, *v) for k, v in expected[i].items()],
                                           "id long, th string, en string")
            vector = HashingEncoder().vector
            wanted = wanted.select("id", vector(F.col("th")), vector(F.col("en"))).collect()
            assert sorted(tuple(r)[:3] for r in rows) == sorted(map(tuple, wanted))
    assert spark.read.parquet(f"{workdir}/rejected").count() == 1


def test_released_encoder_is_one_linear_map_that_lowers_the_loss(spark, sf0001):
    released = jobs.release_trained_encoder(spark, sf0001)
    plain = jobs.backfill_name_vectors(spark, sf0001)
    both = released.join(plain.withColumnsRenamed({"th_vector": "t", "en_vector": "e"}),
                         "product_id").collect()
    assert len(both) == plain.count()
    pairs = [(x, y) for r in both for x, y in ((r.t, r.th_vector), (r.e, r.en_vector))
             if x is not None]
    assert all((r.t is None) == (r.th_vector is None) for r in both)
    x, y = map(np.array, zip(*pairs))
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    assert np.abs(x @ w - y).max() < 1e-4 * np.linalg.norm(y, axis=1).max()

    root = released.inputFiles()[0].rsplit("/", 1)[0].removesuffix("-vectors")
    encoder = load_encoder(spark, root, "hashing-64-triplets")
    eligible = jobs.eligible_products(spark, sf0001)
    triplets = train.triplet_texts(train.sample_negatives(
        jobs.training_pairs(spark, sf0001), eligible), eligible)
    before, after = (train.triplet_loss(triplets, e).first().mean_loss for e in (None, encoder))
    assert after < before
