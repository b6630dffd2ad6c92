"""Queue messages and streaming jobs: whole-message rules, stream equals batch, restarts."""

import datetime
import json
import os
import tempfile

from pyspark.sql import functions as F

from khonha.streaming.queue import (
    embed_message_products, normalise_ids, parse_messages, reply_bodies, run_queue_worker,
    split_rejected,
)
from khonha.sources.schemas import QUEUE_MESSAGES

T0 = datetime.datetime(2024, 1, 1)

# Made-up queue bodies covering the accepted and rejected shapes.
BODIES = {
    "two": '{"type":"x","data":[{"product_id":1,"product_name_th":"นม","product_name_en":"Milk"}]}',
    "text_id": '{"data":[{"product_id":"1","product_name_th":""}]}',
    "space": '{"data":[{"product_name_en":" "}]}',
    "empty_obj": "{}",
    "empty_list": '{"data":[]}',
    "numeric_name": '{"data":[{"product_id":2,"product_name_th":12}]}',
    "escaped": '{"data":[{"product_id":3,"product_name_th":"\\u0e19\\u0e21"}]}',
    "plain_element": '{"data":[1]}',
    "repeated_keys": '{"data":null,"data":[{"product_id":1,"product_id":4}]}',
    "data_null": '{"data":null}',
    "data_text": '{"data":"x"}',
    "top_array": "[]",
    "null_element": '{"data":[{"product_id":1},null]}',
    "bad": "{bad",
    "truncated": '{"data":[{"product_id":1,"product_na',
}
REJECTED = {"data_null", "data_text", "top_array", "null_element", "bad", "truncated"}


def messages(spark):
    rows = [(k, b, T0, 1) for k, b in BODIES.items()] + [(None, BODIES["two"], T0, 2)]
    return spark.createDataFrame(rows, QUEUE_MESSAGES)


def test_parse_accepts_and_rejects_whole_messages(spark):
    parsed = parse_messages(normalise_ids(messages(spark)))
    status = {r.message_id: r for r in parsed.collect()}
    for key in BODIES:
        assert (status[key].status == "rejected") == (key in REJECTED), key
    assert status[""].status == "ok"
    assert status["empty_obj"].n_products == 0 and status["empty_list"].n_products == 0
    assert status["text_id"].products[0].product_id == '"1"'
    assert status["two"].products[0].product_id == "1"
    assert status["plain_element"].products == [(None, None, None)]
    assert status["repeated_keys"].products[0].product_id == "4"
    assert status["space"].products[0].product_id is None
    assert status["numeric_name"].products[0].product_name_th == "12"
    assert status["escaped"].products[0].product_name_th == "นม"
    accepted, rejected = split_rejected(parsed)
    reasons = {r.message_id: r.reason for r in rejected.collect()}
    assert set(reasons) == REJECTED and all(reasons.values())


def test_vectors_and_replies(spark):
    accepted, _ = split_rejected(parse_messages(normalise_ids(messages(spark))))
    embedded = embed_message_products(accepted)
    rows = {r.message_id: r for r in embedded.collect()}
    two = rows["two"].vectors[0]
    assert two.th is not None and two.en is not None
    text_id = rows["text_id"].vectors[0]
    assert text_id.th is None and text_id.en is None
    assert rows["space"].vectors[0].en is not None
    replies = {r.message_id: json.loads(r.reply) for r in reply_bodies(embedded).collect()}
    assert replies["two"]["type"] == "PRODUCT_NAME_TRANSFORMED"
    assert replies["two"]["data"][0]["product_id"] == 1
    assert replies["text_id"]["data"][0]["product_id"] == "1"
    assert replies["text_id"]["data"][0]["product_name_th"] is None
    assert "product_name_en" in replies["text_id"]["data"][0]
    assert replies["empty_obj"]["data"] == []


def test_worker_restart_adds_no_duplicates(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = os.path.join(work, "in")
    df = messages(spark)
    early = F.col("message_id").isin(list(BODIES)[:7])
    df.where(early).coalesce(1).write.parquet(os.path.join(src, "part1"))
    paths = dict(source=os.path.join(src, "*"), replies_path=os.path.join(work, "replies"),
                 rejected_path=os.path.join(work, "rejected"),
                 checkpoint=os.path.join(work, "ck"))

    def drain():
        for q in run_queue_worker(spark, **paths):
            q.awaitTermination()

    drain()
    first = spark.read.parquet(paths["replies_path"]).count()
    drain()
    assert spark.read.parquet(paths["replies_path"]).count() == first
    df.where(~early | F.col("message_id").isNull()).coalesce(1).write.parquet(
        os.path.join(src, "part2"))
    drain()
    replies = spark.read.parquet(paths["replies_path"])
    rejected = spark.read.parquet(paths["rejected_path"])
    assert replies.count() + rejected.count() == df.count()
    assert rejected.count() == len(REJECTED)
