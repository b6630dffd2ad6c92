"""Queue worker: product-name embedding requests in, replies out.

Messages arrive as files of ``(message_id, body, sent_at, receive_count)``
rows.  Each message stays one row from source to sink: its JSON body is
parsed with ``try_parse_json`` into an array of product structs, every name
is embedded by an expression nested in ``transform``, and the reply is
serialised with ``to_json``.  The query is stateless, so it needs no
watermark and no shuffle.  A message with any unusable part is rejected
whole, with a reason, to its own output; other messages continue.

File sinks with checkpoints make both outputs exactly-once: a restart
resumes from the checkpoint and rewrites nothing already committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from khonha.functions.text import absent_to_null
from khonha.operators.encoders import Encoder, HashingEncoder
from khonha.sources.files import stream_parquet
from khonha.sources.schemas import QUEUE_MESSAGES

REPLY_TYPE = "PRODUCT_NAME_TRANSFORMED"
PRODUCT_TYPE = ("array<struct<product_id:string,product_name_th:string,"
                "product_name_en:string>>")


def read_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Queued messages as an unbounded stream with the declared schema.

    ``path`` is a folder or a glob of Parquet files.  Each micro-batch takes
    new files of a bounded size, or at most ``max_files_per_trigger`` of them;
    a poll that finds none runs no batch.  A null message id becomes ''.
    """
    return normalise_ids(stream_parquet(spark, path, QUEUE_MESSAGES, max_files_per_trigger))


def normalise_ids(messages: DataFrame) -> DataFrame:
    return messages.withColumn("message_id", F.coalesce("message_id", F.lit("")))


def _json_name(element: Column, key: str) -> Column:
    # A string stays itself, a number becomes its text, null or missing is null.
    return F.try_variant_get(element, f"$.{key}", "string")


def _json_text(element: Column, key: str) -> Column:
    value = F.try_variant_get(element, f"$.{key}", "variant")
    return F.when(value.isNotNull() & ~F.is_variant_null(value), F.to_json(value))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` ('ok' or 'rejected'), ``reason``, ``products`` and ``n_products``.

    A body is accepted when it is a JSON object whose ``data`` is missing
    (no products) or an array without a null.  Invalid or truncated JSON, a
    body that is not an object, ``data`` that is null or not an array, and a
    null element each reject the whole message.  An element that is not an
    object is a product without any key.  Of a key that repeats within an
    object the last value counts; this sets the session's
    ``spark.sql.variant.allowDuplicateKeys``.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # As columns of their own, so that a body is parsed once for all that is read from it.
    read = messages.withColumn("_doc", F.try_parse_json(F.col("body"))).withColumns({
        "_data": F.try_variant_get("_doc", "$.data", "variant"),
        "_elements": F.try_variant_get("_doc", "$.data", "array<variant>")})
    doc, data, elements = F.col("_doc"), F.col("_data"), F.col("_elements")
    kind = F.schema_of_variant(doc)
    null_element = F.exists(elements, lambda e: F.is_variant_null(e))
    reason = (F.when(doc.isNull(), F.lit("body is not valid JSON"))
              .when(~kind.startswith("OBJECT"), F.lit("body is not a JSON object"))
              .when(data.isNull(), F.lit(None))
              .when(F.is_variant_null(data), F.lit("data is null"))
              .when(~F.schema_of_variant(data).startswith("ARRAY"),
                    F.lit("data is not an array"))
              .when(null_element, F.lit("data holds a null element")))
    products = F.transform(elements, lambda e: F.struct(
        _json_text(e, "product_id").alias("product_id"),
        _json_name(e, "product_name_th").alias("product_name_th"),
        _json_name(e, "product_name_en").alias("product_name_en")))
    parsed = read.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    products_col = (F.when(ok & data.isNull(), F.array().cast(PRODUCT_TYPE))
                    .when(ok, products))
    return (parsed.withColumn("status", F.when(ok, "ok").otherwise("rejected"))
            .withColumn("products", products_col)
            .withColumn("n_products", F.size("products").cast("int"))
            .withColumn("n_products", F.when(ok, F.col("n_products")))
            .drop("_doc", "_data", "_elements"))


def split_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``; rejected rows keep the body and the reason."""
    accepted = parsed.where(F.col("status") == "ok")
    rejected = parsed.where(F.col("status") == "rejected").select("message_id", "body",
                                                                  "reason")
    return accepted, rejected


def rejection_summary(rejected_with_time: DataFrame) -> DataFrame:
    """Rejected messages per reason and UTC day of sending."""
    return (rejected_with_time
            .groupBy("reason", F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.countDistinct("message_id").alias("distinct_ids")))


def embed_message_products(accepted: DataFrame, encoder: Encoder | None = None) -> DataFrame:
    """Per accepted message, each product's id and raw-name vectors, in order.

    A name that is null or '' gives a null vector; ' ' is embedded.
    """
    encoder = encoder or HashingEncoder()
    th, en = (encoder.vectors(F.transform("products", lambda p: absent_to_null(p[name])))
              for name in ("product_name_th", "product_name_en"))
    vectors = F.transform(
        F.arrays_zip(F.col("products.product_id").alias("product_id"), th.alias("th"),
                     en.alias("en")),
        lambda v: F.struct(v["product_id"].alias("product_id"), v["th"].alias("th"),
                           v["en"].alias("en")))
    return accepted.select("message_id", "n_products", vectors.alias("vectors"), "sent_at")


def _reply_data(vectors: Column, raw_ids: bool) -> Column:
    return F.transform(vectors, lambda v: F.struct(
        (F.try_parse_json(v["product_id"]) if raw_ids else v["product_id"]).alias("product_id"),
        v["th"].alias("product_name_th"),
        v["en"].alias("product_name_en")))


def reply_bodies(embedded: DataFrame) -> DataFrame:
    """One JSON reply per message, ids in their original JSON type, nulls written."""
    body = F.to_json(F.struct(F.lit(REPLY_TYPE).alias("type"),
                              _reply_data(F.col("vectors"), True).alias("data")),
                     {"ignoreNullFields": "false"})
    return embedded.select("message_id", body.alias("reply"))


def reply_rows(embedded: DataFrame) -> DataFrame:
    """Replies as typed rows ``message_id, type, data`` (ids as JSON text) plus
    the ``reply`` JSON text that is sent back."""
    body = F.to_json(F.struct(F.lit(REPLY_TYPE).alias("type"),
                              _reply_data(F.col("vectors"), True).alias("data")),
                     {"ignoreNullFields": "false"})
    return embedded.select("message_id", F.lit(REPLY_TYPE).alias("type"),
                           _reply_data(F.col("vectors"), False).alias("data"),
                           body.alias("reply"))


def run_queue_worker(spark: SparkSession, source: str, replies_path: str,
                     rejected_path: str, checkpoint: str, encoder: Encoder | None = None,
                     max_files_per_trigger: int | None = None, available_now: bool = True,
                     processing_time: str = "10 seconds",
                     partitions: int | None = None) -> list[StreamingQuery]:
    """Start the reply and quarantine streams; returns both queries.

    Replies are written as Parquet rows ``(message_id, type, data, reply)``
    where ``reply`` is the JSON text sent back; rejected messages go to
    ``rejected_path`` with their reason.  Each stream has its own checkpoint
    under ``checkpoint``.  ``available_now`` processes what is there and
    stops; otherwise the worker polls every ``processing_time`` for ever.
    Messages of a batch are spread over ``partitions`` tasks (default: the
    cluster's parallelism) before embedding, since one queue file is one
    input split and embedding is the costly step.
    """
    messages = read_messages(spark, source, max_files_per_trigger)
    parts = partitions or spark.sparkContext.defaultParallelism
    parsed = parse_messages(messages.repartition(parts) if parts > 1 else messages)
    accepted, rejected = split_rejected(parsed)
    rows = reply_rows(embed_message_products(accepted, encoder))
    queries = []
    for name, df, path in (("replies", rows, replies_path),
                           ("rejected", rejected, rejected_path)):
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("path", path)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=processing_time))
        queries.append(writer.start())
    return queries
