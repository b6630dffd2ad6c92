"""A table of current product-name vectors, kept up to date from the queue.

Every micro-batch reduces its messages to the latest mention of each product,
embeds only those names and merges them into the stored table.  The merge
writes a new version of the table, named after the batch, from the version
before it.  A batch that is repeated after a failure therefore rewrites its
own version, and neither arrival order nor redelivery changes the result.
Older versions stay for readers that still use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from khonha.functions.text import absent_to_null
from khonha.operators.encoders import Encoder, HashingEncoder
from khonha.streaming.queue import parse_messages, read_messages, split_rejected

# `body` and `place` settle which of two mentions sent at the same time is later.
STORED = ("product_id long, sent_at timestamp, body string, place int, "
          "th_vector array<float>, en_vector array<float>")
_LATEST = ("sent_at", "body", "place")


def latest_mentions(accepted: DataFrame) -> DataFrame:
    """One row per product id of parsed messages, from its latest mention.

    Ids are whole numbers, written as JSON numbers or strings; products with
    other ids are left out.
    """
    number = F.regexp_extract("product.product_id", r'^"?(-?[0-9]+)"?$', 1).try_cast("bigint")
    mentions = accepted.select("sent_at", "body", F.posexplode("products").alias("place", "product"))
    return (mentions.select(number.alias("product_id"), "sent_at", "body", "place", "product")
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.max_by(F.struct("sent_at", "body", "place", "product"),
                                                F.struct(*_LATEST)).alias("last"))
            .select("product_id", "last.*"))


def maintain_name_vectors(spark: SparkSession, source: str, workdir: str,
                          encoder: Encoder | None = None, max_files_per_trigger: int = 100
                          ) -> DataFrame:
    """Merge all new messages under ``source`` into the table kept in ``workdir``.

    Returns ``(product_id, th_vector, en_vector, sent_at)``, one row per
    product.  A name that is missing, null or '' has no vector.  Rejected
    messages go to ``{workdir}/rejected`` with their reason.  Calling it again
    with the same ``workdir`` continues behind the last finished batch.  Each
    batch rewrites the table once, so a batch should hold many messages.
    """
    encoder = encoder or HashingEncoder()

    def version(batch_id: int) -> str:
        return f"{workdir}/table/version={batch_id}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = split_rejected(parse_messages(batch))
        rejected.write.mode("overwrite").parquet(f"{workdir}/rejected/batch={batch_id}")
        new = latest_mentions(accepted).select(
            "product_id", "sent_at", "body", "place",
            encoder.vector(absent_to_null("product.product_name_th")).alias("th_vector"),
            encoder.vector(absent_to_null("product.product_name_en")).alias("en_vector"))
        if batch_id:
            stored = batch.sparkSession.read.schema(STORED).parquet(version(batch_id - 1))
            whole = F.struct(*[c for c in new.columns if c != "product_id"])
            new = stored.unionByName(new).groupBy("product_id").agg(
                F.max_by(whole, F.struct(*_LATEST)).alias("last")).select("product_id", "last.*")
        new.write.mode("overwrite").parquet(version(batch_id))

    query = (read_messages(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(merge).option("checkpointLocation", f"{workdir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    # The last finished batch, also where this call found nothing new.
    versions = spark.read.schema(STORED).option("basePath", f"{workdir}/table") \
        .parquet(f"{workdir}/table")
    newest = versions.agg(F.max("version")).first()[0]
    return (spark.read.schema(STORED).parquet(version(newest or 0))
            .select("product_id", "th_vector", "en_vector", "sent_at"))
