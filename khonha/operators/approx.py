"""Approximate operators with stated error bounds.

* :func:`approx_distinct_terms` uses HyperLogLog++ (``approx_count_distinct``).
* :func:`approx_frequent_terms` keeps a Misra-Gries summary of ``m``
  counters per partition (Arrow ``value_counts`` per batch, merged and
  pruned), sums the summaries by term and keeps terms over a threshold.
  Each estimate undercounts by at most ``N / (m + 1)``, and only candidate
  terms (at most ``m`` per partition) are shuffled.
* :func:`approx_top_k` screens 8-bit codes of the vectors in blocks (a
  quarter of the shuffle bytes of an exact search), keeps a few times k
  candidates per query and re-scores only those exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from khonha.operators.search import _matrix, block_layout, top_k_block


def approx_distinct_terms(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null terms (relative std ``rsd``) and exact row count."""
    return log.agg(F.approx_count_distinct("search_term", rsd).cast("bigint").alias("n_terms"),
                   F.count(F.lit(1)).alias("n_rows"))


def _misra_gries(counts: dict, m: int) -> dict:
    if len(counts) <= m:
        return counts
    cut = sorted(counts.values(), reverse=True)[m]
    return {t: c - cut for t, c in counts.items() if c > cut}


def _summaries(column: str, m: int):
    schema = pa.schema([("term", pa.string()), ("n", pa.int64())])

    def summarize(batches):
        counts: dict = {}
        for batch in batches:
            values = batch.column(batch.schema.get_field_index(column))
            vc = pc.value_counts(values)
            for term, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                if term is not None:
                    counts[term] = counts.get(term, 0) + n
            counts = _misra_gries(counts, m)
        if counts:
            yield pa.record_batch([pa.array(list(counts.keys()), pa.string()),
                                   pa.array(list(counts.values()), pa.int64())],
                                  schema=schema)
    return summarize


def approx_frequent_terms(log: DataFrame, support: float = 0.01,
                          error: float = 0.001) -> DataFrame:
    """Terms with at least ``support`` of all rows, with estimated counts.

    Estimates undercount by at most ``error * N``.  Terms are kept when the
    estimate reaches ``(support - error) * N``: every term at ``support`` is
    returned, and while ``error <= support / 2`` none under half of it is.
    """
    m = math.ceil(1.0 / error)
    n_rows = log.count()
    out = StructType([StructField("term", StringType()), StructField("n", LongType())])
    partial = log.select("search_term").mapInArrow(_summaries("search_term", m), out)
    threshold = (support - error) * n_rows
    return (partial.groupBy("term").agg(F.sum("n").alias("est_count"))
            .where(F.col("est_count") >= F.lit(threshold))
            .select(F.col("term").alias("search_term"), "est_count"))


def quantize(vector) -> "Column":
    """8-bit codes of the unit-scaled vector: ``round(127 * x / |x|)``."""
    def codes(norm):
        return F.transform(vector, lambda x: F.when(norm == 0, F.lit(0)).otherwise(
            F.round(F.lit(127.0) * x / norm)).cast("tinyint"))
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(F.array(norm), codes)[0]


def _screen_kernel(m: int, qkey: str, ckey: str, out_schema):
    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        row, _, keys, approx = top_k_block(
            _matrix(left["codes"]), right[ckey].to_numpy(zero_copy_only=False),
            _matrix(right["codes"]), m)
        return pa.table({qkey: left[qkey].take(pa.array(row)),
                         ckey: pa.array(keys, type=out_schema.field(ckey).type),
                         "approx": approx}, schema=out_schema)
    return kernel


def approx_top_k(queries: DataFrame, corpus: DataFrame, k: int = 10,
                 query_key: str = "query_id", corpus_key: str = "cid",
                 oversample: int = 3, block_rows: int | None = None,
                 ) -> DataFrame:
    """Top-k by cosine from 8-bit codes, re-scored exactly.

    Vectors are scaled to unit length and rounded to 8-bit codes, so the
    blocked screen shuffles a quarter of the bytes of an exact search.  The
    screen keeps ``oversample * k`` candidates per query (by approximate
    score, over all blocks), and only those are joined back to the original
    vectors and scored exactly in double.  A true neighbour is missed only
    when rounding pushes it below ``oversample * k`` others; returned scores
    are exact, and ranks order them with ties to the smaller key.
    """
    from khonha.functions.vectors import cosine
    spark = queries.sparkSession
    nq, nc = queries.select(query_key).count(), corpus.select(corpus_key).count()
    m = k * oversample
    qb, cb = block_layout(nq, nc, spark.sparkContext.defaultParallelism, block_rows, m)
    out = StructType([StructField(query_key, queries.schema[query_key].dataType),
                      StructField(corpus_key, corpus.schema[corpus_key].dataType),
                      StructField("approx", DoubleType())])
    kernel = _screen_kernel(m, query_key, corpus_key, to_arrow_schema(out))
    qx = (queries.where(F.col("vector").isNotNull())
          .select(F.col(query_key).alias(query_key), quantize(F.col("vector")).alias("codes"))
          .withColumn("_qb", F.pmod(F.xxhash64(query_key), F.lit(qb)).cast("int"))
          .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(cb - 1)))))
    cx = (corpus.where(F.col("vector").isNotNull())
          .select(F.col(corpus_key).alias(corpus_key), quantize(F.col("vector")).alias("codes"))
          .withColumn("_cb", F.pmod(F.xxhash64(corpus_key), F.lit(cb)).cast("int"))
          .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(qb - 1)))))
    cand = qx.groupBy("_qb", "_cb").cogroup(cx.groupBy("_qb", "_cb")).applyInArrow(kernel, out)
    best = Window.partitionBy(query_key).orderBy(F.desc("approx"), F.asc(corpus_key))
    cand = cand.withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= m)
    qv = queries.select(F.col(query_key).alias(query_key), F.col("vector").alias("_qv"))
    cv = corpus.select(F.col(corpus_key).alias(corpus_key), F.col("vector").alias("_cv"))
    scored = (cand.join(qv, query_key).join(cv, corpus_key)
              .select(query_key, corpus_key, cosine("_qv", "_cv").alias("score")))
    final = Window.partitionBy(query_key).orderBy(F.desc("score"), F.asc(corpus_key))
    return (scored.withColumn("rank", F.row_number().over(final).cast(IntegerType()))
            .where(F.col("rank") <= k)
            .select(query_key, "rank", corpus_key, "score"))
