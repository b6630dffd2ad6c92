"""Search terms that lead users to the same products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khonha.session import reliable_checkpoint

# Products of all terms in a block, on average.
BLOCK_PRODUCTS = 1_000_000

_RELATED = pa.schema([("search_term", pa.string()), ("related_term", pa.string()),
                      ("shared", pa.int64()), ("score", pa.float64())])


def _closest(k: int):
    """The ``k`` terms of one block that share most with each term of another."""
    def closest(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            right = right.take(pa.array(np.argsort(np.array(
                right.column("term").to_pylist(), dtype=object), kind="stable")))
            terms = right.column("term").to_pylist()
            lists = right.column("products").combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            products = lists.flatten().to_numpy()
            order = np.argsort(products, kind="stable")
            products, owners = products[order], np.repeat(np.arange(len(terms)), sizes)[order]
            for term, own in zip(left.column("term").to_pylist(), left.column("products")):
                own = own.values.to_numpy()
                first = np.searchsorted(products, own)
                counts = np.searchsorted(products, own, "right") - first
                places = np.arange(counts.sum()) + np.repeat(
                    first - np.cumsum(counts) + counts, counts)
                shared = np.bincount(owners[places], minlength=len(terms))
                score = shared / (len(own) + sizes - shared)
                some = [i for i in np.argsort(-score, kind="stable")[:k + 1].tolist()
                        if shared[i] and terms[i] != term]
                out += [{"search_term": term, "related_term": terms[i],
                         "shared": int(shared[i]), "score": float(score[i])} for i in some[:k]]
        return pa.Table.from_pylist(out, schema=_RELATED)
    return closest


def related_terms(interactions: DataFrame, min_count: int = 10, k: int = 10) -> DataFrame:
    """The ``k`` terms that share the largest part of their products with each term.

    Terms are compared without case of A-Z and outer spaces, and need
    ``min_count`` distinct interactions.  The score is the number of products
    that both terms led to over the number that either did.  Returns
    search_term, rank, related_term, shared and score.

    Terms meet in blocks, and only the best of a block leave it, so a product
    that many terms lead to does not turn into rows for all pairs of them.
    """
    term = F.translate(F.trim("search_term"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    rows = interactions.withColumn("search_term", term).where(F.col("search_term") != "").distinct()
    terms = reliable_checkpoint(
        rows.groupBy(F.col("search_term").alias("term")).agg(
            F.count(F.lit(1)).alias("n"),
            F.collect_set(F.col("product_id").cast("long")).alias("products"))
        .where(F.col("n") >= min_count).drop("n"))
    total = terms.agg(F.sum(F.size("products"))).first()[0] or 0
    blocks = max(-(-total // BLOCK_PRODUCTS), 1)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    found = terms.select("term", "products", own.alias("a"), every.alias("b")).groupBy(
        "a", "b").cogroup(terms.select("term", "products", every.alias("a"), own.alias("b"))
                          .groupBy("a", "b")).applyInArrow(
        _closest(k), "search_term string, related_term string, shared long, score double")
    order = Window.partitionBy("search_term").orderBy(F.desc("score"), "related_term")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "search_term", "rank", "related_term", "shared", "score")
