"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b of type long).

    ``component`` is the smallest node that is reachable.  Each pass hangs a
    node's larger neighbours on the smallest one around it and then joins the
    smaller ones there too, so long chains shrink quickly; it ends when every
    node hangs directly on its component.  Minima are aggregated before the
    shuffle and joined back, so a node with very many links stays splittable.
    """
    # Saved first: every pass reads the edges several times.
    edges = reliable_checkpoint(links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("low")) \
            .select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(around, "a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        hung = large.join(lowest, "a").where("b != low").select(
            F.col("b").alias("a"), F.col("low").alias("b"))
        edges = reliable_checkpoint(
            hung.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        state = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select(F.col("b").alias("node"), F.col("b").alias("component")))
