"""Mixing sources to target weights over a domain, language and source tree.

A token budget flows down the tree by relative weights.  A branch that cannot
spend its share, because its documents run out even after the allowed number
of epochs, leaves the rest to its siblings; only what all of them cannot
spend goes to the branches next to their parent.  Each source then takes whole
epochs and a prefix of one more, in an order drawn from the seed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khonha.session import reliable_checkpoint


def word_count(text: Column) -> Column:
    """Words between white space, a cheap stand-in for tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(supply: DataFrame, levels: Sequence[str],
                 weights: Sequence[Mapping[str, float]], share: float, max_epochs: int
                 ) -> DataFrame:
    """Add ``budget`` to every leaf of ``supply`` (the level columns and tokens).

    The root's budget is ``share`` times all tokens, or what there is.
    ``weights`` holds, level by level, the relative weight of each name; names
    that are missing weigh 1.  Children share a parent's budget b so that each
    gets min(capacity, weight * x) with one x for all.  With the children in
    order of capacity / weight, x is the largest of the values that follow
    from taking the first 0, 1, 2, ... of them as used up.
    """
    everything = F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    nodes = supply.select(*levels, "tokens", (F.col("tokens") * max_epochs).alias("capacity"),
                          (everything * F.lit(float(min(share, max_epochs)))).alias("budget"))
    for depth, level in enumerate(levels):
        parent, own = list(levels[:depth]), list(levels[:depth + 1])
        names = weights[depth]
        weight = reduce(lambda rest, name: F.when(F.col(level) == name, float(names[name]))
                        .otherwise(rest), names, F.lit(1.0))
        children = nodes.groupBy(*own).agg(
            F.sum("capacity").alias("room"), F.first("budget").alias("above")) \
            .withColumn("weight", weight)
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy(F.try_divide("room", "weight").asc_nulls_last(), level)
        used = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("x", F.try_divide(F.col("above") - used, left)) \
            .withColumn("x", F.max("x").over(siblings)) \
            .select(*own, F.least("room", F.coalesce(F.col("x") * F.col("weight"), F.lit(0.0)))
                    .alias("budget"))
        nodes = nodes.drop("budget").join(children, own)
    return nodes.select(*levels, "tokens", "budget")


MOST_SENT = 100_000  # sources whose cuts are sent to all tasks, about 10 MB


def mix_sources(docs: DataFrame, levels: Mapping[str, Column],
                weights: Sequence[Mapping[str, float]], share: float, seed: int,
                max_epochs: int = 1, tokens: Column | None = None) -> DataFrame:
    """Draw ``share`` times the tokens of ``docs`` in the proportions of ``weights``.

    ``levels`` names the tree's levels from the top and gives their columns;
    null and empty names are one branch.  ``tokens`` is a document's length
    (words by default).  Returns the rows of ``docs`` with ``epoch`` (from 1):
    a row occurs once for each epoch that draws it.  A source never exceeds
    its budget, and misses it by less than its next document.  Rows that are
    equal in doc_id and text are drawn together.  Documents without tokens
    cost nothing and come with the epochs that reach them.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    kept = [c for c in docs.columns if c != "epoch"]
    tagged = docs.select(
        F.struct(*kept).alias("_row"), *[F.coalesce(c.cast("string"), F.lit("")).alias(n)
               for n, c in zip(names, levels.values())],
        F.xxhash64("doc_id", "text").alias("_key"),
        (word_count(F.col("text")) if tokens is None else tokens).alias("tokens"))
    slim = reliable_checkpoint(tagged.select(*names, "_key", "tokens"))

    supply = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = share_budget(supply, names, weights, share, max_epochs)
    full = F.floor(F.coalesce(F.try_divide("budget", "tokens"), F.lit(0.0)) + 1e-9)
    budgets = reliable_checkpoint(budgets.select(
        *names, full.alias("_full"), (F.col("budget") - full * F.col("tokens")).alias("_rest")))

    # The last epoch's order is a hash; whole slices of it are summed first, and
    # only the slice in which the budget ends is walked document by document.
    order = F.xxhash64(F.lit(seed), "_full", "_key")
    placed = slim.join(budgets, names).withColumn("_order", order).withColumn(
        "_slice", F.shiftright("_order", 52))
    running = Window.partitionBy(*names).orderBy("_slice")
    slices = placed.groupBy(*names, "_slice").agg(F.sum("tokens").alias("n")).withColumn(
        "_spent", F.sum("n").over(running) - F.col("n"))
    last = slices.join(budgets, names).where("_spent <= _rest").groupBy(*names).agg(
        F.max_by(F.struct("_slice", "_spent"), "_slice").alias("_last"))
    last = last.select(*names, "_last._slice", "_last._spent")
    walked = Window.partitionBy(*names).orderBy("_order")
    ends = placed.join(last, [*names, "_slice"]).withColumn(
        "_spent", F.col("_spent") + F.sum("tokens").over(walked)) \
        .where("_spent <= _rest").groupBy(*names).agg(F.max("_order").alias("_end"))
    # Without a document in the last slice the prefix ends where that slice begins.
    cuts = budgets.join(last.drop("_spent"), names, "left").join(ends, names, "left").select(
        *names, "_full", F.coalesce("_end", F.greatest(
            F.shiftleft("_slice", 52), F.lit(1 - (1 << 63))) - 1).alias("_end"))

    # Texts stay where they are while the sources are few enough to be sent around.
    cuts = reliable_checkpoint(cuts)
    if cuts.count() <= MOST_SENT:
        cuts = F.broadcast(cuts)
    copies = F.col("_full") + F.when((F.col("_order") <= F.col("_end")) & (
        F.col("_full") < max_epochs), 1).otherwise(0)
    return (tagged.join(cuts, names).withColumn("_order", order)
            .withColumn("_copies", copies.cast("int")).where("_copies > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select("_row.*", "epoch"))
