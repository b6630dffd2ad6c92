"""Chat texts from logged conversations, without the snapshots they outgrew.

Chat services log a conversation again after every reply, so a log holds many
conversations that are only the beginning of a longer one.  A rolling hash
names each beginning: the sum of hashes of its turns, each salted with the
turn's place.  Conversations whose name is also that of a beginning of a
longer one are dropped by an anti-join, and of equal ones the smallest id
stays.  Only native expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _running_hash(order, salt: int) -> list[Column]:
    """Two sums that together take in all 64 bits of every turn's hash."""
    turn = F.xxhash64(F.lit(salt), "place", F.coalesce("role", F.lit("")),
                      F.coalesce("text", F.lit("")))
    return [F.sum(turn.bitwiseAND((1 << 32) - 1)).over(order),
            F.sum(F.shiftrightunsigned(turn, 32)).over(order)]


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, place, name, is_last) for the beginning that ends at each turn."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = order.rowsBetween(Window.unboundedPreceding, 0)
    return (turns.select("conv_id", "turn", "role", "text", F.row_number().over(order)
                         .alias("place"),
                         F.lead(F.lit(1)).over(order).isNull().alias("is_last"))
            .select("conv_id", "place", F.struct(*[
                c.alias(f"h{i}") for i, c in enumerate(
                    _running_hash(rows, 1) + _running_hash(rows, 2))]).alias("name"), "is_last"))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """Ids (conv_id) of the conversations that begin no longer one."""
    prefixes = turn_prefixes(turns)
    whole = prefixes.where("is_last").groupBy("place", "name").agg(F.min("conv_id").alias("conv_id"))
    begun = prefixes.where("NOT is_last").select("place", "name").distinct()
    return whole.join(begun, ["place", "name"], "left_anti").select("conv_id")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One chat text per longest conversation of ``turns``.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Returns conv_id, n_turns and text.  Turns are ordered by turn, then role
    and text; repeated rows are repeated turns.  Null roles and texts are
    empty, and rows without a conv_id belong to no conversation.  Markers that
    stand in a turn's own text are broken up, so they cannot end the turn.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text")
    said = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.concat(
        F.lit(OPEN), F.coalesce(t["role"], F.lit("")), F.lit("\n"),
        F.replace(F.coalesce(t["text"], F.lit("")), F.lit("<|"), F.lit("< |")),
        F.lit(CLOSE + "\n")))
    return (rows.join(longest_conversations(rows), "conv_id", "left_semi")
            .groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"),
                                    F.array_join(said, "").alias("text")))
