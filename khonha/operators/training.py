"""Training data for encoder adaptation: pairs, negatives and triplets.

Search terms are anchors and the Thai names of the products they opened are
positives.  Negatives are seeded random sellable products, drawn by hashing
each pair occurrence to a corpus slot and joining on the slot, so the draw
is repeatable, independent of partitioning and needs no driver-side list.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from khonha.operators.encoders import Encoder, HashingEncoder
from khonha.operators.numbering import dense_index
from khonha.session import reliable_checkpoint

# Copies of one pair are numbered in chunks of this size, so a pair repeated
# millions of times is expanded by many tasks instead of one.
OCCURRENCE_CHUNK = 4096


def training_pairs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(anchor, positive, product_id)``: each search with the opened product's
    Thai name.  Ids match as text, so '007' does not match 7; repeats stay."""
    left = log.select(F.col("search_term").alias("anchor"), "menu_id")
    right = catalog.select("product_id", F.col("product_name_th").alias("positive"),
                           F.col("product_id").cast("string").alias("_pid"))
    return (left.join(right, left["menu_id"] == right["_pid"], "inner")
            .select("anchor", "positive", "product_id"))


def anchor_groups(pairs: DataFrame, min_count: int = 2) -> DataFrame:
    """Per anchor: distinct products, pair count and distinct positives.

    Keeps anchors with at least ``min_count`` pairs, except the one-space
    anchor; null anchors are left out.
    """
    return (pairs.where(F.col("anchor").isNotNull())
            .groupBy("anchor")
            .agg(F.sort_array(F.collect_set("product_id")).alias("product_ids"),
                 F.count(F.lit(1)).alias("count"),
                 F.sort_array(F.collect_set("positive")).alias("positives"))
            .where((F.col("count") >= min_count) & (F.col("anchor") != F.lit(" "))))


def number_copies(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Number identical rows 1..m as ``occurrence`` without sorting a group.

    Rows are counted per key (partial aggregation), split into bounded
    chunks, spread across tasks and expanded back.  Copies are equal, so the
    expansion reproduces the rows.
    """
    counts = pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    chunks = counts.withColumn("_start", F.explode(
        F.sequence(F.lit(1), F.col("_m"), F.lit(OCCURRENCE_CHUNK))))
    spread = chunks.repartition(F.xxhash64(*keys, "_start"))
    return spread.withColumn("occurrence", F.explode(F.sequence(
        F.col("_start"), F.least(F.col("_m"), F.col("_start") + OCCURRENCE_CHUNK - 1)))
    ).drop("_m", "_start")


def negative_slot_hash(seed: int, anchor, product_id, occurrence):
    """First 16 hex digits of MD5('seed|anchor|product_id|occurrence') as decimal(20,0)."""
    text = F.concat_ws("|", F.lit(str(seed)), F.coalesce(anchor, F.lit("")),
                       product_id.cast("string"), occurrence.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 16), 16, 10).cast("decimal(20,0)")


def sample_negatives(pairs: DataFrame, eligible: DataFrame, seed: int = 42) -> DataFrame:
    """Give each pair with a positive one seeded random sellable product not its own.

    The corpus is numbered ``0..N-1`` by product id.  With ``h`` the pair
    occurrence's hash and ``p`` the slot of the pair's product:
    ``s = h mod (N - 1)`` plus 1 when ``s >= p``; when the product is not in
    the corpus, ``s = h mod N``.  Raises when ``N < 2``.
    """
    slots = dense_index(eligible.select("product_id"), ["product_id"], "slot")
    n = slots.count()
    if n < 2:
        raise ValueError(f"need at least two sellable products to draw negatives, got {n}")
    kept = pairs.where(F.col("positive").isNotNull())
    numbered = number_copies(kept, ["anchor", "positive", "product_id"])
    own = slots.select("product_id", F.col("slot").alias("_p"))
    h = negative_slot_hash(seed, F.col("anchor"), F.col("product_id"), F.col("occurrence"))
    drawn = (numbered.join(own, "product_id", "left")
             .withColumn("_h", h)
             .withColumn("_s", F.when(F.col("_p").isNull(), F.pmod(F.col("_h"), F.lit(n)))
                         .otherwise(F.pmod(F.col("_h"), F.lit(n - 1))).cast("bigint"))
             .withColumn("_s", F.when(F.col("_p").isNotNull() & (F.col("_s") >= F.col("_p")),
                                      F.col("_s") + 1).otherwise(F.col("_s"))))
    neg = slots.select(F.col("slot").alias("_s"), F.col("product_id").alias("negative_id"))
    return drawn.join(neg, "_s").select("anchor", "positive", "product_id", "negative_id",
                                        "occurrence")


def draw_balanced_negatives(pairs: DataFrame, eligible: DataFrame, seed: int = 42) -> DataFrame:
    """Give each pair with a positive a random sellable product, without replacement.

    Pairs in random order take the products of a shuffled corpus one after the
    other, starting over when it is used up, so with P pairs and N products
    each product is drawn P / N times, rounded up or down.  Pairs that drew
    their own product then pass their draws on among themselves: sorted by
    product, each takes the draw that stands as many places before it as the
    most frequent product has rows.  If that product holds more than half of
    them, as many other pairs as are missing join in.  Raises when no such
    draw exists.  Returns ``(anchor, positive, product_id, negative_id)``.
    """
    keys = ["anchor", "positive", "product_id"]
    numbered = number_copies(pairs.where(F.col("positive").isNotNull()), keys)
    shuffled = dense_index(numbered, [F.xxhash64(F.lit(seed), *keys, "occurrence"),
                                      *keys, "occurrence"], "_at")
    products = eligible.select("product_id").distinct()
    total, n = shuffled.count(), products.count()
    if n < 2:
        raise ValueError(f"need at least two sellable products to draw negatives, got {n}")
    own = shuffled.join(products, "product_id", "left_semi").groupBy("product_id").count() \
        .orderBy(F.desc("count"), "product_id").first()
    spare = total - (own["count"] if own else 0)  # pairs that may draw the commonest product
    if spare < total // n:
        raise ValueError("too many pairs of one product to use every product evenly")
    # Where it cannot be drawn once more than the least, it stands last.
    last = F.col("product_id") == (own[0] if own and spare == total // n else None)
    slots = dense_index(products, [F.coalesce(last, F.lit(False)),
                                   F.xxhash64(F.lit(seed), "product_id"), "product_id"], "_slot")
    drawn = reliable_checkpoint(shuffled.withColumn("_slot", F.pmod("_at", F.lit(n))).join(
        slots.withColumnRenamed("product_id", "negative_id"), "_slot"))

    clashing = drawn.where("product_id = negative_id")
    counts = clashing.groupBy("product_id").count()
    most = counts.orderBy(F.desc("count"), "product_id").first()
    if most:
        common, shift = most
        missing = max(2 * shift - clashing.count(), 0)
        moving = clashing.withColumn("_joins", F.lit(False))
        if missing:
            others = drawn.where((F.col("product_id") != common) & (F.col("negative_id") != common)
                                 & (F.col("product_id") != F.col("negative_id")))
            moving = moving.unionByName(dense_index(others, ["_at"], "_nth").where(
                F.col("_nth") < missing).drop("_nth").withColumn("_joins", F.lit(True)))
        moving = dense_index(moving, [F.col("product_id") != common, "_joins", "product_id", "_at"],
                             "_place")
        size = moving.count()
        passed = moving.select(F.pmod(F.col("_place") + shift, F.lit(size)).alias("_place"),
                               F.col("negative_id").alias("_passed"))
        drawn = drawn.join(moving.select("_at", "_place").join(passed, "_place"), "_at", "left") \
            .withColumn("negative_id", F.coalesce("_passed", "negative_id"))
    return drawn.select(*keys, "negative_id")


def build_triplets(pairs: DataFrame, eligible: DataFrame, seed: int = 42,
                   min_count: int = 2) -> DataFrame:
    """``(anchor, positive, product_id, negative_id, negative)`` for training.

    Pairs whose anchor forms an anchor group and whose positive is present,
    each with its drawn negative and that product's raw Thai name.
    """
    groups = anchor_groups(pairs, min_count).select("anchor")
    drawn = sample_negatives(pairs, eligible, seed).join(groups, "anchor", "left_semi")
    names = eligible.select(F.col("product_id").alias("negative_id"),
                            F.col("product_name_th").alias("negative"))
    return drawn.join(names, "negative_id", "left").select(
        "anchor", "positive", "product_id", "negative_id", "negative")


def triplet_texts(negatives: DataFrame, eligible: DataFrame) -> DataFrame:
    """Drawn negatives joined to the negative's Thai name; null texts left out."""
    names = eligible.select(F.col("product_id").alias("negative_id"),
                            F.col("product_name_th").alias("negative"))
    return (negatives.join(names, "negative_id", "left")
            .where(F.col("anchor").isNotNull() & F.col("positive").isNotNull()
                   & F.col("negative").isNotNull()))


def text_vectors(df: DataFrame, columns: list[str], encoder: Encoder | None = None) -> DataFrame:
    """``(text, vector)`` for the distinct non-null texts of ``columns``.

    Each text is encoded once however often it repeats; joins back to the
    rows are broadcast when the table is small and skew-split otherwise.
    """
    encoder = encoder or HashingEncoder()
    texts = None
    for c in columns:
        part = df.select(F.col(c).alias("text")).where(F.col("text").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    texts = texts.distinct()
    return texts.select("text", encoder.vector(F.col("text")).alias("vector"))


def with_vectors(df: DataFrame, columns: dict[str, str], encoder: Encoder | None = None
                 ) -> DataFrame:
    """Add a vector column per text column (``{text_col: vector_col}``).

    A light encoder encodes the texts where they stand, so no vector is shuffled;
    with others each distinct text is encoded once.
    """
    encoder = encoder or HashingEncoder()
    if encoder.light:
        return df.withColumns({v: encoder.vector(F.col(t)) for t, v in columns.items()})
    vecs = text_vectors(df, list(columns), encoder)
    out = df
    for text_col, vec_col in columns.items():
        v = vecs.select(F.col("text").alias(f"_{vec_col}_t"), F.col("vector").alias(vec_col))
        out = out.join(v, out[text_col] == v[f"_{vec_col}_t"], "left").drop(f"_{vec_col}_t")
    return out


@arrow_udf(DoubleType())
def _farther(a: pa.Array, p: pa.Array, n: pa.Array) -> pa.Array:
    """``|a-p| - |a-n|`` per row, for a batch at a time; null when a vector is."""
    known = pc.and_(pc.and_(a.is_valid(), p.is_valid()), n.is_valid())
    rows = np.flatnonzero(known.to_numpy(zero_copy_only=False))
    out = np.zeros(len(a))
    if len(rows):
        a, p, n = (v.filter(known).flatten().to_numpy(zero_copy_only=False).astype(float)
                   .reshape(len(rows), -1) for v in (a, p, n))
        out[rows] = np.linalg.norm(a - p, axis=1) - np.linalg.norm(a - n, axis=1)
    return pa.array(out, mask=~known.to_numpy(zero_copy_only=False))


def triplet_loss(triplets: DataFrame, encoder: Encoder | None = None,
                 margin: float = 1.0) -> DataFrame:
    """Margin triplet loss ``max(|a-p| - |a-n| + margin, 0)``, Euclidean.

    Identical triplets are counted first, unless a light encoder makes that cost more
    than it saves: it would shuffle all texts.  Returns one row: ``triplets``,
    ``mean_loss`` and ``positive_share``.
    """
    if (encoder or HashingEncoder()).light:
        counted = triplets.withColumn("_n", F.lit(1).cast("long"))
    else:
        counted = triplets.groupBy("anchor", "positive", "negative").agg(
            F.count(F.lit(1)).alias("_n"))
    vecs = with_vectors(counted, {"anchor": "a", "positive": "p", "negative": "n"}, encoder)
    loss = F.greatest(_farther("a", "p", "n") + F.lit(margin), F.lit(0.0))
    scored = vecs.select("_n", loss.alias("loss"))
    total = F.sum("_n")
    return scored.agg(total.alias("triplets"),
                      (F.sum(F.col("loss") * F.col("_n")) / total).alias("mean_loss"),
                      (F.sum((F.col("loss") > 0).cast("long") * F.col("_n")) / total)
                      .alias("positive_share"))
