"""Near-duplicate documents by SetSketch registers and confirmed links.

A document is the set of its distinct five-word shingles.  Each register of
its sketch keeps the smallest of the set's hash values under one hash
function, as a step on an exponential scale.  The sketch of a union is the
register-wise maximum, and two registers agree about as often as the sets
overlap.

1. Sets that are equal collapse into one node, whatever their number.
2. Nodes that agree in all registers of a band fall into a common cluster.
3. Within a cluster the joint likelihood of two sketches, given the known set
   sizes, rules out pairs that are clearly too different.  The others are
   confirmed on the full sets.  Large clusters are split into blocks that meet
   in pairs, each in its own group; a pair that other links connect already is
   not tested, and only links that connect something new leave a group.
4. Components of the confirmed links are the classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khonha.llm.bpe import text_slices
from khonha.llm.components import connected_components
from khonha.session import reliable_checkpoint, scratch_path

SHINGLE_WORDS = 5
LINK_PERCENT = 85  # of the union, unless the caller names another share
# 24 bands of 5 registers find a pair that shares 80 percent with probability 0.9999.
BANDS, BAND_REGISTERS = 24, 5
BASE, RATE, TOP = 1.001, 20.0, 65_535  # scale of the registers
BLOCK = 256
# Twice the log-likelihood ratio above which a pair is ruled out: six
# standard deviations.
RULED_OUT = 36.0

_RANDOM = np.random.default_rng(20_240_101)
_FACTORS = _RANDOM.integers(0, 1 << 63, BANDS * BAND_REGISTERS, np.uint64) * 2 + 1
_PLACES = _RANDOM.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * 2 + 1
_COLUMNS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_REGISTERS), np.uint64) * 2 + 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs without ASCII white space; A-Z count as a-z.  A text of
    fewer than five words is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE_WORDS, len(words))
    sums = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        sums += hashes[i:len(words) - n + 1 + i] * _PLACES[i]
    return np.unique(_mixed(sums))


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a non-empty set of hashes."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(low, (shingles[i:i + 512, None] * _FACTORS).min(axis=0), out=low)
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP).astype(np.uint16)


def may_link(size: int, sizes: np.ndarray, more: np.ndarray, fewer: np.ndarray,
             threshold: float) -> np.ndarray:
    """Which sets may overlap one of ``size`` by ``threshold``, judged by sketches.

    The sizes themselves must allow that overlap.
    ``more`` and ``fewer`` count the registers in which the one sketch is
    above or below each other one.
    """
    u = size / (size + sizes)
    v = 1 - u
    equal = len(_FACTORS) - more - fewer

    def step(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(overlap: np.ndarray) -> np.ndarray:
        above = np.maximum(step(u - v * overlap), 1e-12)
        below = np.maximum(step(v - u * overlap), 1e-12)
        return more * np.log(above) + fewer * np.log(below) \
            + equal * np.log(np.maximum(1 - above - below, 1e-12))

    most = np.minimum(u / v, v / u)
    seen = np.minimum(equal / len(_FACTORS), most)
    ratio = likelihood(seen) - likelihood(np.minimum(threshold, most))
    return (seen >= threshold) | (2 * ratio <= RULED_OUT)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            nodes, sizes, bands = [], [], []
            for text in part.column("text").to_pylist():
                found = shingle_set(text)
                sizes.append(len(found))
                nodes.append(_node(found))
                if len(found):
                    sums = (registers(found).astype(np.uint64).reshape(_COLUMNS.shape)
                            * _COLUMNS).sum(axis=1)
                    bands.append(_mixed(sums + _COLUMNS[:, 0]).view(np.int64))
                else:
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "node", "n_shingles", "bands"])


def _node(shingles: np.ndarray) -> int:
    """One signed 64-bit name for equal sets."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            rows = []
            for row in part.select(["text", "node", "cluster", "n_blocks"]).to_pylist():
                found = shingle_set(row["text"])
                if _node(found) == row["node"]:  # else another text under the same id
                    rows.append({"node": row["node"], "cluster": row["cluster"],
                                 "n_blocks": row["n_blocks"], "shingles": found.tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=_SETS)


_SETS = pa.schema([("node", pa.int64()), ("cluster", pa.int64()), ("n_blocks", pa.int64()),
                   ("shingles", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _confirm(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the sets of one pair of blocks."""
    first = {n: i for i, n in enumerate(table.column("node").to_pylist())}
    nodes, picked = list(first), list(first.values())
    all_sets, all_blocks = table.column("shingles").to_pylist(), table.column("own").to_pylist()
    sets = [np.frombuffer(all_sets[i], np.uint64) for i in picked]
    blocks = np.array([all_blocks[i] for i in picked])
    crossing = len(set(blocks.tolist())) > 1
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([registers(s) for s in sets])
    names = np.unique(np.concatenate(sets), return_inverse=True)[1]
    local = np.split(names, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(names), bool)
    group = np.arange(len(nodes))
    links = []
    for i in range(len(nodes) - 1):
        rest = np.arange(i + 1, len(nodes))
        rest = rest[(group[rest] != group[i]) & ((blocks[rest] != blocks[i]) | (not crossing))]
        # In whole numbers, so that a set and its part at exactly the threshold stay.
        rest = rest[100 * np.minimum(sizes[i], sizes[rest])
                    >= percent * np.maximum(sizes[i], sizes[rest])]
        if len(rest):
            more = (sketches[i] > sketches[rest]).sum(axis=1)
            fewer = (sketches[i] < sketches[rest]).sum(axis=1)
            rest = rest[may_link(sizes[i], sizes[rest], more, fewer, percent / 100)]
        if not len(rest):
            continue
        marked[local[i]] = True
        for j in rest.tolist():
            if group[j] != group[i]:
                common = np.count_nonzero(marked[local[j]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    links.append({"a": nodes[i], "b": nodes[j]})
                    group[group == group[j]] = group[i]
        marked[local[i]] = False
    return pa.Table.from_pylist(links, schema=_LINKS)


def duplicate_classes(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """Near-duplicate classes of ``docs`` (doc_id, text; other columns are ignored).

    One row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id reachable over links of at least ``percent`` overlap) and kept (the
    row's own id is that one).  Null and empty texts are linked with nothing.
    A row with a null id belongs to its class but is never kept.  Below 80
    percent, more and more pairs are missed.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = reliable_checkpoint(texts.mapInArrow(
        _sketch, "doc_id long, node long, n_shingles long, bands array<long>"))

    sets = sketches.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    keys = sets.select("node", F.explode("bands").alias("band"))
    lowest = keys.groupBy("band").agg(F.min("node").alias("low"), F.count("node").alias("n")) \
        .where("n > 1").select("band", "low")
    clusters = connected_components(
        keys.join(lowest, "band").select(F.col("node").alias("a"), F.col("low").alias("b")))

    blocks = clusters.groupBy(F.col("component").alias("cluster")).agg(
        F.ceil(F.count("node") / BLOCK).alias("n_blocks"))
    members = sets.select("node", F.col("doc_id").alias("_id")).join(
        clusters.select("node", F.col("component").alias("cluster")), "node").join(blocks, "cluster")
    own = F.pmod(F.xxhash64("node"), "n_blocks")
    meeting = (texts.join(members, F.col("doc_id").eqNullSafe(F.col("_id")))
               .select("text", "node", "cluster", "n_blocks")
               .mapInArrow(_sets, "node long, cluster long, n_blocks long, shingles binary")
               .withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
               .select("cluster", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j"), "own", "node", "shingles"))
    links = meeting.groupBy("cluster", "i", "j").applyInArrow(
        lambda table: _confirm(table, percent), "a long, b long")
    classes = connected_components(links)

    named = sketches.drop("bands").join(classes, "node", "left").withColumn(
        "class", F.coalesce("component", "node"))
    lowest_ids = named.where("n_shingles > 0").groupBy("class").agg(
        F.min("doc_id").alias("component_id"))
    return named.join(lowest_ids, "class", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def drop_near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """``docs`` with exactly one row of each class, the first one in the table's order.

    Rows are told apart by their place, not by doc_id, so null and repeated
    ids neither save nor cost a row.  Rows without words all stay.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "numbered-rows")
    # Written once, so that every row keeps its number; columns may have any name.
    docs.select(F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")) \
        .write.parquet(path)
    rows = spark.read.parquet(path)
    dropped = duplicate_classes(rows.select(F.col("id").alias("doc_id"), "row.text"), percent) \
        .where(~F.col("kept")).select("doc_id")
    return rows.join(dropped, F.col("id") == F.col("doc_id"), "left_anti").select("row.*")
