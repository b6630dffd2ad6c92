"""Hard negatives for contrastive training, found in packed R-trees.

A hard negative of an anchor and one of its positives is a row of another label
that is nearly as close to the anchor as the positive is, but not as close or
closer: such a row may be a positive that nobody labelled.

Vectors are cut to whole numbers, so that scores are exact.  The rows are dealt
out by ranges of their first coordinates; each range is packed into an R-tree by
sorting and tiling one coordinate after the other.  A node's bounding box gives an
interval for each coordinate's share of an inner product, and their sum bounds
every score below the node.  A search takes nodes from a queue, the most
promising first.  It leaves out those whose interval lies outside the wanted
window of scores and ends at the first that is strictly below the k-th score
found, so rows of equal score are never lost.

Trees and anchors meet in blocks of bounded size; only the best rows of a block
leave it.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from khonha.session import reliable_checkpoint

LEAF_ROWS, FANOUT = 256, 8
TREE_ROWS, ANCHOR_ROWS = 16_384, 4_096  # that meet in one task
_EXACT = 1 << 53  # whole numbers up to this are exact as doubles


def str_order(vectors: np.ndarray, leaf: int = LEAF_ROWS) -> np.ndarray:
    """Row order of sort-tile-recursive packing: each ``leaf`` rows make a tile."""
    def tile(rows: np.ndarray, coordinate: int) -> Iterator[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages < 2 or coordinate == vectors.shape[1]:
            yield rows
            return
        slabs = max(2, round(pages ** (1 / (vectors.shape[1] - coordinate))))
        rows = rows[np.argsort(vectors[rows, coordinate], kind="stable")]
        size = -(-pages // slabs) * leaf
        for start in range(0, len(rows), size):
            yield from tile(rows[start:start + size], coordinate + 1)
    return np.concatenate([*tile(np.arange(len(vectors)), 0)])


@dataclass
class PackedTree:
    """An R-tree over the rows of ``vectors``, which are in packed order.

    ``low`` and ``high`` are the boxes of all nodes, level by level from the
    leaves up; ``starts`` has the first node of each level.
    """

    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    starts: list[int]

    @classmethod
    def of(cls, vectors: np.ndarray) -> PackedTree:
        def boxes(pick: np.ufunc) -> list[np.ndarray]:
            levels = [pick.reduceat(vectors, np.arange(0, len(vectors), LEAF_ROWS))]
            while len(levels[-1]) > 1:
                levels.append(pick.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
            return levels
        low, high = boxes(np.minimum), boxes(np.maximum)
        return cls(vectors, np.concatenate(low), np.concatenate(high),
                   np.cumsum([0, *map(len, low)]).tolist())

    def intervals(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score below each node, for each asked vector."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        return (up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T)

    def best(self, bounds: tuple[np.ndarray, np.ndarray], scores: Callable[[int], np.ndarray],
             k: int, least: float, most: float) -> tuple[list[int], int]:
        """The ``k`` rows of greatest score from ``least`` to ``most``, and all ties.

        ``bounds`` are one vector's intervals, and ``scores`` gives the scores
        of a leaf's rows, NaN for those that are not wanted.  Also returns how
        many leaves were looked into.
        """
        lower, upper = bounds
        top = len(self.starts) - 2
        queue = [(-upper[-1], top, self.starts[top])]
        found: list[tuple[float, int]] = []
        kth, seen = -np.inf, 0
        while queue:
            bound, level, node = heapq.heappop(queue)
            if -bound < kth or -bound < least:
                break
            if lower[node] > most:
                continue
            at = node - self.starts[level]
            if level:
                first = self.starts[level - 1] + at * FANOUT
                for child in range(first, min(first + FANOUT, self.starts[level])):
                    heapq.heappush(queue, (-upper[child], level - 1, child))
                continue
            values, seen = scores(at), seen + 1
            rows = np.flatnonzero((values >= max(least, kth)) & (values <= most))
            if len(rows):
                found += zip(values[rows].tolist(), (rows + at * LEAF_ROWS).tolist())
                if len(found) >= k:
                    kth = heapq.nlargest(k, [score for score, _ in found])[-1]
                    found = [f for f in found if f[0] >= kth]
        return [row for _, row in found], seen


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return joined.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_width(table: pa.Table) -> Iterator[pa.Table]:
    widths = pa.compute.list_value_length(table.column("vector"))
    for width in widths.unique():
        yield table.filter(pa.compute.equal(widths, width))


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """id, label and vector of the usable rows, each value x cut to floor(scale * x).

    Rows take no part where the id, the label or the vector is null, or where
    a value of the vector is null or not finite.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull()
                      & F.coalesce(fine, F.lit(False)) & (F.size("vector") > 0)).select(
        F.col("id").cast("long"), F.col("label").cast("long"),
        F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("long"))
        .alias("vector"))


def pack_trees(rows: DataFrame, count: int) -> DataFrame:
    """Deal ``rows`` into ``count`` ranges and order each for its tree.

    One output row per range and width of vectors: tree, ids, labels and
    vectors (all values in one list).  Equal vectors are told apart by their
    ids, so a frequent one fills many trees, not one.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = [b for b in batches if b.num_rows]
        for table in _by_width(pa.Table.from_batches(read)) if read else ():
            vectors = _matrix(table.column("vector"))
            table = table.take(str_order(vectors))
            yield pa.RecordBatch.from_pydict({
                "tree": pa.array([TaskContext.get().partitionId()], pa.int64()),
                "ids": [table.column("id").to_numpy()],
                "labels": [table.column("label").to_numpy()],
                "vectors": [_matrix(table.column("vector")).ravel()]})
    ranges = rows.repartitionByRange(count, F.get("vector", F.lit(0)), F.get("vector", F.lit(1)),
                                     "id")
    return reliable_checkpoint(ranges.mapInArrow(
        pack, "tree long, ids array<long>, labels array<long>, vectors array<long>"))


def search_trees(trees: DataFrame, count: int, asked: DataFrame, same_label: bool, k: int,
                 window: tuple[int, int] | None = None) -> DataFrame:
    """The best ``k`` rows for every row of ``asked``, with the anchor's label or others.

    ``asked`` has id, label, vector and targets (id, score), an empty list to
    search once without a window.  With a window (a, b) in percent, there is a
    search for each target, among the scores from a to b percent of its own.
    Returns anchor_id, anchor_label, target_id, target_score, rank, id and score.
    """
    blocks = max(-(-asked.count() // ANCHOR_ROWS), 1)
    low, high = window or (0, 0)

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for tree_row in left.to_batches():
            for i in range(tree_row.num_rows):
                ids, labels, flat = (tree_row.column(c)[i].values.to_numpy()
                                     for c in ("ids", "labels", "vectors"))
                same_width = [t for t in (_by_width(right) if right.num_rows else ())
                              if len(t.column("vector")[0]) * len(ids) == len(flat)]
                for table in same_width:
                    out += _search_block(PackedTree.of(flat.reshape(len(ids), -1)), ids, labels,
                                         table)
        return pa.Table.from_pylist(out, schema=_FOUND)

    def _search_block(tree, ids, labels, table):
        vectors = _matrix(table.column("vector"))
        largest = float(np.abs(vectors).max()) * float(np.abs(tree.vectors).max())
        if largest * vectors.shape[1] * 100 < _EXACT:  # then doubles are exact, and faster
            vectors = vectors.astype(float)
            tree = PackedTree(*(x.astype(float) for x in (tree.vectors, tree.low, tree.high)),
                              tree.starts)
        lower, upper = tree.intervals(vectors)
        for at, (anchor, label, targets) in enumerate(zip(
                *(table.column(c).to_pylist() for c in ("id", "label", "targets")))):
            known: dict[int, np.ndarray] = {}

            def scores(leaf: int) -> np.ndarray:
                if leaf not in known:
                    part = slice(leaf * LEAF_ROWS, (leaf + 1) * LEAF_ROWS)
                    wanted = (labels[part] == label) == same_label
                    known[leaf] = np.where(wanted & (ids[part] != anchor),
                                           tree.vectors[part] @ vectors[at], np.nan)
                return known[leaf]
            for target in targets or [{"id": None, "score": None}]:
                least, most = (-np.inf, np.inf) if window is None else (
                    -(-low * target["score"] // 100), high * target["score"] // 100)
                rows, _ = tree.best((lower[at], upper[at]), scores, k, least, most)
                for row in sorted(rows, key=lambda r: (
                        -scores(r // LEAF_ROWS)[r % LEAF_ROWS], ids[r]))[:k]:
                    yield {"anchor_id": anchor, "anchor_label": label, "target_id": target["id"],
                           "target_score": target["score"], "id": int(ids[row]),
                           "score": int(scores(row // LEAF_ROWS)[row % LEAF_ROWS])}

    sides = (trees.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))),
             asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
             .withColumn("tree", F.explode(F.sequence(
                 F.lit(0).cast("long"), F.lit(count - 1).cast("long")))))
    found = sides[0].groupBy("tree", "block").cogroup(sides[1].groupBy("tree", "block")) \
        .applyInArrow(search, "anchor_id long, anchor_label long, target_id long, "
                              "target_score long, id long, score long")
    order = Window.partitionBy("anchor_id", "anchor_label", "target_id").orderBy(
        F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


_FOUND = pa.schema([(name, pa.int64()) for name in (
    "anchor_id", "anchor_label", "target_id", "target_score", "id", "score")])


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of another label that score almost as high as an anchor's positives.

    ``rows`` has id, label and vector; ``anchors`` picks the anchors by id.  An
    anchor's positives are the ``positives`` best other rows of its label.  For
    each, the first ``negatives`` rows of other labels are returned whose score
    lies in the ``window``, in percent of the positive's score: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Scores are whole inner products of the scaled vectors; of equal ones the
    smaller id is first.  Vectors of different widths are never compared.
    Rows that repeat an id are candidates of their own, but not of an anchor
    of that id, which is the one of smallest label and vector.  A score of 0 or less leaves no room for negatives (0: those
    of score 0).  See :func:`whole_vectors` for rows that take no part.
    """
    whole = reliable_checkpoint(whole_vectors(rows, scale))
    count = max(-(-whole.count() // TREE_ROWS), 1)
    trees = pack_trees(whole, count)
    asked = whole.where(anchors).groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    nothing = F.array().cast("array<struct<id:long,score:long>>")
    best = search_trees(trees, count, asked.withColumn("targets", nothing), True, positives)
    targets = best.groupBy("anchor_id").agg(
        F.collect_list(F.struct("id", "score")).alias("targets"))
    with_targets = asked.join(targets, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    return search_trees(trees, count, reliable_checkpoint(with_targets), False, negatives,
                        window).select(
        "anchor_id", F.col("target_id").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), F.col("target_score").alias("positive_score"),
        F.col("score").alias("negative_score"))
