"""Nearest vectors by inner product with multiprobe p-stable hashing.

Vectors are scaled by the largest length and given one more coordinate that
makes them unit vectors; the largest inner product is then the smallest
distance.  Every table hashes a vector to a cell: a few Gaussian projections,
each cut into intervals.  A query does not look into its own cell only.  Where
a neighbour at the usual distance would fall is a normal distribution around
the query's projections, so the query visits cells in the order of their
probability until the wanted share of it is covered.

Cells are bundled, and a query goes to a bundle once with the list of its cells
there.  Large bundles are cut by row and by query, so that neither a frequent vector
nor a large number of queries fills one task.  A task scores each cell against the
queries that visit it, in double precision, and returns their best rows only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import erf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors read to fit the hashing, and queries among them.
SAMPLE, SAMPLE_QUERIES = 8_000, 400
TABLES, COVERED = 2, 0.85  # covered share of the neighbours in each table
EDGES = (-0.8, 0.0, 0.8)  # between the intervals of a projection
CELL_ROWS = 250  # wanted in a cell, on average
BUNDLE_ROWS, BUNDLE_QUERIES = 8_192, 4_096  # that meet in one task, about


@dataclass(frozen=True)
class CellIndex:
    """Projections of all tables, the scale of the vectors and the usual closeness."""

    width: int
    longest: float
    closeness: float  # inner product of a unit query and a scaled neighbour
    projections: np.ndarray  # table x projection x coordinate

    def spots(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Projections of raw vectors, table x vector x projection."""
        length = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / (length if query else self.longest)
        last = np.zeros_like(length) if query else np.sqrt(np.clip(
            1 - (unit ** 2).sum(axis=1, keepdims=True), 0, None))
        return np.einsum("nd,tkd->tnk", np.concatenate((unit, last), axis=1), self.projections)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table, table x vector."""
        steps = np.searchsorted(EDGES, self.spots(vectors, query=False))
        powers = (len(EDGES) + 1) ** np.arange(self.projections.shape[1])
        return (steps * powers).sum(axis=2)

    def probes(self, vectors: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(query, table, cells by falling probability) for every query and table."""
        spread = max(1 - self.closeness ** 2, 1e-6) ** 0.5
        bounds = np.array([-np.inf, *EDGES, np.inf])
        normal = np.vectorize(lambda x: (1 + erf(x / 2 ** 0.5)) / 2, otypes=[float])
        count = self.projections.shape[1]
        for table, spots in enumerate(self.spots(vectors, query=True)):
            below = normal((bounds - self.closeness * spots[:, :, None]) / spread)
            chances = np.diff(below, axis=2)
            for query, chance in enumerate(chances):
                cells, mass = np.zeros(1, np.int64), np.ones(1)
                for i in range(count):
                    cells = (cells[:, None] + np.arange(len(EDGES) + 1)
                             * (len(EDGES) + 1) ** i).ravel()
                    mass = (mass[:, None] * chance[i]).ravel()
                    order = np.argsort(-mass, kind="stable")
                    enough = np.searchsorted(np.cumsum(mass[order]),
                                             COVERED ** ((i + 1) / count)) + 1
                    cells, mass = cells[order[:enough]], mass[order[:enough]]
                yield query, table, cells.tolist()


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and all its values are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    joined = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return joined.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(
        len(column), -1)


def fit_cells(vectors: DataFrame, k: int, width: int) -> CellIndex:
    """Choose the hashing for ``vectors`` (id, vector) from a bounded sample.

    The number of projections follows the row count, and the usual closeness
    is that of the k-th neighbour, estimated on at most 8,000 rows.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, longest = vectors.agg(F.count("id"), F.max(norm)).first()
    some = _matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector")
                   .toArrow().column("vector"))
    queries = some[:SAMPLE_QUERIES] / np.linalg.norm(some[:SAMPLE_QUERIES], axis=1, keepdims=True)
    products = np.sort(queries @ some.T / longest, axis=1)[:, ::-1]
    rank = min(max(round(k * len(some) / n), 1), len(some) - 1)  # the query itself is first
    closeness = float(np.clip(np.median(products[:, rank]), 0, 0.999))
    count = round(np.log(max(n / CELL_ROWS, 1)) / np.log(len(EDGES) + 1))  # 0: one cell for all
    random = np.random.default_rng(11).normal(size=(TABLES, count, width + 1))
    return CellIndex(width, float(longest), closeness, random)


def best_rows(ids: np.ndarray, cells: np.ndarray, base: np.ndarray, names: np.ndarray,
              visited: list[np.ndarray], asked: np.ndarray, k: int):
    """The ``k`` best rows per query among those in the cells that it visits.

    Returns arrays of query numbers, ids and scores.  A query is no candidate of
    its own, and of rows that repeat an id the best one counts.
    """
    order = np.argsort(cells, kind="stable")
    visits = np.concatenate(visited)
    visitors = np.repeat(np.arange(len(names)), [len(v) for v in visited])
    by_cell = np.argsort(visits, kind="stable")
    visits, visitors = visits[by_cell], visitors[by_cell]
    kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    waiting, size, least = [kept], 0, np.full(len(names), -np.inf)

    def settle(parts):
        """Keep the best rows of all parts and note each query's k-th score."""
        query, found, score = map(np.concatenate, zip(*parts))
        ranked = np.lexsort((-score, found, query))
        query, found, score = query[ranked], found[ranked], score[ranked]
        first = np.append(True, (np.diff(query) != 0) | (np.diff(found) != 0))[:len(query)]
        query, found, score = query[first], found[first], score[first]
        ranked = np.lexsort((found, -score, query))
        query, found, score = query[ranked], found[ranked], score[ranked]
        starts = np.searchsorted(query, np.arange(len(names)))
        rank = np.arange(len(query)) - starts[query]
        last = rank == k - 1
        least[query[last]] = score[last]
        return query[rank < k], found[rank < k], score[rank < k]

    for cell in np.unique(cells):
        rows = order[slice(*np.searchsorted(cells[order], [cell, cell + 1]))]
        who = visitors[slice(*np.searchsorted(visits, [cell, cell + 1]))]
        if not len(who):
            continue
        products = asked[who] @ base[rows].T
        products[names[who, None] == ids[rows]] = -np.inf
        bar = least[who]
        if len(rows) > k and np.isinf(bar).any():
            bar = np.maximum(bar, np.partition(products, -k, axis=1)[:, -k])
        # Products can differ in their last digits from block to block; the
        # scores below do not.
        q, r = np.nonzero((products >= (bar - 1e-9 * np.abs(bar))[:, None])
                          & (products > -np.inf))
        waiting.append((who[q], ids[rows[r]], np.einsum("ij,ij->i", asked[who[q]], base[rows[r]])))
        size += len(q)
        if size > 4 * k * len(names):
            waiting, size = [settle(waiting)], 0
    return settle(waiting)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of largest inner product for every row that ``queries`` picks.

    ``vectors`` has id and vector (other columns are ignored).  Returns
    query_id, rank (from 1), id and score, nearest first and ties by smaller
    id; a query is no candidate of its own.  Vectors that are null, zero or
    hold null or non-finite values take no part.  Vectors of different widths
    are searched apart.  Rows that repeat an id count as one candidate.
    """
    rows = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")) \
        .where(usable(F.col("vector")) & F.col("id").isNotNull())
    widths = [row["width"] for row in rows.select(F.size("vector").alias("width")).distinct()
              .collect()]
    if not widths:
        return vectors.sparkSession.createDataFrame(
            [], "query_id long, rank int, id long, score double")
    found = reduce(DataFrame.unionByName, [
        _search(rows.where(F.size("vector") == width), queries, k, width)
        for width in sorted(widths)])
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn(
        "rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def _search(rows: DataFrame, queries: Column, k: int, width: int) -> DataFrame:
    """Candidates (query_id, id, score) of every query, some of them twice."""
    index = fit_cells(rows, k, width)
    bundles = max(rows.count() * TABLES // BUNDLE_ROWS, 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for table, cells in enumerate(index.cells(_matrix(batch.column("vector")))):
                    cells = cells * TABLES + table
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells % bundles), pa.array(cells), *batch.columns],
                        ["bundle", "cell", "id", "vector"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                picked, places, lists = [], [], []
                for query, table, cells in index.probes(_matrix(part.column("vector"))):
                    cells = np.array(cells) * TABLES + table
                    for bundle in np.unique(cells % bundles):
                        picked.append(query)
                        places.append(bundle)
                        lists.append(cells[cells % bundles == bundle])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places, pa.int64()), pa.array(lists, pa.list_(pa.int64())),
                     *part.take(pa.array(picked)).columns], ["bundle", "cells", "id", "vector"])

    placed = rows.mapInArrow(place, "bundle long, cell long, id long, vector array<double>")
    visits = rows.where(queries).mapInArrow(
        visit, "bundle long, cells array<long>, id long, vector array<double>")

    def parts(side: DataFrame, most: int, name: str) -> DataFrame:
        return side.groupBy("bundle").agg(F.ceil(F.count("id") / (2 * most)).alias(name))
    sizes = parts(placed, BUNDLE_ROWS, "n").join(parts(visits, BUNDLE_QUERIES, "m"), "bundle")

    def dealt(side: DataFrame, own: str, count: str, other: str, others: str):
        return side.join(sizes, "bundle").withColumn(own, F.pmod(F.xxhash64("id"), count)) \
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))) \
            .drop("n", "m").groupBy("bundle", "rows", "asked")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return _FOUND.empty_table()
        ids, cells, names = (side.column(c).to_numpy() for side, c in (
            (left, "id"), (left, "cell"), (right, "id")))
        query, found, scores = best_rows(
            ids, cells, _matrix(left.column("vector")), names,
            right.column("cells").to_numpy().tolist(), _matrix(right.column("vector")), k)
        return pa.table({"query_id": names[query], "id": found, "score": scores}, schema=_FOUND)

    return dealt(placed, "rows", "n", "asked", "m").cogroup(
        dealt(visits, "asked", "m", "rows", "n")).applyInArrow(
        score, "query_id long, id long, score double")


_FOUND = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
