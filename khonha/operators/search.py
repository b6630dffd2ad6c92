"""Exact top-k cosine search and the hit-table operators around it.

Exact search costs queries x corpus x width, so the plan is built to spread
that work and to shuffle as little as possible:

* Both sides are hashed into bounded blocks.  Each query block meets each
  corpus block in one ``cogroup`` task; only the block rows are shuffled,
  never query-corpus pairs.
* Inside a task an Arrow kernel multiplies the two blocks in query chunks
  with numpy and keeps each query's k best rows by ``(score desc, key asc)``.
* A per-query window over at most ``k x corpus_blocks`` candidates picks
  the final k.  Spark places a partial window limit before that shuffle.

Ties are exact: a candidate set includes every row tied with the k-th
score, and each candidate's score is recomputed by a fixed summation order,
so a pair scores the same in any block.  Block counts come from the input
sizes, so a small query side is replicated to corpus blocks (a broadcast
through the shuffle) and a large one is split.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

MIN_BLOCK_ROWS = 256
MAX_BLOCK_ROWS = 65536
# Hits that one task keeps at most: its queries times k.
MAX_BLOCK_HITS = 1 << 21
# Corpus rows and scores of one tile inside a task (4 bytes each), to fit a core's cache.
TILE_COLUMNS, TILE_CELLS = 2048, 1 << 18
# Columns whose scores set a query's first bound.
BOUND_COLUMNS = 512
# Pairs that are scored exactly at once, so that copies of their rows fit it too.
SCORED_PAIRS = 1024
DEFAULT_BLOCK_ROWS = None


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    n = len(arr)
    if n == 0:
        return np.zeros((0, 0))
    offsets = np.asarray(arr.offsets)
    widths = np.diff(offsets)
    if widths.min() != widths.max():
        raise ValueError("vectors of unequal width in one search block")
    values = arr.flatten().to_numpy(zero_copy_only=False)
    # Single precision stays as it is, to take half the memory; scores are double all the same.
    return values.astype(np.promote_types(values.dtype, np.float32), copy=False).reshape(
        n, int(widths[0]))


def _exact_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise dot products with one summation order for every pair."""
    return np.einsum("ij,ij->i", a, b)


def _scores(q: np.ndarray, c: np.ndarray, qi: np.ndarray, ci: np.ndarray,
            squares: np.ndarray) -> np.ndarray:
    """Exact cosines of pairs of rows, a bounded number of pairs at a time.

    ``squares`` holds the product of both rows' squared lengths for each pair.
    """
    dots = np.zeros(len(qi))
    for at in range(0, len(qi), SCORED_PAIRS):
        pairs = slice(at, at + SCORED_PAIRS)
        dots[pairs] = _exact_rows(q[qi[pairs]].astype(np.float64, copy=False),
                                  c[ci[pairs]].astype(np.float64, copy=False))
    return np.divide(dots, np.sqrt(squares), out=np.zeros(len(qi)), where=squares != 0)


def _unit_rows(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to unit length in single precision, and their squared lengths."""
    unit, squares = np.zeros(x.shape, np.float32), np.zeros(len(x))
    for at in range(0, len(x), TILE_COLUMNS):
        rows = x[at:at + TILE_COLUMNS].astype(np.float64, copy=False)
        squares[at:at + TILE_COLUMNS] = own = _exact_rows(rows, rows)
        unit[at:at + TILE_COLUMNS] = rows / np.sqrt(np.where(own == 0, np.inf, own))[:, None]
    return unit, squares


def top_k_block(q: np.ndarray, c_keys: np.ndarray, c: np.ndarray, k: int, times=None,
                found=None, barred=None):
    """Exact top-k of one query block against one corpus block.

    ``times`` may hold a time per query and the first and the end time of each
    corpus row; a query then meets only rows that are valid at its time.
    ``found`` may hold the hits ``(query index, corpus key, score)`` of other
    corpus blocks, ordered like the result, which then covers those blocks too.
    ``barred`` may hold pairs ``(query index, corpus key)`` that are no hits.
    Returns ``(query index, rank from 1, corpus key, score)`` arrays ordered
    by query index, then score descending, then corpus key ascending.

    Single-precision scores of small tiles pick the pairs that can be hits.  A
    query's k-th best score so far rises from tile to tile, so few pairs are left
    after the first, and only those that are left at the end are scored exactly.
    """
    order = np.argsort(c_keys, kind="stable")
    c, c_keys = c[order], c_keys[order]
    if times is not None:
        asked, since, until = times[0], times[1][order], times[2][order]
    (q_unit, q_squares), (c_unit, c_squares) = _unit_rows(q), _unit_rows(c)
    # Twice the most that rounding can move a single-precision score.
    margin = (q.shape[1] + 4) * np.finfo(np.float32).eps
    width = min(max(TILE_COLUMNS, 4 * k), max(len(c), 1))
    chunk = max(1, TILE_CELLS // width)
    parts = [(np.zeros(0, np.int64), c_keys[:0], np.zeros(0))]
    if barred is not None and len(c):
        column = np.minimum(np.searchsorted(c_keys, barred[1]), len(c) - 1)
        known = c_keys[column] == barred[1]
        barred = barred[0][known], column[known]
        # In the order in which the tiles come.
        tile = barred[0] // chunk * len(c) + barred[1]
        order = np.argsort(tile)
        barred, tile = (barred[0][order], barred[1][order]), tile[order]
    for start in range(0, len(q), chunk):
        rows = q_unit[start:start + chunk]
        # The k best scores of each query so far, the lowest first.
        top = np.full((len(rows), k), -np.inf, np.float32)
        before = None
        if found is not None:
            first, last = np.searchsorted(found[0], (start, start + len(rows)))
            before = tuple(x[first:last] for x in found)
            own = before[0] - start
            top[own, k - 1 - np.arange(len(own)) + np.searchsorted(own, own)] = before[2]
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        fresh, waiting = [], 0
        for at in range(0, len(c), width):
            near = rows @ c_unit[at:at + width].T
            if barred is not None:
                base = start // chunk * len(c)
                own = slice(*np.searchsorted(tile, (base + at, base + min(at + width, len(c)))))
                near[barred[0][own] - start, barred[1][own] - at] = -np.inf
            if at == 0 and times is not None:
                when = asked[start:start + chunk, None]
                near[(when < since[:width]) | (when >= until[:width])] = -np.inf
            some = 0
            if at == 0 and np.isinf(top[:, 0]).any():
                # All pairs would be candidates, so the first columns set a bound.
                some = max(BOUND_COLUMNS, 16 * k)
                top = _highest(top, near[:, :some])
            # Every row tied with the k-th best stays a candidate; -2 is below every score.
            least = np.maximum(top[:, 0] - margin, np.float32(-2))
            qi, ci = np.divmod(_true_places(near >= least[:, None]), near.shape[1])
            score = near[qi, ci]
            ci += at
            if times is not None:
                when = asked[start + qi]
                valid = (when >= since[ci]) & (when < until[ci])
                qi, ci, score = qi[valid], ci[valid], score[valid]
            if len(qi):
                fresh.append((qi, ci, score))
                waiting += len(qi)
                new = ci >= some
                _raise(top, qi[new], score[new])
            if fresh and (waiting > 8 * len(rows) * k or at + width >= len(c)):
                qi, ci, score = (np.concatenate(x) for x in zip(*fresh))
                left = score >= top[qi, 0] - margin
                qi, ci = qi[left], ci[left]
                exact = _scores(q[start:start + chunk], c, qi, ci,
                                q_squares[start + qi] * c_squares[ci])
                # Columns follow key order, so the column index breaks ties.
                best = _merge_top_k([best, (qi, ci, exact)], k)
                fresh, waiting = [], 0
        hits = (best[0] + start, c_keys[best[1]], best[2])
        if before is not None:
            hits = _merge_top_k([before, hits], k) if len(best[0]) else before
        parts.append(hits)
    qi, keys, score = (np.concatenate(x) for x in zip(*parts))
    return qi, np.arange(len(qi)) - np.searchsorted(qi, qi) + 1, keys, score


def _true_places(mask: np.ndarray) -> np.ndarray:
    """``np.flatnonzero``, faster where few values are true."""
    if mask.size % 8:
        return np.flatnonzero(mask)
    eights = np.flatnonzero(mask.reshape(-1).view(np.uint64))
    row, place = np.nonzero(mask.reshape(-1, 8)[eights])
    return eights[row] * 8 + place


def _highest(top: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Per row, the highest of both, as many as ``top`` has, with the lowest of them first."""
    more = scores.shape[1]
    return np.partition(np.concatenate([top, scores], axis=1), more, axis=1)[:, more:].copy()


def _raise(top: np.ndarray, query: np.ndarray, score: np.ndarray) -> None:
    """Put scores, given by ascending query, among the highest of their queries."""
    if not len(query):
        return
    first = np.flatnonzero(np.diff(query, prepend=-1))
    count = np.diff(np.append(first, len(query)))
    rows = np.full((len(first), count.max()), -np.inf, np.float32)
    rows[np.repeat(np.arange(len(first)), count),
         np.arange(len(query)) - np.repeat(first, count)] = score
    top[query[first]] = _highest(top[query[first]], rows)


def top_k_pruned(q: np.ndarray, c_keys: np.ndarray, c: np.ndarray, k: int):
    """The hits of :func:`top_k_block`, without scoring every pair, and the pairs scored.

    Corpus rows are put to the nearest of some centres.  No row can be closer to
    a query than the centre's angle less the cluster's radius, so a query scores
    its two nearest clusters first, and then only those that can still hold one
    of its k best rows.
    """
    q, c = q.astype(np.float64, copy=False), c.astype(np.float64, copy=False)
    length = np.sqrt(_exact_rows(c, c))
    unit = c / np.where(length == 0, 1, length)[:, None]
    asked = q / np.maximum(np.sqrt(_exact_rows(q, q)), 1e-300)[:, None]
    centres = unit[::max(int(np.sqrt(len(c))), 1)]
    owner = (unit @ centres.T).argmax(axis=1)
    to_owner = np.arccos(np.clip(_exact_rows(unit, centres[owner]), -1, 1))
    radius = np.zeros(len(centres))
    np.maximum.at(radius, owner, to_owner)
    radius[owner[length == 0]] = np.pi  # a zero vector scores 0 with everything
    angle = np.arccos(np.clip(asked @ centres.T, -1, 1))
    bound = np.cos(np.maximum(angle - radius, 0))
    rows = np.split(np.argsort(owner, kind="stable"),
                    np.cumsum(np.bincount(owner, minlength=len(centres)))[:-1])
    found = [(np.zeros(0, np.int64), c_keys[:0], np.zeros(0))]
    pairs = 0

    def score(wanted: np.ndarray) -> None:
        nonlocal found, pairs
        for cluster in np.flatnonzero(wanted.any(axis=0)):
            who, own = np.flatnonzero(wanted[:, cluster]), rows[cluster]
            if len(own):
                qi, _, keys, scores = top_k_block(q[who], c_keys[own], c[own], k)
                found.append((who[qi], keys, scores))
                pairs += len(who) * len(own)
        found = [_merge_top_k(found, k)]

    second = min(1, len(centres) - 1)
    near = angle <= np.partition(angle, second, axis=1)[:, [second]]
    score(near)
    query, _, scores = found[0]
    least = np.full(len(q), -np.inf)
    last = np.flatnonzero(np.bincount(query, minlength=len(q)) >= k)
    least[last] = scores[np.searchsorted(query, last, "right") - 1]
    # Scores of zero queries are 0, whatever the angles say.
    possible = (bound >= least[:, None] - 1e-7) | ~asked.any(axis=1)[:, None]
    score(possible & ~near)
    query, keys, scores = found[0]
    rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
    return (query, rank, keys, scores), pairs


def _top_k(prune: bool):
    """The plain or the pruning kernel; both return the same hits."""
    return (lambda *block: top_k_pruned(*block)[0]) if prune else top_k_block


def _block_kernel(k: int, qkey: str, ckey: str, vec: str, out_schema: pa.Schema,
                  prune: bool = False):
    def kernel(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.filter(pc.is_valid(left[vec]))
        right = right.filter(pc.is_valid(right[vec]))
        if left.num_rows == 0 or right.num_rows == 0:
            return out_schema.empty_table()
        q, c = _matrix(left[vec]), _matrix(right[vec])
        if q.shape[1] != c.shape[1]:
            raise ValueError(f"query width {q.shape[1]} != corpus width {c.shape[1]}")
        q_keys = left[qkey].to_numpy(zero_copy_only=False)
        c_keys = right[ckey].to_numpy(zero_copy_only=False)
        qi, rank, keys, score = _top_k(prune)(q, c_keys, c, k)
        return pa.table({
            qkey: pa.array(q_keys[qi], type=out_schema.field(qkey).type),
            "rank": pa.array(rank.astype(np.int32), type=pa.int32()),
            ckey: pa.array(keys, type=out_schema.field(ckey).type),
            "score": pa.array(score, type=pa.float64()),
        }, schema=out_schema)
    return kernel


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def block_layout(nq: int, nc: int, parallelism: int,
                 block_rows: int | None = None, k: int = 1) -> tuple[int, int]:
    """Query and corpus block counts for an exact search of ``nq x nc``.

    Rows shuffled are ``nq * corpus_blocks + nc * query_blocks``; for a fixed
    amount of work per task that is least when both sides use blocks of the
    same size.  The size aims at about one block pair per core, bounded to
    ``[MIN_BLOCK_ROWS, MAX_BLOCK_ROWS]`` so tasks stay neither trivial nor
    too large for one Python worker.  Deep searches (``k``) get smaller query
    blocks, so that a task's hits stay bounded too.
    """
    if block_rows is None:
        ideal = math.sqrt(max(nq, 1) * max(nc, 1) / max(parallelism, 1))
        block_rows = int(min(MAX_BLOCK_ROWS, max(MIN_BLOCK_ROWS, ideal)))
    query_blocks = max(_blocks(nq, block_rows), min(_blocks(nq * k, MAX_BLOCK_HITS), max(nq, 1)))
    corpus_blocks = _blocks(nc, block_rows)
    # A small query side fills the cluster by splitting the corpus further.
    want = math.ceil(parallelism / query_blocks)
    corpus_blocks = max(corpus_blocks, min(want, _blocks(nc, MIN_BLOCK_ROWS)))
    return query_blocks, corpus_blocks


# The broadcast plan ships the query matrix to every task; it is used only
# when the keys and the matrix (as float64) stay within this many bytes.
BROADCAST_QUERY_BYTES = 64 << 20
BROADCAST_QUERY_ROWS = 200_000


def _merge_top_k(parts, k: int):
    """Keep, per query index, the k best ``(score desc, key asc)`` candidates."""
    qi, keys, score = (np.concatenate(x) for x in zip(*parts))
    sel = np.lexsort((keys, -score, qi))
    qi, keys, score = qi[sel], keys[sel], score[sel]
    first = np.r_[0, np.flatnonzero(np.diff(qi)) + 1]
    rank = np.arange(len(qi)) - np.repeat(first, np.diff(np.r_[first, len(qi)])) + 1
    keep = rank <= k
    return qi[keep], keys[keep], score[keep]


def corpus_blocks(batches, vec: str):
    """Tables of up to about ``MAX_BLOCK_ROWS`` rows with a vector, from smaller batches."""
    held: list = []
    for batch in batches:
        held.append(batch.filter(pc.is_valid(batch.column(vec))))
        if sum(b.num_rows for b in held) >= MAX_BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _broadcast_kernel(handle, k: int, ckey: str, vec: str, out_schema: pa.Schema,
                      prune: bool = False):
    def run(batches):
        q_keys, q = handle.value
        best = None
        for t in corpus_blocks(batches, vec):
            c, keys = _matrix(t[vec]), t[ckey].to_numpy(zero_copy_only=False)
            if c.shape[1] != q.shape[1]:
                raise ValueError(f"query width {q.shape[1]} != corpus width {c.shape[1]}")
            if prune:
                qi, _, keys, score = top_k_pruned(q, keys, c, k)[0]
                best = _merge_top_k([(qi, keys, score)] + ([best] if best else []), k)
            else:
                qi, _, keys, score = top_k_block(q, keys, c, k, found=best)
                best = qi, keys, score
        for at in range(0, len(best[0]) if best else 0, MAX_BLOCK_ROWS):
            qi, keys, score = (x[at:at + MAX_BLOCK_ROWS] for x in best)
            yield pa.record_batch([
                pa.array(q_keys[qi], type=out_schema.field(0).type),
                pa.array(np.zeros(len(qi), dtype=np.int32), type=pa.int32()),
                pa.array(keys, type=out_schema.field(2).type),
                pa.array(score, type=pa.float64())], schema=out_schema)
    return run


def _broadcast_queries(q: DataFrame, query_key: str, vector: str, nq: int, k: int = 1):
    """The query keys and matrix when they and their hits fit the bounds, else None."""
    if nq > BROADCAST_QUERY_ROWS or nq > 1 and nq * k > MAX_BLOCK_HITS:
        return None
    size = q.agg(F.sum(8 * F.size(vector) + F.octet_length(F.col(query_key).cast("string")))).first()
    if (size[0] or 0) > BROADCAST_QUERY_BYTES:
        return None
    rows = q.where(F.col(vector).isNotNull()).collect()
    if not rows:
        return np.array([]), np.zeros((0, 0))
    widths = {len(r[vector]) for r in rows}
    if len(widths) != 1:
        raise ValueError("query vectors of unequal width")
    width = widths.pop()
    # As objects: numpy's own strings lose U+0000 at their end.
    keys = np.empty(len(rows), dtype=object)
    keys[:] = [r[query_key] for r in rows]
    return keys, np.array([r[vector] for r in rows], dtype=np.float64).reshape(len(rows), width)


def cosine_top_k(queries: DataFrame, corpus: DataFrame, k: int = 10,
                 query_key: str = "qid", corpus_key: str = "cid",
                 vector: str = "vector", block_rows: int | None = DEFAULT_BLOCK_ROWS,
                 query_blocks: int | None = None,
                 corpus_blocks: int | None = None, strategy: str = "auto",
                 prune: bool = False) -> DataFrame:
    """Exact k most cosine-similar corpus rows for every query row.

    Both inputs carry a key and an ``array<float>`` column named ``vector``.
    Returns ``(query_key, rank, corpus_key, score)`` with ranks from 1 ordered
    by score descending, ties to the smaller corpus key in its own type's
    order.  A zero vector scores 0 with everything; null vectors are skipped;
    unequal widths raise.  Keys should be unique on each side.

    ``strategy`` is ``'broadcast'``, ``'blocked'`` or ``'auto'``.  Broadcast
    ships the query matrix to every task (only within
    ``BROADCAST_QUERY_ROWS`` rows and ``BROADCAST_QUERY_BYTES`` bytes) and
    keeps each corpus partition's k best per query, so the corpus is never
    shuffled.  Blocked hashes both sides into blocks for a cogroup.  Auto
    picks broadcast when the query side fits and blocked otherwise; both
    give the same rows.

    With ``prune`` a task skips clusters of rows that cannot hold a hit.  That
    pays for vectors in tight groups, such as variants of the same names; where
    they are spread evenly it only adds bounds to compute.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    # Fresh aliases: both sides may come from one plan, and shared attribute
    # ids would let the cogroup prune one side's columns.
    q = queries.select(F.col(query_key).alias(query_key), F.col(vector).alias(vector))
    c = corpus.select(F.col(corpus_key).alias(corpus_key), F.col(vector).alias(vector))
    spark = queries.sparkSession
    qt = q.schema[query_key].dataType
    ct = c.schema[corpus_key].dataType
    out = StructType([StructField(query_key, qt), StructField("rank", IntegerType()),
                      StructField(corpus_key, ct), StructField("score", DoubleType())])
    from pyspark.sql.pandas.types import to_arrow_schema
    w = Window.partitionBy(query_key).orderBy(F.desc("score"), F.asc(corpus_key))
    if strategy in ("auto", "broadcast") and query_blocks is None:
        nq = q.select(query_key).count()
        packed = _broadcast_queries(q, query_key, vector, nq, k)
        if packed is None and strategy == "broadcast":
            raise ValueError("query side exceeds the broadcast bound")
        if packed is not None:
            if len(packed[0]) == 0:
                return spark.createDataFrame([], out)
            handle = spark.sparkContext.broadcast(packed)
            partial = c.mapInArrow(_broadcast_kernel(handle, k, corpus_key, vector,
                                                     to_arrow_schema(out), prune), out)
            return (partial.withColumn("rank", F.row_number().over(w).cast("int"))
                    .where(F.col("rank") <= k))
    if query_blocks is None or corpus_blocks is None:
        qb, cb = block_layout(q.select(query_key).count(), c.select(corpus_key).count(),
                              spark.sparkContext.defaultParallelism, block_rows, k)
        query_blocks = query_blocks or qb
        corpus_blocks = corpus_blocks or cb
    kernel = _block_kernel(k, query_key, corpus_key, vector, to_arrow_schema(out), prune)

    qx = (q.withColumn("_qb", F.pmod(F.xxhash64(query_key), F.lit(query_blocks)).cast("int"))
          .withColumn("_cb", F.explode(F.sequence(F.lit(0), F.lit(corpus_blocks - 1)))))
    cx = (c.withColumn("_cb", F.pmod(F.xxhash64(corpus_key), F.lit(corpus_blocks)).cast("int"))
          .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    partial = (qx.groupBy("_qb", "_cb")
               .cogroup(cx.groupBy("_qb", "_cb"))
               .applyInArrow(kernel, schema=out))
    if corpus_blocks == 1:
        return partial
    return (partial.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))


def embed_corpus(corpus: DataFrame, encoder=None) -> DataFrame:
    """``(cid, vector)`` for a ``(product_id, text)`` corpus."""
    from khonha.operators.encoders import HashingEncoder
    encoder = encoder or HashingEncoder()
    return corpus.select(F.col("product_id").alias("cid"),
                         encoder.vector(F.col("text")).alias("vector"))


def search_vectors(queries: DataFrame, corpus_vecs: DataFrame, encoder=None, k: int = 10,
                   dedupe: bool = True, **search_options) -> DataFrame:
    """Embed ``(qid, text)`` queries and search precomputed ``(cid, vector)`` rows.

    With ``dedupe`` each distinct query text is embedded and searched once
    and its hits are joined back, so repeated texts cost nothing extra and
    get equal hits.
    """
    from khonha.operators.encoders import HashingEncoder
    encoder = encoder or HashingEncoder()
    queries = queries.where(F.col("text").isNotNull())
    if not dedupe:
        qv = queries.select("qid", encoder.vector(F.col("text")).alias("vector"))
        return cosine_top_k(qv, corpus_vecs, k, "qid", "cid", **search_options).select(
            "qid", "rank", "cid", "score")
    texts = queries.select(F.col("text").alias("_text")).distinct()
    tv = texts.select("_text", encoder.vector(F.col("_text")).alias("vector"))
    hits = cosine_top_k(tv, corpus_vecs, k, "_text", "cid", **search_options)
    return (queries.join(hits, queries["text"] == hits["_text"], "inner")
            .select("qid", "rank", "cid", "score"))


def semantic_search(queries: DataFrame, corpus: DataFrame, encoder=None, k: int = 10,
                    dedupe: bool = True, **search_options) -> DataFrame:
    """Embed query texts and return the k best corpus products per query.

    ``queries`` is ``(qid, text)`` and ``corpus`` is ``(product_id, text)``.
    Returns ``(qid, rank, cid, score)`` with ``cid`` the product id.
    """
    return search_vectors(queries, embed_corpus(corpus, encoder), encoder, k, dedupe,
                          **search_options)


def enrich_hits(hits: DataFrame, eligible: DataFrame) -> DataFrame:
    """Add each hit's Thai name and merchant (one catalog row per product)."""
    products = eligible.select(F.col("product_id").alias("cid"), "product_name_th",
                               "merchant_id")
    return hits.join(products, "cid", "left").select(
        "qid", "cid", "rank", "score", "product_name_th", "merchant_id")


def attach_queries(hits: DataFrame, merged_keywords: DataFrame) -> DataFrame:
    """Set the raw keyword of each hit's query beside the hit."""
    return hits.join(merged_keywords.select("qid", "keyword"), "qid", "left").select(
        "qid", "keyword", "rank", "cid", "score")


def collect_results(enriched: DataFrame) -> DataFrame:
    """Fold each query's hits into four aligned lists in rank order.

    One sorted list of structs per query keeps the lists aligned, nulls in
    place.  A query holds at most k hits, so each group is bounded.
    """
    folded = (enriched.groupBy("qid")
              .agg(F.sort_array(F.collect_list(F.struct(
                  "rank", "cid", "score", "product_name_th", "merchant_id"))).alias("_h")))
    return folded.select(
        "qid",
        F.transform("_h", lambda h: h["cid"]).alias("corpus_ids"),
        F.transform("_h", lambda h: h["score"]).alias("scores"),
        F.transform("_h", lambda h: h["product_name_th"]).alias("product_name_ths"),
        F.transform("_h", lambda h: h["merchant_id"]).alias("merchant_ids"))
