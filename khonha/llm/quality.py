"""Document quality as a Bradley-Terry ranking learned from preference pairs.

Every pair of a good and a bad labelled document says that the first is
preferred.  The probability of a preference is the logistic function of the
difference of two scores, and a score is linear in a document's features, so
the weights are a logistic regression on feature differences.  The cut between
good and bad is a quantile of the scores: the share of bad documents among the
labelled ones.  Features describe the text alone; ids, sources, languages and
labels never enter them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khonha.llm.bpe import text_slices
from khonha.operators.numbering import dense_index
from khonha.session import reliable_checkpoint

# Pairs that a fit compares at least, if there are as many.
LEAST_PAIRS = 100_000
CUT = 0.3  # the score of a document at the cut
_NO_LETTERS = {i: None for i in range(256) if chr(i).isalnum() or chr(i).isspace()}


def features(text: str | None) -> list[float]:
    """Nine numbers between 0 and about 1 that describe how a text is written.

    Length, mean word length, and the shares of distinct words, repeated
    neighbours, marks, upper-case words, the commonest word and words with
    other than letters; last the longest word.
    """
    words = (text or "").split()
    if not words:
        return [0.0, 0.25, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    n = len(words)
    counts = Counter(words)
    size = sum(map(len, words))
    marks = len(text.translate(_NO_LETTERS))
    upper = sum(map(str.isupper, words))
    repeated = sum(map(str.__eq__, words, words[1:]))
    plain = sum(map(str.isalpha, words))
    # A few words are added to each total, so that short texts are no extremes.
    return [np.log1p(n) / 10, (size + 25) / (n + 5) / 20, (len(counts) + 5) / (n + 5),
            repeated / (n + 5), marks / (size + 25), upper / (n + 5),
            (max(counts.values()) - 1) / (n + 5), (n - plain) / (n + 5),
            max(map(len, words)) / (30 + max(map(len, words)))]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scaled features and the score at the cut."""

    mean: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    cut: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; 0.3 at the cut between good and bad documents."""
        ranks = (rows - self.mean) / self.scale @ np.array(self.weights)
        at_cut = np.log(CUT / (1 - CUT))
        return 1 / (1 + np.exp(-np.clip(ranks - self.cut + at_cut, -500, 500)))


def _newton_sums(pairs: DataFrame, scale: np.ndarray, weights: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Slope and bend of the logistic loss, summed over all pairs."""
    width = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(width), np.zeros((width, width))
        for batch in batches:
            rows = batch.column("difference").flatten().to_numpy().reshape(-1, width) / scale
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -500, 500)))
            slope += (1 - chance) @ rows
            bend += (rows * (chance * (1 - chance))[:, None]).T @ rows
        yield pa.RecordBatch.from_pydict({"sums": pa.array([[*slope, *bend.ravel()]])})

    # One short row per task.
    sums = np.sum([r.sums for r in pairs.mapInArrow(add, "sums array<double>").collect()], axis=0)
    return sums[:width], sums[width:].reshape(width, width)


def fit_preferences(rows: DataFrame, ridge: float = 1e-3) -> QualityModel:
    """Fit scores so that good documents are preferred to bad ones.

    ``rows`` has doc_id, quality (0 or 1) and features.  Newton steps on the
    logistic loss of feature differences.  Every document of the larger class
    meets at least one of the smaller class, and each of those is met about
    equally often; few documents meet more, up to all pairs.  Without good or
    without bad documents there is no preference: every document then gets the
    same score, above the cut.
    """
    width = len(features(None))
    # Bad documents first, each class in random order.
    placed = dense_index(rows, ["quality", F.xxhash64("doc_id"), "doc_id", "features"], "_at")
    each = [F.col("features")[i] for i in range(width)]
    total, good, *spread = placed.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("quality"), F.lit(0)),
        *map(F.avg, each), *map(F.stddev_pop, each)).first()
    bad = total - good
    if not good or not bad:
        return QualityModel((0.0,) * width, (1.0,) * width, (0.0,) * width, -1.0)
    mean, scale = np.array(spread[:width]), np.array(spread[width:]) + 1e-9

    fewer = min(good, bad)
    partners = min(fewer, -(-LEAST_PAIRS // max(good, bad)))
    sides = [placed.where(F.col("quality") == q).select(
        (F.col("_at") - q * bad).alias("_at"), F.col("features").alias(name))
        for q, name in enumerate(("worse", "better"))]
    many, few = sides if bad > good else sides[::-1]
    met = many.withColumn("_nth", F.explode(F.sequence(F.lit(0), F.lit(partners - 1)))).withColumn(
        "_at", F.pmod(F.col("_at") * partners + F.col("_nth"), F.lit(fewer)))
    pairs = reliable_checkpoint(met.join(few, "_at").select(
        F.zip_with("better", "worse", lambda x, y: x - y).alias("difference")))
    count, weights = max(good, bad) * partners, np.zeros(width)
    for _ in range(30):
        slope, bend = _newton_sums(pairs, scale, weights)
        step = np.linalg.solve(bend / count + ridge * np.eye(width), slope / count - ridge * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    # The quantile at the share of bad documents, less one in a hundred of them:
    # a doubtful document is rather kept.
    rank = sum((x - float(m)) * float(w) for x, m, w in zip(each, mean, weights / scale))
    at = 0.99 * bad / total * (total - 1)
    near = dense_index(placed.select(rank.alias("rank")), ["rank"], "_at").where(
        F.col("_at").between(int(at), int(at) + 1)).orderBy("_at").collect()
    cut = np.interp(at, [r["_at"] for r in near], [r["rank"] for r in near])
    return QualityModel(tuple(mean.tolist()), tuple(scale.tolist()), tuple(weights.tolist()),
                        float(cut))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: one in five by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``labels`` (doc_id, quality 0 or 1) that are not held out.

    Null labels count for nothing.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int"))
    base = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()
                                               & ~held_out(F.col("doc_id")))
    schema = T.StructType([base.schema["doc_id"],
                           T.StructField("features", T.ArrayType(T.DoubleType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                rows = [features(t) for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                    ["doc_id", "features"])

    # Features are far shorter than texts, so they are joined to the labels.
    return fit_preferences(base.mapInArrow(describe, schema).join(known, "doc_id"))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add each document's score from its whole text.

    Null and empty texts are scored as texts without words.  A column of
    ``docs`` with the score's name is replaced.
    """
    base = docs.drop(score_col)
    schema = T.StructType([*base.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                rows = np.array([features(t) for t in part.column(text_col).to_pylist()])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(rows))],
                                                 [*part.schema.names, score_col])
    return base.mapInArrow(score, schema)
