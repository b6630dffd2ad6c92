"""Encoders: how a text column becomes an ``array<float>`` vector column.

An encoder has a name, a width and ``vector(text_column) -> Column``.  The
default :class:`HashingEncoder` counts hashed trigrams of Arrow batches.  User models
run through Arrow-batched iterator Pandas UDFs that load the model once per
Python worker and re-slice each Arrow batch into model batches.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from khonha.functions.hashing import encode_text_lists, encode_texts, vector_array
from khonha.functions.worker_cache import keep_in_worker


class Encoder:
    """Base class; subclasses set ``name`` and ``width``.

    ``light`` says that encoding a text again costs less than joining its vector.
    """

    name: str = "encoder"
    width: int = 0
    light = False

    def vector(self, text: Column) -> Column:
        raise NotImplementedError

    def vectors(self, texts: Column) -> Column:
        """One vector per element of an array of texts."""
        return F.transform(texts, self.vector)


@dataclass(frozen=True)
class HashingEncoder(Encoder):
    """Signed character-trigram hashing (see :mod:`khonha.functions.hashing`).

    Lexical, not semantic: it gives every job a deterministic, model-free
    encoder whose scores are exact.
    """

    width: int = 64
    name: str = "hashing-trigram"
    light = True

    def vector(self, text: Column) -> Column:
        return encode_texts(text, self.width)

    def vectors(self, texts: Column) -> Column:
        return encode_text_lists(texts, self.width)


def _encode_batches(texts: Iterator[pd.Series], model_key: str,
                    load: Callable[[], object], batch_size: int,
                    width: int) -> Iterator[pd.Series]:
    model = keep_in_worker(model_key, load)
    for series in texts:
        out = [None] * len(series)
        idx = [i for i, t in enumerate(series) if t is not None]
        for start in range(0, len(idx), batch_size):
            chunk = idx[start:start + batch_size]
            vecs = np.asarray(model.encode([series.iloc[i] for i in chunk]),
                              dtype=np.float32)
            if vecs.ndim != 2 or vecs.shape[1] != width:
                raise ValueError(f"encoder returned shape {vecs.shape}, "
                                 f"expected (n, {width})")
            for row, i in enumerate(chunk):
                out[i] = vecs[row]
        yield pd.Series(out, dtype=object)


@dataclass(frozen=True)
class CallableEncoder(Encoder):
    """Wraps a picklable factory that returns an object with ``encode(texts)``.

    The factory runs lazily on each Python worker, once per process.
    ``encode`` receives up to ``batch_size`` texts and returns a
    ``float32[n, width]`` array.  Null texts give null vectors.
    """

    factory: Callable[[], object] = None
    width: int = 0
    name: str = "callable"
    batch_size: int = 512

    def vector(self, text: Column) -> Column:
        # Equal factories share a model, different ones never do.
        pickled = hashlib.sha256(cloudpickle.dumps(self.factory)).hexdigest()
        key, load, bs, width = f"model {pickled}", self.factory, self.batch_size, self.width

        @pandas_udf("array<float>")
        def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            yield from _encode_batches(texts, key, load, bs, width)
        return encode(text)


WINDOWS = 64  # that a model reads at once
PROJECTED_ROWS = 512  # at once, to fit a core's cache


def _local(path: str) -> str:
    """A file on this machine: the path itself, or a file that Spark sent along."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


class _OnnxModel:
    def __init__(self, model_path: str, tokenizer_path: str, max_length: int,
                 normalize: bool):
        import onnxruntime
        from tokenizers import Tokenizer
        self.session = onnxruntime.InferenceSession(_local(model_path))
        self.tokenizer = Tokenizer.from_file(_local(tokenizer_path))
        self.tokenizer.no_padding()
        self.tokenizer.enable_truncation(max_length)  # what is cut off comes as more windows
        self.inputs = {i.name for i in self.session.get_inputs()}
        self.width = self.session.get_outputs()[0].shape[-1]
        self.normalize = normalize

    def encode(self, texts: Sequence[str]) -> np.ndarray:
        windows = [(i, window.ids) for i, text in enumerate(self.tokenizer.encode_batch(texts))
                   for window in (text, *text.overflowing) if window.ids]
        windows.sort(key=lambda window: len(window[1]))  # so that little is padded
        sums, tokens = np.zeros((len(texts), self.width)), np.zeros((len(texts), 1))
        for start in range(0, len(windows), WINDOWS):
            owners, rows = zip(*windows[start:start + WINDOWS])
            ids = np.zeros((len(rows), len(rows[-1])), np.int64)
            mask = np.zeros_like(ids)
            for at, row in enumerate(rows):
                ids[at, :len(row)], mask[at, :len(row)] = row, 1
            feed = {"input_ids": ids, "attention_mask": mask, "token_type_ids": 0 * ids}
            states = self.session.run(None, {k: v for k, v in feed.items() if k in self.inputs})[0]
            np.add.at(sums, list(owners), (states * mask[:, :, None]).sum(axis=1, dtype=float))
            np.add.at(tokens, list(owners), mask.sum(axis=1, keepdims=True))
        pooled = sums / np.maximum(tokens, 1)
        if self.normalize:
            pooled /= np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)
        return pooled.astype(np.float32)


@dataclass(frozen=True)
class OnnxEncoder(Encoder):
    """A transformer exported to ONNX plus a ``tokenizers`` JSON file.

    A text's vector is the mean of its token states.  Texts longer than
    ``max_length`` tokens are read in windows of that length, and every token
    counts equally; a text without tokens gets a zero vector.  Both files must
    be readable on every executor, or be sent there with
    ``SparkContext.addFile``.
    """

    model_path: str = ""
    tokenizer_path: str = ""
    width: int = 0
    name: str = "onnx"
    max_length: int = 128
    batch_size: int = 512
    normalize: bool = False

    def vector(self, text: Column) -> Column:
        mp, tp, ml, nz = self.model_path, self.tokenizer_path, self.max_length, \
            self.normalize
        return CallableEncoder(factory=lambda: _OnnxModel(mp, tp, ml, nz),
                               width=self.width, name=f"onnx:{mp}",
                               batch_size=self.batch_size).vector(text)


@dataclass(frozen=True)
class ProjectedEncoder(Encoder):
    """A base encoder followed by a learned linear map ``x -> W x``.

    ``matrix`` is ``width x base.width``.  With ``unit`` inputs are scaled to
    unit length first, which leaves cosine rankings of the base encoder
    unchanged when ``W`` is the identity.
    """

    base: Encoder = field(default_factory=HashingEncoder)
    matrix: tuple = ()
    name: str = "projected"
    unit: bool = True

    @property
    def width(self) -> int:
        return len(self.matrix)

    @property
    def light(self) -> bool:
        return self.base.light

    def vector(self, text: Column) -> Column:
        return project_vector(self.base.vector(text), self.matrix, self.unit)


def save_encoder(spark: SparkSession, encoder: ProjectedEncoder, folder: str) -> None:
    """Write a projection of the hashing encoder to a new folder ``{folder}/{name}``."""
    state = {"name": encoder.name, "base_width": encoder.base.width, "unit": encoder.unit,
             "matrix": encoder.matrix}
    spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.text(
        f"{folder}/{encoder.name}")


def load_encoder(spark: SparkSession, folder: str, name: str) -> ProjectedEncoder:
    """The encoder that :func:`save_encoder` wrote under ``name``."""
    state = json.loads(spark.read.text(f"{folder}/{name}").first()[0])
    return ProjectedEncoder(HashingEncoder(state["base_width"]),
                            tuple(map(tuple, state["matrix"])), state["name"], state["unit"])


def project_vector(vector: Column, matrix, unit: bool = True) -> Column:
    """``W x``, or ``W x / |x|``; null stays null, zero stays zero.

    Products are added in the order of the vector's values for a batch of rows at
    a time, so a vector's result does not depend on its batch.
    """
    columns = np.array(matrix, dtype=np.float64).T.copy()

    @arrow_udf("array<float>")
    def project(vectors: pa.Array) -> pa.Array:
        x = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, len(columns))
        out = np.zeros((len(vectors), columns.shape[1]), np.float32)
        held = np.flatnonzero(vectors.is_valid().to_numpy(zero_copy_only=False))
        for at in range(0, len(x), PROJECTED_ROWS):
            rows = x[at:at + PROJECTED_ROWS]
            total, square = np.zeros((len(rows), columns.shape[1])), np.zeros(len(rows))
            for value, weights in zip(rows.T, columns):
                total += value[:, None] * weights
                square += value * value
            if unit:
                total /= np.sqrt(np.where(square == 0, 1, square))[:, None]
            out[held[at:at + PROJECTED_ROWS]] = total
        return vector_array(out, vectors.is_null())
    return project(vector)


def embed_column(df: DataFrame, text_col: str, encoder: Encoder | None = None,
                 output_col: str = "vector") -> DataFrame:
    """Add one vector per text; null text gives a null vector."""
    encoder = encoder or HashingEncoder()
    return df.withColumn(output_col, encoder.vector(F.col(text_col)))
