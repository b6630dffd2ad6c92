"""Token files as wavelet matrices: compressed shards that answer queries.

A shard holds the tokens of consecutive documents.  Each of its bit planes has
one bit per token: the highest bits in text order, then the next bits after
all tokens with a 0 above were moved, in order, before those with a 1, and so
on.  Counts of ones at regular steps make ``rank`` a look-up, so that a token,
the number of times it occurs and the places where it stands are found in a
few steps per plane, straight from the packed bits.

A shard is one row of a Parquet table: Spark's writer commits whole files
only, so tasks that are lost and run again leave nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from khonha.functions.worker_cache import keep_in_worker
from khonha.llm.bpe import PieceEncoder, byte_letters, text_slices

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, "
                "sizes array<long>, planes array<binary>, ranks array<binary>")
TOKENS_PER_SHARD = 1 << 20
SHARD_WORDS = 600_000  # remembered per worker, about 120 MB
_STEP = 512  # tokens between two stored ranks


def rank_directory(plane: bytes) -> bytes:
    """Ones before every 512th bit of a plane, as little-endian 32-bit integers."""
    bits = np.bitwise_count(np.frombuffer(plane, np.uint8)).astype("<u4")
    steps = np.add.reduceat(bits, np.arange(0, len(bits), _STEP // 8)) if len(bits) else bits
    return np.append(0, np.cumsum(steps)).astype("<u4").tobytes()


class WaveletMatrix:
    """Packed bit planes of a token sequence, highest bit first, with their ranks."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]):
        self.size, self.planes = size, [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        row = tokens.astype(np.uint16 if not len(tokens) or tokens.max() < 1 << 16
                            else np.uint32)
        width = max(int(tokens.max()).bit_length(), 1) if len(tokens) else 1
        planes = []
        for shift in reversed(range(width)):
            ones = (row & (1 << shift)) != 0
            planes.append(np.packbits(ones).tobytes())
            row = np.concatenate((row[~ones], row[ones]))
        return cls(len(tokens), planes, [rank_directory(p) for p in planes])

    def _ones(self, level: int, end: int) -> int:
        """How many of the first ``end`` bits of a plane are ones."""
        block = end // _STEP
        rest = np.unpackbits(self.planes[level][block * _STEP // 8:(end + 7) // 8],
                             count=end - block * _STEP)
        return int(self.ranks[level][block]) + int(rest.sum())

    def _zeros(self, level: int) -> int:
        return self.size - self._ones(level, self.size)

    def _select(self, level: int, one: bool, nth: int) -> int:
        """Position of the ``nth`` (from 0) one or zero of a plane."""
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            if (ones if one else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def __getitem__(self, at: int) -> int:
        token = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, at)
            one = self._ones(level, at + 1) - ones
            at = self._zeros(level) + ones if one else at - ones
            token = token << 1 | one
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before ``end`` stand below the last plane."""
        start = 0
        if token >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            if token >> len(self.planes) - 1 - level & 1:
                start, end = self._zeros(level) + a, self._zeros(level) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` among the first ``end`` tokens, or all."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def find(self, token: int, nth: int = 0) -> int | None:
        """Position of the ``nth`` occurrence (from 0) of ``token``."""
        start, stop = self._range(token, self.size)
        if nth >= stop - start:
            return None
        at = start + nth
        for level in reversed(range(len(self.planes))):
            one = bool(token >> len(self.planes) - 1 - level & 1)
            at = self._select(level, one, at - self._zeros(level) if one else at)
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        bits = [np.unpackbits(p, count=self.size).view(bool) for p in self.planes]
        row = np.zeros(self.size, np.uint16 if len(bits) <= 16 else np.uint32)
        for shift, ones in enumerate(reversed(bits)):
            zeros, above = self.size - np.count_nonzero(ones), np.empty_like(row)
            row[zeros:] |= 1 << shift
            above[~ones], above[ones] = row[:zeros], row[zeros:]
            row = above
        return row


def library_encoder(path: str) -> PieceEncoder:
    """Encodes texts with the ``tokenizers`` library, each new piece of a word once."""
    library, letters = Tokenizer.from_file(path), byte_letters()

    def encode_piece(piece: str, tokenize=library.model.tokenize) -> list[int]:
        if not (piece.isascii() and piece.isalnum()):  # those stand for themselves
            piece = piece.encode().decode("latin-1").translate(letters)
        return [token.id for token in tokenize(piece)]
    return PieceEncoder(library, encode_piece, SHARD_WORDS)


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                       tokens_per_shard: int = TOKENS_PER_SHARD) -> None:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into shards.

    Every document ends with ``end_id``; null and empty texts hold only that.
    A document is never split over shards.  ``path`` must be a new folder that
    all executors reach.  Null ids come first; copies of an id are neighbours.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_in_worker(("library encoder", tokenizer),
                                 lambda: library_encoder(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        part, shard = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        texts: list[bytes] = []

        def pack() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4")
            matrix = WaveletMatrix.of(tokens)
            row = {"part": part, "shard": shard, "n_tokens": len(tokens), "doc_ids": ids,
                   "sizes": [len(t) // 4 for t in texts],
                   "planes": [p.tobytes() for p in matrix.planes],
                   "ranks": [r.tobytes() for r in matrix.ranks]}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        waiting = 0
        for batch in batches:
            for some in text_slices(batch, "text"):
                for doc_id, tokens in zip(some.column("doc_id").to_pylist(),
                                          map(encoder.encode, some.column("text").to_pylist())):
                    ids.append(doc_id)
                    texts.append(tokens + end)
                    waiting += len(tokens) // 4 + 1
                    if waiting >= tokens_per_shard:
                        yield pack()
                        ids, texts, waiting, shard = [], [], 0, shard + 1
        if ids:
            yield pack()

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(build, SHARD_SCHEMA).write.parquet(path))


_ARROW = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                    ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every place of ``token`` in a shard folder: doc_id and place (from 0 in the document).

    The places are looked up in the packed planes; no text is unpacked.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"])
                ends, n = np.cumsum(row["sizes"]), matrix.count(token)
                for first in range(0, n, 10_000):
                    places = np.array([matrix.find(token, i)
                                       for i in range(first, min(first + 10_000, n))])
                    docs = np.searchsorted(ends, places, "right")
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([row["doc_ids"][d] for d in docs], pa.int64()),
                        "place": places - (ends - row["sizes"])[docs]})
    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInArrow(find, "doc_id long, place long")


def count_tokens_in_shards(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in a shard folder: token and n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"])
                yield pa.RecordBatch.from_pydict({
                    "token": pa.array(tokens, pa.int64()), "n": [matrix.count(t) for t in tokens]})
    return spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "planes", "ranks") \
        .mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a shard folder, read from the bit planes.

    Columns: doc_id, start (tokens before it in the whole collection),
    n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).drop("ranks")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1).to_pylist()[0]
                data = memoryview(WaveletMatrix(one["n_tokens"], one["planes"], []).tokens()
                                  .astype("<u4").tobytes())
                ends = np.cumsum(one["sizes"])
                starts = ends - one["sizes"]
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([one["part"]] * n, pa.int32()),
                     pa.array([one["shard"]] * n, pa.int32()),
                     pa.array(one["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(one["sizes"], pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "within", "n_tokens", "ids_crc32"])

    # Tokens before each shard: one sum per part, then one within each part.
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before_part"))
    starts = sizes.join(parts, "part").select(
        "part", "shard",
        (F.col("before_part") - F.col("n_tokens")
         + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")))
        .alias("before_shard"))
    rows = shards.mapInArrow(unpack, "part int, shard int, doc_id long, within long, "
                                     "n_tokens long, ids_crc32 long")
    return rows.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("before_shard") + F.col("within")).alias("start"),
        "n_tokens", "ids_crc32")
