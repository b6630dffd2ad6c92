"""Byte-pair encoding by longest matches and a pair-compatibility test.

A sequence of tokens is what the merge rules produce exactly when every token
is what they make of its own letters and no merge would ever have crossed the
border between two neighbours.  So a word needs no merge loop: an Aho-Corasick
automaton lists the tokens that match at each position, the encoder takes the
longest that is compatible with the token before it, and steps back where
nothing fits.  A position that led nowhere is never tried again, which keeps
the work linear in the word's length.

Token ids travel as binary columns of little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from khonha.functions.worker_cache import keep_in_worker

WORD_TOKENIZER = "word_bpe_49k.json"
# Words remembered per worker; the memory is emptied when it is full.
REMEMBERED_WORDS = 200_000
_NEVER = 1 << 60
_WORD_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and matcher of a byte-level ``tokenizers`` BPE file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.joins_with_spaces = spec["decoder"] is None
        ids = model["vocab"]
        size = max([*ids.values(), *self.special.values()]) + 1
        self.left, self.right = [0] * size, [0] * size
        self.rank = [-1] * size  # of the merge that makes the token; -1: one letter
        self.pairs: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            made = ids[a + b]
            self.left[made], self.right[made], self.rank[made] = ids[a], ids[b], rank
            self.pairs[ids[a] << 20 | ids[b]] = rank
        self.texts = [""] * size
        for text, i in [*ids.items(), *self.special.items()]:
            self.texts[i] = text
        self.letters = byte_letters()
        self.compatible: dict[int, bool] = {}
        self.matcher = ahocorasick.Automaton()
        for text, i in ids.items():
            if self.rank[i] < 0 or self._apart(self.left[i], self.right[i], self.rank[i]):
                # The suffix counts as one letter, which no byte is written as.
                key = text.removesuffix(self.suffix) + "\n" \
                    if self.suffix and text.endswith(self.suffix) else text
                self.matcher.add_word(key, (i, len(key)))
        self.matcher.make_automaton()

    def _apart(self, a: int, b: int, limit: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``limit`` crosses from ``a`` to ``b``.

        Takes the latest merge on either side of the border back, again and
        again, and asks each time whether the two tokens then at the border
        would have merged before it.  Of equal merges the left one comes first.
        """
        rank, pairs, left_first = self.rank, self.pairs, True
        while True:
            crossing = pairs.get(a << 20 | b, _NEVER)
            if crossing < limit or crossing == limit and not left_first:
                return False
            if rank[a] > rank[b]:
                limit, left_first, a = rank[a], True, self.right[a]
            elif rank[b] >= 0:
                limit, left_first, b = rank[b], False, self.left[b]
            else:
                return True

    def fits(self, a: int, b: int) -> bool:
        """Whether token ``b`` may follow ``a`` within a word."""
        key = a << 20 | b
        known = self.compatible.get(key)
        if known is None:
            if len(self.compatible) > REMEMBERED_WORDS:
                self.compatible.clear()
            known = self.compatible[key] = self._apart(a, b)
        return known

    def word_letters(self, word: str) -> str:
        text = word.encode().decode("latin-1").translate(self.letters)
        return text + "\n" if self.suffix else text

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one piece that the pre-tokenizer never splits."""
        letters = self.word_letters(word)
        n = len(letters)
        options: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self.matcher.iter(letters):
            options[end - match[1] + 1].append(match)  # ends ascend: longest last
        chosen: list[tuple[int, int]] = []
        at, dead = 0, set()
        while at < n:
            here = options[at]
            while here:
                match = here.pop()
                if at + match[1] not in dead and (
                        not chosen or self.fits(chosen[-1][0], match[0])):
                    chosen.append(match)
                    at += match[1]
                    break
            else:
                if not chosen:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                dead.add(at)
                at -= chosen.pop()[1]
        return [token for token, _ in chosen]


class Memory(dict):
    """A dictionary that computes missing entries and empties itself when full."""

    def __init__(self, compute, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


def white_words(text: str) -> list[str]:
    """The runs without Unicode white space (which excludes U+001C to U+001F)."""
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return regex.findall(r"\S+", text)
    return text.split()


class PieceEncoder:
    """Encodes whole texts with a vocabulary that has word ends, piece by piece.

    ``library`` cleans and splits words; ``encode_piece`` gives the token ids
    of a piece that it never splits.
    """

    def __init__(self, library: Tokenizer, encode_piece: Callable[[str], list[int]],
                 remembered: int = REMEMBERED_WORDS):
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.special_ids = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
        self.special = re.compile("(" + "|".join(map(re.escape, self.special_ids)) + ")")
        self.piece_ids = encode_piece
        self.pieces = Memory(self._encode_piece, remembered // 2)
        self.words = Memory(self._encode_word, remembered)

    def _encode_piece(self, piece: str) -> bytes:
        ids = self.piece_ids(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        if word.isascii():
            plain = word.lower()
            if plain.isalpha():
                return self.pieces[plain]
            found = _WORD_PIECES.findall(plain)
        elif max(word) < "Ԁ":
            # A capital sigma gets no final form here, unlike in str.lower().
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            if plain.isalpha():
                return self.pieces[plain]
            found = _WORD_PIECES.findall(plain)
        else:  # letters of later Unicode versions are classed as the file's library does
            plain = self.normalizer.normalize_str(word)
            found = [plain[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(plain)]
        return b"".join(map(self.pieces.__getitem__, found))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if "<|" in text:
            return b"".join(
                struct.pack("<I", self.special_ids[part]) if i % 2 else
                b"".join(map(self.words.__getitem__, white_words(part)))
                for i, part in enumerate(self.special.split(text)))
        return b"".join(map(self.words.__getitem__, white_words(text)))


class WordEncoder(PieceEncoder):
    """Encodes by longest matches and decodes with an offset table."""

    def __init__(self, path: str):
        self.vocabulary = Vocabulary(path)
        super().__init__(Tokenizer.from_file(path), self.vocabulary.encode_word)
        # Token i is written as letters[starts[i]:starts[i + 1]].
        between = " " if self.vocabulary.joins_with_spaces else ""
        written = [(t + between).encode() for t in self.vocabulary.texts]
        self.starts = np.cumsum([0, *map(len, written)], dtype=np.int64)
        self.letters = np.frombuffer(b"".join(written), np.uint8)
        self.between = len(between)

    def decode(self, ids: bytes) -> str:
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        if not len(tokens):
            return ""
        begins = self.starts[tokens]
        sizes = self.starts[tokens + 1] - begins
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)
        return self.letters[places].tobytes()[:int(ends[-1]) - self.between].decode()


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20
                ) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each slice holds about ``most_bytes`` of text."""
    sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
    block = np.cumsum(sizes.to_numpy(zero_copy_only=False)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encode_documents(docs: DataFrame, path: str, text_col: str = "text",
                     ids_col: str = "token_ids", decoded_col: str | None = None
                     ) -> DataFrame:
    """Add each text's token ids and, if asked, the text decoded from them.

    Null and empty texts get no tokens and an empty decoded text.  Special
    strings inside a text become their single tokens.  Columns of ``docs``
    with the names of the added ones are replaced; all others stay.
    """
    added = [ids_col] + ([decoded_col] if decoded_col else [])
    base = docs.drop(*added)
    schema = T.StructType([*base.schema.fields, T.StructField(ids_col, T.BinaryType())]
                          + [T.StructField(c, T.StringType()) for c in added[1:]])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_in_worker(("word encoder", path), lambda: WordEncoder(path))
        for batch in batches:
            for part in text_slices(batch, text_col):
                ids = [encoder.encode(t) for t in part.column(text_col).to_pylist()]
                new = [pa.array(ids, pa.binary())]
                if decoded_col:
                    new.append(pa.array([encoder.decode(i) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new],
                                                 [*part.schema.names, *added])
    return base.mapInArrow(encode, schema)
