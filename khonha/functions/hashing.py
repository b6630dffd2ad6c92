"""The signed character-trigram hashing encoder.

For a text: lower-case it, add one space at each end and take every run of
three consecutive code points ``g``.  Let ``h`` be the first 8 hex digits of
the MD5 of ``g``'s UTF-8 bytes, read as an unsigned integer.  Element
``h mod width`` gains 1 when ``h mod (2 * width) < width``, else loses 1.
The vector is not normalised, so its values are whole numbers and every
score computed from it is exact.  '' gives the all-zero vector and null
gives null.  Character trigrams suit Thai, which has no spaces between words
(signed feature hashing as in Weinberger et al., ICML 2009).

There are two forms with equal results.  :func:`encode_texts` hashes every
different trigram of an Arrow batch once and counts the codes with numpy, which is
many times faster on long texts.  :func:`hash_vector` is a native expression, which
may also stand inside other expressions' lambdas: one lambda per trigram computes
the hash code, then each element is a count difference over the code array.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Code points hashed at once, unless one text is longer.
MAX_CHARACTERS = 1 << 20


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    A higher-order function over a one-element array binds the value, so the
    body may use it many times without recomputing it; this also holds when
    the expression is nested inside another lambda.
    """
    return F.transform(F.array(value), body)[0]


def trigram_codes(text: Column, width: int = 64) -> Column:
    """Array of ``h mod (2 * width)`` for every trigram of the padded text."""
    def codes(chars: Column) -> Column:
        n = F.size(chars)
        per_gram = F.transform(
            F.sequence(F.lit(0), n - 3),
            lambda i: F.pmod(
                F.conv(F.substring(F.md5(F.concat(
                    chars[i], chars[i + 1], chars[i + 2])), 1, 8), 16, 10)
                .cast("bigint"),
                F.lit(2 * width)).cast("int"))
        return F.when(n >= 3, per_gram).otherwise(F.array().cast("array<int>"))
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    # One element per code point; a regex match never splits a surrogate pair.
    chars = F.regexp_extract_all(padded, F.lit("(?s)."), 0)
    return _let(chars, codes)


def hash_vector(text: Column | str, width: int = 64) -> Column:
    """The encoder's ``array<float>`` vector of ``text`` (null for null)."""
    c = F.col(text) if isinstance(text, str) else text

    def counts(codes: Column) -> Column:
        # count(code == j) - count(code == j + width), written with
        # array_remove so each element is one native pass over the codes.
        return F.transform(
            F.sequence(F.lit(0), F.lit(width - 1)),
            lambda j: (F.size(F.array_remove(codes, j + width))
                       - F.size(F.array_remove(codes, j))).cast("float"))
    vec = _let(trigram_codes(c, width), counts)
    return F.when(c.isNull(), F.lit(None).cast("array<float>")).otherwise(vec)


def _count_trigrams(texts: list[str], width: int) -> np.ndarray:
    """The vectors of lower-case texts with their added spaces, one row each."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    inside = owner[:-2] == owner[2:]  # a trigram ends in the text that it begins in
    grams, owner = (chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:])[inside], owner[:-2][inside]
    place, different = pd.factorize(grams)
    hashes = np.array([int.from_bytes(hashlib.md5(
        (chr(g >> 42) + chr(g >> 21 & 0x1FFFFF) + chr(g & 0x1FFFFF)).encode()).digest()[:4], "big")
        for g in different.tolist()], np.int64)
    counts = np.bincount(owner * (2 * width) + (hashes % (2 * width))[place],
                         minlength=len(texts) * 2 * width).reshape(-1, 2, width)
    return (counts[:, 0] - counts[:, 1]).astype(np.float32)


def padded(text: Column | str) -> Column:
    """The text as its trigrams are taken from it: lower-case, with a space at each end."""
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


def hash_matrix(padded: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch of :func:`padded` texts, one row each; null gives zeros."""
    texts = padded.fill_null("").to_pylist()
    ends = np.cumsum([len(text) for text in texts]) // MAX_CHARACTERS
    bounds = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    rows = [_count_trigrams(texts[a:b], width) for a, b in zip(bounds, bounds[1:]) if a < b]
    return np.concatenate(rows) if rows else np.zeros((0, width), np.float32)


def _hash_batch(padded: pa.Array, width: int) -> pa.Array:
    return vector_array(hash_matrix(padded, width), padded.is_null())


def vector_array(rows: np.ndarray, missing: pa.Array) -> pa.Array:
    """A matrix as an array of float vectors, null where ``missing``."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
        pa.array(rows.ravel(), pa.float32()), mask=missing)


def encode_texts(text: Column, width: int = 64) -> Column:
    """The vectors of :func:`hash_vector`, computed for a batch of texts at a time."""
    @arrow_udf("array<float>")
    def encode(texts: pa.Array) -> pa.Array:
        return _hash_batch(texts, width)
    return encode(padded(text))


def encode_text_lists(texts: Column, width: int = 64) -> Column:
    """:func:`encode_texts` for every element of an array of texts."""
    @arrow_udf("array<array<float>>")
    def encode(lists: pa.Array) -> pa.Array:
        sizes = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()),
                                        _hash_batch(lists.flatten(), width), mask=lists.is_null())
    return encode(F.transform(texts, padded))
