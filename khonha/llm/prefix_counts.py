"""Exact token counts of texts and of all their prefixes, without encoding them.

In byte-pair encoding the tokens of a text's prefix are those of a shorter
prefix plus one last token.  One pass over the matches that an Aho-Corasick
automaton finds therefore gives the count at every position: of the tokens
that end there, exactly one is compatible with the last token of what stands
before it.  The table answers how long a text is, how much of it fits a limit
and what any cut costs.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khonha.functions.worker_cache import keep_in_worker
from khonha.llm.bpe import REMEMBERED_WORDS, Memory, Vocabulary, text_slices

SPACED_TOKENIZER = "byte_bpe_50k.json"
_PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_CONTRACTIONS = {"'re", "'ve", "'ll"}
_UNITS = regex.compile(r"\s*\S+|\s+")
_BLANK = regex.compile(r"\s*")


class TokenCounter:
    """Counts tokens of a byte-level vocabulary whose words carry their space."""

    def __init__(self, path: str):
        # Words of scripts that later Unicode versions add are classed by the
        # regex module's tables.
        self.vocabulary = Vocabulary(path)
        self.special = re.compile("|".join(map(re.escape, self.vocabulary.special)))
        self.pieces = Memory(lambda piece: self._table(piece)[-1], REMEMBERED_WORDS // 2)
        self.chunks = Memory(self._count_chunk)

    def _table(self, piece: str) -> list[int]:
        """Token counts of the first 0, 1, 2, ... bytes of one piece."""
        letters = self.vocabulary.word_letters(piece)
        fits = self.vocabulary.fits
        counts, last, done = [0] * (len(letters) + 1), [-1] * (len(letters) + 1), 0
        for end, (token, size) in self.vocabulary.matcher.iter(letters):
            if end < done:
                continue  # the token that ends here is known
            start = end + 1 - size
            if start == 0 or fits(last[start], token):
                done = end + 1
                counts[done], last[done] = counts[start] + 1, token
        return counts

    def _count_chunk(self, chunk: str) -> int:
        # A trailing space marks the first word of a text, which has none before it.
        text = chunk[:-1] if chunk[-1:] == " " else " " + chunk
        if text[1:].isalpha() and text[0] == " ":
            return self.pieces[text]
        return sum(map(self.pieces.__getitem__, _PIECES.findall(text)))

    def _count_plain(self, text: str) -> int:
        if not text:
            return 0
        if "  " in text or text[-1] == " ":
            # Longer runs of spaces split differently; take the pieces one by one.
            return sum(map(self.pieces.__getitem__, _PIECES.findall(text)))
        first, *rest = text.split(" ")
        return (self.chunks[first + " "] if first else 0) \
            + sum(map(self.chunks.__getitem__, rest))

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a special string inside it is one token."""
        if not text:
            return 0
        if "<|" not in text:
            return self._count_plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _unit_counts(self, unit: str) -> list[int]:
        """Counts of all prefixes of a run of white space and the word behind it.

        A cut inside the white space leaves it as one piece; a cut inside the
        word leaves the pieces before the cut as they are.
        """
        blank = _BLANK.match(unit).end()
        counts = self._letter_counts(unit[:blank])
        counts += [0] * (len(unit) - blank)
        start = base = 0
        for piece in _PIECES.findall(unit):
            inside = self._letter_counts(piece)
            if piece in _CONTRACTIONS:
                inside[2] = 2  # cut short, it is an apostrophe and a letter
            for i in range(max(blank - start, 0) + 1, len(piece) + 1):
                counts[start + i] = base + inside[i]
            start, base = start + len(piece), base + inside[-1]
        return counts

    def _letter_counts(self, piece: str) -> list[int]:
        table, at, counts = self._table(piece), 0, [0]
        for letter in piece:
            at += len(letter.encode())
            counts.append(table[at])
        return counts

    def _units(self, text: str) -> Iterator[tuple[int, str, int]]:
        """(start, unit, tokens before it); special strings end a stretch of text."""
        base = at = 0
        for special in [*self.special.finditer(text), None]:
            end = special.start() if special else len(text)
            # Until its last letter is there, a special string is ordinary text.
            reach = special.end() - 1 if special else end
            before = base
            for match in _UNITS.finditer(text, at, reach):
                yield match.start(), match[0], before
                before += self._count_plain(match[0])
            if special:
                base += self._count_plain(text[at:end]) + 1
                at = special.end()
                yield at, "", base

    def prefix_counts(self, text: str | None) -> list[int]:
        """Tokens of ``text[:0]``, ``text[:1]``, ... and of the whole text."""
        counts = [0] * (len(text or "") + 1)
        for start, unit, before in self._units(text or ""):
            for i, n in enumerate(self._unit_counts(unit)):
                if i or not unit:
                    counts[start + i] = before + n
        return counts

    def fitting(self, text: str | None, limit: int) -> int:
        """Length of the longest prefix, in code points, of at most ``limit`` tokens."""
        text = text or ""
        skipped, spent = self._words_within(text, limit)
        fits = skipped
        for start, unit, before in self._units(text[skipped:]):
            if spent + before > limit:
                break
            for i, n in enumerate(self._unit_counts(unit)):
                if spent + before + n <= limit and (i or not unit):
                    fits = skipped + start + i
        return fits

    def _words_within(self, text: str, limit: int) -> tuple[int, int]:
        """Length and tokens of a stretch of whole words that fits ``limit``."""
        if not text or "<|" in text or "  " in text or " " in (text[0], text[-1]):
            return 0, 0
        words = text.split(" ", limit + 1)[:limit + 1]
        totals = [*accumulate(map(self.chunks.__getitem__, [words[0] + " ", *words[1:]]))]
        n = min(bisect_right(totals, limit), len(words) - 1)
        while n > 0 and (words[n][0].isspace() or words[n - 1][-1].isspace()):
            n -= 1
        return (len(" ".join(words[:n])), totals[n - 1]) if n else (0, 0)


def count_tokens(docs: DataFrame, path: str, limit: int, text_col: str = "text",
                 count_col: str = "n_tokens", fitting_col: str = "fitting_chars"
                 ) -> DataFrame:
    """Add each text's token count and how many of its characters fit ``limit``.

    ``fitting_col`` is the length of the longest prefix that encodes to at
    most ``limit`` tokens.  Null and empty texts have 0 tokens and 0
    characters.  Columns of ``docs`` with the added names are replaced.
    """
    added = [count_col, fitting_col]
    base = docs.drop(*added)
    schema = T.StructType(base.schema.fields
                          + [T.StructField(c, T.LongType()) for c in added])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep_in_worker(("token counter", path), lambda: TokenCounter(path))
        for batch in batches:
            for part in text_slices(batch, text_col):
                counts, fitting = [], []
                for text in part.column(text_col).to_pylist():
                    counts.append(counter.count(text))
                    fitting.append(len(text or "") if counts[-1] <= limit
                                   else counter.fitting(text, limit))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(counts, pa.int64()), pa.array(fitting, pa.int64())],
                    [*part.schema.names, *added])
    return base.mapInArrow(count, schema)


def add_prefix_counts(docs: DataFrame, path: str, text_col: str = "text",
                      table_col: str = "prefix_counts") -> DataFrame:
    """Add the token counts of each text's first 0, 1, 2, ... characters.

    Saved with the documents, the table answers any later question about cuts
    and limits (``tokens_within``, ``longest_fitting``) without the tokenizer.
    Null and empty texts have the table ``[0]``.  A column of ``docs`` with the
    added name is replaced.
    """
    base = docs.drop(table_col)
    schema = T.StructType([*base.schema.fields,
                           T.StructField(table_col, T.ArrayType(T.IntegerType()))])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep_in_worker(("token counter", path), lambda: TokenCounter(path))
        for batch in batches:
            for part in text_slices(batch, text_col):
                tables = pa.array(map(counter.prefix_counts, part.column(text_col).to_pylist()),
                                  pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, tables],
                                                 [*part.schema.names, table_col])
    return base.mapInArrow(add, schema)


def tokens_within(table: Column, n_chars: Column) -> Column:
    """Tokens of a text's first ``n_chars`` characters; of the whole text if it is shorter."""
    return F.get(table, F.least(n_chars, F.size(table) - 1).cast("int"))


def longest_fitting(table: Column, limit: int) -> Column:
    """Length of the longest prefix of at most ``limit`` tokens.

    A longer prefix can have fewer tokens, so the last place counts.
    """
    return F.aggregate(
        table, F.struct(F.lit(0).alias("at"), F.lit(0).alias("fits")),
        lambda state, n: F.struct((state["at"] + 1).alias("at"),
                                  F.when(n <= limit, state["at"]).otherwise(state["fits"]).alias("fits")),
        lambda state: state["fits"])
