"""Stretches of a text that repeat themselves, found while reading it once.

Scraped pages and model output get stuck: the same few words come again and
again.  Such a run has a period, the number of words after which it repeats.
The reader keeps a match length for every lag that is active: how long the words
have been equal to those ``lag`` places before.  Earlier occurrences of the
current word make lags active, and a lag whose match breaks emits its run at
once, if it is long enough.

A run of period p holds at least three copies, so its match lasts 2p words or
more.  It is therefore enough to look for lag p at every place that is divisible
by the largest power of two up to p: all lags together cost a text of n words
no more than n log n look-ups, however often one word repeats.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from khonha.llm.bpe import text_slices

LEAST_WORDS, COPIES = 24, 3

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _match_start(text: np.ndarray, at: int, lag: int) -> int:
    """First place of the match of ``lag`` that holds ``at``."""
    size = 16
    while at > lag:
        low = max(at - size, lag)
        differ = np.flatnonzero(text[low:at] != text[low - lag:at - lag])
        if len(differ):
            return low + int(differ[-1]) + 1
        at, size = low, 4 * size
    return at


def find_runs(words: Sequence, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start, then period.

    A run is a stretch of at least ``least`` words and three copies of its
    smallest period that cannot be extended on either side.
    """
    if least < COPIES:
        raise ValueError(f"a run holds at least {COPIES} words, got {least}")
    stride = 1 << (least // COPIES).bit_length() - 1
    number: dict = {}
    text = [number.setdefault(word, len(number)) for word in words]
    row = np.array(text, np.int64)
    last = [-1] * len(number)
    before = []  # the previous place of the word at each place
    runs = []

    def end(lag: int, first: int, stop: int) -> None:
        start = first - lag
        if stop - start >= max(least, COPIES * lag) and not any(
                lag % part == 0 and text[start:stop - part] == text[start + part:stop]
                for part in range(1, lag // 2 + 1)):
            runs.append((start, stop - start, lag))

    lags = firsts = np.zeros(0, np.int64)  # active lags and the first place of their matches
    for i, word in enumerate(text):
        before.append(last[word])
        last[word] = i
        if len(lags):
            same = row[i - lags] == word
            if not same.all():
                for lag, first in zip(lags[~same].tolist(), firsts[~same].tolist()):
                    end(lag, first, i)
                lags, firsts = lags[same], firsts[same]
        if i % stride or not i:
            continue
        reach, j = max(i - 2 * (i & -i), -1), before[i]
        if j <= reach:
            continue
        known, added = set(lags.tolist()), []
        # The longest match: a larger lag that fits into it is a multiple of its
        # lag, or shows again when that match is over.
        oldest = min(zip(firsts.tolist(), lags.tolist()), default=(i + 1, i + 1))
        while j > reach:
            lag = i - j
            if lag not in known and not oldest[1] < lag <= i - oldest[0] + 1:
                first = _match_start(row, i, lag) if j and text[i - 1] == text[j - 1] else i
                added.append((lag, first))
                oldest = min(oldest, (first, lag))
            j = before[j]
        if added:
            new = np.array(added, np.int64)
            lags, firsts = np.append(lags, new[:, 0]), np.append(firsts, new[:, 1])
    for lag, first in zip(lags.tolist(), firsts.tolist()):
        end(lag, first, len(text))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: Sequence, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    kept, at = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        if start > at:
            kept += words[at:start]
        at = max(at, stop)
    return kept + list(words[at:])


def collapse_runs(docs: DataFrame, text_col: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs``, the periodic runs of each text, and ``collapsed``, the text
    with one period of each left and single spaces between words.

    Words end at ASCII white space only.  Null and empty texts have no runs and
    an empty collapsed text.  Columns of ``docs`` with the names of the added
    ones are replaced; all others stay.
    """
    base = docs.select(*[c for c in docs.columns if c not in ("runs", "collapsed")])
    run = T.StructType([T.StructField(f.name, T.LongType()) for f in _RUN])
    schema = T.StructType([*base.schema.fields, T.StructField("runs", T.ArrayType(run)),
                           T.StructField("collapsed", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found, collapsed = [], []
                for text in part.column(text_col).to_pylist():
                    words = (text or "").encode().split()  # bytes split at ASCII white space
                    runs = find_runs(words, least)
                    found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                    collapsed.append(b" ".join(without_repeats(words, runs)).decode())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(found, pa.list_(_RUN)), pa.array(collapsed)],
                    [*part.schema.names, "runs", "collapsed"])
    return base.mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) about its periodic runs.

    n_runs; start, length, period and exponent_milli (thousandths of copies) of
    the run with the most copies, ties to the first one; runs_sha256 of all runs
    as ``start,length,period`` lines; and collapsed_sha256 of the collapsed
    text.  Without runs the four columns of the run are null.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    most = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"],
                                 run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length",
        "most.period", F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
