"""Periodic runs in texts: passages that repeat the same words over and over, found by seeds and diagonals.

Words ``q`` apart are equal all along a run of period ``q``: the text overlaps with itself at lag ``q``.  A lag
guarantees how long the overlap of a run is at least, and every overlap of that length holds a k-gram that starts on a
grid of positions.

1. The k-grams of a text are indexed.  Lags are taken in bands that double, each with the longest k-gram that its
   overlaps are sure to hold, so that a text of n words has at most some n pairs of occurrences in a band, however
   repetitive it is.
2. Every grid position is paired with the occurrences of its k-gram at the band's lags.
3. Pairs are put in order of lag and position.  Those that touch the furthest position covered at their lag belong to the
   same overlap, and only its first and last pair are extended, by k-grams of falling length.

Texts are handled in their own rows, many texts at a time; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and two periods.
MIN_WORDS = 12
#: Words whose texts are searched together.
WORDS_AT_ONCE = 250_000
RESULT = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _longer_grams(ids: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the ``2 * size``-grams at every position, from those of the ``size``-grams.

    Equal grams have equal numbers from 0; a gram that occurs once has a negative number of its own.
    """
    out = -1 - np.arange(len(ids))
    at = np.flatnonzero((ids[:-size] >= 0) & (ids[size:] >= 0))
    _, number, count = np.unique(ids[at] * len(ids) + ids[at + size], return_inverse=True, return_counts=True)
    repeated = count[number] > 1
    out[at[repeated]] = number[repeated]
    return out


def _pairs(ids: np.ndarray, grid: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Lags from ``least`` to below ``most`` and grid positions at which equal grams stand, in that order."""
    n = len(ids)
    repeated = np.flatnonzero(ids >= 0)
    index = np.sort(ids[repeated] * n + repeated)
    at = repeated[repeated % grid == 0]
    first = np.searchsorted(index, ids[at] * n + np.minimum(at + least, n))
    count = np.searchsorted(index, ids[at] * n + np.minimum(at + most, n)) - first
    start = np.repeat(at, count)
    nth = np.arange(len(start)) - np.repeat(np.cumsum(count) - count, count)
    lag = index[np.repeat(first, count) + nth] % n - start
    order = np.lexsort((start, lag))
    return lag[order], start[order]


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs, by start and then period.

    ``words`` has a number for every word and ``texts``, ascending, that of the text it stands in.
    """
    n = len(words)
    found = [np.empty((3, 0), np.int64)]
    if n:
        _, number, count = np.unique(words.astype(np.int64) * (int(texts[-1]) + 1) + texts, return_inverse=True, return_counts=True)
        grams = [np.where(count[number] > 1, number, -1 - np.arange(n))]
        # Lags below 8 overlap for 6 words at least, and lags from k for k words.
        least, most, size, grid = 1, 8, 4, 3
        while most <= 8 or 2 * least <= n:
            while 2 ** (len(grams) - 1) < size and n > size and (grams[-1] >= 0).any():
                grams.append(_longer_grams(grams[-1], 2 ** (len(grams) - 1)))
            if 2 ** (len(grams) - 1) < size or not (grams[-1] >= 0).any():
                break  # no gram of this length occurs twice
            lag, at = _pairs(grams[-1], grid, least, most)
            if len(at):
                joined = (np.diff(lag) == 0) & (np.diff(at) == grid)
                start, end = at[np.r_[True, ~joined]], at[np.r_[~joined, True]] + size
                lag = lag[np.r_[True, ~joined]]
                # What is still missing on either side is shorter than the grid's step.
                for k in reversed(range((grid - 1).bit_length())):
                    step, ids = 2**k, grams[k]
                    before = start - step
                    start = np.where((before >= 0) & (ids[before] == ids[before + lag]), before, start)
                    inside = end + lag + step <= n
                    end = np.where(inside & (ids[np.where(inside, end, 0)] == ids[np.where(inside, end + lag, 1)]), end + step, end)
                end = end + lag
                runs = end - start >= np.maximum(MIN_WORDS, 2 * lag)
                found.append(np.stack([start[runs], end[runs], lag[runs]]))
            least, most = most, 2 * most
            size = grid = least // 2
    start, end, period = np.concatenate(found, axis=1)
    # Multiples of a run's period give the same passage again; its smallest period comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][:len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _search(texts: list[list[bytes]]) -> pa.StructArray:
    """Runs and collapsed text of every list of words."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    every = np.empty(int(ends[-1]), object)
    every[:] = [w for t in texts for w in t]
    start, end, period = find_runs(pd.factorize(every)[0], np.repeat(np.arange(len(texts)), sizes))
    text_of = np.searchsorted(ends, start, side="right")
    steps = np.zeros(len(every) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, end, -1)
    dropped = np.cumsum(steps[:-1]) > 0
    collapsed = [b" ".join(t) for t in texts]
    for i in np.unique(text_of):
        own = slice(ends[i] - sizes[i], ends[i])
        collapsed[i] = b" ".join(every[own][~dropped[own]])
    runs = pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start - (ends - sizes)[text_of], end - start, period)], ["start", "length", "period"])
    offsets = np.searchsorted(text_of, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct of the text's ``runs`` (``start`` and ``length`` in words, ``period``) and its ``collapsed`` text.

    A run is a stretch of at least twelve words and two periods that goes on as far as words one period apart are equal;
    ``period`` is its smallest.  ``collapsed`` holds the words, joined by one space, without those that a run repeats
    after its first period.  Words are what white space separates, and case counts.  A NULL text, an empty one and one
    without words have no runs and collapse to an empty text.  Memory follows the longest text, which is searched whole.
    """
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts, texts, waiting = [], [], 0
            for value in batch:
                # ASCII white space is what bytes are split at.
                words = (value.as_py() or "").encode().split()
                texts.append(words)
                waiting += len(words)
                if waiting >= WORDS_AT_ONCE:
                    parts.append(_search(texts))
                    texts, waiting = [], 0
            if texts or not parts:
                parts.append(_search(texts) if texts else pa.array([], parts[0].type if parts else _search([[]]).type))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(search, RESULT)(text)


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs`` its number of runs, the longest one, and digests of all runs and of the collapsed text.

    The longest run is that with the smallest start, then period, among equals; without runs its columns are NULL.
    """
    found = docs.select(F.col(doc_id).alias("doc_id"), periodic_runs(F.col(text)).alias("found")).select("doc_id", "found.*")
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"),
                    (-F.col("longest.less")).alias("length"), F.col("longest.period").alias("period"),
                    F.floor(-1000 * F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
