"""Stretches of a text that repeat with a period, such as a phrase said over and over.

Words a period apart are compared on a grid of that width, for every period.  How far
two places of a text agree is answered without reading on: only the suffixes at a
difference cover are sorted, any two places reach such suffixes after a few words, and
the least common prefix between these in sorted order is the answer.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.tables import read_table

#: Every distance modulo WIDTH is that of two members of COVER.
WIDTH, COVER = 13, (0, 1, 3, 9)
#: Words of short documents that are searched at a time, and grid points compared at a time.
GROUP_WORDS, GRID_POINTS = 400_000, 4_000_000


def _meeting_offsets() -> np.ndarray:
    """For two places modulo WIDTH, the words after which both are in the cover."""
    return np.array([[next(d for d in range(WIDTH) if {(i + d) % WIDTH, (j + d) % WIDTH} <= set(COVER))
                      for j in range(WIDTH)] for i in range(WIDTH)])


MEET = _meeting_offsets()


class CommonExtensions:
    """How many words from two places on are the same, for many pairs at a time."""

    def __init__(self, words: np.ndarray) -> None:
        """``words`` are numbers from 0, the last of which occurs nowhere else."""
        blocks, top = len(words) // WIDTH + 1, int(words.max()) + 1
        ends = top + np.arange((blocks + 1) * WIDTH - len(words))
        self.words = np.concatenate([words, ends])
        self.places = (np.arange(blocks)[:, None] * WIDTH + np.array(COVER)).ravel()
        self.slot = np.full(WIDTH, -1)
        self.slot[list(COVER)] = np.arange(len(COVER))
        levels = self._ranks()
        self.rank = levels[-1]
        self.least = self._minima(self._neighbours(levels, np.argsort(self.rank)))

    def _ranks(self) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 1, 2, 4... blocks, until all differ."""
        bits = int(self.words.max()).bit_length()
        keys = []
        for first in range(0, WIDTH, per := 63 // bits):
            key = np.zeros(len(self.places), np.int64)
            for i in range(first, min(WIDTH, first + per)):
                key = (key << bits) | self.words[self.places + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.any([np.diff(k[order]) != 0 for k in keys], axis=0)
        rank = np.empty(len(order), np.int64)
        rank[order] = np.append(0, np.cumsum(new))
        levels, step = [rank], len(COVER)
        while rank.max() < len(rank) - 1:
            later = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        return levels

    def _neighbours(self, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Words that each sampled suffix shares with the one before it in order."""
        a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for i in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[i][a] == levels[i][b])
            shared[same] += WIDTH << i
            a[same] += len(COVER) << i
            b[same] += len(COVER) << i
        return shared + self._directly(self.places[a], self.places[b], np.full(len(a), WIDTH))

    def _directly(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, up to ``most``, which is WIDTH or less."""
        found, left = most.copy(), np.arange(len(i))
        for step in range(WIDTH):
            left = left[most[left] > step]
            if not len(left):
                break
            same = self.words[i[left] + step] == self.words[j[left] + step]
            found[left[~same]] = step
            left = left[same]
        return found

    @staticmethod
    def _minima(shared: np.ndarray) -> list[np.ndarray]:
        """Minima of 1, 2, 4... neighbours, starting at each."""
        least, width = [shared], 1
        while 2 * width <= len(shared):
            least.append(np.minimum(least[-1][:-width], least[-1][width:]))
            width *= 2
        return least

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        offset = MEET[i % WIDTH, j % WIDTH]
        found = self._directly(i, j, offset)
        far = np.flatnonzero(found == offset)
        if len(far):
            a, b = (self.rank[x // WIDTH * len(COVER) + self.slot[x % WIDTH]]
                    for x in (i[far] + offset[far], j[far] + offset[far]))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp(high - low)[1] - 1
            for k in np.unique(level):
                own = np.flatnonzero(level == k)
                minima = self.least[k]
                found[far[own]] += np.minimum(minima[low[own]], minima[high[own] - (1 << k)])
        return found


def _grids(lengths: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays (period, place): places at multiples of each period, in documents that
    hold it ``repeats`` times.  ``lengths`` falls from document to document."""
    periods = np.arange(1, lengths[0] // repeats + 1)
    # The words of all documents that are long enough for a period come first.
    reach = np.append(0, np.cumsum(lengths))[np.searchsorted(-lengths, -repeats * periods, "right")]
    points = reach // periods
    part = np.cumsum(points) // GRID_POINTS
    for k in np.unique(part):
        own = part == k
        period = np.repeat(periods[own], points[own])
        first = np.repeat(np.cumsum(points[own]) - points[own], points[own])
        yield period, (np.arange(len(period)) - first) * period


def find_runs(documents: list[list[int]], repeats: int, shortest: int) -> list[tuple[int, int, int, int]]:
    """Sorted rows (document, start, length, period) of all runs.

    ``documents`` are lists of word numbers, in falling order of length.  A run has the
    smallest period that it can have, at least ``repeats`` times that length and
    ``shortest`` words, and can't be made longer.  ``repeats`` is 3 or more.
    """
    lengths = np.array([len(d) for d in documents])
    if not len(lengths) or lengths[0] < max(repeats, shortest):
        return []
    top = max(max(d) for d in documents if d) + 1
    # A number of its own ends each document, so that nothing goes on into the next.
    words = np.concatenate([np.append(np.array(d, np.int64), top + i) for i, d in enumerate(documents)])
    extend = CommonExtensions(words)
    found = []
    for period, place in _grids(lengths + 1, repeats):
        near = np.flatnonzero(extend.words[place] == extend.words[place + period])
        period, place = period[near], place[near]
        ahead = extend(place, place + period)
        # The first grid point of a run lies within a period of its start.
        long = np.flatnonzero(ahead >= (repeats - 2) * period)
        period, place, ahead = period[long], place[long], ahead[long]
        back = np.maximum(place - period, 0)
        first = np.flatnonzero((place < period) | (extend(back, back + period) < period))
        period, place, ahead = period[first], place[first], ahead[first]
        # Halve the range in which the start must lie; from it on, all words agree.
        low, start = np.maximum(place - period, -1), place.copy()
        while len(left := np.flatnonzero(start - low > 1)):
            middle = (low[left] + start[left]) // 2
            good = extend(middle, middle + period[left]) >= place[left] - middle
            start[left[good]], low[left[~good]] = middle[good], middle[~good]
        length = place + period + ahead - start
        whole = length >= np.maximum(shortest, repeats * period)
        found.append(np.stack([start, length, period])[:, whole])
    start, length, period = np.concatenate(found, axis=1)
    # Multiples of the smallest period give the same stretch again.
    order = np.lexsort([period, length, start])
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    begins = np.append(0, np.cumsum(lengths + 1)[:-1])
    doc = np.searchsorted(begins, start, "right") - 1
    order = np.lexsort([period, start])
    return list(zip(*(x[order].tolist() for x in (doc, start - begins[doc], length, period))))


def _groups(texts: list[bytes | None]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Documents as (place in ``texts``, words), in groups of bounded size, longest first."""
    group, size = [], 0
    for at, text in enumerate(texts):
        words = (text or b"").split()
        if group and size + len(words) > GROUP_WORDS:
            yield sorted(group, key=lambda x: -len(x[1]))
            group, size = [], 0
        group.append((at, words))
        size += len(words)
    yield sorted(group, key=lambda x: -len(x[1]))


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """Rows (doc_id, n_words, runs, collapsed), one for each document.

    Words are what stands between ASCII white space, numbered from 0.  ``runs`` holds
    (start, length, period) of every stretch with that smallest period which is at least
    ``repeats`` periods and ``shortest`` words long, in order of start and period.
    ``collapsed`` is the text with only the first period of each run, its words joined by
    one space.

    Every row is judged by itself, so null and repeated ids don't matter.  A null or empty
    text has no words and no runs.  Further columns are ignored.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("__text").to_pylist()
            sizes, runs, kept = [0] * len(texts), [[] for _ in texts], [b""] * len(texts)
            for group in _groups(texts):
                number = defaultdict(count().__next__)
                for k, start, length, period in find_runs(
                        [list(map(number.__getitem__, words)) for _, words in group], repeats, shortest):
                    runs[group[k][0]].append({"start": start, "length": length, "period": period})
                for at, words in group:
                    sizes[at] = len(words)
                    for run in runs[at]:
                        again = slice(run["start"] + run["period"], run["start"] + run["length"])
                        words[again] = [None] * (run["length"] - run["period"])
                    kept[at] = b" ".join(w for w in words if w is not None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(runs, RUNS),
                 pa.array([k.decode() for k in kept], pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("__text")).mapInArrow(
        search, f"doc_id {doc_type}, n_words bigint, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumn("__best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("__best.start")).alias("start"),
        "__best.length", (-F.col("__best.period")).alias("period"),
        F.expr("1000 * __best.length div -__best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def document_runs(spark: SparkSession, root: str) -> DataFrame:
    """Periodic runs of all documents as they are."""
    return run_digests(read_table(spark, root, "documents"))
