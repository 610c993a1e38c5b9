"""Passages that recur in a corpus, found without comparing documents pairwise.

Every run of ``length`` units (words or bytes), called a window, has one anchor:
the short gram in it with the smallest hash.  Equal windows have equal anchors,
so a window can recur only where its anchor does.  Neighbouring windows mostly
share an anchor, and the text that they cover together (a cover) is one row:

* anchors that occur once are dropped,
* covers that recur as a whole are settled by counting,
* what is left, mostly the edges of copied passages, is sent as text to a block
  of its anchor, where the operator's own method compares it.  An anchor with
  too many different covers for one block is settled by counting windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.llm.common import document_key, stored

#: Window starts that are hashed at a time, which bounds memory on long texts.
CHUNK = 1 << 18
#: Most covers of one anchor that are compared in a block.
BLOCK_COVERS = 2_000
RANGES = "array<struct<a:int,b:int>>"


class Words:
    """Texts as sequences of words between ASCII white space."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def hashes(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > 500_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words))

    def join(self, words: list[bytes]) -> bytes:
        return b" ".join(words)


class Octets:
    """Texts as sequences of UTF-8 bytes."""

    def __init__(self) -> None:
        self.values = np.array([xxhash.xxh64_intdigest(bytes([b])) for b in range(256)], np.uint64)

    def split(self, text: bytes) -> bytes:
        return text

    def hashes(self, text: bytes) -> np.ndarray:
        return self.values[np.frombuffer(text, np.uint8)]

    def join(self, text: bytes) -> bytes:
        return text


class RunHashes:
    """Hashes of any run of units, from running sums of a polynomial."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, longest: int) -> None:
        def powers(base: int) -> np.ndarray:
            steps = np.full(longest + 1, base, np.uint64)
            steps[0] = 1
            return np.cumprod(steps, dtype=np.uint64)
        self.up, self.down = powers(self.BASE), powers(pow(self.BASE, -1, 1 << 64))

    def sums(self, units: np.ndarray) -> np.ndarray:
        out = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self.up[:len(units)], out=out[1:], dtype=np.uint64)
        return out

    def runs(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (sums[end] - sums[start]) * self.down[start]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from minima up to and from the
    edges of blocks of that width."""
    blocks = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], upto[width - 1:width - 1 + count])


def covers(units: np.ndarray, length: int, gram: int, hashes: RunHashes) -> Iterator[tuple]:
    """Arrays (anchor, cover, start, last): the anchors of all windows, a hash of
    the text that an anchor's windows cover, and its first and last window."""
    for begin in range(0, len(units) - length + 1, CHUNK):
        part = units[begin:begin + CHUNK + length - 1]
        sums, at = hashes.sums(part), np.arange(len(part) - gram + 1)
        grams = hashes.runs(sums, at, at + gram)
        # The place in the low bits makes the first of equal grams the anchor.
        place = np.uint64((1 << 20) - 1)
        least = _sliding_minimum((grams & ~place) | at.astype(np.uint64), length - gram + 1)
        start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        last = np.append(start[1:], len(least)) - 1
        anchor = grams[(least[start] & place).astype(np.int64)]
        yield anchor, hashes.runs(sums, start, last + length), start + begin, last + begin


class Cover(NamedTuple):
    """Text under neighbouring windows with one anchor, where it first occurs."""

    doc_id: int
    start: int
    text: bytes


@dataclass(frozen=True)
class Search:
    """What counts as a recurring window, and how blocks are compared.

    ``repeats`` tells, from ``doc_id``, ``start``, the ``first`` (doc_id, start)
    and the number ``n`` of equal texts, whether a text recurs.  ``compare`` takes
    the covers of one anchor in order of doc_id and start, and gives for each the
    ranges of its windows that recur.
    """

    units: type
    length: int
    gram: int
    repeats: Callable[[], Column]
    compare: Callable[[list[Cover]], list[list[tuple[int, int]]]]


def with_text_id(docs: DataFrame) -> DataFrame:
    """doc_id, text and a hash of the text that tells rows of one doc_id apart.

    Rows without a doc_id get one that is larger than others, by their text;
    ``given_id`` is still null for them."""
    return docs.select(document_key("doc_id", "text").alias("doc_id"), F.col("doc_id").alias("given_id"),
                       F.hash("text").alias("text_id"),
                       F.col("text").cast("string").cast("binary").alias("text"))


def _cover_rows(search: Search) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, hashes = search.units(), RunHashes(CHUNK + search.length)
        for batch in batches:
            for doc_id, text_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = units.hashes(units.split(text or b""))
                for anchor, cover, start, last in covers(found, search.length, search.gram, hashes):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(start), doc_id, np.int64)),
                        pa.array(np.full(len(start), text_id, np.int32)),
                        pa.array(anchor.view(np.int64)), pa.array(cover.view(np.int64)),
                        pa.array(start.astype(np.int32)), pa.array(last.astype(np.int32))],
                        ["doc_id", "text_id", "anchor", "cover", "start", "last"])
    return rows


def _cut_texts(search: Search) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = search.units()
        for batch in batches:
            for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                split = units.split(text or b"")
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": doc_id, "anchor": w["anchor"], "cover": w["cover"], "start": w["start"],
                     "crowded": w["crowded"],
                     "text": units.join(split[w["start"]:w["last"] + search.length])} for w in wanted],
                    schema=pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("cover", pa.int64()),
                                      ("start", pa.int32()), ("crowded", pa.bool_()), ("text", pa.binary())]))
    return rows


def _compare_block(search: Search) -> Callable:
    def block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["anchor", "doc_id", "start"], kind="stable")
        found = []
        for _, group in rows.groupby("anchor", sort=False):
            found += search.compare([Cover(*x) for x in zip(group["doc_id"], group["start"], group["text"])])
        ranges = [[{"a": int(a), "b": int(b)} for a, b in spans] for spans in found]
        return pd.DataFrame({"anchor": rows["anchor"].values, "cover": rows["cover"].values,
                             "ranges": pd.Series(ranges, dtype=object)})
    return block


def _count_windows(search: Search, texts: DataFrame) -> DataFrame:
    """Ranges for anchors with too many covers, by counting each window."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, hashes = search.units(), None
        for batch in batches:
            for anchor, cover, doc_id, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = units.hashes(units.split(text))
                hashes = hashes or RunHashes(CHUNK + search.length)
                at = np.arange(len(found) - search.length + 1)
                window = hashes.runs(hashes.sums(found), at, at + search.length)
                same = [pa.array(np.full(len(at), x, np.int64)) for x in (anchor, cover, doc_id)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(at.astype(np.int32)), pa.array((at + start).astype(np.int32)),
                     pa.array(window.view(np.int64))], ["anchor", "cover", "doc_id", "at", "start", "window"])

    rows = texts.select("anchor", "cover", "doc_id", "start", "text").mapInArrow(
        windows, "anchor bigint, cover bigint, doc_id bigint, at int, start int, window bigint")
    seen = rows.groupBy("anchor", "window").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
    return (rows.join(seen, ["anchor", "window"]).where(search.repeats()).groupBy("anchor", "cover")
            .agg(F.collect_list(F.struct(F.col("at").alias("a"), F.col("at").alias("b"))).alias("ranges")))


def _with_verdicts(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``rows`` joined with the verdict on their cover, ``n`` being its number of rows.

    Covers with over a thousandth of all rows, of which there are fewer than a
    thousand, go to every task, so that no task receives all rows of one.
    """
    key, share = ["anchor", "cover"], rows.count() // 1000
    common = verdicts.where(F.col("n") > share)
    others = rows.join(F.broadcast(common.select(key)), key, "left_anti")
    return (rows.join(F.broadcast(common), key)
            .unionByName(others.join(verdicts.where(F.col("n") <= share), key)))


def recurring_windows(docs: DataFrame, search: Search) -> DataFrame:
    """Rows (doc_id, text_id, ranges) of the windows that recur in the corpus.

    ``docs`` comes from ``with_text_id``; ``ranges`` holds the first and last start
    of neighbouring windows.  Documents without any give no row.
    """
    rows = stored(docs.select("doc_id", "text_id", "text").mapInArrow(
        _cover_rows(search), "doc_id bigint, text_id int, anchor bigint, cover bigint, start int, last int"),
        "covers")
    # Stored, so that the join deals both sides out itself and can split a hot anchor.
    anchors = stored(rows.groupBy("anchor")
                     .agg(F.count("*").alias("n"), (F.min("cover") != F.max("cover")).alias("varied"))
                     .where("n > 1").select("anchor", "varied"), "anchors-repeated")
    rows = stored(rows.join(anchors, "anchor"), "covers-repeated")
    # Texts that recur as a whole.
    known = stored(rows.groupBy("anchor", "cover", "varied").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "text_id", "last")).alias("first")),
        "covers-distinct")
    # One text for each cover of an anchor that has several.
    varied = known.where("varied")
    crowds = varied.groupBy("anchor").agg((F.count("*") > BLOCK_COVERS).alias("crowded"))
    wanted = (varied.select("anchor", "cover", "first.*").join(crowds, "anchor").groupBy("doc_id", "text_id")
              .agg(F.collect_list(F.struct("anchor", "cover", "start", "last", "crowded")).alias("wanted")))
    texts = stored(docs.join(wanted, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"])
                   .select("doc_id", "text", "wanted").mapInArrow(
        _cut_texts(search), "doc_id bigint, anchor bigint, cover bigint, start int, crowded boolean, text binary"),
        "cover-texts")
    blocks = texts.count() // BLOCK_COVERS + 1
    compared = (texts.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"))
                .applyInPandas(_compare_block(search), f"anchor bigint, cover bigint, ranges {RANGES}"))
    partly = compared.union(_count_windows(search, texts.where("crowded"))).where(F.size("ranges") > 0)
    # A text that occurs once and holds no recurring window settles nothing.
    verdicts = stored(known.select("anchor", "cover", "n", "first").join(partly, ["anchor", "cover"], "left")
                      .where("n > 1 or ranges is not null"), "covers-judged")
    whole = F.array(F.struct(F.col("start").alias("a"), F.col("last").alias("b")))
    moved = F.transform("ranges", lambda r: F.struct((r["a"] + F.col("start")).alias("a"),
                                                     (r["b"] + F.col("start")).alias("b")))
    return (_with_verdicts(rows, verdicts)
            .withColumn("found", F.when(search.repeats(), whole).otherwise(moved))
            .where("found is not null").groupBy("doc_id", "text_id")
            .agg(F.flatten(F.collect_list("found")).alias("ranges")))


def covered(ranges: np.ndarray | None, length: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie under the windows in ``ranges``."""
    edges = np.zeros(size + 1, np.int64)
    if ranges is not None and len(ranges):
        np.add.at(edges, [r["a"] for r in ranges], 1)
        np.add.at(edges, [r["b"] + length for r in ranges], -1)
    return np.cumsum(edges[:-1]) > 0
