"""Near-duplicate documents by SimHash and a segment-popcount range join.

Every pair of two bits in a fingerprint is a segment, and the number of ones in
each of the 32 segments is a point on a grid.  The Manhattan distance of two
points never exceeds the differing bits of their fingerprints.  Points are cut
into twice as many groups of segments as bits may differ, so that two close
points agree in at least half of the groups: they meet in the grid cell of one
such half.  Pairs that meet are tested by Manhattan distance, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import stored
from fleetlens.llm.components import connected_components
from fleetlens.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one grid cell that one task compares at a time.
CELL_ROWS = 100_000
#: Share of the fingerprints from which crowded cells are told, to split them.
HOT_SHARE = 0.02


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the shingles of a UTF-8 text; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    ends = starts[width:] or starts[-1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], 42)
                          for a, b in zip(starts, ends)), ">u8", len(ends))
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        octets = hashes[part:part + 65536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (doc_id, print) with the fingerprint as a signed bigint."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", width) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             ["doc_id", "print"])
    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id bigint, print bigint")


def embed(prints: np.ndarray) -> np.ndarray:
    """Segment popcounts in unary: 00, 01 or 11 for zero, one or two ones, so
    that differing bits of two embeddings are their Manhattan distance."""
    even = np.uint64(0x5555555555555555)
    shifted = prints >> np.uint64(1)
    return ((prints | shifted) & even) | (((prints & shifted) & even) << np.uint64(1))


def grid_cells(prints: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """For each way to choose all but ``max_bits`` groups of segments, the cell
    of every fingerprint in those groups."""
    points, groups = embed(prints), min(2 * max(max_bits, 1), 32)
    edges = [2 * (32 * g // groups) for g in range(groups + 1)]
    for which, chosen in enumerate(combinations(range(groups), groups - max_bits)):
        mask = sum((1 << edges[g + 1]) - (1 << edges[g]) for g in chosen)
        cell = (points & np.uint64(mask)) * np.uint64(0x9E3779B97F4A7C15)
        cell = (cell ^ (cell >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        yield cell ^ (cell >> np.uint64(29)) ^ np.uint64(which * 0x9E3779B9 + 1)


def close(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which fingerprints differ in at most ``max_bits`` bits: the Manhattan
    distance rules most out, the exact distance decides."""
    near = np.bitwise_count(embed(a) ^ embed(b)) <= max_bits
    return near & (np.bitwise_count(a ^ b) <= max_bits)


def link_cell(prints: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect whatever close fingerprints connect within one cell.

    Each fingerprint is compared with those not reached yet, so that a crowd of
    near copies shrinks at once, and gives a link each instead of all pairs.
    """
    left, links = np.unique(prints), []
    while len(left) > 1:
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in (part := reached.pop()):
                near = close(left, one, max_bits)
                if near.any():
                    found, left = left[near], left[~near]
                    links.append(np.column_stack([np.full(len(found), one), found]))
                    reached.append(found)
    return links


def _link_sorted(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within all cells of rows sorted by cell; small cells at once."""
    starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    sizes = np.diff(np.r_[starts, len(cells)])
    small = np.repeat(sizes <= 16, sizes)
    links = []
    for lag in range(1, min(int(sizes.max(initial=0)), 16)):
        meet = np.flatnonzero(small[lag:] & (cells[lag:] == cells[:-lag]))
        a, b = prints[meet], prints[meet + lag]
        near = close(a, b, max_bits) & (a != b)
        links.append(np.column_stack([a[near], b[near]]))
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        links += link_cell(prints[start:start + size], max_bits)
    return np.concatenate(links) if links else np.zeros((0, 2), np.uint64)


def _crowded(prints: DataFrame, max_bits: int, cell_rows: int) -> dict[int, int]:
    """Cells that seem to hold more than ``cell_rows`` fingerprints, and into how
    many blocks to split them.  A sample tells them; it decides only where rows
    are compared, never whether."""
    def cells(batches):
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for cell in grid_cells(found, max_bits):
                yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64))], ["cell"])
    sampled = prints.where(F.pmod(F.xxhash64("print"), F.lit(10_000)) < HOT_SHARE * 10_000)
    counts = (sampled.mapInArrow(cells, "cell bigint").groupBy("cell").count()
              .where(F.col("count") > cell_rows * HOT_SHARE).collect())
    return {r["cell"]: int(r["count"] / HOT_SHARE / cell_rows) + 2 for r in counts}


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links (u, v) between distinct fingerprints ``print``, enough to connect
    all that differ in at most ``max_bits`` bits."""
    crowded = _crowded(prints, max_bits, cell_rows)

    def dealt(batches):
        hot = np.array(sorted(crowded), np.int64)
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for cell in grid_cells(found, max_bits):
                keys, rows, part = cell.view(np.int64), found.view(np.int64), np.zeros(len(found), np.int64)
                if len(hot) and (split := np.isin(keys, hot)).any():
                    # Blocks meet in pairs: a row goes to all pairs with its block.
                    more = [(keys[~split], rows[~split], part[~split])]
                    for key in np.unique(keys[split]):
                        n, own = crowded[int(key)], rows[keys == key]
                        block = (own.view(np.uint64) % np.uint64(n)).astype(np.int64)
                        for other in range(n):
                            pair = np.minimum(block, other) * n + np.maximum(block, other) + 1
                            more.append((np.full(len(own), key), own, pair))
                    keys, rows, part = (np.concatenate(x) for x in zip(*more))
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(part), pa.array(rows)],
                                                 ["cell", "part", "print"])

    def linked(batches):
        kept = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        for batch in batches:
            place = (batch.column(0).to_numpy().view(np.uint64)
                     + batch.column(1).to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            cells = np.concatenate([kept[0], place])
            found = np.concatenate([kept[1], batch.column(2).to_numpy().view(np.uint64)])
            if not len(cells):
                continue
            # The last cell may go on in the next batch.
            end = len(cells) - int(np.argmax(cells[::-1] != cells[-1])) if (cells != cells[-1]).any() else 0
            kept = (cells[end:], found[end:])
            yield as_links(cells[:end], found[:end])
        yield as_links(*kept)

    def as_links(cells, found):
        links = _link_sorted(cells, found, max_bits).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["u", "v"])

    return (prints.mapInArrow(dealt, "cell bigint, part bigint, print bigint")
            .repartition("cell", "part").sortWithinPartitions("cell", "part")
            .mapInArrow(linked, "u bigint, v bigint").distinct())


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Rows (doc_id, print, component_id): documents whose fingerprints are
    linked, directly or over others, share the smallest doc_id among them.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts, and texts without words, have fingerprint zero and are linked like
    any other.  Equal fingerprints are compared once.  A row that repeats a
    doc_id with another text gives a row of its own.
    """
    prints = stored(fingerprints(docs, width), "simhash")
    classes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-classes")
    linked = connected_components(close_pairs(classes.select("print"), max_bits))
    known = classes.join(linked.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    names = known.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known.join(names, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", "print", "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
