"""Byte-balanced shards by histogram sort.

Rows are ordered by a 120-bit key.  The boundaries between shards (splitters)
are found by counting the exact bytes below candidate keys: each round splits
the key range around every open splitter into 4096 equal parts, sums the bytes
of each part over all partitions and keeps the part where the splitter must
lie.  Once all splitters are close enough, every row moves once, to its shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from fleetlens.llm.common import byte_count, stored
from fleetlens.tables import read_table

DIGIT_BITS = 12
DIGITS_PER_WORD = 5
DIGITS = 2 * DIGITS_PER_WORD
#: Rows that are numbered together in one task.
CELL_ROWS = 4096


@dataclass
class Splitter:
    """A boundary being refined: its leading digits and the bytes below them."""

    target: float
    digits: tuple[int, ...] = ()
    below: int = 0
    done: bool = False

    def words(self) -> tuple[int, int]:
        """The boundary as the two halves of a full key."""
        full = self.digits + (0,) * (DIGITS - len(self.digits))
        halves = []
        for part in (full[:DIGITS_PER_WORD], full[DIGITS_PER_WORD:]):
            value = 0
            for digit in part:
                value = (value << DIGIT_BITS) + digit
            halves.append(value)
        return halves[0], halves[1]


def _digit(level: int) -> Column:
    word = F.col("__hi") if level < DIGITS_PER_WORD else F.col("__lo")
    shift = DIGIT_BITS * (DIGITS_PER_WORD - 1 - level % DIGITS_PER_WORD)
    return F.shiftright(word, shift).bitwiseAND(F.lit((1 << DIGIT_BITS) - 1))


def _has_prefix(digits: tuple[int, ...]) -> Column:
    matches = F.lit(True)
    for level, digit in enumerate(digits):
        matches = matches & (_digit(level) == digit)
    return matches


def _histogram(keys: DataFrame, prefixes: list[tuple[int, ...]]) -> dict:
    """Bytes and rows by next digit, for each of the open key ranges."""
    which = F.coalesce(*[F.when(_has_prefix(p), F.lit(i)) for i, p in enumerate(prefixes)])
    parts = (keys.withColumn("__range", which).where("__range is not null")
             .groupBy("__range", _digit(len(prefixes[0])).cast("int").alias("__digit"))
             .agg(F.sum("__size").alias("bytes"), F.count("*").alias("rows")))
    found: dict = {p: [] for p in prefixes}
    for row in parts.collect():
        found[prefixes[row["__range"]]].append((row["__digit"], row["bytes"], row["rows"]))
    return {p: sorted(v) for p, v in found.items()}


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """Keys that cut the rows into ``shards`` ranges of nearly equal bytes."""
    total = keys.agg(F.sum("__size")).first()[0] or 0
    splitters = [Splitter(total * i / shards) for i in range(1, shards)]
    slack = tolerance * total / shards
    for level in range(DIGITS):
        still_open = [s for s in splitters if not s.done]
        if not still_open or not total:
            break
        parts = _histogram(keys, sorted({s.digits for s in still_open}))
        for s in still_open:
            below, prefix = s.below, s.digits
            for digit, size, rows in parts[prefix]:
                if below + size < s.target:
                    below += size
                    continue
                before, after = s.target - below, below + size - s.target
                closest = min(before, after)
                s.digits, s.below = prefix + (digit,), below
                if closest <= slack or rows == 1 or level == DIGITS - 1:
                    s.done = True
                    if after < before:
                        s.digits, s.below = prefix + (digit + 1,), below + size
                break
            else:
                s.digits, s.below, s.done = prefix + (1 << DIGIT_BITS,), below, True
    return [s.words() for s in splitters]


def assign_shards(rows: DataFrame, size: Column, key: list[Column], shards: int,
                  tolerance: float = 0.001) -> DataFrame:
    """Add ``shard`` and ``slot`` so that shards hold nearly equal bytes.

    ``size`` is a row's bytes (null counts as none).  ``key`` is a coarse and a
    fine sort key; rows with an equal coarse key stay next to each other, and
    are parted only where a boundary falls among them.  A boundary is off by at
    most ``tolerance`` of a shard or half of the row that it falls in.  ``slot``
    numbers the rows of a shard from 0 without gaps.  Reruns agree.  Null keys
    sort as any other value, rows alike in both keys share a shard, an empty
    table gives an empty result, and input columns called ``shard`` or ``slot``
    are replaced.
    """
    rows = rows.drop("shard", "slot")
    names = rows.columns
    spread = [F.shiftrightunsigned(F.xxhash64(k, k.isNull()), 4) for k in key]
    keyed = rows.select("*", F.coalesce(size, F.lit(0)).cast("long").alias("__size"),
                        spread[0].alias("__hi"), spread[1].alias("__lo"))
    keys = stored(keyed.select("__size", "__hi", "__lo"), "shard-keys")
    hi, lo = F.col("__hi"), F.col("__lo")
    shard = F.lit(0)
    for high, low in find_splitters(keys, shards, tolerance):
        shard = shard + ((hi > high) | ((hi == high) & (lo >= low))).cast("int")
    cells = -(-keys.count() // (shards * CELL_ROWS)) or 1
    place = [shard.alias("shard"), F.pmod(lo, F.lit(cells)).alias("__cell")]
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (keys.select(*place).groupBy("shard", "__cell").agg(F.count("*").alias("n"))
              .select("shard", "__cell",
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")))
    order = Window.partitionBy("shard", "__cell").orderBy("__hi", "__lo")
    return (keyed.select("*", *place).join(starts, ["shard", "__cell"])
            .withColumn("slot", F.col("__start") + F.row_number().over(order) - 1)
            .select(*names, "shard", "slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text.

    A document weighs its UTF-8 bytes plus 8 for its header.  Equal texts lie
    next to each other.  ``grown_shard`` is null, as adding a shard moves the
    boundaries of all.
    """
    text = F.col("text")
    docs = read_table(spark, root, "documents").select(
        "doc_id", (byte_count(text) + 8).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"))
    placed = assign_shards(docs, F.col("size"), [F.col("text_hash"), F.col("doc_id")], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
