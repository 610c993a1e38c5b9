"""Finding benchmark items inside training documents.

A test item of thirty words inside a document of thousands has a Jaccard
similarity near zero, so comparing signatures of both sides would miss it.  The
search is for containment instead: minima of random permutations are taken over
an item's shingles only, and a document that contains a share ``c`` of the item
holds any one of those minima with probability ``c``.  Documents are partitioned
by size, and an item is looked up only in partitions whose documents are large
enough to hold the needed share of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.common import small_side, stored
from fleetlens.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Permutations per item: an item contained to 0.8 is missed with 0.2 ** 12.
MINIMA = 12


def _words(text: Column) -> Column:
    """Words in lower case and without punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(text: Column, widths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Distinct hashes of all runs of as many words as ``widths`` tell."""
    def runs(words: Column, width: int) -> Column:
        return F.when(F.size(words) >= width, F.transform(
            F.sequence(F.lit(1), F.size(words) - width + 1),
            lambda i: F.xxhash64(*[F.element_at(words, (i + j).cast("int")) for j in range(width)])
        )).otherwise(F.array().cast("array<bigint>"))
    # Lambda variables of an outer transform keep the split from being repeated.
    found = F.transform(F.array(_words(text)), lambda w: F.concat(*[runs(w, n) for n in widths]))
    return F.coalesce(F.array_distinct(F.element_at(found, 1)), F.array().cast("array<bigint>"))


def item_shingles(items: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """Rows (item_id, width, item_shingles) of items with words.  An item of fewer than
    ``width`` words has one shingle, of all of them."""
    own = F.least(F.size(_words(F.col("text"))), F.lit(width))
    by_width = F.coalesce(*[F.when(F.col("width") == n, shingles(F.col("text"), [n])) for n in range(1, width + 1)])
    return (items.select("item_id", "text", own.alias("width")).where("width > 0")
            .select("item_id", "width", by_width.alias("item_shingles")))


def _size_class(n: Column) -> Column:
    """Partition of a set of ``n`` shingles: its number of binary digits."""
    return F.length(F.bin(n))


def item_minima(items: DataFrame, containment: float, minima: int) -> DataFrame:
    """Rows (item, shingle, least_class): the minima of each item's shingles
    under ``minima`` permutations, and the smallest size partition to search."""
    least = F.greatest(F.ceil(F.size("item_shingles") * F.lit(containment)), F.lit(1))

    def minimum(seed: int) -> Column:
        return F.array_min(F.transform("item_shingles", lambda s: F.struct(
            F.xxhash64(F.lit(seed), s).alias("rank"), s.alias("shingle"))))["shingle"]

    ranked = F.array(*[minimum(seed) for seed in range(minima)])
    return items.select("item_id", _size_class(least).alias("least_class"),
                        F.explode(F.array_distinct(ranked)).alias("shingle"))


def contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT,
                 minima: int = MINIMA) -> DataFrame:
    """Pairs (doc_id, item_id, contained) of documents that hold a test item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``;
    other columns are ignored.  ``contained`` is the exact share of the item's
    distinct five-word shingles found in the document, at least ``containment``.
    Null and empty texts match nothing.  An item of fewer than five words matches
    every document in which they follow each other.  Rows that repeat an id are
    compared one by one, and the best match counts; null is an id like any other.
    """
    indexed = stored(item_shingles(items), "benchmark-shingles")
    widths = sorted(r["width"] for r in indexed.select("width").distinct().collect())  # at most five
    if not widths:
        widths = [SHINGLE_WORDS]
    probes = stored(item_minima(indexed, containment, minima), "benchmark-minima")
    hashed = docs.select("doc_id", shingles(F.col("text"), widths).alias("doc_shingles"))
    found = (hashed.select("doc_id", _size_class(F.size("doc_shingles")).alias("doc_class"),
                           F.explode("doc_shingles").alias("shingle"))
             .join(small_side(probes), "shingle")
             .where("doc_class >= least_class")
             .select("doc_id", "item_id").distinct())
    candidates = stored(found.withColumnsRenamed({"doc_id": "found_in", "item_id": "found_item"}), "benchmark-candidates")
    held = F.size(F.array_intersect("item_shingles", "doc_shingles")) / F.size("item_shingles")
    texts = docs.select("doc_id", "text").join(small_side(candidates), F.col("doc_id").eqNullSafe(F.col("found_in")))
    return (texts.select("doc_id", "found_item", shingles(F.col("text"), widths).alias("doc_shingles"))
            .join(indexed, F.col("item_id").eqNullSafe(F.col("found_item")))
            .groupBy("doc_id", "item_id").agg(F.max(held).alias("contained"))
            .where(F.col("contained") >= containment))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share held."""
    return contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
