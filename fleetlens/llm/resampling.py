"""Choice of documents that resemble a target collection, by importance resampling.

Runs of words are hashed to a fixed number of buckets.  A bucket gains weight if the
target holds more of it than the corpus; a document weighs what its runs gain.  Noise
of a Gumbel distribution on the weights turns "the highest scores" into a draw
without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.common import stored
from fleetlens.tables import read_table


#: For every byte of a text in UTF-8 what it counts as: ASCII letters in lower case, other
#: ASCII characters but digits as blanks, and parts of longer characters as they are.
FOLD = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else ord(" ") for b in range(256))


def run_hashes(text: bytes | None, longest: int) -> tuple[int, Counter]:
    """Number of words, and how often each hash of 1 to ``longest`` consecutive words occurs.

    The hash is the CRC-32 of the words with one space between them, each run's hash
    going on from that of the run which is one word shorter.
    """
    words = (text or b"").translate(FOLD).split()
    hashes = list(map(crc32, words))
    found = Counter(hashes)
    for length in range(1, longest):
        hashes = [crc32(word, crc32(b" ", start)) for start, word in zip(hashes, words[length:])]
        found.update(hashes)
    return len(words), found


def _bucket_counter(longest: int, buckets: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for found, times in run_hashes(text, longest)[1].items():
                    total[found % buckets] += times
        yield pa.RecordBatch.from_arrays(
            [pa.array(total.keys(), pa.int32()), pa.array(total.values(), pa.int64())], ["bucket", "n"])
    return count


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> Counter:
    """Runs of words in every bucket, over all of ``texts``: at most ``buckets`` numbers."""
    rows = (texts.select(F.col("text").cast("string").cast("binary"))
            .mapInArrow(_bucket_counter(longest, buckets), "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")))
    return Counter(dict(map(tuple, rows.collect())))


def bucket_gains(corpus: Counter, target: Counter, buckets: int) -> list[int]:
    """Thousandths by which each bucket speaks for the target: the logarithm of how much
    more frequent it is there, every bucket having one run more than was counted."""
    ours, theirs = float(corpus.total() + buckets), float(target.total() + buckets)
    return [math.floor(1000 * math.log((target[b] + 1) * ours / ((corpus[b] + 1) * theirs))) for b in range(buckets)]


def _weigher(longest: int, gains: list[int]) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = len(gains)
        for batch in batches:
            rows = []
            for text in batch.column("__text").to_pylist():
                words, found = run_hashes(text, longest)
                rows.append((words, found.total(), sum(gains[h % buckets] * n for h, n in found.items())))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)],
                ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that a document's id and ``seed`` decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / float(1 << 32))))


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, from 1 in the given order.

    Rows are sorted in ranges, one for each task.  Only the sizes of the ranges meet in
    one place.
    """
    within = F.monotonically_increasing_id()  # the task's number above 33 bits of the row's
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", within), "ordered")
    part = F.shiftright("__at", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy(part.alias("__part")).agg(F.count("*").alias("n"))
              .select("__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__start")))
    return (ranges.withColumn("__part", part).join(F.broadcast(starts), "__part")
            .withColumn("place", F.col("__start") + F.col("__at").bitwiseAND((1 << 33) - 1) + 1)
            .drop("__part", "__start", "__at"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
             min_words: int = 20, seed: int = 0) -> DataFrame:
    """Rows (doc_id, n_words, n_features, weight, score, rank), one for each document.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are
    drawn, and ``rank`` numbers them from the highest score; ties go to the smaller
    ``doc_id``.  It is null for all others.  A word is a run of ASCII letters and digits
    and of any other characters beyond ASCII; case of ASCII letters doesn't count.

    A null or empty text has no words and weight 0.  A null ``doc_id`` stands before
    others in ties and shares its noise with other such rows.  Rows that repeat an id
    are drawn each by itself.  An empty target makes rare runs weigh most; an empty corpus
    gives an empty result.  Further columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", F.col("text").cast("string").cast("binary").alias("__text")).mapInArrow(
        _weigher(longest, gains), f"doc_id {doc_type}, n_words bigint, n_features bigint, weight bigint")
    enough = F.col("n_words") >= min_words
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), "resampling")
    drawn = scored.where(enough).count() * percent // 100
    places = numbered(scored, enough.desc(), F.col("score").desc(), F.col("doc_id").asc())
    return places.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of the documents whose words are most like those of the benchmark."""
    drawn = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                     percent=10, longest=1, buckets=10_000, min_words=20, seed=2024)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
