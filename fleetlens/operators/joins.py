"""Join helpers: products that are the wanted output, and filters by keys.

Some jobs pair every row of one table with every row of another, for
example every sync target with every file it must receive.  A join on a
constant key would send the whole product through one task; ``pair_all``
spreads it instead.  ``may_be_among`` tells which rows of a large table have
one of many keys without shuffling that table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of the smaller side that are sent whole to every task.  Rows of
# the jobs using this are short (a path, a size, a time), so this bound keeps
# a broadcast well under 100 MB.
BROADCAST_ROWS = 500_000

# Bits of a key filter.  It has one row of two numbers for each 64 bits that a
# key falls in, so at most 524,288 rows whatever the number of keys.
FILTER_BITS = 1 << 25


def pair_all(left: DataFrame, right: DataFrame, bound: int = BROADCAST_ROWS) -> DataFrame:
    """Every row of ``left`` with every row of ``right``.

    ``right`` is counted first.  Up to ``bound`` rows it is broadcast, so
    ``left`` is never shuffled.  Beyond that, ``right`` is split into
    ``ceil(count / bound)`` hash buckets and ``left`` is repeated once per
    bucket, and the two meet in an equi-join on the bucket number: each task
    pairs its share of ``left`` with one bucket, and no task holds all of
    ``right``.
    """
    n = right.count()
    if n <= bound:
        return (left.withColumn("_bucket", F.lit(0))
                .join(F.broadcast(right.withColumn("_bucket", F.lit(0))), ["_bucket"])
                .drop("_bucket"))
    buckets = math.ceil(n / bound)
    salted = right.withColumn("_bucket", F.pmod(F.xxhash64(*right.columns), F.lit(buckets)))
    repeated = left.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return repeated.join(salted, ["_bucket"]).drop("_bucket")


def may_be_among(rows: DataFrame, keys: DataFrame, name: str = "maybe") -> DataFrame:
    """``rows`` with a column ``name`` that is false only if their key is not
    among ``keys``, whose columns ``rows`` must have too.

    Every key sets one bit by its hash, and the bits are broadcast in words of
    64.  A row without such a key may share a bit with another one and come out
    true, so callers must give the right result for those rows as well; with
    millions of keys this happens often, and costs time only.
    """
    slot = F.pmod(F.xxhash64(*keys.columns), F.lit(FILTER_BITS))
    word, bit = F.expr("_slot div 64"), "cast(_slot % 64 as int)"
    words = (keys.select(slot.alias("_slot")).groupBy(word.alias("_word"))
             .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")))
    return (rows.withColumn("_slot", slot).withColumn("_word", word)
            .join(F.broadcast(words), ["_word"], "left")
            .withColumn(name, F.expr(f"coalesce(getbit(_bits, {bit}) = 1, false)"))
            .drop("_word", "_slot", "_bits"))
