"""Connected components of a large graph, by contracting edges to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.common import stored


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node with an edge; a component is named
    by its smallest node.

    ``edges`` has bigint columns ``u`` and ``v``, in any order and with repeats.
    Each round joins the larger neighbours of every node, then the smaller ones,
    to the smallest node known, until only stars are left; the number of rounds
    grows with the logarithm of the longest path.  Every round is written to
    shared storage, and nothing but a checksum reaches the driver.
    """
    a, b = F.col("u"), F.col("v")
    stars = stored(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .distinct(), "components")
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.union(stars.select(b, a)).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("least"))
        least = least.select("u", F.least("u", "least").alias("least"))
        large = (both.where(b > a).join(least, "u").select(b.alias("u"), F.col("least").alias("v"))
                 .where(a != b).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("least").alias("v")),
            F.struct(b.alias("u"), F.col("least").alias("v")))).alias("edge")).select("edge.*")
        stars = stored(small.where(a != b).distinct(), "components")
    roots = stars.select(b.alias("node"), b.alias("component")).distinct()
    return stars.select(a.alias("node"), b.alias("component")).union(roots)
