"""Exact duplicates, found by comparing ever more of the texts: their lengths, then
how they begin, then a digest of all that they hold.

Each step looks only at texts that the one before could not tell apart.  What
passes from step to step is a filter of fixed size, so that texts are never
shuffled and nothing that is broadcast grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fleetlens.llm.common import stored
from fleetlens.operators.joins import may_be_among
from fleetlens.tables import read_table

#: Characters at the start of a text that are compared in the second step.
HEAD = 64


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.groupBy(*key).count().where("count > 1").select(*key)


def exact_duplicates(docs: DataFrame, *carried: Column) -> DataFrame:
    """Rows (doc_id, keep_id, group_size, kept) and the columns ``carried``, one for
    each document.

    Documents with identical texts form a group, of which the one with the largest
    ``doc_id`` is kept.  ``carried`` are expressions on ``docs``, evaluated where a
    text is read, so that the text itself need not move.

    A null text counts as empty, and white space and case tell texts apart.  A null
    ``doc_id`` is smaller than any other.  Rows that repeat a ``doc_id`` and its text
    are copies like any others: exactly one row of a group is kept.  An empty table
    gives an empty result; further columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    length, head = F.octet_length(text).alias("__length"), F.xxhash64(F.substring(text, 1, HEAD)).alias("__head")
    heads = stored(docs.select(length, head), "text-heads")
    open_heads = may_be_among(heads, _repeated(heads, ["__length"])).where("maybe")
    same_heads = stored(_repeated(open_heads, ["__length", "__head"]), "text-heads-repeated")
    read = docs.select(F.col("doc_id"), text.alias("__text"), length, head,
                       F.struct(F.lit(0).alias("__none"), *carried).alias("__carried"))
    rows = stored(may_be_among(read, same_heads).select(
        "doc_id", F.monotonically_increasing_id().alias("__row"),
        F.when(F.col("maybe"), F.unhex(F.sha2("__text", 256))).alias("__digest"), "__carried"), "text-digests")
    # Stored, so that the join deals both sides out itself and can split a hot group.
    groups = stored(rows.where("__digest is not null").groupBy("__digest").agg(
        F.count("*").alias("__size"), F.max(F.struct("doc_id", "__row")).alias("__keep")).where("__size > 1"),
        "text-groups")
    # A text that is known to be alone joins on its row number, which no digest equals.
    own = F.coalesce("__digest", F.unhex(F.hex("__row")))
    keep = F.col("__keep")
    return (rows.withColumn("__digest", own).join(groups, "__digest", "left").select(
        "doc_id", F.when(keep.isNull(), F.col("doc_id")).otherwise(keep["doc_id"]).alias("keep_id"),
        F.coalesce("__size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep["__row"] == F.col("__row"), F.lit(True)).alias("kept"), "__carried.*")
        .drop("__none"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies and which one of them stays, with a digest of each text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    return exact_duplicates(read_table(spark, root, "documents"), digest)
