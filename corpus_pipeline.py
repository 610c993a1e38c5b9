"""From raw documents to balanced training shards, in five stages.

Each stage reads what the one before it wrote, so a failed run can go on from
the last complete stage.

Stages need ``doc_id``, ``text``, ``lang`` and ``source``, and keep all other columns as
they are, whatever their names.  A null or empty text has no language and goes with the
first stage.  Rows that repeat a doc_id are one document, of which one row stays; rows
without a doc_id are told apart by their texts.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import byte_count, document_key, small_side, stored, word_count
from fleetlens.llm.decontamination import contaminated
from fleetlens.llm.language import identify_languages, learn_dictionaries
from fleetlens.llm.mixing import mix_sources, text_quality
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.simhash import near_duplicates
from fleetlens.tables import read_table

SHARDS = 24
NEEDED = ["doc_id", "text", "lang", "source"]


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with names for its own columns that no operator uses."""
    return docs.toDF(*[c if c in NEEDED else f"own{i}" for i, c in enumerate(docs.columns)])


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``rows``, which an operator made of ``set_apart(docs)``."""
    return rows.select(*set_apart(docs).columns).toDF(*docs.columns)


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs``, set apart, without those whose key is in the only column of ``keys``."""
    return docs.join(small_side(keys.toDF("__key")), document_key("doc_id", "text") == F.col("__key"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told; fill in missing languages."""
    found = identify_languages(set_apart(docs), learn_dictionaries(docs)).where("accepted")
    return restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    given, docs = docs, set_apart(docs)
    groups = stored(near_duplicates(docs.select(document_key("doc_id", "text").alias("doc_id"), "text")), "groups")
    copies = stored(groups.where("doc_id != component_id").select("doc_id").distinct(), "copies")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = without(docs, copies)
    if repeated.isEmpty():
        return restored(kept, given)
    again = kept.join(small_side(repeated.toDF("__key")), document_key("doc_id", "text") == F.col("__key"))
    first = again.groupBy("__key").agg(F.min_by(F.struct(*docs.columns),
                                                F.struct("text", "source", "lang")).alias("__row"))
    return restored(without(kept, repeated).unionByName(first.select("__row.*")), given)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = contaminated(docs.select(document_key("doc_id", "text").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    return restored(without(set_apart(docs), stored(leaks.select("doc_id").distinct(), "leaks")), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target sizes."""
    text = F.col("text")
    mixed = mix_sources(set_apart(docs), word_count(text), text_quality(text)).where("copies > 0")
    return restored(mixed.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the documents into shards of nearly equal bytes: adds ``shard`` and ``slot``,
    which replace columns of these names."""
    docs = docs.drop("shard", "slot")
    placed = assign_shards(set_apart(docs), byte_count(F.col("text")) + 8, [F.col("text"), F.col("doc_id")], SHARDS)
    return placed.toDF(*docs.columns, "shard", "slot")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus-" + name.replace(" ", "-"))
    return docs
