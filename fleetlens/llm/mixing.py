"""Mixing sources to target weights by Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from fleetlens.llm.common import small_side, stored, word_count
from fleetlens.tables import read_table

#: Rows whose sizes are summed one by one in a task.
CELL_ROWS = 20_000


def cycle_weights(rank: Column) -> Column:
    """Weights 1, 2, 3, repeating over the ranked sources."""
    return ((rank - 1) % 3 + 1).cast("double")


def text_quality(text: Column) -> Column:
    """Share of letters and white space in a text, between 0.5 and 1."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    share = 1 - other / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.5))


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column], limit: float,
                   budget: float | None = None) -> DataFrame:
    """Size each source should have in the mix.

    ``sizes`` has one row per source with ``__source`` and ``source_size``.
    Sources are ranked by code point, null last, and share the budget by weight.
    A source stops at ``limit`` times its own size, and the others share what it
    leaves: with sources ordered by the budget at which they stop, one running
    sum tells the level at which the rest settle.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("__source").asc_nulls_last())
    ranked = sizes.withColumn("weight", weight(F.row_number().over(by_name)))
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(every)
    stop = F.col("source_size") * limit
    filled = Window.orderBy("fills_at", F.col("__source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    levels = (ranked
              .select("*", stop.alias("stop"), (stop / F.col("weight")).alias("fills_at"),
                      total.cast("double").alias("total"),
                      F.sum("weight").over(every).alias("all_weight"))
              .withColumn("level", (F.col("total") - F.coalesce(F.sum("stop").over(filled), F.lit(0.0)))
                          / (F.col("all_weight") - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))))
    # Past the first source that does not stop, this level only falls.
    settled = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(every)
    return levels.select("__source", "source_size",
                         F.coalesce(F.least(F.col("stop"), settled * F.col("weight")),
                                    F.col("stop")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column,
                weight: Callable[[Column], Column] = cycle_weights, limit: float = 3.0,
                budget: float | None = None, seed: int = 42) -> DataFrame:
    """Add to each document ``copies``, the number of times the mix takes it.

    Needs columns ``doc_id`` and ``source``.  Each source first gives as many
    complete epochs as fit in its target; the rest comes from a weighted sample
    without replacement: documents are ordered by ``u ** (1 / quality)``, with
    ``u`` drawn by hashing the doc_id, and taken until their sizes reach the
    target.  The last one is taken if more than half of it fits.  Reruns agree.

    Also adds ``size``, ``source_size`` and ``target``; input columns of these
    names are replaced.  Null sources form one source, null sizes count as 0,
    repeated doc_ids are taken or left together, and an empty table gives an
    empty result.
    """
    added = ["size", "source_size", "target", "copies"]
    names = [c for c in docs.columns if c not in added]
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + 0.5) / float(1 << 53)
    rows = docs.select(*names, F.coalesce(size, F.lit(0)).cast("long").alias("__size"),
                       F.pow(u, 1 / quality).alias("__key"))
    narrow = stored(rows.select(F.col("source").alias("__source"), "__size", "__key"), "mix-keys")
    cells = -(-narrow.count() // CELL_ROWS) or 1
    cell = F.least(F.floor(F.col("__key") * cells), F.lit(cells - 1))

    sizes = narrow.groupBy("__source").agg(F.sum("__size").alias("source_size"))
    targets = (source_targets(sizes, weight, limit, budget)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = stored(targets, "mix-targets").withColumnRenamed("__source", "__name")

    # The cell of keys in which a source's sample ends, then the key at which it does.
    same = F.col("__source").eqNullSafe(F.col("__name"))
    above = Window.partitionBy("__source").orderBy(F.desc("__cell")).rowsBetween(
        Window.unboundedPreceding, -1)
    last_cell = (narrow.groupBy("__source", cell.alias("__cell")).agg(F.sum("__size").alias("in_cell"))
                 .withColumn("taken_above", F.coalesce(F.sum("in_cell").over(above), F.lit(0)))
                 .join(targets.select("__name", "rest"), same)
                 .where("taken_above <= rest and rest < taken_above + in_cell")
                 .select("__name", F.col("__cell").alias("__last"), "taken_above", "rest"))
    so_far = Window.partitionBy("__name").orderBy(F.desc("__key")).rangeBetween(
        Window.unboundedPreceding, 0)
    ends = (narrow.withColumn("__cell", cell)
            .join(last_cell, same & (F.col("__cell") == F.col("__last")))
            .withColumn("filled", F.col("taken_above") + F.sum("__size").over(so_far))
            .groupBy("__name", "__last")
            .agg(F.min(F.when(F.col("filled") - F.col("__size") / 2 <= F.col("rest"),
                              F.col("__key"))).alias("last_key"))
            .select(F.col("__name").alias("__end_name"),
                    F.coalesce("last_key", (F.col("__last") + 1) / F.lit(float(cells))).alias("last_key")))
    plan = stored(targets.join(ends, F.col("__name").eqNullSafe(F.col("__end_name")), "left")
                  .select("__name", "source_size", "target", "epochs", "last_key"), "mix-plan")
    sampled = F.coalesce((F.col("__key") >= F.col("last_key")).cast("long"), F.lit(0))
    return (rows.join(small_side(plan, 100_000), F.col("source").eqNullSafe(F.col("__name")))
            .select(*names, F.col("__size").alias("size"), "source_size", "target",
                    (F.col("epochs") + sampled).alias("copies")))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a balanced mix of all sources takes from each document."""
    text = F.col("text")
    docs = stored(read_table(spark, root, "documents").select(
        "doc_id", "source", word_count(text).alias("words"), text_quality(text).alias("quality")), "mix-words")
    mixed = mix_sources(docs, F.col("words"), F.col("quality"))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
