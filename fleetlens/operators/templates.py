"""The few templates from which a fleet's log messages were written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.logs import VARIABLE_WORD
from fleetlens.session import checkpoint_root


def _merged(kinds: DataFrame) -> DataFrame:
    """Kinds of messages that have become equal, as one row for each host."""
    return (kinds.groupBy("tag", "words", "open", "host")
            .agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")))


def _open_places(kinds: DataFrame, width: int) -> DataFrame:
    """Places, counted from 0, at which messages of a tag and length have more than
    ``width`` different words: (_tag, _length, open)."""
    return (kinds.select(F.col("tag").alias("_tag"), F.size("words").alias("_length"),
                         F.posexplode("words").alias("place", "word")).distinct()
            .groupBy("_tag", "_length", "place").agg(F.count("*").alias("n")).where(F.col("n") > width)
            .groupBy("_tag", "_length").agg(F.array_sort(F.collect_list("place")).alias("open")))


def log_templates(entries: DataFrame, width: int = 20) -> DataFrame:
    """Templates of parsed entries, with their entries, hosts, first and last time.

    Every word with a digit is ``#``.  Then, from the left, a word stays if at most
    ``width`` different ones follow the same beginning in messages of the same tag and
    number of words; else it becomes ``*`` in all of them.  Messages that are null or
    blank are left out, and a null tag is a value of its own.

    Messages are reduced to their kinds first.  A place can only have too many words
    after one beginning if it has too many after all of them, and few places have.  So
    there is one step for each such place of a message, not for each word.
    """
    checkpoint_root(entries.sparkSession)
    words = F.filter(F.split(F.regexp_replace("message", VARIABLE_WORD, "#"), r"[ \t]+"), lambda w: w != "")
    kinds = (entries.filter(F.col("parsed") & F.regexp_like("message", F.lit(r"[^ \t]")))
             .groupBy("tag", words.alias("words"), "host")
             .agg(F.count("*").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")).checkpoint())
    same_form = F.col("tag").eqNullSafe(F.col("_tag")) & (F.size("words") == F.col("_length"))
    rest = (kinds.join(_open_places(kinds, width), same_form, "left")
            .withColumn("open", F.coalesce("open", F.array().cast("array<int>"))).drop("_tag", "_length").checkpoint())
    steps = rest.agg(F.max(F.size("open"))).first()[0] or 0
    done = []
    for step in range(steps):
        done.append(rest.where(F.size("open") == step))
        place = F.element_at("open", step + 1)
        rest = (rest.where(F.size("open") > step)
                .withColumn("head", F.array_join(F.slice("words", F.lit(1), place), " ")))
        wide = (rest.select(F.col("tag").alias("_tag"), F.size("words").alias("_length"), F.col("head").alias("_head"),
                            F.element_at("words", place + 1).alias("word")).distinct()
                .groupBy("_tag", "_length", "_head").agg(F.count("*").alias("n_words")).where(F.col("n_words") > width))
        starred = F.concat(F.slice("words", F.lit(1), place), F.array(F.lit("*")),
                           F.slice("words", place + 2, F.size("words")))
        rest = _merged(rest.join(wide, same_form & (F.col("head") == F.col("_head")), "left")
                       .withColumn("words", F.when(F.col("n_words").isNull(), F.col("words")).otherwise(starred))
                       ).checkpoint()
    found = reduce(DataFrame.unionByName, [d.select(*kinds.columns) for d in [*done, rest]])
    return (found.groupBy("tag", F.array_join("words", " ").alias("template"))
            .agg(F.sum("n").alias("entries"), F.count_distinct("host").alias("hosts"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen")))
