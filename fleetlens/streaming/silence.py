"""Live alerts on hosts that have stopped sending.

Each line is a sign of life at the time at which it was collected.  All that is kept of
a host are its stretches of life, in which it was never quiet for too long.  The gaps
between them are its silences, in whatever order the lines arrive.  The clock is the
latest arrival from any host, so a silence is noticed without a line of the silent host.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LIFE_SCHEMA = "host string, since timestamp, until timestamp"
NOTICE_SCHEMA = "host string, silent_from timestamp, silent_until timestamp, notice string, batch bigint"


def _micros(name: str) -> Column:
    return F.unix_micros(name)


def stretches(lines: DataFrame, quiet: int) -> DataFrame:
    """Rows (host, since, until) from lines, with gaps of at most ``quiet`` microseconds inside.

    Times are cut into cells of that length, so a busy host gives one row for each.
    """
    return (lines.where("collected_at is not null")
            .groupBy("host", F.floor(_micros("collected_at") / quiet).alias("cell"))
            .agg(F.min("collected_at").alias("since"), F.max("collected_at").alias("until"))
            .select("host", "since", "until"))


def joined(life: DataFrame, quiet: int) -> DataFrame:
    """Stretches of life with at most ``quiet`` microseconds between them made one."""
    in_order = Window.partitionBy("host").orderBy("since", "until")
    reached = F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (life.withColumn("reached", reached)
            .withColumn("begins", F.coalesce(_micros("since") - _micros("reached") > quiet, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("host", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until"))
            .select("host", "since", "until"))


def silences(life: DataFrame, hosts: DataFrame, quiet: int) -> DataFrame:
    """Rows (host, silent_from, silent_until) of joined stretches; ``silent_until`` is null
    while a silence lasts, and both are null for one of ``hosts`` that never sent."""
    following = F.lead("since").over(Window.partitionBy("host").orderBy("since"))
    clock = life.agg(F.max("until").alias("clock"))
    gaps = (life.select("host", F.col("until").alias("silent_from"), following.alias("silent_until"))
            .join(F.broadcast(clock))  # one row
            .where((F.col("silent_until").isNotNull()) | (_micros("clock") - _micros("silent_from") > quiet))
            .drop("clock"))
    unheard = hosts.select("host").distinct().join(life, "host", "left_anti")
    return gaps.unionByName(unheard, allowMissingColumns=True)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell of silences: that a host ``is silent``, that it ``was silent`` for a
    time, or that an alert is ``withdrawn`` because lines arrived that had been late."""
    old = before.select(F.col("host").alias("_host"), F.col("silent_from").alias("_from"),
                        F.col("silent_until").alias("_until"))
    same = (F.col("host") == F.col("_host")) & F.col("silent_from").eqNullSafe(F.col("_from"))
    gone, new = F.col("host").isNull(), F.col("_host").isNull()
    notice = (F.when(gone, "withdrawn").when(F.col("silent_until").isNull(), "is silent").otherwise("was silent"))
    return (after.join(old, same, "full")
            .where(gone | new | ~F.col("silent_until").eqNullSafe(F.col("_until")))
            .select(F.coalesce("host", "_host").alias("host"), F.when(gone, F.col("_from")).otherwise(
                F.col("silent_from")).alias("silent_from"), "silent_until", notice.alias("notice")))


def silence_writer(out: str, hosts: DataFrame, quiet: str) -> Callable[[DataFrame, int], None]:
    """Batch writer: stretches of life below ``out/life`` and notices below ``out/notices``.

    Both go to a folder named after the batch and replace it, and a batch starts from
    the stretches of the one before, so a batch that is run again loses and repeats
    nothing.
    """
    span = hosts.sparkSession.range(1).select(F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {quiet})")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        read = spark.read.schema(LIFE_SCHEMA)
        before = read.parquet(f"{out}/life/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], LIFE_SCHEMA)
        (joined(before.unionByName(stretches(batch, span)), span)
         .write.mode("overwrite").parquet(f"{out}/life/batch={batch_id}"))
        known = silences(before, hosts, span) if batch_id else silences(before, hosts.limit(0), span)
        (changes(known, silences(read.parquet(f"{out}/life/batch={batch_id}"), hosts, span))
         .write.mode("overwrite").parquet(f"{out}/notices/batch={batch_id}"))
    return write


def current_silences(notices: DataFrame) -> DataFrame:
    """The silences that stand after the latest notice on each."""
    return (notices.groupBy("host", "silent_from")
            .agg(F.max_by(F.struct("silent_until", "notice"), "batch").alias("last"))
            .where("last.notice != 'withdrawn'").select("host", "silent_from", "last.silent_until"))
