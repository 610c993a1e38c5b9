"""Structured Streaming forms of the log queries.

Collectors land immutable Parquet chunks of raw log lines in a folder; these
operators turn the chunks into typed entries as they arrive.  Re-sent
chunks repeat rows exactly, so every stream drops repeats of
(host, path, seq) with Spark's stateful de-duplication; the state lives in
the checkpoint, so a restart neither loses nor repeats an entry.

The stream of all lines remembers only recent ones in its state and looks for
older ones in what it has written; see ``recent_lines`` and ``unseen``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from fleetlens.operators.logs import FAILED_PASSWORD, SUBJECT_MARK, subject_columns
from fleetlens.sources.logs import LOG_KEY, is_readable, parse_lines

LOG_LINE_SCHEMA = StructType([
    StructField("host", StringType()),
    StructField("source", StringType()),
    StructField("path", StringType()),
    StructField("seq", LongType()),
    StructField("collected_at", TimestampType()),
    StructField("line", StringType()),
])


def read_log_stream(spark: SparkSession, folder: str, glob: str | None = None,
                    max_files_per_trigger: int = 1000) -> DataFrame:
    """Raw log lines landed as Parquet files in ``folder``, as a stream that
    takes at most ``max_files_per_trigger`` files into one batch."""
    reader = (spark.readStream.schema(LOG_LINE_SCHEMA)
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def stream_entries(raw: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Typed entries of a raw line stream, each (host, path, seq) once.

    Includes unparsed entries (``parsed`` false) and keeps null and empty
    lines (for the quarantine); :func:`readable` drops those.
    """
    df = raw
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    return parse_lines(df.dropDuplicates(LOG_KEY))


def recent_lines(raw: DataFrame, remember: str = "7 days") -> DataFrame:
    """Raw lines without copies of those that landed within ``remember``.

    Keys are kept by the time at which they land, so no line comes too late, and
    leave the state afterwards.  Adds ``landed_at``, the time of the micro-batch,
    which a repeated run of that batch has too.
    """
    return (raw.withColumn("landed_at", F.current_timestamp()).withWatermark("landed_at", remember)
            .dropDuplicatesWithinWatermark(LOG_KEY))


def unseen(batch: DataFrame, written: DataFrame, remember: str = "7 days") -> DataFrame:
    """Rows of ``batch`` (parsed ``recent_lines`` with their ``date``) that are not in
    ``written``, which has the same key columns and is partitioned by ``date``.

    A line cannot have landed before it was written, give or take a day for wrong
    clocks.  So only entries whose time lies further back than ``remember``, and lines
    without a time, are looked up, in the partitions of their own dates.
    """
    old = F.coalesce(F.col("ts") < F.col("landed_at") - F.expr(f"INTERVAL {remember}") + F.expr("INTERVAL 1 DAY"),
                     F.lit(True))
    dates = [r["date"] for r in batch.where(old).select("date").distinct().collect()]  # a row for each day
    if not dates:
        return batch
    there = F.col("date").isin([d for d in dates if d is not None])
    there = there | F.col("date").isNull() if None in dates else there
    known = written.where(there).select(*LOG_KEY)
    return batch.where(~old).unionByName(batch.where(old).join(known, LOG_KEY, "left_anti"))


def readable(entries: DataFrame) -> DataFrame:
    return entries.filter(is_readable(F.col("line")))


def follow_matching(entries: DataFrame, source: str = "mail",
                    pattern: str = "warning|reject") -> DataFrame:
    """Entries of one source whose raw line matches ``pattern``."""
    return (readable(entries)
            .filter((F.col("source") == source) & F.regexp_like("raw", F.lit(pattern)))
            .select("host", "path", "seq", "ts", "raw"))


def follow_mail_subjects(entries: DataFrame) -> DataFrame:
    """Live mail subjects: the batch extraction without its backlog cut."""
    text = F.when(F.col("source") == "journal", F.col("message")).otherwise(
        F.regexp_replace("raw", r"\r\z", ""))
    df = readable(entries).withColumn("_text", text).filter(F.col("_text").contains(SUBJECT_MARK))
    cols = subject_columns(F.col("_text"))
    return df.select("host", "path", "seq", "ts", *[c.alias(n) for n, c in cols.items()])


WINDOW_KEY = ["host", "window_start", "window_end"]
WINDOW_SCHEMA = ("host string, window_start timestamp, window_end timestamp, failures bigint, "
                 "newest timestamp, batch bigint")


def failure_windows(raw: DataFrame, size: str = "1 hour", slide: str | None = None) -> DataFrame:
    """Failed SSH passwords per host and event-time window, for a stream in update mode.

    Each batch gives the windows whose count has changed, however late the failures
    came, with ``newest``, the time of the window's newest failure.  A failure counts
    once, however late a copy of its line arrives.  The state keeps the keys of
    failures and one count for each window; Spark's own watermark is not used, as it
    would drop late failures.
    """
    # A failed-password message is part of its raw line, so other lines are
    # dropped before the parse and before the de-duplication state.
    candidates = raw.filter(is_readable(F.col("line")) & F.col("line").contains(FAILED_PASSWORD))
    failures = parse_lines(candidates).filter(F.col("parsed") & (F.col("tag") == "sshd")
                                              & F.col("message").contains(FAILED_PASSWORD))
    return (failures.dropDuplicates(LOG_KEY).groupBy("host", F.window("ts", size, slide or size).alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"), F.max("ts").alias("newest"))
            .select("host", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "failures", "newest"))


def latest_windows(revisions: DataFrame, lateness: str = "3 days") -> DataFrame:
    """The valid count of each window, and whether it has ``closed``.

    The watermark trails the newest failure of the fleet by ``lateness``, and a window
    closes once it passes the window's end.  A closed window changes only if a failure
    comes later than that.
    """
    watermark = revisions.agg((F.max("newest") - F.expr(f"INTERVAL {lateness}")).alias("_watermark"))
    latest = revisions.groupBy(*WINDOW_KEY).agg(F.max_by("failures", "batch").alias("failures"))
    return (latest.join(F.broadcast(watermark))  # one row
            .select(*WINDOW_KEY, "failures", (F.col("window_end") <= F.col("_watermark")).alias("closed")))
