"""Streaming jobs: run a stream over landed log lines into checkpointed sinks.

Each ``run_*`` function starts one query and returns it; callers choose the
trigger.  The ``(spark, root)`` functions run the stream over everything
landed below ``root`` (``availableNow``), wait for it, and read the sink
back, so a run is a complete, restartable catch-up of the landed data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.functions.text import utc_day
from fleetlens.operators.guesses import login_events
from fleetlens.operators.logs import FAILED_PASSWORD, SUBJECT_MARK, failed_passwords
from fleetlens.session import new_work_dir
from fleetlens.sources.logs import ENTRY_COLUMNS, LOG_KEY, parse_lines, quarantine_reason
from fleetlens.streaming import alerts, follow, guesses, silence
from fleetlens.tables import AUTH_LINES, LOG_LINES, MACHINES, read_table, table_path


def landed(root: str, table: str = LOG_LINES) -> str:
    """A table of collected lines as a path pattern, which a stream accepts for
    one file as well as for a folder of files."""
    folder, name = table_path(root, table).rsplit("/", 1)
    return f"{folder}/{{{name}}}"


def _run(writer: DataStreamWriter, once: bool, every: str = "1 minute") -> StreamingQuery:
    """Start a stream: over what has landed so far, or with a batch ``every`` so often."""
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)).start()


def _start(df: DataFrame, out: str, checkpoint: str, mode: str = "append",
           once: bool = True, every: str = "1 minute") -> StreamingQuery:
    return _run(df.writeStream.format("parquet").outputMode(mode)
                .option("checkpointLocation", checkpoint).option("path", out), once, every)


def _write_lines(out: str, remember: str):
    """Batch writer for the entry stream: all lines below ``out/lines``, in
    folders by date and by the reason for which a line goes to the quarantine.

    Each micro-batch writes to folders named after its batch id and replaces
    them, so a batch replayed after a failure rewrites its own output.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reason = F.coalesce(quarantine_reason(F.col("line"), F.col("parsed")), F.lit("none"))
        lines = batch.withColumn("date", utc_day("ts")).withColumn("reason", reason)
        if batch_id:
            lines = lines.persist()
            written = spark.read.schema(LINE_SCHEMA).parquet(f"{out}/lines").where(F.col("batch") < batch_id)
            new = follow.unseen(lines, written, remember)
        else:
            new = lines
        # A day's lines go to some tasks, not to all, which keeps the number of files low.
        tasks = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
        (new.select(*ENTRY_COLUMNS, "collected_at", "date", "reason", F.lit(batch_id).alias("batch"))
         .repartition("date", F.pmod("seq", F.lit(tasks)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "reason", "batch").parquet(f"{out}/lines"))
        lines.unpersist()
    return write


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by a stream; empty if the stream had no rows."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


LINE_SCHEMA = ("host string, path string, seq bigint, source string, ts timestamp, tag string, pid bigint, "
               "unit string, message string, parsed boolean, raw string, collected_at timestamp, "
               "date date, reason string, batch bigint")


def followed_entries(spark: SparkSession, out: str) -> DataFrame:
    """Entries that ``run_follow_logs`` has written below ``out``."""
    return _written(spark, f"{out}/lines", LINE_SCHEMA).where("reason in ('none', 'unparsed_time')").select(*ENTRY_COLUMNS)


def followed_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Unreadable lines that ``run_follow_logs`` has written below ``out``."""
    return _written(spark, f"{out}/lines", LINE_SCHEMA).where("reason != 'none'").select(
        *LOG_KEY, "source", "collected_at", "raw", "reason")


def run_follow_logs(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                    sources: Sequence[str] | None = None, once: bool = True,
                    remember: str = "7 days", every: str = "1 minute") -> list[StreamingQuery]:
    """Typed entries and unreadable lines from one stream, each landed line
    parsed and written once; ``followed_entries`` and ``followed_quarantine``
    read them.  Copies of lines that landed longer ago than ``remember`` are told
    by what is written, so the state doesn't grow without end."""
    raw = follow.read_log_stream(spark, folder, glob)
    if sources is not None:
        raw = raw.filter(F.col("source").isin(list(sources)))
    entries = parse_lines(follow.recent_lines(raw, remember))
    _written(spark, f"{out}/lines", LINE_SCHEMA)  # so that there is a table to look lines up in
    return [_run(entries.writeStream.foreachBatch(_write_lines(out, remember))
                 .option("checkpointLocation", f"{out}/_checkpoints/entries"), once, every)]


def run_follow_matching(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                        source: str = "mail", pattern: str = "warning|reject",
                        once: bool = True) -> StreamingQuery:
    # The pattern is matched against the raw line, so lines without a match
    # are dropped before the de-duplication state.
    raw = follow.read_log_stream(spark, folder, glob).filter(
        F.regexp_like("line", F.lit(pattern)))
    entries = follow.stream_entries(raw, [source])
    return _start(follow.follow_matching(entries, source, pattern), f"{out}/matches",
                  f"{out}/_checkpoints/matches", once=once)


def run_follow_mail_subjects(spark: SparkSession, folder: str, out: str,
                             glob: str | None = None, once: bool = True) -> StreamingQuery:
    raw = follow.read_log_stream(spark, folder, glob).filter(
        F.col("line").contains(SUBJECT_MARK))
    entries = follow.stream_entries(raw)
    return _start(follow.follow_mail_subjects(entries), f"{out}/subjects",
                  f"{out}/_checkpoints/subjects", once=once)


def run_follow_unit(spark: SparkSession, folder: str, out: str, unit: str = "pdns",
                    once: bool = True) -> StreamingQuery:
    """Parsed entries of one service; a name without a dot means a service unit."""
    name = unit if "." in unit else f"{unit}.service"
    raw = follow.read_log_stream(spark, folder).filter(F.col("line").contains("_SYSTEMD_UNIT"))
    entries = follow.stream_entries(raw, ["journal"]).filter(F.col("parsed") & (F.col("unit") == name))
    return _start(entries.select("host", "path", "seq", "ts", "tag", "pid", "unit", "message"),
                  f"{out}/unit", f"{out}/_checkpoints/unit", once=once)


def _write_windows(out: str):
    """Batch writer for failure windows: each batch has a folder of its own and
    replaces it, so a batch that is run again tells nothing twice."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")
    return write


def run_failure_windows(spark: SparkSession, folder: str, out: str, glob: str | None = None,
                        size: str = "1 hour", slide: str | None = None, once: bool = True,
                        every: str = "1 minute") -> StreamingQuery:
    """Failure windows below ``out``, corrected while the stream runs;
    ``failure_windows_so_far`` reads them."""
    windows = follow.failure_windows(follow.read_log_stream(spark, folder, glob), size, slide)
    return _run(windows.writeStream.outputMode("update").foreachBatch(_write_windows(out))
                .option("checkpointLocation", f"{out}/_checkpoints/windows"), once, every)


def failure_windows_so_far(spark: SparkSession, out: str, lateness: str = "3 days") -> DataFrame:
    """Every window that ``run_failure_windows`` has told of, with its valid count."""
    return follow.latest_windows(_written(spark, f"{out}/windows", follow.WINDOW_SCHEMA), lateness)


def _await(queries):
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def follow_logs(spark: SparkSession, root: str, sources: Sequence[str] | None = None) -> DataFrame:
    out = new_work_dir(spark, "follow_logs")
    _await(run_follow_logs(spark, landed(root), out, sources=sources))
    return followed_entries(spark, out)


def follow_matching(spark: SparkSession, root: str, source: str = "mail",
                    pattern: str = "warning|reject") -> DataFrame:
    out = new_work_dir(spark, "follow_matching")
    _await([run_follow_matching(spark, landed(root), out, source=source, pattern=pattern)])
    return _written(spark, f"{out}/matches", "host string, path string, seq bigint, ts timestamp, raw string")


def follow_unit(spark: SparkSession, root: str, unit: str = "pdns") -> DataFrame:
    out = new_work_dir(spark, "follow_unit")
    _await([run_follow_unit(spark, landed(root), out, unit)])
    return _written(spark, f"{out}/unit", "host string, path string, seq bigint, ts timestamp, tag string, "
                    "pid bigint, unit string, message string")


def follow_mail_subjects(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "follow_mail_subjects")
    _await([run_follow_mail_subjects(spark, landed(root), out)])
    return _written(spark, f"{out}/subjects", "host string, path string, seq bigint, ts timestamp, "
                    "cleaned string, subject string, sender string, recipient string")


def failed_login_windows(spark: SparkSession, root: str, size: str = "1 hour",
                         slide: str | None = None) -> DataFrame:
    """Failures per host and window, those that are still open included."""
    out = new_work_dir(spark, "failed_login_windows")
    _await([run_failure_windows(spark, landed(root), out, size=size, slide=slide)])
    return failure_windows_so_far(spark, out).drop("closed")


def run_attack_alerts(spark: SparkSession, folder: str, out: str, threshold: int = 5,
                      window: str = "1 day", once: bool = True) -> StreamingQuery:
    """Alerts on addresses that keep failing passwords, raised and corrected with
    each batch below ``out``; ``alerts.current_alerts`` reads them."""
    lines = follow.read_log_stream(spark, folder).filter(F.col("line").contains(FAILED_PASSWORD))
    writer = (failed_passwords(parse_lines(lines)).filter(F.col("address").isNotNull())
              .select(*alerts.FAILURE_COLUMNS).writeStream
              .foreachBatch(alerts.alert_writer(out, threshold, window))
              .option("checkpointLocation", f"{out}/_checkpoints/alerts"))
    return _run(writer, once)


def attack_alerts(spark: SparkSession, root: str, threshold: int = 5, window: str = "1 day") -> DataFrame:
    out = new_work_dir(spark, "attack_alerts")
    _await([run_attack_alerts(spark, landed(root), out, threshold, window)])
    return alerts.current_alerts(_written(spark, f"{out}/alerts", alerts.ALERT_SCHEMA))


def run_login_alerts(spark: SparkSession, folders: Mapping[str, str], out: str, threshold: int = 5,
                     window: str = "1 day", once: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Alerts on logins after failed passwords from the same address, raised and corrected
    with each batch below ``out``; ``guesses.current_guesses`` reads them.

    ``folders`` has the name and landing folder of each table of lines; lines of different
    tables are never copies of each other."""
    wanted = F.col("line").contains(FAILED_PASSWORD) | F.col("line").contains("Accepted ")
    lines = reduce(DataFrame.unionByName, [follow.read_log_stream(spark, folder).where(wanted)
                                           .withColumn("log", F.lit(name)) for name, folder in folders.items()])
    seconds = spark.range(1).select(F.expr(f"unix_seconds(timestamp_seconds(0) + INTERVAL {window})")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        writer(login_events(parse_lines(batch)), batch_id)
    writer = guesses.guess_writer(out, threshold, seconds)
    return _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/_checkpoints/guesses"),
                once, every)


def follow_login_after_failures(spark: SparkSession, root: str, threshold: int = 5,
                                window: str = "1 day") -> DataFrame:
    """Logins from addresses that failed passwords anywhere in the fleet shortly before."""
    out = new_work_dir(spark, "follow_login_after_failures")
    tables = {name: landed(root, name) for name in (LOG_LINES, AUTH_LINES)}
    _await([run_login_alerts(spark, tables, out, threshold, window)])
    return guesses.current_guesses(_written(spark, f"{out}/alerts", guesses.GUESS_SCHEMA))


def run_silence_alerts(spark: SparkSession, folder: str, hosts: DataFrame, out: str, quiet: str = "12 hours",
                       once: bool = True, every: str = "1 minute") -> StreamingQuery:
    """Alerts on hosts that send nothing for longer than ``quiet``, told below ``out``;
    ``silence.current_silences`` reads them.  ``hosts`` are those that should send."""
    signs = follow.read_log_stream(spark, folder).select("host", "collected_at")
    return _run(signs.writeStream.foreachBatch(silence.silence_writer(out, hosts, quiet))
                .option("checkpointLocation", f"{out}/_checkpoints/silence"), once, every)


def silent_hosts(spark: SparkSession, root: str, quiet: str = "12 hours") -> DataFrame:
    """Times in which a host sent no log lines, past ones and those that last."""
    out = new_work_dir(spark, "silent_hosts")
    _await([run_silence_alerts(spark, landed(root), read_table(spark, root, MACHINES), out, quiet)])
    return silence.current_silences(_written(spark, f"{out}/notices", silence.NOTICE_SCHEMA))
