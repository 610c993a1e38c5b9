"""Log jobs: read ``log_lines`` below a root folder and answer one question.

Each function takes a session and the folder holding the collected tables
and returns a DataFrame; nothing is collected to the driver.  ``options`` of a
job are the parameters of the operator of the same name.

Jobs with a parameter ``ingested`` can read the entries that ``write_ingested``
has written instead of parsing the raw lines again: it is the location that
``write_ingested`` returns as ``entries``.  The rows are the same.  That table
is partitioned by date and source, so a job that needs some days or one source
opens only their folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import utc_day
from fleetlens.operators import logs as ops
from fleetlens.operators import blocklists, security, templates, web
from fleetlens.plans.common import materialize
from fleetlens.sources import firewall
from fleetlens.session import new_work_dir
from fleetlens.sources.logs import (ENTRY_COLUMNS, LOG_KEY, distinct_keys, ingest_entries, is_readable,
                                   line_times, parse_lines, quarantine_reason, unique_lines_in_place)
from fleetlens.sources.logs import quarantine_summary as summarize_quarantine
from fleetlens.tables import CAPTURES, FILE_STATS, LOG_LINES, read_table


def entries(spark: SparkSession, root: str, lines_where=None, ingested: str | None = None,
            in_place: bool | None = False) -> DataFrame:
    """Typed entries with arrival time and copy count.

    ``lines_where`` is a condition on the raw lines applied before the
    de-duplicating shuffle.  Conditions on typed entries cannot pass the
    parser (its projection is fenced so each line is parsed once), so jobs
    that need only some sources or lines with a literal phrase say so
    here, and the condition reaches the Parquet scan where it can.
    ``in_place`` is as in ``sources.logs.unique_lines_in_place``.
    """
    if ingested is not None:
        written = read_ingested(spark, ingested).withColumn("line", F.col("raw"))
        written = written if lines_where is None else written.filter(lines_where)
        return written.select(*ENTRY_COLUMNS, "collected_at", "copies")
    lines = read_table(spark, root, LOG_LINES)
    if lines_where is not None:
        lines = lines.filter(lines_where)
    return ingest_entries(lines, in_place)


def read_ingested(spark: SparkSession, ingested: str) -> DataFrame:
    """Entries written by the ingest job, with ``date`` and ``source`` from the folders."""
    return spark.read.parquet(ingested)


def ingest_logs(spark: SparkSession, root: str) -> DataFrame:
    """One typed entry per distinct readable log line, as written by the
    ingest job together with its quarantine and late arrivals."""
    paths = write_ingested(spark, root, new_work_dir(spark, "ingest_logs"))
    return spark.read.parquet(paths["entries"]).select(*ENTRY_COLUMNS)


def write_ingested(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Ingest job: entries partitioned by date and source, the quarantine,
    and late arrivals per host, each written below ``out``.

    Lines are parsed once.  They are written below ``readable=true`` (the
    entries, also those whose time cannot be read) and ``readable=false``
    (null and empty lines); the other two tables are derived from what was
    written.  Returns the written locations.
    """
    lines = parse_lines(unique_lines_in_place(read_table(spark, root, LOG_LINES)))
    folders = ["readable", "date", "source"]
    lines = lines.select(*ENTRY_COLUMNS, "collected_at", "copies",
                         quarantine_reason(F.col("line"), F.col("parsed")).alias("reason"),
                         is_readable(F.col("line")).alias("readable"),
                         utc_day(F.coalesce(F.col("ts"), F.col("collected_at"))).alias("date"))
    # The rebalance hint groups rows by folder but lets adaptive execution
    # split a folder that is too large for one task (the hot gateway's auth
    # log on a busy day) and merge small ones, so files stay near the
    # advisory partition size.
    lines.hint("rebalance", *folders).write.mode("errorifexists").partitionBy(*folders).parquet(f"{out}/lines")
    paths = {"entries": f"{out}/lines/readable=true", "quarantine": f"{out}/quarantine",
             "late": f"{out}/late_arrivals"}
    written = spark.read.schema(lines.schema).parquet(f"{out}/lines")
    (written.where("reason is not null").select(*LOG_KEY, "source", "collected_at", "raw", "reason")
     .write.mode("errorifexists").parquet(paths["quarantine"]))
    (ops.late_log_arrivals(written.where("readable"))
     .write.mode("errorifexists").parquet(paths["late"]))
    return paths


def _candidate_failures(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Entries of lines that can be failed passwords.

    A failed-password message is part of its raw line (journal JSON escapes
    only quotes, backslashes and control characters), so lines without the
    phrase are dropped before the de-duplicating shuffle, which then moves
    only the candidate lines instead of every collected line.
    """
    return entries(spark, root, F.col("line").contains(ops.FAILED_PASSWORD), ingested)


def failed_login_counts(spark: SparkSession, root: str, as_of=ops.END_OF_PERIOD,
                        lookback: str = "7 days", ingested: str | None = None) -> DataFrame:
    """Failed passwords per host in the look-back window, 0 for hosts with
    parsed entries but no failure.

    Hosts with a parsed entry are found without de-duplication (copies do
    not change which hosts exist), so only candidate failure lines shuffle.
    """
    if ingested is None:
        lines = read_table(spark, root, LOG_LINES).filter(is_readable(F.col("line")))
        known = parse_lines(lines.select("host", "source", "collected_at", "line"))
    else:
        known = read_ingested(spark, ingested)
    hosts = known.filter(F.col("parsed")).select("host").distinct()
    counts = ops.failed_login_counts(_candidate_failures(spark, root, ingested), as_of, lookback)
    return (hosts.join(counts, ["host"], "left")
            .select("host", F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed")))


def filter_logs(spark: SparkSession, root: str, source: str | None = None, text: str | None = "Failed",
                since=ops.FILTER_DAY, until=ops.FILTER_DAY + dt.timedelta(days=1), ingested: str | None = None,
                **conditions) -> DataFrame:
    """Entries meeting all conditions of ``operators.logs.filter_logs``.

    Outside the journal a message is part of its raw line, so lines without
    the text are dropped first.  Journal lines escape characters of it.  Of the
    ingested table, only the folders of the wanted days and source are opened.
    """
    where = F.lit(True)
    if text is not None:
        where &= (F.col("source") == "journal") | F.col("line").contains(text)
    if source is not None:
        where &= F.col("source") == source
    if ingested is not None:
        if since is not None:
            where &= F.col("date") >= utc_day(ops.point_in_time(since))
        if until is not None:
            where &= F.col("date") <= utc_day(ops.point_in_time(until))
    return ops.filter_logs(entries(spark, root, where, ingested), source=source, text=text, since=since,
                           until=until, **conditions)


def recent_failed_logins(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    return ops.recent_failed_logins(_candidate_failures(spark, root, ingested), **options)


def readable_times(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Key, time, arrival and copies of every entry, for jobs that need no text."""
    if ingested is not None:
        return read_ingested(spark, ingested).select(*LOG_KEY, "source", "ts", "parsed", "collected_at", "copies")
    return line_times(read_table(spark, root, LOG_LINES)).filter(F.col("fault").isNull())


def pick_log_source(spark: SparkSession, root: str,
                    priority=ops.LOG_SOURCE_PRIORITY, ingested: str | None = None) -> DataFrame:
    if ingested is not None:
        return ops.pick_log_source(read_ingested(spark, ingested), priority)
    lines = read_table(spark, root, LOG_LINES).filter(F.col("source").isin(list(priority)))
    return ops.pick_log_source(distinct_keys(lines), priority)


def mail_subjects(spark: SparkSession, root: str, backlog: int | None = 10000,
                  ingested: str | None = None) -> DataFrame:
    """Mail subject warnings among each host's latest ``backlog`` entries.

    Only lines with the subject mark are shuffled whole.  The backlog counts
    every entry, for which keys and times are enough.
    """
    marked = entries(spark, root, F.col("line").contains(ops.SUBJECT_MARK), ingested)
    if backlog is None:
        return ops.mail_subjects(marked, None)
    if ingested is None:
        lines = read_table(spark, root, LOG_LINES)
        times = parse_lines(lines.filter(is_readable(F.col("line")))).select(*LOG_KEY, "ts")
    else:
        times = readable_times(spark, root, ingested)
    return ops.mail_subjects(marked, backlog, times)


def log_volume_daily(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return ops.log_volume_daily(readable_times(spark, root, ingested))


def late_log_arrivals(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    return ops.late_log_arrivals(readable_times(spark, root, ingested), **options)


def web_status_summary(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return ops.web_status_summary(entries(spark, root, F.col("source") == "web_access", ingested))


def mail_volume_by_domain(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Fleet-wide subject volumes; without a backlog cut only lines holding
    the subject marker matter, so the others are dropped first."""
    marked = F.col("line").contains(ops.SUBJECT_MARK)
    return ops.mail_volume_by_domain(ops.mail_subjects(entries(spark, root, marked, ingested), None))


def _failures(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return ops.failed_passwords(_candidate_failures(spark, root, ingested))


def failed_login_bursts(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    return security.failed_login_bursts(_failures(spark, root, ingested), **options)


def attack_sources(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    return security.attack_sources(_failures(spark, root, ingested), **options)


def distinct_attackers_approx(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return security.distinct_attackers_approx(_failures(spark, root, ingested))


def _block_rules(spark: SparkSession, root: str) -> DataFrame:
    """Host and address of all block lists, as written."""
    captures = read_table(spark, root, CAPTURES)
    return (firewall.blocked_addresses(captures).select("host", "address")
            .unionByName(firewall.dropped_sources(captures).select("host", "address")))


def unblocked_attackers(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return security.unblocked_attackers(_failures(spark, root, ingested), _block_rules(spark, root))


def blocklist_coverage(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """What each firewall rule covers, as written by the coverage job."""
    paths = write_blocklist_coverage(spark, root, new_work_dir(spark, "blocklist_coverage"), ingested)
    return spark.read.parquet(paths["coverage"])


def write_blocklist_coverage(spark: SparkSession, root: str, out: str, ingested: str | None = None) -> dict[str, str]:
    """Coverage job: what each rule covers, the attackers that are covered with their
    rules, and rules that can't be read, each written below ``out``.  Returns the locations."""
    rules = materialize(spark, blocklists.read_rules(_block_rules(spark, root).withColumnRenamed("address", "rule")),
                        "blocklist_coverage", "rules")
    failures = _failures(spark, root, ingested)
    tables = {"coverage": blocklists.blocklist_coverage(failures, rules),
              "attackers": blocklists.covered_attackers(failures, rules),
              "unreadable": rules.filter("first is null").select("host", "rule")}
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{out}/{name}")
    return {name: f"{out}/{name}" for name in tables}


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unreadable log lines per host, source and reason."""
    return summarize_quarantine(read_table(spark, root, LOG_LINES))


def _accepted(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Accepted SSH logins; lines without ``Accepted `` are dropped before
    the de-duplicating shuffle, as for failures."""
    return security.accepted_logins(entries(spark, root, F.col("line").contains("Accepted "), ingested))


def login_sources(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return security.login_sources(_accepted(spark, root, ingested))


def login_after_failures(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    return security.login_after_failures(_failures(spark, root, ingested), _accepted(spark, root, ingested))


def missing_web_files(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Files the web server could not find; only web error lines that say
    so are de-duplicated and parsed."""
    where = (F.col("source") == "web_error") & F.col("line").contains("No such file or directory")
    return web.missing_web_files(entries(spark, root, where, ingested), read_table(spark, root, FILE_STATS))


def php_warning_hotspots(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """PHP errors per script line; the source filter reaches the scan."""
    return web.php_warning_hotspots(entries(spark, root, F.col("source") == "php", ingested))


def cron_activity(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Cron job runs; only lines holding a cron job marker are parsed."""
    return ops.cron_activity(entries(spark, root, F.col("line").contains(") CMD ("), ingested))


def web_attackers(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    web_entries = entries(spark, root, F.col("source") == "web_access", ingested)
    return security.web_attackers(_failures(spark, root, ingested), web_entries)


def mail_senders(spark: SparkSession, root: str, ingested: str | None = None) -> DataFrame:
    """Queued mail per sender; only queue manager lines are parsed."""
    return ops.mail_senders(entries(spark, root, F.col("line").contains("postfix/qmgr"), ingested))


def new_log_messages(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    """Kinds of messages that are new in the fleet.  All lines count, so only those
    that may have copies are shuffled whole."""
    return ops.new_log_messages(entries(spark, root, ingested=ingested, in_place=None), **options)


def log_templates(spark: SparkSession, root: str, ingested: str | None = None, **options) -> DataFrame:
    return templates.log_templates(entries(spark, root, ingested=ingested), **options)
