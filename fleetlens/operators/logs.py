"""Queries over typed log entries (the output of ``ingest_logs``).

All of them group or rank by ``host`` (plus finer keys).  Counting uses
algebraic aggregates, so Spark combines map-side before the exchange and a
host holding a large share of the rows costs one partial row per map task.
Per-host "latest N" rankings rely on Spark's window group limit, which
keeps at most N rows per host in each map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import utc_day, strip_cr

UTC = dt.timezone.utc
END_OF_PERIOD = dt.datetime(2025, 12, 1, tzinfo=UTC)
FILTER_DAY = dt.datetime(2025, 11, 20, tzinfo=UTC)

FAILED_PASSWORD = "Failed password"
SUBJECT_MARK = "warning: header Subject:"


def point_in_time(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    return F.lit(value)


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL {text}")


def is_failed_password(tag: Column, message: Column) -> Column:
    """An sshd entry reporting a failed password (case-sensitive)."""
    return (tag == "sshd") & message.contains(FAILED_PASSWORD)


def failed_passwords(entries: DataFrame, or_where: Column | None = None) -> DataFrame:
    """Parsed entries that are failed SSH passwords, with attacker and user.

    ``address`` is the token after the first `` from ``; ``user`` the token
    after ``for `` or ``for invalid user ``.  Parsed entries that meet ``or_where``
    are kept too, for callers that look for both in one pass.
    """
    wanted = is_failed_password(F.col("tag"), F.col("message"))
    return (entries
            .filter(F.col("parsed") & (wanted if or_where is None else wanted | or_where))
            .withColumn("address", F.nullif(
                F.regexp_extract("message", r" from ([^ \t]+)", 1), F.lit("")))
            .withColumn("user", F.nullif(
                F.regexp_extract("message", r"for (?:invalid user )?([^ \t]+)", 1),
                F.lit(""))))


def failed_login_counts(entries: DataFrame, as_of=END_OF_PERIOD,
                        lookback: str = "7 days") -> DataFrame:
    """Failed SSH passwords per host in ``[as_of - lookback, as_of]``.

    Every host with at least one parsed entry gets a row; ``failed`` is 0
    when none of its entries is a failure in the window.
    """
    as_of_c = point_in_time(as_of)
    start = as_of_c - _interval(lookback)
    failure = (is_failed_password(F.col("tag"), F.col("message"))
               & (F.col("ts") >= start) & (F.col("ts") <= as_of_c))
    return (entries.filter(F.col("parsed"))
            .groupBy("host")
            .agg(F.count_if(failure).cast("bigint").alias("failed")))


def filter_logs(entries: DataFrame, source: str | None = None,
                tag: str | None = "sshd", unit: str | None = None,
                since=FILTER_DAY, until=FILTER_DAY + dt.timedelta(days=1),
                text: str | None = "Failed") -> DataFrame:
    """Parsed entries meeting every given condition (None means any)."""
    cond = F.col("parsed")
    if source is not None:
        cond &= F.col("source") == source
    if tag is not None:
        cond &= F.col("tag") == tag
    if unit is not None:
        cond &= F.col("unit") == unit
    if since is not None:
        cond &= F.col("ts") >= point_in_time(since)
    if until is not None:
        cond &= F.col("ts") < point_in_time(until)
    if text is not None:
        cond &= F.col("message").contains(text)
    return entries.filter(cond).select("host", "path", "seq", "source", "ts",
                                       "tag", "unit", "message")


def recent_failed_logins(entries: DataFrame, n: int = 10, since=None) -> DataFrame:
    """The ``n`` newest failed SSH passwords per host, rank 1 the newest."""
    failures = entries.filter(F.col("parsed") & is_failed_password(F.col("tag"), F.col("message")))
    if since is not None:
        failures = failures.filter(F.col("ts") >= point_in_time(since))
    w = Window.partitionBy("host").orderBy(F.col("ts").desc(), F.col("seq").desc(),
                                           F.col("path").asc())
    return (failures.withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= n)
            .select("host", "rank", "ts", "path", "seq", "message"))


# Sources that carry a host's general system log, in order of preference.
LOG_SOURCE_PRIORITY = ("syslog", "messages", "journal")


def pick_log_source(entries: DataFrame,
                    priority: Sequence[str] = LOG_SOURCE_PRIORITY) -> DataFrame:
    """Entries of the first source in ``priority`` that each host has.

    The choice is one row per host, so the semi join back to the entries is
    a broadcast of a table bounded by the fleet size, not the log volume.
    """
    order = F.array_position(F.array(*[F.lit(p) for p in priority]), F.col("source"))
    chosen = (entries.filter(F.col("source").isin(list(priority)))
              .groupBy("host").agg(F.min(order).alias("choice"))
              .select("host", F.element_at(F.array(*[F.lit(p) for p in priority]),
                                           F.col("choice").cast("int")).alias("source")))
    return (entries.join(chosen, ["host", "source"], "left_semi")
            .select("host", "path", "seq", "source"))


def subject_text(entries: DataFrame) -> Column:
    """Text searched for mail subjects: the message for journal entries, the
    line without its CR otherwise."""
    return F.when(F.col("source") == "journal", F.col("message")).otherwise(strip_cr("raw"))


def subject_columns(text: Column) -> dict[str, Column]:
    """cleaned, subject, sender and recipient of a mail header warning line."""
    cleaned = F.when(text.contains("mail "),
                     F.regexp_replace(text, r"(?s)mail .*warning: header Subject:", "")
                     ).otherwise(text)
    cleaned = F.regexp_replace(cleaned, r"(?s) from .*\];", "")
    cleaned = F.regexp_replace(cleaned, r"(?s)proto=.*\z", "")
    subject_re = r"(?s)warning: header Subject: (.*) from [^ \t]*\[[^\]]*\];"
    subject = F.when(F.regexp_like(text, F.lit(subject_re)),
                     F.regexp_extract(text, subject_re, 1))
    sender = F.when(F.regexp_like(text, F.lit(r"from=<[^>]*>")),
                    F.regexp_extract(text, r"from=<([^>]*)>", 1))
    recipient = F.when(F.regexp_like(text, F.lit(r"to=<[^>]*>")),
                       F.regexp_extract(text, r"to=<([^>]*)>", 1))
    return {"cleaned": cleaned, "subject": subject, "sender": sender,
            "recipient": recipient}


# Order key of an entry's second: unparsed entries (null ts) sort below all.
_UNPARSED_SECOND = -(1 << 62)


def latest_entries(entries: DataFrame, n: int, times: DataFrame | None = None) -> DataFrame:
    """Each host's ``n`` latest entries: by ts descending with unparsed
    entries last, ties by seq then path descending.

    A ranking window over all of a host's entries would send every row of a
    hot host to one task.  Instead the host's ``n``-th latest entry is found:
    entry keys are counted per (host, second), which combines map-side, a
    running sum over each host's seconds tells the second that holds the
    ``n``-th, and only the keys of that second are ranked.  Entries are then
    compared with that one row per host.  Hosts with fewer than ``n`` entries
    keep everything.

    ``times`` (host, path, seq, ts) may give the keys and times to rank.  Then
    ``entries`` need only hold those that the caller is interested in, and no
    text is shuffled for the others.  A key may appear several times in it.
    """
    source = entries if times is None else times
    keys = (source.groupBy("host", "path", "seq").agg(F.min("ts").alias("ts"))
            .withColumn("_second", F.coalesce(F.unix_seconds("ts"), F.lit(_UNPARSED_SECOND))))
    newest_first = Window.partitionBy("_host").orderBy(F.col("_cut").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cuts = (keys.groupBy(F.col("host").alias("_host"), F.col("_second").alias("_cut"))
            .agg(F.count(F.lit(1)).alias("_count"))
            .withColumn("_later", F.sum("_count").over(newest_first) - F.col("_count"))
            .filter((F.col("_later") < n) & (F.col("_later") + F.col("_count") >= n)))
    in_second = Window.partitionBy("_host").orderBy(
        F.col("ts").desc_nulls_last(), F.col("seq").desc(), F.col("path").desc())
    # Structs compare field by field with nulls lowest, as the ranking does.
    place = F.struct("ts", "seq", "path")
    last = (keys.join(cuts, F.col("host").eqNullSafe(F.col("_host")) & (F.col("_second") == F.col("_cut")))
            .withColumn("_n", F.row_number().over(in_second) + F.col("_later"))
            .filter(F.col("_n") == n).select("_host", place.alias("_last")))
    return (entries.join(last, F.col("host").eqNullSafe(F.col("_host")), "left")
            .filter(F.col("_last").isNull() | (place >= F.col("_last")))
            .select(*entries.columns))


def mail_subjects(entries: DataFrame, backlog: int | None = 10000,
                  times: DataFrame | None = None) -> DataFrame:
    """Mail header subject warnings among each host's latest ``backlog`` entries.

    The backlog is cut before the filter, as a mail log viewer replaying the
    last N entries would.  ``backlog=None`` keeps every entry (the form used
    for fleet-wide volumes and the live stream).
    """
    df = entries if backlog is None else latest_entries(entries, backlog, times)
    df = df.withColumn("_text", subject_text(df)).filter(F.col("_text").contains(SUBJECT_MARK))
    cols = subject_columns(F.col("_text"))
    return df.select("host", "path", "seq", "ts",
                     *[c.alias(n) for n, c in cols.items()])


def log_volume_daily(entries: DataFrame) -> DataFrame:
    """Entries, unparsed entries and re-sent copies per host, day and source.

    Needs the ``collected_at`` and ``copies`` columns, which both
    ``ingest_entries`` and the text-free ``line_times`` have.
    """
    day = utc_day(F.coalesce(F.col("ts"), F.col("collected_at")))
    return (entries.groupBy("host", day.alias("day"), "source")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(~F.col("parsed")).cast("bigint").alias("unparsed"),
                 F.sum(F.col("copies") - 1).cast("bigint").alias("repeats")))


def late_log_arrivals(entries: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Parsed entries collected more than ``delay`` after they were written."""
    delay_us = F.unix_micros(F.timestamp_seconds(F.lit(0)) + _interval(delay))
    lag_us = F.unix_micros("collected_at") - F.unix_micros("ts")
    return (entries.filter(F.col("parsed"))
            .withColumn("_lag", lag_us)
            .filter(F.col("_lag") > delay_us)
            .groupBy("host", "source")
            .agg(F.count(F.lit(1)).alias("late"),
                 F.max(F.floor(F.col("_lag") / 1_000_000)).cast("bigint").alias("max_delay_s")))


ACCESS_STATUS = r'^[^"]*"[^"]*"[ \t]+([0-9]{3})(?:[ \t]+([^ \t]+))?'


def web_status_summary(entries: DataFrame) -> DataFrame:
    """Requests and bytes per host, day and HTTP status class."""
    status = F.when(F.regexp_like("message", F.lit(ACCESS_STATUS)),
                    F.regexp_extract("message", ACCESS_STATUS, 1))
    size = F.regexp_extract("message", ACCESS_STATUS, 2)
    size_n = F.when(size == "-", F.lit(0)).otherwise(size.try_cast("bigint"))
    return (entries.filter(F.col("parsed") & (F.col("source") == "web_access"))
            .withColumn("_status", status)
            .filter(F.col("_status").isNotNull())
            .groupBy("host", utc_day("ts").alias("day"),
                     F.concat(F.substring("_status", 1, 1), F.lit("xx")).alias("status_class"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.coalesce(F.sum(size_n), F.lit(0)).cast("bigint").alias("bytes")))


def mail_volume_by_domain(subjects: DataFrame) -> DataFrame:
    """Subject-bearing mail per recipient domain and day, fleet wide."""
    return (subjects.filter(F.col("recipient").isNotNull())
            .groupBy(F.lower(F.substring_index("recipient", "@", -1)).alias("domain"),
                     utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("sender").alias("senders"),
                 F.count_distinct("host").alias("hosts")))


# A cron daemon's job line: the user and the command it ran.
CRON_RUN = r"^\(([^)]+)\) CMD \((.*)\)\z"


def cron_activity(entries: DataFrame) -> DataFrame:
    """Cron job runs per host, user and command.

    A run is one (pid, second) of a ``CRON`` entry, so a run a host ships
    both to a log file and to the journal counts once.  ``days`` counts the
    distinct days with a run and ``sources`` lists where runs were logged.
    """
    msg = F.col("message")
    runs = (entries.filter(F.col("parsed") & (F.col("tag") == "CRON")
                           & F.regexp_like(msg, F.lit(CRON_RUN)))
            .select("host", "source", "ts", "pid",
                    F.regexp_extract(msg, CRON_RUN, 1).alias("user"),
                    F.regexp_extract(msg, CRON_RUN, 2).alias("command")))
    return (runs.groupBy("host", "user", "command")
            .agg(F.count_distinct(F.struct("pid", F.unix_seconds("ts"))).alias("runs"),
                 F.count_distinct(utc_day("ts")).alias("days"),
                 F.min("ts").alias("first_run"), F.max("ts").alias("last_run"),
                 F.array_sort(F.collect_set("source")).alias("sources")))


# A Postfix queue manager line for an accepted message: queue id, sender,
# size in bytes and number of recipients.
QUEUED_MESSAGE = r"^([0-9A-Fa-f]+): from=<([^>]*)>, size=([0-9]+), nrcpt=([0-9]+)"


def mail_senders(entries: DataFrame) -> DataFrame:
    """Queued mail per host and sender: messages, bytes, recipients and
    first and last time.  A message is one queue id on a host, so a message
    logged both to a file and to the journal counts once; the empty bounce
    sender is null.  Messages are combined per (host, queue id) first, then
    per (host, sender), each an aggregate that combines map-side.
    """
    msg = F.col("message")
    queued = (entries.filter(F.col("parsed") & (F.col("tag") == "postfix/qmgr")
                             & F.regexp_like(msg, F.lit(QUEUED_MESSAGE)))
              .select("host", "ts",
                      F.regexp_extract(msg, QUEUED_MESSAGE, 1).alias("queue_id"),
                      F.nullif(F.regexp_extract(msg, QUEUED_MESSAGE, 2), F.lit("")).alias("sender"),
                      F.regexp_extract(msg, QUEUED_MESSAGE, 3).cast("bigint").alias("size"),
                      F.regexp_extract(msg, QUEUED_MESSAGE, 4).cast("bigint").alias("nrcpt")))
    messages = (queued.groupBy("host", "queue_id")
                .agg(F.max("sender").alias("sender"), F.max("size").alias("size"),
                     F.max("nrcpt").alias("nrcpt"), F.min("ts").alias("ts")))
    return (messages.groupBy("host", "sender")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.sum("size").cast("bigint").alias("bytes"),
                 F.sum("nrcpt").cast("bigint").alias("recipients"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


# A run of characters other than blanks that holds a digit.
VARIABLE_WORD = r"(?<![^ \t])[^ \t0-9]*+[0-9][^ \t]*+"


def new_log_messages(entries: DataFrame, since=dt.datetime(2025, 11, 24, tzinfo=UTC)) -> DataFrame:
    """Kinds of messages first written at or after ``since``, fleet wide.

    A kind is a tag and a message in which every word with a digit is ``#``.
    Entries are counted per host first, so a kind that every host writes is
    spread over tasks.
    """
    pattern = F.regexp_replace("message", VARIABLE_WORD, "#")
    return (entries.filter(F.col("parsed") & (F.col("message") != ""))
            .groupBy("tag", pattern.alias("pattern"), "host")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last"))
            .groupBy("tag", "pattern")
            .agg(F.sum("n").alias("entries"), F.count_distinct("host").alias("hosts"),
                 F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
            .filter(F.col("first_seen") >= point_in_time(since)))
