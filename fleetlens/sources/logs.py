"""Typed log entries from raw collected log lines.

``log_lines`` holds one row per line as the collector received it.  A line
is identified by (host, path, seq); re-sent chunks repeat rows exactly.
Parsing is pure column arithmetic (regular expressions, ``from_json`` and
``try_make_timestamp``), so it runs inside whole-stage code generation with
no Python in the task.

Formats, chosen by the ``source`` column:

* ``journal``: JSON exports with ``__REALTIME_TIMESTAMP`` (microseconds),
  ``SYSLOG_IDENTIFIER``, ``_PID``, ``_SYSTEMD_UNIT`` and ``MESSAGE``.
* ``web_access``: nginx combined log, time in brackets with an offset.
* ``web_error``: nginx error log, leading ``yyyy/MM/dd HH:mm:ss``.
* ``php``: PHP error log, ``[dd-Mon-yyyy HH:mm:ss ZONE]``.
* everything else: syslog, either RFC 3339 or classic ``Mon d HH:MM:SS``.
  Classic lines carry no year: it is the year of ``collected_at``, or the
  year before when that would put the entry over a day after collection.

A line whose time cannot be read is kept with ``parsed = false`` and null
fields, so nothing collected is silently lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetlens.functions.text import strip_cr, utc_day
from fleetlens.operators.joins import may_be_among

LOG_KEY = ["host", "path", "seq"]

ENTRY_COLUMNS = ["host", "path", "seq", "source", "ts", "tag", "pid", "unit",
                 "message", "parsed", "raw"]

# Month abbreviations in calendar order, compared in lower case.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun",
          "jul", "aug", "sep", "oct", "nov", "dec"]

JOURNAL_SCHEMA = StructType([
    StructField("__REALTIME_TIMESTAMP", StringType()),
    StructField("SYSLOG_IDENTIFIER", StringType()),
    StructField("_PID", StringType()),
    StructField("_SYSTEMD_UNIT", StringType()),
    StructField("MESSAGE", StringType()),
])

WS = r"[ \t]+"
# Header patterns match a prefix only; the rest of the line is cut off by
# length, so no pattern scans a long message.
RFC3339 = (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:[Zz]|[+-]\d{2}:\d{2}))"
           r"(?=[ \t]|\z)")
CLASSIC = r"^([A-Za-z]{3})" + WS + r"(\d{1,2})" + WS + r"(\d{2}):(\d{2}):(\d{2})(?=[ \t]|\z)"
# After the time: "host tag[pid]: message".
SYSLOG_TAG = r"^[^ \t]+" + WS + r"([^ \t\[:]+)(?:\[(\d+)\])?: "
ACCESS_TIME = (r"^[^ \t]+" + WS + r"[^ \t]+" + WS + r"[^ \t]+" + WS +
               r"\[(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\]")
ERROR_TIME = r"^(\d{4})/(\d{2})/(\d{2})" + WS + r"(\d{2}):(\d{2}):(\d{2})(?=[ \t]|\z)"
ERROR_PID = r"^[^ \t]+" + WS + r"[^ \t]+" + WS + r"\[[A-Za-z]+\]" + WS + r"(\d+)#"
PHP_TIME = (r"^\[(\d{2})-([A-Za-z]{3})-(\d{4})" + WS +
            r"(\d{2}):(\d{2}):(\d{2})" + WS + r"[^\]]*\]")

SPECIAL_SOURCES = ("journal", "web_access", "web_error", "php")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def month_number(name: Column) -> Column:
    """1 to 12 for a month abbreviation in any case, null otherwise."""
    n = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(name))
    return F.when(n > 0, n.cast("int"))


def _after_prefix(text: Column, prefix: Column) -> Column:
    """Text after a matched prefix with the separating blanks removed."""
    rest = F.substring(text, F.length(prefix) + 1, F.length(text))
    return F.regexp_replace(rest, r"^[ \t]+", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields to rows with source, line and collected_at.

    Keeps every input column and adds ts, tag, pid, unit, message, parsed
    and ``raw`` (the line as collected).  The work is split into projections,
    so that what several fields need is computed once per line: header texts,
    their parts, the time as written, the point in time, and then the other
    fields with the null-out of unparsed lines.
    """
    src = F.col("source")
    syslog = ~src.isin(*SPECIAL_SOURCES)
    t = F.col("_t")
    step0 = lines.select("*", strip_cr("line").alias("_t"))

    # Stage 1: what kind of source it is, and one regex pass per header field; what does not match is empty.
    rec = F.from_json(t, JOURNAL_SCHEMA, {"allowUnquotedControlChars": "true"})
    step1 = step0.select(
        "*",
        syslog.alias("_syslog"), (src == "journal").alias("_journal"),
        F.when(syslog, F.regexp_extract(t, RFC3339, 0)).alias("_rfc"),
        F.when(syslog, F.regexp_extract(t, CLASSIC, 0)).alias("_cls"),
        F.when(src == "journal", rec).alias("_j"),
        F.when(src == "web_access", F.regexp_extract(t, ACCESS_TIME, 1))
        .when(src == "web_error", F.regexp_extract(t, ERROR_TIME, 0))
        .when(src == "php", F.regexp_extract(t, PHP_TIME, 0)).alias("_web"),
        F.when(src == "web_error", F.regexp_extract(t, ERROR_PID, 1)).alias("_errpid"),
        # Where the parts of the time stand: "Nov 5 10:..." has no year before its hour.
        F.when(syslog, 2).otherwise(3).alias("_hour_at"),
        F.when(syslog, 1).when(src == "web_error", 2).otherwise(0).alias("_day_at"))

    syslog, journal = F.col("_syslog"), F.col("_journal")

    # Stage 2: the numbers and names of the time, and the text after a syslog time.
    rfc, cls, web_time = F.col("_rfc"), F.col("_cls"), F.col("_web")
    rest = F.when(rfc != "", _after_prefix(t, rfc)).when(cls != "", _after_prefix(t, cls))
    parts = F.regexp_extract_all(F.coalesce(web_time, cls), F.lit(r"[0-9]+|[A-Za-z]+"), 0)
    step2 = step1.select("*", parts.alias("_parts"), rest.alias("_rest"))

    # Stage 3: the parts by meaning.
    parts, hour_at, day_at = F.col("_parts"), F.col("_hour_at"), F.col("_day_at")
    month = F.get(parts, hour_at - 2)
    step3 = step2.select(
        "*", F.when(syslog, F.year(utc_day("collected_at"))).otherwise(_int(F.get(parts, 2 - day_at))).alias("_year"),
        F.coalesce(month_number(month), _int(month)).alias("_month"), _int(F.get(parts, day_at)).alias("_day"),
        *[_int(F.get(parts, hour_at + i)).alias(c) for i, c in enumerate(("_hour", "_minute", "_second"))])

    # Stage 4: the time as written, for classic lines in the year of their arrival.
    fields = [*map(F.col, ("_month", "_day", "_hour", "_minute", "_second")), F.lit("UTC")]
    step4 = step3.select("*", F.try_make_timestamp("_year", *fields).alias("_written"))

    # Stage 5: the point in time.
    written = F.col("_written")
    zone = _int(F.substring(web_time, -5, 5))  # +0130 is 130
    offset = F.try_divide(zone, F.lit(100)).cast("int") * 3600 + zone % 100 * 60
    j = F.col("_j")
    ts = (F.when(journal, F.timestamp_micros(j["__REALTIME_TIMESTAMP"].try_cast("bigint")))
          .when(src == "web_access", F.timestamp_seconds(F.unix_micros(written) / F.lit(1_000_000) - offset))
          .when(rfc != "", F.try_to_timestamp(rfc))
          .when(syslog & (written > F.col("collected_at") + F.expr("INTERVAL 1 DAY")),
                F.try_make_timestamp(F.col("_year") - 1, *fields))
          .otherwise(written))
    # The guard on spark_partition_id() is always true but non-deterministic,
    # so Catalyst keeps later filters on ts, tag or message above this
    # projection instead of inlining the whole parse into them again.
    fenced_ts = F.when(F.spark_partition_id() >= 0, ts)
    step5 = step4.select("*", fenced_ts.alias("_ts"))

    # Stage 6: tag, pid, unit and message, null for unparsed lines.
    r = F.col("_rest")
    tag_head = F.regexp_extract(r, SYSLOG_TAG, 0)
    step6 = step5.select("*", F.nullif(tag_head, F.lit("")).alias("_taghead"))
    head = F.col("_taghead")
    tag = (F.when(journal, j["SYSLOG_IDENTIFIER"])
           .when(syslog, F.regexp_extract(head, SYSLOG_TAG, 1))
           .when(src == "php", F.lit("php"))
           .otherwise(F.lit("nginx")))
    pid = (F.when(journal, j["_PID"]).when(syslog, F.regexp_extract(head, SYSLOG_TAG, 2))
           .otherwise(F.col("_errpid")).try_cast("bigint"))
    unit = F.when(journal, j["_SYSTEMD_UNIT"])
    message = (F.when(journal, j["MESSAGE"])
               .when(syslog, F.substring(r, F.length(head) + 1, F.length(r)))
               .otherwise(t))
    parsed = F.col("_ts").isNotNull()
    ok = F.col("_ts").isNotNull() & (head.isNotNull() | ~syslog)
    keep = [c for c in lines.columns]
    return step6.select(
        *keep, F.col("_ts").alias("ts"),
        F.when(ok, tag).alias("tag"), F.when(ok, pid).alias("pid"),
        F.when(parsed, unit).alias("unit"), F.when(ok, message).alias("message"),
        parsed.alias("parsed"), F.col("line").alias("raw"))


def unique_lines(log_lines: DataFrame) -> DataFrame:
    """One row per (host, path, seq) with the earliest arrival and copy count.

    Copies repeat the whole row, so the source and line join the grouping
    key: the aggregate buffers are then fixed width and Spark uses a hash
    aggregate that collapses copies map-side before the shuffle.  The key is
    fine grained, so a host holding a large share of rows still spreads over
    many partitions.
    """
    return (log_lines.groupBy(*LOG_KEY, "source", "line")
            .agg(F.min("collected_at").alias("collected_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select(*LOG_KEY, "source", "collected_at", "line", "copies"))


def lies_in_few_pieces(table: DataFrame) -> bool:
    """Whether a table is read by too few tasks to keep the session's cores busy."""
    return 2 * table.rdd.getNumPartitions() < table.sparkSession.sparkContext.defaultParallelism


def split_repeats(log_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines that were collected once, and lines that may have copies.

    A pass over the keys alone counts their hashes.  The few that repeat are
    sent to every task as a filter, so that only lines with such a key need
    be shuffled to meet their copies.
    """
    keyed = log_lines.withColumn("_key", F.xxhash64(*LOG_KEY))
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    told = may_be_among(keyed, repeated, "_repeated").drop("_key")
    return told.where("not _repeated").drop("_repeated"), told.where("_repeated").drop("_repeated")


def unique_lines_in_place(log_lines: DataFrame, in_place: bool | None = None) -> DataFrame:
    """The rows of :func:`unique_lines`, moving only lines that may have copies.

    That reads the table twice.  A table that few tasks read gains more from
    being dealt out to all, so there every line is shuffled, unless
    ``in_place`` says otherwise.
    """
    if in_place is None:
        in_place = not lies_in_few_pieces(log_lines)
    if not in_place:
        return unique_lines(log_lines)
    once, repeated = split_repeats(log_lines)
    once = once.select(*LOG_KEY, "source", "collected_at", "line", F.lit(1).cast("bigint").alias("copies"))
    return once.unionByName(unique_lines(repeated))


def is_readable(line: Column) -> Column:
    return line.isNotNull() & (line != "")


def ingest_entries(log_lines: DataFrame, in_place: bool | None = False) -> DataFrame:
    """Every distinct readable line as an entry, with arrival and copy count.

    Columns: the entry columns plus ``collected_at`` (earliest arrival) and
    ``copies`` (how many times the collector received the line).  ``in_place`` is
    as in :func:`unique_lines_in_place`; it pays where most lines are wanted.
    """
    distinct = unique_lines_in_place(log_lines, in_place).filter(is_readable(F.col("line")))
    return parse_lines(distinct).select(*ENTRY_COLUMNS, "collected_at", "copies")


def ingest_logs(log_lines: DataFrame) -> DataFrame:
    """The typed entry table: one row per distinct readable line."""
    return ingest_entries(log_lines).select(*ENTRY_COLUMNS)


def text_fault(line: Column) -> Column:
    """Why a line holds nothing to parse, or null when it does."""
    return F.when(line.isNull(), "null_line").when(line == "", "empty_line")


def quarantine_reason(line: Column, parsed: Column) -> Column:
    """Why a distinct line cannot become an entry, or null when it can."""
    return F.coalesce(text_fault(line), F.when(~parsed, "unparsed_time"))


def distinct_keys(log_lines: DataFrame) -> DataFrame:
    """Key and source of every distinct readable line, without its text.

    Texts are only told apart by a hash among lines that share a key, so the
    shuffle moves fixed-width rows.
    """
    return (log_lines.filter(is_readable(F.col("line")))
            .select(*LOG_KEY, "source", F.xxhash64("line").alias("_text"))
            .distinct().drop("_text"))


def line_times(log_lines: DataFrame, in_place: bool | None = None) -> DataFrame:
    """Every distinct line with its time, but without its text.

    Columns: host, path, seq, source, ``fault`` (see ``text_fault``), ts,
    parsed, collected_at (earliest arrival) and copies.  Of copies, the time is
    that of the one that arrived first.  Only keys and times of lines that may
    have copies are shuffled; ``in_place`` is as in :func:`unique_lines_in_place`.
    """
    def times(lines: DataFrame) -> DataFrame:
        return parse_lines(lines).select(
            *LOG_KEY, "source", text_fault(F.col("line")).alias("fault"), "ts", "collected_at",
            F.xxhash64("line").alias("_text"))

    def merged(lines: DataFrame) -> DataFrame:
        first_ts = F.when(F.min("collected_at").isNull(), F.max("ts")).otherwise(F.min_by("ts", "collected_at"))
        return (times(lines).groupBy(*LOG_KEY, "source", "fault", "_text")
                .agg(first_ts.alias("ts"), F.min("collected_at").alias("collected_at"),
                     F.count(F.lit(1)).alias("copies")))

    if in_place is None:
        in_place = not lies_in_few_pieces(log_lines)
    if in_place:
        once, repeated = split_repeats(log_lines)
        found = times(once).withColumn("copies", F.lit(1).cast("bigint")).unionByName(merged(repeated))
    else:  # dealt out by key, so that all cores parse and copies meet without another shuffle
        found = merged(log_lines.repartition(*LOG_KEY))
    return found.select(*LOG_KEY, "source", "fault", "ts", F.col("ts").isNotNull().alias("parsed"),
                        "collected_at", "copies")


def quarantine(log_lines: DataFrame) -> DataFrame:
    """Distinct lines that cannot become entries, with the reason.

    Reasons: ``null_line``, ``empty_line`` and ``unparsed_time``.
    """
    distinct = unique_lines(log_lines)
    parsed = parse_lines(distinct)
    reason = quarantine_reason(F.col("line"), F.col("parsed"))
    return (parsed.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(*LOG_KEY, "source", "collected_at", "raw", "reason"))


def quarantine_summary(log_lines: DataFrame) -> DataFrame:
    """Distinct lines that cannot become entries, per host, source and
    reason: how many, how many copies arrived, and the first and last
    arrival.  Shows which collectors send broken or truncated chunks.

    Both steps, collapsing copies and counting, combine map-side and move no
    text.
    """
    reason = F.coalesce("fault", F.when(~F.col("parsed"), "unparsed_time"))
    return (line_times(log_lines).withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .groupBy("host", "source", "reason")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("copies").cast("bigint").alias("copies"),
                 F.min("collected_at").alias("first_collected"),
                 F.max("collected_at").alias("last_collected")))
