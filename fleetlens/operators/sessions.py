"""Who was logged in, and what they did: SSH sessions, sudo and admin commands.

Hosts may write one event to a log file and to the journal.  Both copies have the
same process id and second, so events are told apart by these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import utc_day

SESSION_EVENT = r"^pam_unix\(sshd:session\): session (opened|closed) for user ([^( ]+)"
ACCEPTED = r"^Accepted ([^ ]+) for ([^( ]+) from ([^ ]+) port"


def ssh_sessions(entries: DataFrame) -> DataFrame:
    """One row per SSH session opened: user, source address, start, end, duration.

    Events of one (host, pid, user) belong together.  As process ids are used
    again, a session takes the first closing before the next opening, and the
    latest accepted login after the opening before.  Events are reduced to one
    row per second before they are put in order.
    """
    msg = F.col("message")
    event, login = F.regexp_extract(msg, SESSION_EVENT, 1), F.regexp_extract(msg, ACCEPTED, 2)
    events = (entries.where((F.col("tag") == "sshd") & F.col("pid").isNotNull() & F.col("ts").isNotNull())
              .select("host", "pid", F.date_trunc("second", "ts").alias("at"), event.alias("event"),
                      F.coalesce(F.nullif(F.regexp_extract(msg, SESSION_EVENT, 2), F.lit("")),
                                 F.nullif(login, F.lit(""))).alias("user_name"),
                      F.when(login != "", F.struct(F.regexp_extract(msg, ACCEPTED, 3).alias("address"),
                                                   F.regexp_extract(msg, ACCEPTED, 1).alias("method"))).alias("login"))
              .where("user_name is not null"))
    seconds = events.groupBy("host", "pid", "user_name", "at").agg(
        F.max(F.when(F.col("event") == "opened", F.col("at"))).alias("opened"),
        F.max(F.when(F.col("event") == "closed", F.col("at"))).alias("closed"),
        F.min("login").alias("login"))
    key = Window.partitionBy("host", "pid", "user_name")
    onward, back = key.orderBy("at"), key.orderBy(F.col("at").desc())
    here, before = (Window.unboundedPreceding, 0), (Window.unboundedPreceding, -1)
    latest = F.last(F.when(F.col("login").isNotNull(), F.struct("at", "login")), ignorenulls=True)
    placed = seconds.select(
        "*", F.max("opened").over(onward.rowsBetween(*before)).alias("_previous"),
        latest.over(onward.rowsBetween(*here)).alias("_login"),
        F.min("opened").over(back.rowsBetween(*before)).alias("_next"),
        F.min("closed").over(back.rowsBetween(*here)).alias("_closed")).where("opened is not null")
    closed = F.when(F.col("_next").isNull() | (F.col("_closed") < F.col("_next")), F.col("_closed"))
    own = F.col("_previous").isNull() | (F.col("_login.at") > F.col("_previous"))
    return placed.select(
        "host", "pid", "user_name", F.col("opened").alias("opened_at"),
        F.when(own, F.col("_login.login.method")).alias("method"),
        F.when(own, F.col("_login.login.address")).alias("address"), closed.alias("closed_at"),
        (F.unix_seconds(closed) - F.unix_seconds("opened")).alias("duration_s"))


def sudo_activity(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Sudo commands per host and user, and whether ``members`` (host, member)
    lists the user as an administrator of that host.

    A refused command has its reason, which holds no ``=``, before the first field.
    """
    msg = F.col("message")
    start = F.locate(" : ", msg)
    fields = F.substring(msg, start + 3, F.length(msg))
    commands = (entries.where((F.col("tag") == "sudo") & (start > 0) & fields.contains("COMMAND="))
                .select("host", "pid", "message", F.date_trunc("second", "ts").alias("at")).distinct()
                .select("host", "at", F.trim(F.substring(msg, F.lit(1), start - 1)).alias("user_name"),
                        (~F.substring_index(fields, " ; ", 1).contains("=")).alias("refused"),
                        F.substring(msg, F.locate("COMMAND=", msg) + 8, F.length(msg)).alias("command")))
    # Counted per command text first, so that a busy user is spread over tasks.
    counted = (commands.groupBy("host", "user_name", "command")
               .agg(F.count("*").alias("n"), F.count_if("refused").alias("refused"),
                    F.min("at").alias("first_at"), F.max("at").alias("last_at"))
               .groupBy("host", "user_name")
               .agg(F.sum("n").alias("commands"), F.sum("refused").alias("refused"),
                    F.count("*").alias("distinct_commands"),
                    F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
    admins = members.select("host", F.col("member").alias("user_name"), F.lit(True).alias("member")).distinct()
    return (counted.join(admins, ["host", "user_name"], "left")
            .select("host", "user_name", F.coalesce("member", F.lit(False)).alias("member"), "commands",
                    "refused", "distinct_commands", "first_at", "last_at"))


def command_origins(commands: DataFrame, logins: DataFrame) -> DataFrame:
    """Each admin command with the number of login sessions that were open for its
    user at that time, and the one that began last.

    Sessions are repeated for the days on which they were open and their user ran
    commands, so a command only meets sessions of its own day.
    """
    commands = (commands.dropDuplicates(["host", "seq"])
                .select("host", "seq", "issued_at", "user_name", "command", utc_day("issued_at").alias("_day")))
    active = commands.groupBy("host", "user_name").agg(F.min("_day").alias("_from"), F.max("_day").alias("_to"))
    first = F.greatest(utc_day("login_at"), "_from")
    last = F.least(utc_day("logout_at"), "_to")  # ignores a null logout
    sessions = (logins.dropDuplicates(["host", "seq"]).join(active, ["host", "user_name"])
                .where(first <= last)
                .select("host", "user_name", "logout_at", F.explode(F.sequence(first, last)).alias("_day"),
                        F.struct("login_at", F.col("seq").alias("session_seq"), "tty", "remote").alias("session")))
    c, s = commands.alias("c"), sessions.alias("s")
    covers = ((F.col("s.session.login_at") <= F.col("c.issued_at"))
              & (F.col("s.logout_at").isNull() | (F.col("s.logout_at") >= F.col("c.issued_at"))))
    same = [F.col(f"c.{x}") == F.col(f"s.{x}") for x in ("host", "user_name", "_day")]
    return (c.join(s, [*same, covers], "left")
            .groupBy("c.host", "c.seq", "c.issued_at", "c.user_name", "c.command")
            .agg(F.count("s.session").alias("sessions"), F.max("s.session").alias("session"))
            .select("host", "seq", "issued_at", "user_name", "command", "sessions", "session.session_seq",
                    "session.login_at", "session.tty", "session.remote"))
