"""Logins from addresses that failed passwords shortly before, anywhere in the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.logs import failed_passwords, is_failed_password

# An sshd message of an accepted login: user and address.
LOGIN = r"^Accepted [^ \t]+ for ([^ \t]+) from ([^ \t]+) port"


def login_events(entries: DataFrame) -> DataFrame:
    """Failed and accepted SSH passwords of ``entries``: their other columns, with ``address``,
    ``user_name`` (null for a failure) and ``ts`` cut to the second.

    Both are found in one pass over ``entries``.  A message that is both gives two rows."""
    second = F.date_trunc("second", "ts").alias("ts")
    is_login = (F.col("tag") == "sshd") & F.regexp_like("message", F.lit(LOGIN))
    is_failure = is_failed_password(F.col("tag"), F.col("message")) & F.col("address").isNotNull()
    failure = F.struct("address", F.lit(None).cast("string").alias("user_name"))
    login = F.struct(F.regexp_extract("message", LOGIN, 2).alias("address"),
                     F.regexp_extract("message", LOGIN, 1).alias("user_name"))
    others = [c for c in entries.columns if c not in ("ts", "address", "user_name")]
    return failed_passwords(entries, is_login).select(
        *others, second, F.inline(F.array_compact(F.array(F.when(is_failure, failure), F.when(is_login, login)))))


def guessed_logins(events: DataFrame, threshold: int = 5, seconds: int = 86400) -> DataFrame:
    """Logins whose address has ``threshold`` failures or more, on any hosts, in the
    ``seconds`` up to the login.

    ``events`` are distinct ``login_events``.  A failure counts from its own second until
    ``seconds`` later, so it is a step up and a step down, and running sums tell what
    counts at a login; no login is paired with failures.  Time is cut into cells of that
    length.  A failure matters in its own and the next, so only cells with a login are
    summed, and a task gets at most a few steps for each second of one.
    """
    cell = F.floor(F.col("at") / seconds)
    events = events.withColumn("at", F.unix_seconds("ts"))
    logins = (events.where("user_name is not null").select("host", "address", "user_name", "at").distinct()
              .withColumn("cell", cell))
    places = logins.select("address", "cell", "at").distinct()
    near = Window.partitionBy("address", "cell", "host").orderBy("at")
    failures = (events.where("user_name is null").groupBy("address", "host", "at").agg(F.count("*").alias("n"))
                .withColumn("cell", F.explode(F.array(cell, cell + 1)))
                .join(places, ["address", "cell"], "left_semi")
                # A host counts once while its failures are at most ``seconds`` apart.
                .withColumn("begins", F.coalesce(F.col("at") - F.lag("at").over(near) > seconds, F.lit(True)))
                .withColumn("ends", F.coalesce(F.lead("at").over(near) - F.col("at") > seconds, F.lit(True))))
    up = F.struct("at", "n", F.col("begins").cast("int").alias("hosts"), F.col("at").alias("last"))
    down = F.struct((F.col("at") + seconds + 1).alias("at"), (-F.col("n")).alias("n"),
                    (-F.col("ends").cast("int")).alias("hosts"), F.lit(None).cast("bigint").alias("last"))
    so_far = Window.partitionBy("address", "cell").orderBy("at")
    sums = (failures.select("address", "cell", F.inline(F.array(up, down)))
            .unionByName(places, allowMissingColumns=True)
            .groupBy("address", "cell", "at")
            .agg(F.sum("n").alias("n"), F.sum("hosts").alias("hosts"), F.max("last").alias("last"))
            .select("address", "cell", "at", F.sum("n").over(so_far).alias("failures"),
                    F.sum("hosts").over(so_far).alias("attacked_hosts"), F.max("last").over(so_far).alias("last")))
    return (logins.join(sums.where(F.col("failures") >= threshold), ["address", "cell", "at"])
            .select("host", "address", "user_name", F.timestamp_seconds("at").alias("login_at"), "failures",
                    "attacked_hosts", F.timestamp_seconds("last").alias("last_failure")))
