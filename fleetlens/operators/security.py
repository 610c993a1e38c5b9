"""Failed SSH password analytics: bursts, attacker ranking, block gaps.

Input is the output of :func:`fleetlens.operators.logs.failed_passwords`.
One attacking address may account for a large share of all failures, so
every query here aggregates before it shuffles: counts and bounds combine
map-side, sketches merge, and bursts are sessionized per time bucket before
the buckets are stitched together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import utc_day


def _seconds(text: str) -> Column:
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {text}"))


def failed_login_bursts(failures: DataFrame, gap: str = "10 minutes",
                        bucket: str = "1 hour") -> DataFrame:
    """Bursts of failures per (host, address): consecutive failures at most
    ``gap`` apart belong together.

    One attacking address may hold a large share of all failures, so bursts
    are built in two steps.  First, failures are split into time buckets and
    each (host, address, bucket) is sessionized with a session window of
    ``gap`` plus one microsecond (an event joins the previous one exactly
    when it is at most ``gap`` later); a hot address thus spreads over many
    tasks.  Second, the partial bursts, a handful per bucket, are merged
    across bucket edges where the next one starts at most ``gap`` after the
    previous one ended.
    """
    gap_us = _seconds(gap)
    slot = F.floor(F.unix_micros("ts") / _seconds(bucket))
    session = F.session_window("ts", f"{gap} 1 microsecond")
    parts = (failures.filter(F.col("address").isNotNull())
             .groupBy("host", "address", slot.alias("_slot"), session)
             .agg(F.min("ts").alias("start"), F.max("ts").alias("end"),
                  F.count(F.lit(1)).alias("attempts"),
                  F.collect_set("user").alias("users")))
    order = Window.partitionBy("host", "address").orderBy("start", "end")
    prev_end = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = prev_end.isNull() | (F.unix_micros("start") - F.unix_micros(prev_end) > gap_us)
    numbered = parts.withColumn("_burst", F.sum(starts.cast("int")).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("host", "address", "_burst")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("attempts").cast("bigint").alias("attempts"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("users")))).alias("users"))
            .select("host", "address", "start", "end", "attempts", "users"))


def failures_by_address(failures: DataFrame) -> DataFrame:
    """Failures per (host, address) with first and last time."""
    return (failures.filter(F.col("address").isNotNull())
            .groupBy("host", "address")
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))


def attack_sources(failures: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` addresses with most failures fleet wide, ties by address.

    Aggregates per (host, address) first, so the global step sees one row
    per host an address attacked; the ranking window runs on at most ``k``
    rows after the top-k cut.
    """
    per_host = failures_by_address(failures)
    per_address = (per_host.groupBy("address")
                   .agg(F.sum("failures").cast("bigint").alias("failures"),
                        F.count(F.lit(1)).alias("hosts"),
                        F.min("first_seen").alias("first_seen"),
                        F.max("last_seen").alias("last_seen")))
    top = per_address.orderBy(F.col("failures").desc(), F.col("address").asc()).limit(k)
    w = Window.partitionBy(F.lit(0)).orderBy(F.col("failures").desc(), F.col("address").asc())
    return top.select("address", F.row_number().over(w).cast("bigint").alias("rank"),
                      "failures", "hosts", "first_seen", "last_seen")


def unblocked_attackers(failures: DataFrame, blocked: DataFrame,
                        threshold: int = 5) -> DataFrame:
    """(host, address) pairs with at least ``threshold`` failures that no
    block list of that host names.  ``blocked`` has host and address."""
    repeated = failures_by_address(failures).filter(F.col("failures") >= threshold)
    return (repeated.join(blocked.select("host", "address").distinct(),
                          ["host", "address"], "left_anti")
            .select("host", "address", "failures", "last_seen"))


def distinct_attackers_approx(failures: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct attacking addresses and exact failures per host and day.

    Sketches of at most ``2 ** lg_size`` registers merge map-side, so a day with
    millions of failures from one host shuffles one sketch per map task.  They
    list small sets almost exactly; the standard error of large ones is below 1%.
    """
    addresses = F.hll_sketch_estimate(F.hll_sketch_agg("address", lg_size))
    return (failures.groupBy("host", utc_day("ts").alias("day"))
            .agg(F.coalesce(addresses, F.lit(0)).cast("double").alias("addresses"),
                 F.count(F.lit(1)).alias("failures")))


# An sshd accepted-login message: method, user, address and client port.
ACCEPTED_LOGIN = r"^Accepted ([^ \t]+) for ([^ \t]+) from ([^ \t]+) port ([0-9]+)"


def accepted_logins(entries: DataFrame) -> DataFrame:
    """Parsed sshd entries reporting an accepted login (case-sensitive),
    with ``method``, ``user``, ``address`` and client ``port``."""
    msg = F.col("message")
    return (entries
            .filter(F.col("parsed") & (F.col("tag") == "sshd")
                    & F.regexp_like(msg, F.lit(ACCEPTED_LOGIN)))
            .select("host", "path", "seq", "source", "ts", "pid",
                    F.regexp_extract(msg, ACCEPTED_LOGIN, 1).alias("method"),
                    F.regexp_extract(msg, ACCEPTED_LOGIN, 2).alias("user"),
                    F.regexp_extract(msg, ACCEPTED_LOGIN, 3).alias("address"),
                    F.regexp_extract(msg, ACCEPTED_LOGIN, 4).cast("bigint").alias("port")))


def login_sources(accepted: DataFrame) -> DataFrame:
    """Accepted SSH logins per (host, user, address): count, methods, and
    first and last time.  All aggregates combine map-side."""
    return (accepted.groupBy("host", "user", "address")
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.array_sort(F.collect_set("method")).alias("methods"),
                 F.min("ts").alias("first_login"), F.max("ts").alias("last_login")))


# Groups over which the failures of one address on one host are spread.
FAILURE_GROUPS = 32


def login_after_failures(failures: DataFrame, accepted: DataFrame) -> DataFrame:
    """Addresses that logged in to a host after failing passwords there.

    One row per (host, address) with an accepted login and at least one
    failed password from the same address on the same host before its first
    accepted login: ``first_login``, the ``users`` it logged in as, and
    ``failures_before`` with the time of the last of them.

    The first logins are one row per (host, address), so each failure
    matches at most one of them and the join forms no pairs.  One address may
    cause a large share of all failures, so failures are dealt to
    ``FAILURE_GROUPS`` groups and the first logins repeated for each; the
    count after the join combines map-side.
    """
    first = (accepted.groupBy("host", "address")
             .agg(F.min("ts").alias("first_login"),
                  F.array_sort(F.collect_set("user")).alias("users")))
    before = (failures.filter(F.col("address").isNotNull())
              .select("host", "address", "ts",
                      F.pmod(F.xxhash64("path", "seq"), F.lit(FAILURE_GROUPS)).alias("_group"))
              .join(first.select("host", "address", "first_login",
                                 F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(FAILURE_GROUPS - 1).cast("bigint")))
                                 .alias("_group")),
                    ["host", "address", "_group"])
              .filter(F.col("ts") < F.col("first_login"))
              .groupBy("host", "address")
              .agg(F.count(F.lit(1)).alias("failures_before"),
                   F.max("ts").alias("last_failure")))
    return (first.join(before, ["host", "address"])
            .select("host", "address", "first_login", "users", "failures_before",
                    "last_failure"))


# First token of a web access line (the client address) and the status code.
WEB_CLIENT = r"^([^ \t]+)"
WEB_STATUS = r'^[^"]*"[^"]*"[ \t]+([0-9]{3})'


def web_attackers(failures: DataFrame, entries: DataFrame) -> DataFrame:
    """Addresses that failed SSH passwords and also sent web requests.

    Per address: failed passwords and the hosts they hit, web requests,
    the hosts that served them and how many got a 4xx or 5xx status, and
    the first failure and first request.  Both sides are counted per
    (host, address) and then per address before the join, so the join is
    between two tables with one row per address.
    """
    ssh = (failures_by_address(failures).groupBy("address")
           .agg(F.sum("failures").cast("bigint").alias("failures"),
                F.count(F.lit(1)).alias("ssh_hosts"),
                F.min("first_seen").alias("first_failure")))
    msg = F.col("message")
    status = F.regexp_extract(msg, WEB_STATUS, 1)
    web = (entries.filter(F.col("parsed") & (F.col("source") == "web_access"))
           .select("host", "ts",
                   F.nullif(F.regexp_extract(msg, WEB_CLIENT, 1), F.lit("")).alias("address"),
                   (status.startswith("4") | status.startswith("5")).alias("_error"))
           .filter(F.col("address").isNotNull())
           .groupBy("host", "address")
           .agg(F.count(F.lit(1)).alias("requests"),
                F.count_if("_error").alias("errors"),
                F.min("ts").alias("first_request"))
           .groupBy("address")
           .agg(F.sum("requests").cast("bigint").alias("requests"),
                F.count(F.lit(1)).alias("web_hosts"),
                F.sum("errors").cast("bigint").alias("error_requests"),
                F.min("first_request").alias("first_request")))
    return (ssh.join(web, ["address"])
            .select("address", "failures", "ssh_hosts", "requests", "web_hosts",
                    "error_requests", "first_failure", "first_request"))
