"""Operators on small tables with results worked out by hand.

All hosts, processes, domains and log lines below are made up for the tests.
"""

import datetime as dt

from fleetlens.operators import logs as log_ops
from fleetlens.operators import security, system
from fleetlens.sources.logs import distinct_keys, line_times, quarantine_summary

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 10, 12, 0, tzinfo=UTC)
LINES = "host string, source string, path string, seq bigint, collected_at timestamp, line string"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_process_tree_ends_at_a_cycle_and_at_missing_parents(spark):
    machines = spark.createDataFrame(
        [("a", [("web", 10), ("off", 0), ("gone", 99), ("unknown", None)]), ("b", [("web", 10)]), ("c", None)],
        "host string, services array<struct<unit string, main_pid bigint>>")
    # 10 -> 11 -> 12 -> 10 is a cycle; 13 also hangs below 11; 20 is nobody's child here.
    processes = spark.createDataFrame(
        [("a", 10, 12, "m"), ("a", 11, 10, "w1"), ("a", 12, 11, "w2"), ("a", 13, 11, "w3"),
         ("a", 13, 11, "w3"), ("a", 20, 1, "other"), ("b", 10, 1, "m")],
        "host string, pid bigint, ppid bigint, cmd string")
    got = rows(system.process_trees(machines, processes), "host", "unit", "pid", "ppid", "depth", "cmd")
    assert got == [("a", "web", 10, 12, 0, "m"), ("a", "web", 11, 10, 1, "w1"), ("a", "web", 12, 11, 2, "w2"),
                   ("a", "web", 13, 11, 2, "w3"), ("b", "web", 10, 1, 0, "m")]


def test_failures_before_the_first_login_are_counted(spark):
    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    failures = spark.createDataFrame(
        [("h", "/l", i, at(i), "192.0.2.1") for i in range(100)]
        + [("h", "/l", 200, at(0), "192.0.2.2"), ("g", "/l", 1, at(0), "192.0.2.1"), ("h", "/l", 300, at(0), None)],
        "host string, path string, seq bigint, ts timestamp, address string")
    accepted = spark.createDataFrame(
        [("h", at(40), "192.0.2.1", "ann"), ("h", at(70), "192.0.2.1", "bob"), ("h", at(0), "192.0.2.2", "ann")],
        "host string, ts timestamp, address string, user string")
    got = security.login_after_failures(failures, accepted).collect()
    assert [(r.host, r.address, r.users, r.failures_before) for r in got] == [("h", "192.0.2.1", ["ann", "bob"], 40)]
    assert got[0].first_login - got[0].last_failure == dt.timedelta(minutes=1)


def test_times_without_text_describe_every_distinct_line(spark):
    late = T0 + dt.timedelta(days=2)
    lines = spark.createDataFrame(
        [("h", "auth", "/a", 1, late, "Nov 10 11:59:58 h sshd[1]: x"), ("h", "auth", "/a", 1, T0, "Nov 10 11:59:58 h sshd[1]: x"),
         ("h", "auth", "/a", 2, late, "2025-11-10T12:00:00Z h sshd[1]: y"), ("h", "auth", "/a", 3, T0, "Nov 10 11:5"),
         ("h", "auth", "/a", 4, T0, ""), ("h", "auth", "/a", 5, T0, None), ("h", "auth", "/a", 5, T0, None),
         ("h", "auth", "/a", 6, None, "2025-11-10T12:00:00Z h sshd[1]: z")], LINES)
    times = line_times(lines)
    assert rows(times, "seq", "fault", "parsed", "copies") == [
        (1, None, True, 2), (2, None, True, 1), (3, None, False, 1), (4, "empty_line", False, 1),
        (5, "null_line", False, 2), (6, None, True, 1)]
    assert rows(distinct_keys(lines), "seq") == [(1,), (2,), (3,), (6,)]
    assert rows(quarantine_summary(lines), "reason", "lines", "copies") == [
        ("empty_line", 1, 1), ("null_line", 1, 2), ("unparsed_time", 1, 1)]
    # Only the line of the second key arrived over an hour after it was written.
    readable = times.where("fault is null")
    assert rows(log_ops.late_log_arrivals(readable), "late", "max_delay_s") == [(1, 172800)]
    assert rows(log_ops.log_volume_daily(readable), "day", "entries", "unparsed", "repeats") == [
        (dt.date(2025, 11, 10), 4, 1, 1)]
