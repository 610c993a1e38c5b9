"""Alerts on silent hosts and guessed passwords, corrected by late lines and after restarts.

All log lines are made up for the tests.
"""

import datetime as dt
import os
import tempfile

from fleetlens.operators.guesses import login_events
from fleetlens.streaming import guesses, jobs, silence
from test_units import LOG_LINES

BASE = dt.datetime(2025, 11, 5, tzinfo=dt.timezone.utc)


def _hours(n):
    return BASE + dt.timedelta(hours=n)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, LOG_LINES).coalesce(1).write.mode("append").parquet(folder)


def _forget_last_commit(checkpoint):
    """As after a crash before the last batch was noted as done; it then runs again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_silence_is_told_while_it_lasts_and_withdrawn_by_late_lines(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    hosts = spark.createDataFrame([("a",), ("never",)], "host string")

    def settle(*signs):
        _land(spark, landing, [(host, "auth", "/log", i, _hours(at), None) for i, (host, at) in enumerate(signs)])
        jobs.run_silence_alerts(spark, landing, hosts, out).awaitTermination()
        told = jobs._written(spark, f"{out}/notices", silence.NOTICE_SCHEMA)
        hour = lambda t: t and round((t.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds() / 3600)
        last = told.where(f"batch = {told.agg({'batch': 'max'}).first()[0] or 0}").collect()
        return ({(r.host, hour(r.silent_from), hour(r.silent_until)) for r in silence.current_silences(told).collect()},
                {(r.host, r.notice) for r in last})

    never = ("never", None, None)
    assert settle(("a", 0), ("b", 0), ("b", 12)) == ({never}, {("never", "is silent")})  # 12 hours are not too long
    # Only b sends, and a is found silent.
    assert settle(("b", 13)) == ({never, ("a", 0, None)}, {("a", "is silent")})
    assert settle(("a", 40), ("b", 25), ("b", 37)) == ({never, ("a", 0, 40)}, {("a", "was silent")})
    _forget_last_commit(f"{out}/_checkpoints/silence")
    # Late lines split one silence and end another that was never one.
    assert settle(("a", 20), ("never", 39))[0] == {("a", 0, 20), ("a", 20, 40)}
    assert settle(("a", 10), ("a", 30)) == (set(), {("a", "withdrawn")})


def _event(host, seq, hours, text):
    at = _hours(hours)
    return (host, "auth", "/log", seq, at, at.strftime("%Y-%m-%dT%H:%M:%S+00:00") + f" {host} sshd[1]: {text}")


def test_guessed_logins_are_corrected_by_late_failures(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = {"x": os.path.join(work, "x"), "y": os.path.join(work, "y")}, os.path.join(work, "out")
    failed = lambda host, seq, hours, who="192.0.2.1": _event(
        host, seq, hours, f"Failed password for root from {who} port 1 ssh2")
    login = _event("c", 9, 30, "Accepted password for root from 192.0.2.1 port 1 ssh2")

    def settle(x, y):
        for name, rows in (("x", x), ("y", y)):
            _land(spark, landing[name], rows)
        jobs.run_login_alerts(spark, landing, out, threshold=3).awaitTermination()
        told = jobs._written(spark, f"{out}/alerts", guesses.GUESS_SCHEMA)
        assert told.count() == told.drop("batch").distinct().count()
        return [(r.host, r.failures, r.attacked_hosts, r.last_failure.hour) for r in guesses.current_guesses(told).collect()]

    # One failure is too old by a second, one is of another address; those at either end of the day count.
    old = _event("a", 5, 6 - 1 / 3600, "Failed password for root from 192.0.2.1 port 1 ssh2")
    assert settle([failed("a", 1, 6), old, failed("a", 2, 29, "192.0.2.2")], [login, failed("a", 1, 29)]) == []
    _forget_last_commit(f"{out}/_checkpoints/guesses")
    assert settle([failed("b", 1, 30), failed("a", 1, 6)], [login]) == [("c", 3, 2, 6)]
    assert settle([failed("b", 2, 7), failed("b", 3, 31)], [failed("d", 1, 8)]) == [("c", 5, 3, 6)]
    # Copies tell nothing new.
    assert settle([failed("b", 2, 7)], [login]) == [("c", 5, 3, 6)]


def test_failures_and_logins_are_found_in_one_pass(spark):
    login = "Accepted password for eve from 192.0.2.1 port 1 ssh2"
    messages = ["Failed password for root from 192.0.2.2 port 1 ssh2", login,
                f"{login}: Failed password for root from 192.0.2.3 port 1", "Failed password for root", None]
    rows = [(i, BASE, "sshd", m, True) for i, m in enumerate(messages)]
    rows += [(8, BASE, "other", login, True), (9, None, "sshd", login, False)]
    found = login_events(spark.createDataFrame(rows, "seq int, ts timestamp, tag string, message string, parsed boolean"))
    assert "Union" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.seq, r.address, r.user_name) for r in found.collect()} == {
        (0, "192.0.2.2", None), (1, "192.0.2.1", "eve"), (2, "192.0.2.1", "eve"), (2, "192.0.2.1", None)}
