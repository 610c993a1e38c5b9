"""Sessions, sudo, reach, new messages and live alerts on small tables.

All hosts, people, addresses and log lines below are made up for the tests.
"""

import datetime as dt

from fleetlens.operators import inventory, logs, sessions
from fleetlens.streaming import alerts, jobs

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 10, 12, 0, tzinfo=UTC)
ENTRIES = "host string, path string, seq bigint, ts timestamp, tag string, pid bigint, message string, parsed boolean"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def entries(spark, tag, events):
    rows = [("h", "/l", i, at(s), tag, pid, text, True) for i, (s, pid, text) in enumerate(events)]
    return spark.createDataFrame(rows, ENTRIES)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def seconds(df, *columns):
    return [f"CAST(unix_seconds({c}) - {int(T0.timestamp())} AS INT) {c}" for c in columns]


def test_sessions_of_a_reused_process_id_stay_apart(spark):
    opened, closed = ("pam_unix(sshd:session): session %s for user ann" % x for x in ("opened", "closed"))
    login = "Accepted %s for ann from %s port 22 ssh2"
    log = entries(spark, "sshd", [
        (0, 1, login % ("password", "192.0.2.9")), (1, 1, login % ("publickey", "192.0.2.1")),
        (1.5, 1, opened + "(uid=1) by (uid=0)"), (1.2, 1, opened + "(uid=1)"), (9, 1, closed),
        (20, 1, opened), (30, 1, closed), (30, 1, opened), (5, None, opened), (40, 2, closed), (41, 2, opened + "bob"),
        (42, 1, "pam_unix(sshd:session): session opened for user (uid=0)")])
    got = sessions.ssh_sessions(log)
    got = got.selectExpr("pid", "user_name", *seconds(got, "opened_at", "closed_at"), "method", "address", "duration_s")
    assert rows(got, "*") == sorted([
        (1, "ann", 1, 9, "publickey", "192.0.2.1", 8), (1, "ann", 20, None, None, None, None),
        (1, "ann", 30, 30, None, None, 0), (2, "annbob", 41, None, None, None, None)], key=repr)


def test_sudo_commands_are_counted_once_and_refusals_are_told(spark):
    fields = "TTY=pts/0 ; PWD=/ ; USER=root ; COMMAND="
    log = entries(spark, "sudo", [
        (0, 1, "     ann : " + fields + "/bin/ls a=b"), (0.4, 1, "     ann : " + fields + "/bin/ls a=b"),
        (5, 2, "     ann : " + fields + "/bin/ls a=b"), (6, 3, "bob : user NOT in sudoers ; " + fields + "/bin/id"),
        (7, 4, "pam_unix(sudo:session): session opened for user root"), (8, 5, "COMMAND=/bin/id : none")])
    members = spark.createDataFrame([("h", "ann"), ("h", "ann"), ("g", "bob")], "host string, member string")
    got = sessions.sudo_activity(log, members)
    assert rows(got, "user_name", "member", "commands", "refused", "distinct_commands") == [
        ("ann", True, 2, 0, 1), ("bob", False, 1, 1, 1)]


def test_commands_find_the_latest_open_session(spark):
    day = 86400
    commands = spark.createDataFrame(
        [("h", i, at(s), user, "sync") for i, (s, user) in enumerate([(10, "ann"), (3 * day, "ann"), (10, "Ann"), (-5, "ann")])]
        + [("h", 0, at(10), "ann", "sync")], "host string, seq bigint, issued_at timestamp, user_name string, command string")
    logins = spark.createDataFrame(
        [("h", 1, at(0), "ann", "tty1", None, None), ("h", 2, at(5), "ann", "pts/0", "192.0.2.1", at(10)),
         ("h", 3, at(5), "ann", "pts/1", "192.0.2.2", at(9)), ("g", 4, at(0), "ann", "pts/0", None, None)],
        "host string, seq bigint, login_at timestamp, user_name string, tty string, remote string, logout_at timestamp")
    assert rows(sessions.command_origins(commands, logins), "seq", "sessions", "session_seq", "remote") == [
        (0, 2, 2, "192.0.2.1"), (1, 1, 1, None), (2, 0, None, None), (3, 0, None, None)]


def test_reach_follows_targets_in_a_circle(spark):
    machines = spark.createDataFrame([(f"{x}.example",) for x in "abcd"], "host string")
    targets = spark.createDataFrame(
        [("a.example", "B", None), ("b.example", "x", "c.EXAMPLE"), ("c.example", "a", None), ("c.example", "c", "nowhere")],
        "host string, name string, hostname string")
    short = [(r[0][0] + r[1][0], r[2]) for r in rows(inventory.access_reach(targets, machines), "host", "reached", "hops")]
    assert short == [("ab", 1), ("ac", 2), ("ba", 2), ("bc", 1), ("ca", 1), ("cb", 2)]


def test_messages_are_new_if_no_host_wrote_their_kind_before(spark):
    log = entries(spark, "app", [(0, 1, "disk sda1 at 90%"), (60, 1, "disk sdb2 at 7%"), (60, 1, "fan  x9y stopped"),
                                 (61, 1, "fan  11 stopped"), (62, 1, ""), (63, 1, None)])
    assert rows(logs.new_log_messages(log, at(30)), "tag", "pattern", "entries", "hosts") == [
        ("app", "fan  # stopped", 2, 1)]


def test_late_failures_correct_an_alert_over_restarts(spark, tmp_path):
    def land(name, events):
        lines = [("h", "auth", "/a", seq, T0 + dt.timedelta(days=9),
                  f"{at(s).isoformat()} h sshd[7]: Failed password for root from {address} port 22 ssh2")
                 for seq, s, address in events]
        (spark.createDataFrame(lines, "host string, source string, path string, seq bigint, collected_at timestamp, line string")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "log" / name)))

    def run():
        jobs._await([jobs.run_attack_alerts(spark, str(tmp_path / "log" / "*"), str(tmp_path / "out"), 3, "1 hour")])
        written = spark.read.schema(alerts.ALERT_SCHEMA).parquet(str(tmp_path / "out" / "alerts"))
        got = alerts.current_alerts(written)
        return rows(got.selectExpr("address", *seconds(got, "alert_at"), "failures"), "*"), written.count()

    hour = 3600
    first = [(1, 0, "192.0.2.1"), (2, hour, "192.0.2.1"), (3, hour + 1, "192.0.2.1"), (4, hour + 2, "192.0.2.1"),
             (5, 0, "192.0.2.2"), (6, 9, "192.0.2.2")]
    land("a", first)
    assert run() == ([("192.0.2.1", hour + 2, 3)], 1)
    land("b", first[:2] + [(7, 9 * hour, "192.0.2.1")])  # sent again, and a later failure
    assert run() == ([("192.0.2.1", hour + 2, 3)], 1)
    land("c", [(8, 5, "192.0.2.1"), (9, 9, "192.0.2.2")])  # late
    assert run() == ([("192.0.2.1", hour, 3), ("192.0.2.2", 9, 3)], 3)
