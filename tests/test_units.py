"""Small hand-built inputs with expected results worked out by hand.

All hosts, addresses, keys and log lines below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, LongType, StringType, StructField, StructType,
                               TimestampType)

from fleetlens.operators import files as file_ops
from fleetlens.operators import inventory, security
from fleetlens.operators import logs as log_ops
from fleetlens.sources import ssh
from fleetlens.sources.captures import join_lines, scan_lines
from fleetlens.sources.logs import ingest_entries

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 11, 10, 12, 0, tzinfo=UTC)

CAPTURES = StructType([StructField("host", StringType()), StructField("source", StringType()),
                       StructField("path", StringType()), StructField("collected_at", TimestampType()),
                       StructField("content", StringType())])
LOG_LINES = StructType([StructField("host", StringType()), StructField("source", StringType()),
                        StructField("path", StringType()), StructField("seq", LongType()),
                        StructField("collected_at", TimestampType()), StructField("line", StringType())])
COMMANDS = StructType([StructField("host", StringType()), StructField("seq", LongType()),
                       StructField("issued_at", TimestampType()), StructField("user_name", StringType()),
                       StructField("command", StringType()), StructField("args", ArrayType(StringType())),
                       StructField("exit_code", LongType())])


def caps(spark, rows):
    return spark.createDataFrame([(h, s, p, T0, c) for h, s, p, c in rows], CAPTURES)


def cmds(spark, rows):
    return spark.createDataFrame([(h, q, T0 + dt.timedelta(seconds=q), "root", c, a, 0)
                                  for h, q, c, a in rows], COMMANDS)


def test_scan_lines_edges_and_round_trip(spark):
    contents = {"/a": "one\r\ntwo\n", "/b": "no newline", "/c": "", "/d": "x\n\n",
                "/e": None}
    df = caps(spark, [("h", "text", p, c) for p, c in contents.items()]
              + [("h", "text", "/a", contents["/a"])])  # a re-sent copy
    lines = scan_lines(df)
    got = {(r.path, r.line_no): r.line for r in lines.collect()}
    assert got == {("/a", 1): "one\r", ("/a", 2): "two", ("/b", 1): "no newline",
                   ("/d", 1): "x", ("/d", 2): ""}
    joined = {r.path: r.content for r in join_lines(lines).collect()}
    for path, content in contents.items():
        if content:
            ends = "\n" if content.endswith("\n") else ""
            assert joined[path] + ends == content


def _lines(spark, rows):
    return spark.createDataFrame(rows, LOG_LINES)


def test_classic_syslog_year_and_formats(spark):
    jan = dt.datetime(2026, 1, 1, 0, 30, tzinfo=UTC)
    rows = [
        ("h", "auth", "/var/log/auth.log", 1, jan, "Dec 31 23:59:58 h sshd[7]: Failed password for root from 192.0.2.1 port 1 ssh2"),
        ("h", "auth", "/var/log/auth.log", 2, T0, "NOV\t 9 01:07:27 H SSHD[9]: X\r"),
        ("h", "auth", "/var/log/auth.log", 3, T0, "2025-11-06T07:03:46.818"),
        ("h", "auth", "/var/log/auth.log", 4, T0, None),
        ("h", "auth", "/var/log/auth.log", 4, T0, None),
        ("h", "journal", "journal", 5, T0,
         '{"__REALTIME_TIMESTAMP":"1762741800000000","SYSLOG_IDENTIFIER":"sshd","_PID":"3",'
         '"_SYSTEMD_UNIT":"ssh.service","MESSAGE":"a\tb"}'),
        ("h", "web_access", "/var/log/nginx/access.log", 6, T0,
         '192.0.2.9 - - [10/Nov/2025:13:00:00 +0100] "GET / HTTP/1.1" 404 - "-" "x"'),
    ]
    got = {r.seq: r for r in ingest_entries(_lines(spark, rows)).collect()}
    assert got[1].ts == dt.datetime(2025, 12, 31, 23, 59, 58)
    assert got[1].tag == "sshd" and got[1].pid == 7
    assert got[2].ts == dt.datetime(2025, 11, 9, 1, 7, 27) and got[2].tag == "SSHD"
    assert got[2].message == "X"
    assert not got[3].parsed and got[3].tag is None
    assert 4 not in got
    assert got[5].unit == "ssh.service" and got[5].message == "a\tb"
    assert got[6].ts == dt.datetime(2025, 11, 10, 12, 0) and got[6].tag == "nginx"


def test_bursts_split_only_beyond_gap(spark):
    base = dt.datetime(2025, 11, 1, tzinfo=UTC)
    offsets = [0, 600, 1200, 1801, 1802]  # exactly 10 minutes apart stays one burst
    rows = [("h", "auth", "/l", i, base,
             (base + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S+00:00")
             + f" h sshd[1]: Failed password for u{i % 2} from 198.51.100.7 port 2 ssh2")
            for i, s in enumerate(offsets)]
    failures = log_ops.failed_passwords(ingest_entries(_lines(spark, rows)))
    bursts = sorted(security.failed_login_bursts(failures).collect(), key=lambda r: r.start)
    assert [b.attempts for b in bursts] == [3, 2]
    assert bursts[0].users == ["u0", "u1"]


def test_distinct_attackers_estimate_within_five_percent(spark):
    base = dt.datetime(2025, 11, 2, tzinfo=UTC)
    rows = [("h", "auth", "/l", i, base,
             f"2025-11-02T01:00:00+00:00 h sshd[1]: Failed password for root from 10.{i // 65536}.{(i // 256) % 256}.{i % 256} port 1 ssh2")
            for i in range(5000)]
    failures = log_ops.failed_passwords(ingest_entries(_lines(spark, rows)))
    row = security.distinct_attackers_approx(failures).collect()[0]
    assert row.failures == 5000
    assert abs(row.addresses - 5000) <= 0.05 * 5000


def test_rosters_and_classes(spark):
    df = caps(spark, [("adm", "class_roster", "/root/.ssh/hosts/.class",
                       "# c\nweb1\nweb1 5.0\n  # note\nweb2 legacy\r\nweb3 4.1"),
                      ("adm", "ephemeral", "/root/.ssh/hosts/.ephemeral", " laptop \n")])
    rosters = ssh.read_rosters(df)
    classes = {r.name: r.host_class for r in inventory.host_classes(rosters).collect()}
    assert classes == {"web1": "3.0", "web2": "legacy", "web3": "4.1"}
    assert [r.name for r in rosters.filter("kind = 'ephemeral'").collect()] == ["laptop"]


def test_probe_statuses_sum_to_total(spark):
    df = caps(spark, [("adm", "ssh_host", f"/root/.ssh/hosts/{n}", f"Host {a}\n")
                      for n, a in [("a", "a"), ("b", "b"), ("gh", "github.com"), ("lap", "lap"),
                                   ("new", "new")]]
              + [("adm", "ephemeral", "/root/.ssh/hosts/.ephemeral", "lap\n")])
    probes = spark.createDataFrame(
        [("adm", "a", T0, 0, "", 1), ("adm", "b", T0, 255, "", 1),
         ("adm", "gh", T0, 1, "Hi there", 1), ("adm", "lap", T0, 255, "timeout", 1),
         ("adm", "b", T0 - dt.timedelta(days=1), 0, "", 1)],
        "host string, name string, probed_at timestamp, exit_code bigint, output string, elapsed_ms bigint")
    classified = inventory.classify_probes(ssh.read_ssh_hosts(df), probes, ssh.read_rosters(df))
    status = {r.name: r.status for r in classified.collect()}
    assert status == {"a": "OK", "b": "FAILED", "gh": "OK", "lap": "OFFLINE", "new": "UNTESTED"}
    s = inventory.probe_summary(classified).collect()[0]
    assert s.total == s.successful + s.offline + s.failed + s.untested
    assert s.special == 1 and not s.passed and s.failed_names == ["b"]


def test_sync_plan_applied_plan_is_empty(spark):
    files = spark.createDataFrame(
        [("src.x", "/root/.sh/_shrc", "file", 10, T0), ("src.x", "/root/.sh/.git/HEAD", "file", 1, T0),
         ("dst.x", "/root/.sh/_shrc", "file", 9, T0)],
        "host string, path string, kind string, size bigint, mtime timestamp")
    machines = spark.createDataFrame([("dst.x",)], "host string")
    elig = spark.createDataFrame([("adm", 1, "dst", "3.0", "allowed")],
                                 "host string, seq bigint, target string, host_class string, verdict string")
    plan = file_ops.sync_plan(elig, files, machines, "src.x").collect()
    assert [(r.rel_path, r.action) for r in plan] == [("_shrc", "update")]
    synced = files.filter("host = 'dst.x'").limit(0).unionByName(
        files.filter("host = 'src.x'").withColumn("host", F.lit("dst.x")))
    assert file_ops.sync_plan(elig, files.filter("host = 'src.x'").unionByName(synced),
                              machines, "src.x").count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    base = dt.datetime(2025, 11, 3, tzinfo=UTC)
    rows = [("h%d" % (i % 3), "auth", "/l", i, base,
             f"2025-11-03T0{i % 9}:00:00+00:00 h sshd[1]: Failed password for root from 192.0.2.{i % 7} port 1 ssh2")
            for i in range(200)]
    df = _lines(spark, rows)
    a = security.attack_sources(log_ops.failed_passwords(ingest_entries(df)), k=5).collect()
    b = security.attack_sources(log_ops.failed_passwords(ingest_entries(df.repartition(7))), k=5).collect()
    assert a == b


def test_plans_have_no_python_or_cartesian_nodes(spark):
    df = _lines(spark, [("h", "auth", "/l", 1, T0, "Nov 10 12:00:00 h sshd[1]: x")])
    plan = security.attack_sources(log_ops.failed_passwords(ingest_entries(df)))._jdf \
        .queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan \
        and "ArrowEvalPython" not in plan


def test_pair_all_same_product_broadcast_or_bucketed(spark):
    from fleetlens.operators.joins import pair_all
    left = spark.createDataFrame([(i, f"t{i}") for i in range(7)] + [(None, None)], "a bigint, b string")
    right = spark.createDataFrame([(f"f{j}", j) for j in range(11)] + [("f0", 0)], "p string, s bigint")
    brute = sorted(repr((x.a, x.b, y.p, y.s)) for x in left.collect() for y in right.collect())
    for bound in (100, 3, 1):
        got = sorted(repr(tuple(r)) for r in pair_all(left, right, bound=bound).select("a", "b", "p", "s").collect())
        assert got == brute


def test_dkim_key_age_counts_archives_and_skips_deleted_folders(spark):
    def ts(y, m, d):
        return dt.datetime(y, m, d, tzinfo=UTC)
    keys = "/etc/opendkim/keys"
    rows = [("m", f"{keys}/a.test", "dir", ts(2025, 1, 1)),
            ("m", f"{keys}/a.test/mail.private", "file", ts(2025, 11, 21)),
            ("m", f"{keys}/a.test/mail.private", "file", ts(2025, 11, 21)),  # re-sent copy
            ("m", f"{keys}/a.test/mail.private.20250301-101500", "file", ts(2025, 3, 1)),
            ("m", f"{keys}/a.test/mail.private.20251120-000000", "file", ts(2025, 11, 20)),
            ("m", f"{keys}/a.test/mail.txt.20251120-000000", "file", ts(2025, 11, 20)),
            ("m", f"{keys}/a.test/s2.private", "file", ts(2025, 1, 1)),
            ("m", f"{keys}/b.test/mail.private.20250101-000000", "file", ts(2025, 1, 1)),
            ("m", f"{keys}/c.test.deleted.20251101-000000/mail.private", "file", ts(2024, 1, 1)),
            ("m", f"{keys}/d.test/mail.private", "file", None)]
    files = spark.createDataFrame(rows, "host string, path string, kind string, mtime timestamp")
    got = {(r.domain, r.selector): r for r in file_ops.dkim_key_age(files).collect()}
    assert set(got) == {("a.test", "mail"), ("a.test", "s2"), ("d.test", "mail")}
    a = got[("a.test", "mail")]
    assert (a.age_days, a.rotations, a.due) == (10, 2, False)
    assert a.last_rotation.replace(tzinfo=None) == dt.datetime(2025, 11, 20)
    s2 = got[("a.test", "s2")]
    assert (s2.age_days, s2.rotations, s2.last_rotation, s2.due) == (334, 0, None, True)
    d = got[("d.test", "mail")]
    assert (d.age_days, d.due) == (None, None)


def test_latest_entries_equals_a_full_ranking(spark):
    base = dt.datetime(2025, 11, 3, tzinfo=UTC)
    rows = []
    for i in range(300):
        host = "hot" if i % 5 else "cold"
        ts = None if i % 17 == 0 else base + dt.timedelta(seconds=i // 7, microseconds=(i * 37) % 3)
        rows.append((host, f"/p{i % 2}", i % 50, ts))
    entries = spark.createDataFrame(rows, "host string, path string, seq bigint, ts timestamp") \
        .dropDuplicates(["host", "path", "seq"])
    everything = entries.collect()
    for n in (1, 7, 40, 1000):
        expected = set()
        for host in ("hot", "cold"):
            mine = [r for r in everything if r.host == host]
            mine.sort(key=lambda r: (r.ts is not None, r.ts or base, r.seq, r.path), reverse=True)
            expected |= {(r.host, r.path, r.seq) for r in mine[:n]}
        got = {(r.host, r.path, r.seq) for r in log_ops.latest_entries(entries, n).collect()}
        assert got == expected
        copies = entries.unionByName(entries).unionByName(entries.filter("seq % 3 = 0"))
        got = {(r.host, r.path, r.seq) for r in log_ops.latest_entries(entries, n, copies).collect()}
        assert got == expected


def test_missing_web_files_marks_files_present_now(spark):
    from fleetlens.operators import web
    miss = '{d} [error] 7#7: *1 open() "/srv/a.test/web/app/{f}" failed (2: No such file or directory), client: {c}'
    rows = [("w", "web_error", "/srv/a.test/log/error.log", i, T0,
             miss.format(d="2025/11/10 11:00:0%d" % i, f=f, c=c))
            for i, (f, c) in enumerate([("x", "192.0.2.1"), ("x", "192.0.2.1"), ("x", "192.0.2.2"),
                                        ("y", "192.0.2.3")])]
    rows.append(("w", "web_error", "/srv/a.test/log/error.log", 9, T0, rows[0][5]))
    entries = ingest_entries(_lines(spark, rows))
    files = spark.createDataFrame([("w", "/srv/a.test/web/app/y", "file"), ("w", "/srv/a.test/web/app/y", "file"),
                                   ("w", "/srv/a.test/web/app/x", "dir")], "host string, path string, kind string")
    got = {r.path: (r.vhost, r.misses, r.clients, r.exists_now)
           for r in web.missing_web_files(entries, files).collect()}
    assert got == {"/srv/a.test/web/app/x": ("a.test", 4, 2, False),
                   "/srv/a.test/web/app/y": ("a.test", 1, 1, True)}


def test_cron_run_logged_twice_counts_once(spark):
    journal = ('{"__REALTIME_TIMESTAMP":"1762776000250000","SYSLOG_IDENTIFIER":"CRON",'
               '"_PID":"41","MESSAGE":"(ann) CMD (/usr/bin/backup >/dev/null 2>&1)"}')
    rows = [("c", "syslog", "/var/log/syslog", 1, T0,
             "2025-11-10T12:00:00.250000+00:00 c CRON[41]: (ann) CMD (/usr/bin/backup >/dev/null 2>&1)"),
            ("c", "journal", "journal", 1, T0, journal),
            ("c", "syslog", "/var/log/syslog", 2, T0,
             "2025-11-11T12:00:00+00:00 c CRON[77]: (ann) CMD (/usr/bin/backup >/dev/null 2>&1)"),
            ("c", "syslog", "/var/log/syslog", 3, T0,
             "2025-11-11T12:00:00+00:00 c CRON[78]: (root) CMD (run-parts /etc/cron.hourly)")]
    got = {(r.user, r.command): (r.runs, r.days, r.sources)
           for r in log_ops.cron_activity(ingest_entries(_lines(spark, rows))).collect()}
    assert got == {("ann", "/usr/bin/backup >/dev/null 2>&1"): (2, 2, ["journal", "syslog"]),
                   ("root", "run-parts /etc/cron.hourly"): (1, 1, ["syslog"])}


def test_mail_senders_counts_a_queue_id_once(spark):
    line = "2025-11-10T12:00:0{s}+00:00 mx postfix/qmgr[9]: {q}: from=<{f}>, size={n}, nrcpt={r} (queue active)"
    journal = ('{"__REALTIME_TIMESTAMP":"1762776001000000","SYSLOG_IDENTIFIER":"postfix/qmgr",'
               '"_PID":"9","MESSAGE":"A1B2: from=<ann@a.test>, size=100, nrcpt=2 (queue active)"}')
    rows = [("mx", "mail", "/var/log/mail.log", 1, T0, line.format(s=1, q="A1B2", f="ann@a.test", n=100, r=2)),
            ("mx", "journal", "journal", 1, T0, journal),
            ("mx", "mail", "/var/log/mail.log", 2, T0, line.format(s=2, q="C3D4", f="ann@a.test", n=50, r=1)),
            ("mx", "mail", "/var/log/mail.log", 3, T0, line.format(s=3, q="E5F6", f="", n=7, r=1))]
    got = {r.sender: (r.messages, r.bytes, r.recipients)
           for r in log_ops.mail_senders(ingest_entries(_lines(spark, rows))).collect()}
    assert got == {"ann@a.test": (2, 150, 3), None: (1, 7, 1)}


def test_pairing_and_backlog_plans_stay_in_the_jvm(spark):
    from fleetlens.operators.joins import pair_all
    left = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    right = spark.createDataFrame([("x",), ("y",), ("z",)], "p string")
    df = _lines(spark, [("h", "auth", "/l", i, T0, f"Nov 10 12:00:0{i} h sshd[1]: x") for i in range(5)])

    def plan_text(df):
        return df._jdf.queryExecution().executedPlan().toString()

    small = plan_text(pair_all(left, right))
    assert "BroadcastExchange" in small and "ShuffleExchange" not in small
    bucketed = plan_text(pair_all(left, right, bound=1))
    assert "CartesianProduct" not in bucketed and "NestedLoopJoin" not in bucketed
    for text in (small, bucketed, plan_text(log_ops.latest_entries(ingest_entries(df), 2))):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
