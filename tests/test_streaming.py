"""Streams equal their batch forms and survive a restart from the checkpoint.

The log lines are made up for the tests and landed as Parquet files in a
fresh folder, the way a collector lands chunks.
"""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from fleetlens.operators.logs import failed_passwords
from fleetlens.sources.logs import ingest_entries, ingest_logs
from fleetlens.streaming import jobs
from test_units import LOG_LINES

UTC = dt.timezone.utc


def _line(i, when):
    return (f"h{i % 2}", "auth", "/var/log/auth.log", i, when + dt.timedelta(minutes=1),
            when.strftime("%Y-%m-%dT%H:%M:%S+00:00")
            + f" h sshd[1]: Failed password for root from 192.0.2.{i % 5} port 1 ssh2")


def _land(spark, folder, rows):
    """Add one chunk of files to the landing folder."""
    spark.createDataFrame(rows, LOG_LINES).coalesce(1).write.mode("append").parquet(folder)


def test_follow_logs_restart_has_no_loss_or_repeats(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    base = dt.datetime(2025, 11, 5, tzinfo=UTC)
    first = [_line(i, base + dt.timedelta(minutes=i)) for i in range(20)]
    _land(spark, landing, first)
    for q in jobs.run_follow_logs(spark, landing, out):
        q.awaitTermination()
    # The second chunk re-sends five lines and adds ten new ones and an empty line.
    second = first[:5] + [_line(i, base + dt.timedelta(minutes=i)) for i in range(20, 30)]
    second.append(("h0", "auth", "/var/log/auth.log", 99, base, ""))
    _land(spark, landing, second)
    for q in jobs.run_follow_logs(spark, landing, out):
        q.awaitTermination()
    got = jobs.followed_entries(spark, out)
    assert got.count() == 30
    assert got.select("host", "path", "seq").distinct().count() == 30
    every = spark.read.parquet(landing)
    expected = ingest_logs(every)
    assert sorted(got.select(*expected.columns).collect()) == sorted(expected.collect())
    reasons = [r.reason for r in jobs.followed_quarantine(spark, out).collect()]
    assert reasons == ["empty_line"]


def test_failure_windows_close_and_flush_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    base = dt.datetime(2025, 11, 5, tzinfo=UTC)
    rows = [_line(i, base + dt.timedelta(minutes=17 * i)) for i in range(40)]
    _land(spark, landing, rows[:20])
    q = jobs.run_failure_windows(spark, landing, out)
    q.awaitTermination()
    _land(spark, landing, rows[20:])
    q = jobs.run_failure_windows(spark, landing, out)
    q.awaitTermination()
    batch = failed_passwords(ingest_entries(spark.read.parquet(landing)))
    windows = jobs.failure_windows_so_far(spark, out, "1 hour")
    # The newest failure, of minute 663, closes windows that end an hour before it.
    assert {r.window_end <= dt.datetime(2025, 11, 5, 10) for r in windows.where("closed").collect()} == {True}
    assert windows.where("not closed").count() > 0
    flushed = windows.drop("closed")
    expected = (batch.groupBy("host", F.window("ts", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("failures"))
                .select("host", F.col("w.start").alias("window_start"),
                        F.col("w.end").alias("window_end"), "failures"))
    assert sorted(flushed.collect()) == sorted(expected.collect())


def test_follow_logs_replayed_batch_writes_nothing_twice(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    base = dt.datetime(2025, 11, 5, tzinfo=UTC)
    rows = [_line(i, base + dt.timedelta(minutes=i)) for i in range(12)]
    rows.append(("h1", "auth", "/var/log/auth.log", 50, base, None))
    _land(spark, landing, rows)
    for q in jobs.run_follow_logs(spark, landing, out):
        q.awaitTermination()
    # Forget that the last batch finished, as after a crash before its
    # commit; the restart then runs that batch again.
    commits = os.path.join(out, "_checkpoints", "entries", "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    for q in jobs.run_follow_logs(spark, landing, out):
        q.awaitTermination()
    got = jobs.followed_entries(spark, out)
    assert got.count() == 12
    assert got.select("host", "path", "seq").distinct().count() == 12
    reasons = [r.reason for r in jobs.followed_quarantine(spark, out).collect()]
    assert reasons == ["null_line"]


def test_streams_read_a_folder_of_files_and_count_late_failures(spark):
    root = tempfile.mkdtemp(prefix="fleetlens-test-")
    base = dt.datetime(2025, 11, 20, tzinfo=UTC)
    table = os.path.join(root, "log_lines.parquet")
    _land(spark, table, [_line(i, base + dt.timedelta(minutes=i)) for i in range(8)])
    # Five days older than what landed before it.
    _land(spark, table, [_line(i, base - dt.timedelta(days=5, minutes=i)) for i in range(8, 11)])
    assert jobs.follow_logs(spark, root).count() == 11
    assert jobs.failed_login_windows(spark, root).agg(F.sum("failures")).first()[0] == 11
    assert jobs.follow_matching(spark, root).count() == 0


def test_follow_unit_equals_the_batch_entries_of_that_unit(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    batch = ingest_logs(spark.read.parquet(os.path.join(root, "log_lines.parquet")))
    expected = batch.filter(F.col("parsed") & (F.col("unit") == "ssh.service"))
    got = jobs.follow_unit(spark, root, "ssh")
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())
    assert got.count() > 0


def test_late_failures_correct_closed_windows_while_the_stream_runs(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    base = dt.datetime(2025, 11, 5, tzinfo=UTC)

    def counts():
        rows = jobs.failure_windows_so_far(spark, out, "1 hour").where("host = 'h0'").collect()
        return {r.window_start.day: (r.failures, r.closed) for r in rows}

    def run():
        return jobs.run_failure_windows(spark, landing, out, once=False, every="1 second")

    def settle(stream, rows):
        _land(spark, landing, rows)
        stream.processAllAvailable()

    _land(spark, landing, [_line(0, base), _line(2, base)])
    stream = run()
    settle(stream, [_line(4, base + dt.timedelta(days=3))])
    assert counts() == {5: (2, True), 8: (1, False)}
    # Days late: one new failure, and a copy of one that was counted.
    settle(stream, [_line(6, base), _line(2, base)])
    assert counts() == {5: (3, True), 8: (1, False)}
    stream.stop()
    stream = run()
    settle(stream, [_line(8, base), _line(6, base), _line(10, base - dt.timedelta(days=3))])
    assert counts() == {2: (1, True), 5: (4, True), 8: (1, False)}
    stream.stop()


def test_lines_sent_again_after_the_state_forgot_them_give_no_second_row(spark):
    work = tempfile.mkdtemp(prefix="fleetlens-test-")
    landing, out = os.path.join(work, "landing"), os.path.join(work, "out")
    now = dt.datetime.now(UTC).replace(microsecond=0)
    old = [_line(i, now - dt.timedelta(days=40, minutes=i)) for i in range(6)]
    new = [_line(i, now - dt.timedelta(minutes=i)) for i in range(10, 14)]
    unreadable = [("h0", "auth", "/var/log/auth.log", 98, now, None), ("h0", "auth", "/var/log/auth.log", 99, now, "cut")]
    # Every run remembers keys for a second only, so the state has forgotten those of earlier runs.
    for rows in (old[:4] + unreadable, new, old + unreadable, old[:1]):
        _land(spark, landing, rows)
        for query in jobs.run_follow_logs(spark, landing, out, remember="1 second"):
            query.awaitTermination()
    kept = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    got = jobs.followed_entries(spark, out)
    assert got.count() == got.select("host", "path", "seq").distinct().count() == 11
    assert sorted(r.reason for r in jobs.followed_quarantine(spark, out).collect()) == ["null_line", "unparsed_time"]
    assert kept[-1] < 11
