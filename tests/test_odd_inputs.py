"""CRLF answers, empty files and other time zones.  The captures are made up."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from fleetlens.operators.logs import log_volume_daily
from fleetlens.sources.logs import ingest_entries
from fleetlens.sources.ssh import read_ssh_hosts
from fleetlens.sources.whois import whois_summary

CAPTURES = "host string, source string, path string, collected_at timestamp, content string"


def test_whois_lines_may_end_in_crlf(spark):
    text = "Registrar: Example Inc.\r\nName Server: ns1.example\r\nDNSSEC: unsigned"
    got = whois_summary(spark.createDataFrame([("h", "whois", "a.example", None, text)], CAPTURES)).collect()
    assert [(r.field, r.value) for r in sorted(got, key=lambda r: r.line_no)] == [
        ("Registrar", "Example Inc."), ("Name Server", "ns1.example"), ("DNSSEC", "unsigned")]


def test_empty_ssh_target_has_defaults(spark):
    rows = [("h", "ssh_host", f"/root/.ssh/hosts/{n}", None, c) for n, c in (("empty", ""), ("unread", None))]
    got = {r.name: r for r in read_ssh_hosts(spark.createDataFrame(rows, CAPTURES)).collect()}
    assert set(got) == {"empty", "unread"}
    assert all((r.alias, r.hostname, r.port, r.user_name, r.options) == (n, None, 22, "root", {}) for n, r in got.items())


def test_times_and_days_do_not_depend_on_the_session_zone(spark):
    def digest():
        lines = spark.read.parquet(os.path.join(data_root("odd"), "log_lines.parquet"))
        entries = ingest_entries(lines)
        days = log_volume_daily(entries).select(F.col("day").cast("string"), "host", "source").collect()
        return entries.agg(F.sum(F.unix_micros("ts").cast("decimal(38,0)"))).first()[0], sorted(map(str, days))
    expected = digest()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert digest() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
