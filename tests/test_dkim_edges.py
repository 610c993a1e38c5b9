"""DKIM jobs on hosts with empty tables and on key files with impossible dates, made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.files import dkim_key_age

NOW = dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc)


def test_archived_keys_with_impossible_dates_count(spark):
    folder = "/etc/opendkim/keys/example.com"
    names = ["mail.private", "mail.private.20259999-000000", "mail.private.20251101-120000"]
    files = spark.createDataFrame(
        [("m", f"{folder}/{n}", "file", 1, "600", "opendkim", "opendkim", NOW, NOW) for n in names],
        "host string, path string, kind string, size bigint, mode string, owner string, group_name string, "
        "mtime timestamp, atime timestamp")
    row = dkim_key_age(files).withColumn("at", F.unix_seconds("last_rotation")).first()
    assert row.rotations == 2 and row.at == dt.datetime(2025, 11, 1, 12, tzinfo=dt.timezone.utc).timestamp()
