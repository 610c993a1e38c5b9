"""Permission drift by hand, on files and accounts made up for this test."""

import datetime as dt

from fleetlens.operators.files import permission_drift

NOW = dt.datetime(2025, 11, 20, tzinfo=dt.timezone.utc)


def test_every_rule_and_a_shared_home(spark):
    rows = [("/root/.ssh", "dir", "755", "root"), ("/root/.ssh/id", "file", "0600", "bob"), ("/root/x.ssh/id", "file", "644", "bob"),
            ("/etc/opendkim/keys/a.example", "dir", "700", "root"), ("/etc/opendkim/keys/a.example.deleted.1/k", "file", "644", "x"),
            ("/srv/backup/both", "dir", "755", "root"), ("/srv/backup/both/data", "dir", "777", "zoe"),
            ("/srv/backup/eve", "dir", "750", "eve"), ("/srv/backup/eve/data", "dir", "700", "eve")]
    files = spark.createDataFrame([("h", p, k, 1, m, o, o, NOW, NOW) for p, k, m, o in rows + rows[:1]],
                                  "host string, path string, kind string, size bigint, mode string, owner string, "
                                  "group_name string, mtime timestamp, atime timestamp")
    accounts = spark.createDataFrame([("h", "zoe", "/srv/backup/both"), ("h", "ann", "/srv/backup/both"), ("h", "eve", "/srv/backup/eve")],
                                     "host string, name string, home string")
    got = sorted((r.path, r.rule, r.expected_mode, r.expected_owner, r.owner) for r in permission_drift(files, accounts).collect())
    assert got == [("/etc/opendkim/keys/a.example", "dkim", "700", "opendkim", "root"), ("/root/.ssh", "ssh", "700", None, "root"),
                   ("/srv/backup/both/data", "chroot_data", None, "ann", "zoe"), ("/srv/backup/eve", "chroot_home", "755", "root", "eve")]
