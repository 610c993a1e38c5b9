"""Version order, package lag and login peaks against hand-worked results."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.versions import version_key
from fleetlens.operators.logins import login_concurrency
from fleetlens.operators.packages import package_lag

# Versions from oldest to newest; those in one tuple are equal in order.
ORDERS = {
    "apt": ["0.9~~", "0.9~~a", "0.9~", ("0.9", "0:0.9", "0.9-0", "0.09"), "0.9a", "0.9+b", "0.9.1", "0.10-1~bpo", "0.10-1",
            "0.10-1ubuntu9", "0.10-1ubuntu10", "0.10-1+deb12u1", ("1.0-2", "1.0-02"), "1.0-2-1", "20240101120000123456789",
            "1:0.1", "2:0.0"],
    "opkg": ["1.9-r1", "1.9-r2", "1.10"],
    "apk": ["1.2_alpha", "1.2_beta2-r9", "1.2_rc1-r0", "1.2_rc2", "1.2", "1.2-r0", "1.2-r10", "1.2_git20240101", "1.2_p1",
            "1.2a", "1.2b", "1.2.0", "1.2.01", "1.2.1", "1.2.9", "1.2.10", "1.9-r3", "1.10-r0"],
    "pacman": ["1.0alpha-1", "1.0b-1", "1.0rc-1", "1.0-1", "1.0-2", "1.0-10", "1.0.1-1", "1.9-1", "1.10-1", "1:0.1-1"],
    "brew": ["1.9", "1.9.1", "1.10", "2.0.0"],
}


@pytest.mark.parametrize("backend", ORDERS)
def test_keys_sort_as_the_package_system_does(spark, backend):
    order = {v: i for i, same in enumerate(ORDERS[backend]) for v in ([same] if isinstance(same, str) else same)}
    rows = spark.createDataFrame([(v,) for v in order], "version string")
    keys = {r[0]: r[1].encode() for r in rows.select("version", version_key(F.lit(backend), F.col("version"))).collect()}
    for a in order:
        for b in order:
            assert (keys[a] < keys[b], keys[a] == keys[b]) == (order[a] < order[b], order[a] == order[b]), (a, b)


def test_package_lag(spark):
    rows = [("a", "apt", "x", True, "1.9", "1.10"), ("b", "apt", "x", True, "0:1.10", None), ("c", "apt", "x", True, "1.10", "1.9"),
            ("d", "apk", "x", True, "1.2", "1.2"), ("e", "apt", "x", False, "9", None), ("f", "apt", "y", True, None, "1")]
    packages = spark.createDataFrame(rows, "host string, backend string, name string, installed boolean, version string, candidate string")
    got = {r.host: tuple(r[5:]) for r in package_lag(packages).collect()}
    assert got == {"a": ("older", "0:1.10", "older"), "b": (None, "0:1.10", "equal"), "c": ("newer", "0:1.10", "equal"),
                   "d": ("equal", "1.2", "equal")}


def test_login_peaks(spark):
    at = lambda hour: dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    rows = [("h", 1, at(1), "ann", at(3)), ("h", 2, at(3), "ann", at(4)), ("h", 3, at(2), "bob", None),
            ("h", 3, at(2), "bob", None), ("h", 4, at(50), "bob", at(60)), ("h", 5, at(60), "Bob", at(60)),
            ("h", 6, at(9), "eve", at(8)), ("g", 1, at(5), "eve", at(4)), ("g", 2, at(80), "ann", at(90)), ("g", 3, at(80), "ann", at(90))]
    logins = spark.createDataFrame(rows, "host string, seq bigint, login_at timestamp, user_name string, logout_at timestamp")
    got = login_concurrency(logins).select("host", "user_name", "sessions", "peak", F.unix_seconds("peak_at").alias("t")).collect()
    hours = {(r.host, r.user_name): (r.sessions, r.peak, (r.t - int(at(0).timestamp())) // 3600) for r in got}
    assert hours == {("h", "ann"): (2, 2, 3), ("h", "bob"): (2, 2, 50), ("h", "Bob"): (1, 1, 60), ("h", None): (5, 3, 3),
                     ("g", "ann"): (2, 2, 80), ("g", None): (2, 2, 80)}
