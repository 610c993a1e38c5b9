"""The line parser reads odd times as before, and its generated code is small enough to be compiled.

All log lines are made up for the tests.
"""

import datetime as dt
import re

from fleetlens.operators import logs as log_ops
from fleetlens.sources.logs import parse_lines
from test_units import LOG_LINES

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2025, 1, 1, 0, 30, tzinfo=UTC)

# Source, line and the UTC time that it tells, or null.
TIMES = [
    ("auth", "DEC 31 23:59:59 h sshd[7]: late", "2024-12-31 23:59:59"),
    ("auth", "Jan 1 00:00:00 h sshd[7]: now", "2025-01-01 00:00:00"),
    ("auth", "Feb 29 10:00:00 h sshd[7]: no such day in the year of arrival", None),
    ("auth", "Foo 1 10:00:00 h sshd[7]: no month", None),
    ("auth", "2025-01-01T01:00:00+01:00 h sshd[7]: offset", "2025-01-01 00:00:00"),
    ("web_access", "192.0.2.1 - - [01/Jan/2025:10:00:00 -0130] x", "2025-01-01 11:30:00"),
    ("web_access", "192.0.2.1 - - [30/Feb/2025:10:00:00 +0000] x", None),
    ("web_error", "2025/01/02 03:04:05 [error] 12#3: x", "2025-01-02 03:04:05"),
    ("php", "[02-jan-2025 03:04:05 UTC] PHP Warning", "2025-01-02 03:04:05"),
    ("journal", '{"__REALTIME_TIMESTAMP":"1735689600000000","MESSAGE":"x"}', "2025-01-01 00:00:00"),
    ("journal", "{", None),
    ("auth", "", None),
    ("auth", None, None),
]


def test_odd_times(spark):
    rows = [("a", source, "/log", i, ARRIVAL, line) for i, (source, line, _) in enumerate(TIMES)]
    found = parse_lines(spark.createDataFrame(rows, LOG_LINES)).selectExpr("seq", "string(ts) ts", "parsed").collect()
    assert {r.seq: (r.ts, r.parsed) for r in found} == {i: (t, t is not None) for i, (_, _, t) in enumerate(TIMES)}


def test_generated_code_is_compiled(spark):
    """The JVM interprets methods of over 8000 bytes, which is several times slower."""
    lines = parse_lines(spark.createDataFrame([], LOG_LINES))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for table in (lines, log_ops.new_log_messages(lines)):
            code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(
                table._jdf.queryExecution().executedPlan())
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
