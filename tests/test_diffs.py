"""Differences between files, with contents made up for these tests."""

import os
import random

from fleetlens.operators.diffs import config_diff
from fleetlens.plans import files

SCHEMA = "host string, source string, path string, content string"


def _longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def _sides(diff):
    return [x[1:] for x in diff if x[0] != "+"], [x[1:] for x in diff if x[0] != "-"]


def test_diffs_rebuild_both_files_and_keep_most_lines(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for p in range(60):
        standard = [rng.choice("abc-+ ") for _ in range(rng.randint(0, 12))]
        own = [x for x in standard if rng.random() < 0.7] if p % 2 else [rng.choice("abc-+ ") for _ in range(rng.randint(0, 12))]
        rows += [(f"h{i}", "text", f"/p{p}", "".join(x + "\n" for x in standard)) for i in range(2)]
        rows.append(("x", "text", f"/p{p}", "".join(x + "\r\n" for x in own)))
        if own != standard:
            expected["x", f"/p{p}"] = (standard, own, 2)
    got = {(r.host, r.path): r for r in config_diff(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got.keys() == expected.keys()
    for key, (standard, own, hosts) in expected.items():
        r = got[key]
        assert _sides(r.diff) == (standard, own) and r.standard_hosts == hosts
        kept = _longest_common(standard, own)
        assert (r.removed, r.added) == (len(standard) - kept, len(own) - kept)


def test_the_standard_is_the_most_common_version(spark):
    rows = [("a", "text", "/f", "1\n2"), ("a", "text", "/f", "1\n2"), ("b", "text", "/f", "1\n2\n"), ("c", "text", "/f", "1\r\n3\r\n"),
            ("d", "text", "/f", ""), ("e", "text", "/f", None), ("a", "text", "cmd:x", "1"), ("b", "text", "cmd:x", "2"),
            ("a", "text", "/tie", "b"), ("b", "text", "/tie", "a\n"), ("a", "text", "/blank", "\n"), ("b", "text", "/blank", "")]
    got = {(r.host, r.path): (r.standard_hosts, r.diff) for r in config_diff(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {k: v for k, v in got.items() if k[0] != "c"} == {
        ("d", "/f"): (2, ["-1", "-2"]), ("a", "/tie"): (1, ["-a", "+b"]), ("a", "/blank"): (1, ["+"])}
    assert sorted(got["c", "/f"][1]) == [" 1", "+3", "-2"]


def test_collected_files(spark):
    rows = files.config_diff(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert rows.count() > 0 and rows.filter("removed + added = 0").count() == 0
