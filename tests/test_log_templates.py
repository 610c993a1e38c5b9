"""Log templates against a word-by-word form, on collected and on made-up messages."""

import datetime as dt
import re
from collections import defaultdict

import pytest

from conftest import data_root
from fleetlens.operators.templates import log_templates
from fleetlens.plans import logs


def by_hand(entries, width):
    rows = [(r, [("#" if re.search("[0-9]", w) else w) for w in re.split("[ \t]+", r.message or "") if w])
            for r in entries if r.parsed]
    rows = [(r, words) for r, words in rows if words]
    for place in range(max((len(words) for _, words in rows), default=0)):
        following = defaultdict(set)
        group = lambda r, words: (r.tag, len(words), tuple(words[:place]))
        for r, words in rows:
            if place < len(words):
                following[group(r, words)].add(words[place])
        crowded = {g for g, found in following.items() if len(found) > width}
        for r, words in rows:
            if place < len(words) and group(r, words) in crowded:
                words[place] = "*"
    found = defaultdict(list)
    for r, words in rows:
        found[r.tag, " ".join(words)].append(r)
    return {key: (len(rs), len({r.host for r in rs}), min(r.ts for r in rs), max(r.ts for r in rs))
            for key, rs in found.items()}


def check(entries, width):
    got = log_templates(entries, width).collect()
    found = {(r.tag, r.template): (r.entries, r.hosts, r.first_seen, r.last_seen) for r in got}
    assert found == by_hand(entries.collect(), width) and len(found) == len(got)
    return found


@pytest.mark.parametrize("folder, width", [("odd", 20), ("odd", 1), ("sf0.01", 3)])
def test_templates_of_collected_logs(spark, folder, width):
    found = check(logs.entries(spark, data_root(folder)), width)
    assert width == 20 or any("*" in template.split(" ") for _, template in found)


def test_templates_of_made_up_messages(spark):
    start = dt.datetime(2025, 11, 5)
    messages = ["got  apple from 7", "got pear\tfrom 8", "got plum from 9", "lost plum from x", "lost plum from *",
                "got * from 1", "a b", "a c", "d e", "f g", "", " \t", None, "7", "x77 "]
    rows = [(f"h{i % 3}", tag, m, start + dt.timedelta(hours=i), True)
            for tag in ("t", None) for i, m in enumerate(messages)] + [("h9", "t", "unread", None, False)]
    schema = "host string, tag string, message string, ts timestamp, parsed boolean"
    found = check(spark.createDataFrame(rows, schema), 2)
    assert found["t", "got * from #"][0] == 4 and found[None, "lost plum from *"][0] == 1
    assert found["t", "* *"][0] == 4
    assert log_templates(spark.createDataFrame([], schema)).count() == 0
