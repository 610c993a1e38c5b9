"""Coverage of firewall rules, with rules and failures made up for these tests."""

import os

from fleetlens.operators.blocklists import blocklist_coverage, covered_attackers, read_rules
from fleetlens.plans import logs
from fleetlens.session import new_work_dir

RULES = ["10.0.0.0/8", "10.1.2.77/16", "10.1.0.0-10.1.255.255", "10.1.2.3", "2001:db8::/32", "2001:DB8:0::5", "::/0",
         "11.0.0.1", "0.0.0.0-255.255.255.255", "anywhere", "10.1.255.255-10.2.0.0"]


def test_rules_count_what_they_contain(spark):
    rules = read_rules(spark.createDataFrame([("h", r) for r in [*RULES, RULES[0]]] + [("g", "10.1.2.3")], "host string, rule string"))
    tries = [("h", "10.1.2.3")] * 3 + [("h", "10.9.9.9"), ("h", "2001:db8::5"), ("h", "2001:0db8:0:0::5"), ("h", None),
                                       ("h", "example"), ("g", "10.9.9.9")]
    failures = spark.createDataFrame(tries, "host string, address string")
    got = {(r.host, r.rule): tuple(r[2:]) for r in blocklist_coverage(failures, rules).collect()}
    everything = "0.0.0.0-255.255.255.255"
    assert got == {("h", "10.0.0.0/8"): (2, 4, everything), ("h", "10.1.2.77/16"): (1, 3, everything),
                   ("h", "10.1.0.0-10.1.255.255"): (1, 3, everything), ("h", "10.1.2.3"): (1, 3, everything),
                   ("h", "2001:db8::/32"): (1, 2, "::/0"), ("h", "2001:DB8:0::5"): (1, 2, "::/0"), ("h", "::/0"): (1, 2, None),
                   ("h", "11.0.0.1"): (0, 0, everything), ("h", everything): (2, 4, None),
                   ("h", "10.1.255.255-10.2.0.0"): (0, 0, everything), ("g", "10.1.2.3"): (0, 0, None)}
    named = {r.address: r.rules for r in covered_attackers(failures, rules).collect()}
    assert named["10.9.9.9"] == [everything, "10.0.0.0/8"] and len(named) == 3


def test_equal_rules_lie_in_the_smallest_text(spark):
    rules = read_rules(spark.createDataFrame([("h", r) for r in ("10.1.2.77/16", "10.1.0.0-10.1.255.255", "10.1.0.0/16", "10.1.0.9")],
                                             "host string, rule string"))
    none = spark.createDataFrame([], "host string, address string")
    assert {r.rule: r.inside for r in blocklist_coverage(none, rules).collect()} == {
        "10.1.0.0-10.1.255.255": None, "10.1.0.0/16": "10.1.0.0-10.1.255.255", "10.1.2.77/16": "10.1.0.0-10.1.255.255",
        "10.1.0.9": "10.1.0.0-10.1.255.255"}


def test_the_job_agrees_with_the_attackers_that_no_rule_names(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    paths = logs.write_blocklist_coverage(spark, root, new_work_dir(spark, "coverage"))
    coverage, attackers = (spark.read.parquet(paths[name]) for name in ("coverage", "attackers"))
    assert coverage.count() > 0 and attackers.count() > 0
    total = coverage.groupBy().sum("attackers").first()[0]
    assert total == sum(len(r.rules) for r in attackers.collect())
    unblocked = {(r.host, r.address) for r in logs.unblocked_attackers(spark, root).collect()}
    assert not unblocked & {(r.host, r.address) for r in attackers.collect()}
