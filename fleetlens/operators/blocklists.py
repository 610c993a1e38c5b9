"""What firewall rules cover: addresses, networks and ranges, IPv4 and IPv6.

Addresses meet rules by digit prefixes (see ``functions.addresses``), so the work
grows with the addresses that are covered, not with addresses times rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.addresses import address_digits, address_range, with_prefixes


def read_rules(rules: DataFrame) -> DataFrame:
    """Distinct rows (host, rule) with ``first`` and ``last``, the ends of the rule's
    addresses, which are null for a text that is no address, network or range."""
    ranges = rules.select("host", "rule").distinct().withColumn("_range", address_range(F.col("rule")))
    return ranges.select("host", "rule", "_range.first", "_range.last")


def covering_rules(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``points`` (host, digits and others) for each rule of the host that
    covers ``digits``, with its ``rule``, ``first`` and ``last``.

    Prefixes of one rule don't overlap, so a point meets a rule once.
    """
    prefixes = with_prefixes(rules.filter(F.col("first").isNotNull()))
    lengths = F.sequence(F.lit(1), F.length("digits"))
    own = points.withColumn("prefix", F.explode(F.transform(lengths, lambda n: F.left(F.col("digits"), n))))
    return own.join(prefixes, ["host", "prefix"]).drop("prefix")


def _width(first: Column, last: Column) -> Column:
    """How many addresses lie between two, as (high, low) 64 bits, which compare in order."""
    def half(digits: Column, low: bool) -> Column:
        part = F.lpad(F.substring(digits, 2, 32), 32, "0")
        return F.conv(F.right(part, F.lit(16)) if low else F.left(part, F.lit(16)), 16, 10).cast("decimal(20,0)")
    low, high = half(last, True) - half(first, True), half(last, False) - half(first, False)
    borrow = low < 0
    return F.struct((high - borrow.cast("int")).alias("high"),
                    F.when(borrow, low + F.lit(str(1 << 64)).cast("decimal(20,0)")).otherwise(low).alias("low"))


def covered_attackers(failures: DataFrame, rules: DataFrame) -> DataFrame:
    """Each address that failed passwords on a host and a rule there covers, with its
    number of failures and the ``rules`` as written.

    ``failures`` are failed passwords with an ``address``; ``rules`` come from
    :func:`read_rules`.  Failures are counted first, so a busy address is one row.
    Spellings of one IPv6 address count as one.
    """
    known = _attackers(failures)
    return (covering_rules(known, rules).groupBy("host", "address", "failures")
            .agg(F.array_sort(F.collect_list("rule")).alias("rules")))


def _attackers(failures: DataFrame) -> DataFrame:
    return (failures.filter(F.col("address").isNotNull()).groupBy("host", "address").agg(F.count("*").alias("n"))
            .withColumn("digits", address_digits(F.col("address"))).filter(F.col("digits").isNotNull())
            .groupBy("host", "digits").agg(F.min("address").alias("address"), F.sum("n").alias("failures")))


def containing_rules(rules: DataFrame) -> DataFrame:
    """For each rule that lies in others of its host, ``inside``: the one with most
    addresses, ties by text.  Of rules for the same addresses, the smallest text
    contains the others."""
    outer = rules.select("host", F.col("rule").alias("_rule"), F.col("last").alias("_last"), F.col("first").alias("digits"))
    pairs = covering_rules(outer.filter(F.col("digits").isNotNull()), rules)
    same = (F.col("first") == F.col("digits")) & (F.col("last") == F.col("_last"))
    contained = pairs.filter((F.col("last") >= F.col("_last")) & (~same | (F.col("rule") < F.col("_rule"))))
    return (contained.withColumn("_width", _width(F.col("first"), F.col("last")))
            .groupBy("host", "_rule", "_width").agg(F.min("rule").alias("rule"))
            .groupBy("host", F.col("_rule").alias("rule")).agg(F.max_by("rule", "_width").alias("inside")))


def blocklist_coverage(failures: DataFrame, rules: DataFrame) -> DataFrame:
    """Attackers and failures under each rule of a host, and the rule that makes it needless."""
    counts = (covering_rules(_attackers(failures), rules).groupBy("host", "rule")
              .agg(F.count("*").alias("attackers"), F.sum("failures").alias("failures")))
    return (rules.filter(F.col("first").isNotNull()).select("host", "rule")
            .join(counts, ["host", "rule"], "left").join(containing_rules(rules), ["host", "rule"], "left")
            .select("host", "rule", F.coalesce("attackers", F.lit(0)).cast("bigint").alias("attackers"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), "inside"))
