"""Accounts and groups from collected passwd and group files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.captures import clean_lines


def _first_per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Keep, per key, the row of the earliest (path, line_no).

    An aggregate rather than a window: ``min_by`` combines map-side.
    """
    row = F.struct(*cols)
    order = F.struct("path", "line_no")
    return (df.groupBy(*keys).agg(F.min_by(row, order).alias("_r"))
            .select(*keys, *[F.col("_r")[c].alias(c) for c in cols]))


def read_accounts(captures: DataFrame) -> DataFrame:
    """One row per (host, name) of the passwd files; the first line wins.

    Lines must have exactly seven colon-separated fields; uid and gid are
    null when not numeric.  ``line`` is the original line without CR.
    """
    lines = clean_lines(captures, ["passwd"])
    f = F.split("line", ":", -1)
    parsed = (lines.withColumn("_f", f).filter(F.size("_f") == 7)
              .select("host", "path", "line_no",
                      F.col("_f")[0].alias("name"),
                      F.col("_f")[2].try_cast("bigint").alias("uid"),
                      F.col("_f")[3].try_cast("bigint").alias("gid"),
                      F.col("_f")[4].alias("gecos"),
                      F.col("_f")[5].alias("home"),
                      F.col("_f")[6].alias("shell"), "line"))
    return _first_per_key(parsed, ["host", "name"],
                          ["uid", "gid", "gecos", "home", "shell", "line"])


def read_groups(captures: DataFrame) -> DataFrame:
    """One row per (host, group name) with its members in file order."""
    lines = clean_lines(captures, ["group"])
    f = F.split("line", ":", -1)
    parsed = (lines.withColumn("_f", f).filter(F.size("_f") == 4)
              .select("host", "path", "line_no",
                      F.col("_f")[0].alias("name"),
                      F.col("_f")[2].try_cast("bigint").alias("gid"),
                      F.filter(F.split(F.col("_f")[3], ",", -1), lambda m: m != "")
                      .alias("members")))
    return _first_per_key(parsed, ["host", "name"], ["gid", "members"])
