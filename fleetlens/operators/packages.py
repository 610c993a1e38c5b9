"""Package searches and drift over the ``read_packages`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.versions import version_key


def search_packages(packages: DataFrame, pattern: str = "amber",
                    installed: bool = True) -> DataFrame:
    """Installed packages by name, or all packages by name or description.

    The pattern is a case-insensitive regular expression; ``rank`` orders
    each host's result by name.
    """
    rx = F.lit(f"(?i){pattern}")
    if installed:
        hit = F.col("installed") & F.regexp_like("name", rx)
    else:
        hit = F.regexp_like("name", rx) | F.coalesce(F.regexp_like("description", rx), F.lit(False))
    w = Window.partitionBy("host").orderBy("name")
    return (packages.filter(hit)
            .select("host", "name", "version", "description",
                    F.row_number().over(w).cast("bigint").alias("rank")))


def upgradable_packages(packages: DataFrame) -> DataFrame:
    """Installed packages whose upgrade candidate differs from the version."""
    return (packages.filter(F.col("installed") & F.col("candidate").isNotNull()
                            & ~F.col("candidate").eqNullSafe(F.col("version")))
            .select("host", "name", "version", "candidate"))


def package_version_spread(packages: DataFrame) -> DataFrame:
    """Installed packages found at two or more versions across the fleet."""
    return (packages.filter(F.col("installed"))
            .groupBy("backend", "name")
            .agg(F.array_sort(F.collect_set("version")).alias("versions"),
                 F.count_distinct("host").alias("hosts"))
            .filter(F.size("versions") >= 2))


def _standing(key: Column, other: Column) -> Column:
    return F.when(key < other, "older").when(key > other, "newer").when(key == other, "equal")


def package_lag(packages: DataFrame) -> DataFrame:
    """Installed packages against their upgrade candidate and against the newest
    version in the fleet, by version order.

    ``newest`` is over all hosts with the same backend and package name; of texts that
    stand for the same version it is the smallest.  Versions are first reduced to one
    row each per package, combined map-side, so a package that every host has is no
    hot spot.
    """
    known = (packages.filter(F.col("installed") & F.col("version").isNotNull())
             .withColumn("_key", version_key(F.col("backend"), F.col("version"))))
    newest = (known.groupBy("backend", "name", "_key").agg(F.min("version").alias("version"))
              .groupBy("backend", "name").agg(F.max_by("version", "_key").alias("newest"), F.max("_key").alias("_top")))
    return (known.join(newest, ["backend", "name"])
            .select("host", "backend", "name", "version", "candidate",
                    _standing(F.col("_key"), version_key(F.col("backend"), F.col("candidate"))).alias("to_candidate"),
                    "newest", _standing(F.col("_key"), F.col("_top")).alias("to_newest")))
