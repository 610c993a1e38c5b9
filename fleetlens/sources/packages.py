"""One package table from dpkg, apk, pacman, brew and opkg listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.sources.accounts import _first_per_key
from fleetlens.sources.captures import clean_lines

LISTING_SOURCES = ["dpkg", "apk", "pacman", "brew", "opkg"]
DPKG_ROW = r"^[A-Za-z]{2}[ \t]+[^ \t]"
APK_ROW = r"^([^ \t]+)-([^ \t-]+-[^ \t-]+)(?:[ \t]+-[ \t]+(.*))?\z"
UPGRADABLE = r"^([^/ \t]+)/[^ \t]+[ \t]+([^ \t]+)[ \t]+[^ \t]+[ \t]+\[upgradable from: [^\]]*\]"


def read_upgrade_candidates(captures: DataFrame) -> DataFrame:
    """host, name, candidate from ``apt list --upgradable``; first line wins."""
    lines = clean_lines(captures, ["apt_upgradable"]).filter(
        F.regexp_like("line", F.lit(UPGRADABLE)))
    rows = lines.select("host", "path", "line_no",
                        F.regexp_extract("line", UPGRADABLE, 1).alias("name"),
                        F.regexp_extract("line", UPGRADABLE, 2).alias("candidate"))
    return _first_per_key(rows, ["host", "name"], ["candidate"])


def read_packages(captures: DataFrame) -> DataFrame:
    """host, backend, name, installed, version, candidate, description."""
    lines = clean_lines(captures, LISTING_SOURCES)
    t = tokens("line")
    src = F.col("source")
    is_dpkg = (src == "dpkg") & F.regexp_like("line", F.lit(DPKG_ROW))
    is_apk = (src == "apk") & F.regexp_like(F.coalesce(F.get(t, 0), F.lit("")), F.lit(r"-[^-]+-[^-]+\z")) \
        & F.regexp_like("line", F.lit(APK_ROW))
    is_pair = src.isin("pacman", "brew") & (F.size(t) >= 2)
    is_opkg = (src == "opkg") & (F.size(t) >= 3) & (F.get(t, 1) == "-")
    name = (F.when(is_dpkg, F.get(t, 1))
            .when(is_apk, F.regexp_extract("line", APK_ROW, 1))
            .when(is_pair | is_opkg, F.get(t, 0)))
    version = (F.when(is_dpkg, F.get(t, 2))
               .when(is_apk, F.regexp_extract("line", APK_ROW, 2))
               .when(is_pair, F.get(t, 1))
               .when(is_opkg, F.get(t, 2)))
    dpkg_desc = F.array_join(F.slice(t, F.lit(5), F.greatest(F.size(t), F.lit(0))), " ")
    description = (F.when(is_dpkg, F.when(F.size(t) >= 5, dpkg_desc))
                   .when(is_apk, F.nullif(F.regexp_extract("line", APK_ROW, 3), F.lit(""))))
    rows = lines.select(
        "host", "path", "line_no",
        F.when(is_dpkg, "apt").when(is_apk | is_pair | is_opkg, src).alias("backend"),
        name.alias("name"),
        F.when(is_dpkg, F.get(t, 0) == "ii").otherwise(F.lit(True)).alias("installed"),
        version.alias("version"), description.alias("description"))
    rows = rows.filter(F.col("backend").isNotNull() & F.col("name").isNotNull())
    first = _first_per_key(rows, ["host", "name"],
                           ["backend", "installed", "version", "description"])
    candidates = read_upgrade_candidates(captures)
    return (first.join(candidates, ["host", "name"], "left")
            .select("host", "backend", "name", "installed", "version",
                    "candidate", "description"))
