"""Firewall block lists from collected nftables and iptables output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import ipv4_sort_key, token
from fleetlens.sources.captures import scan_lines, unique_captures

NFT_ELEMENTS = r"elements = \{([^}]*)\}"


def blocked_addresses(captures: DataFrame) -> DataFrame:
    """Members of each host's nftables block set: host, address.

    The element list may span lines; members are trimmed, empty ones
    dropped, and an address listed twice counts once.
    """
    nft = unique_captures(captures, ["nft"]).filter(
        F.regexp_like("content", F.lit(NFT_ELEMENTS)))
    members = nft.select("host", F.explode(F.split(
        F.regexp_extract("content", NFT_ELEMENTS, 1), ",")).alias("m"))
    address = F.regexp_replace("m", r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return (members.select("host", address.alias("address"))
            .filter(F.col("address") != "").distinct())


def dropped_sources(captures: DataFrame) -> DataFrame:
    """Source addresses of iptables DROP rules, ranked per host by octets.

    Duplicates are kept; ties in address keep file order.
    """
    rules = (scan_lines(captures, ["iptables"])
             .filter(F.col("line").startswith("DROP"))
             .select("host", "line_no", token("line", 4).alias("address")))
    w = Window.partitionBy("host").orderBy(ipv4_sort_key("address").asc_nulls_first(),
                                           F.col("line_no"))
    return rules.select("host", "line_no", "address",
                        F.row_number().over(w).cast("bigint").alias("rank"))
