"""Account audits over ``read_accounts`` and ``read_groups`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# UID range of people's accounts; 9999 is excluded as the code it audits does.
HUMAN_UID_MIN = 1000
HUMAN_UID_MAX = 9998
ADMIN_GROUPS = ["sudo", "wheel", "admin"]


def human_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with a UID from 1000 to 9998."""
    return (accounts.filter(F.col("uid").between(HUMAN_UID_MIN, HUMAN_UID_MAX))
            .select("host", "name", "uid", "gecos", "home", "shell"))


def search_accounts(accounts: DataFrame, pattern: str = "an") -> DataFrame:
    """People's accounts whose passwd line has ``pattern`` right before ',' or ':'."""
    rx = F.lit(f"(?:{pattern})[,:]")
    return (accounts.filter(F.col("uid").between(HUMAN_UID_MIN, HUMAN_UID_MAX)
                            & F.regexp_like("line", rx))
            .select("host", "name", "uid", "line"))


def privileged_members(groups: DataFrame, accounts: DataFrame) -> DataFrame:
    """Members of the sudo, wheel and admin groups, and whether each has an
    account on the same host."""
    members = (groups.filter(F.col("name").isin(ADMIN_GROUPS))
               .select("host", F.col("name").alias("group_name"),
                       F.explode("members").alias("member"))
               .distinct())
    known = accounts.select("host", F.col("name").alias("member"), F.lit(True).alias("_acct"))
    return (members.join(known, ["host", "member"], "left")
            .select("host", "group_name", "member",
                    F.coalesce("_acct", F.lit(False)).alias("has_account")))


def uid_conflicts(accounts: DataFrame) -> DataFrame:
    """Account names with more than one UID across the fleet."""
    return (accounts.filter(F.col("uid").isNotNull())
            .groupBy("name")
            .agg(F.array_sort(F.collect_set("uid")).alias("uids"),
                 F.count_distinct("host").alias("hosts"))
            .filter(F.size("uids") >= 2))


def stale_accounts(accounts: DataFrame, logins: DataFrame) -> DataFrame:
    """People's accounts without any recorded login on their host."""
    seen = logins.select("host", F.col("user_name").alias("name")).distinct()
    return (human_accounts(accounts).join(seen, ["host", "name"], "left_anti")
            .select("host", "name", "uid", "shell"))
