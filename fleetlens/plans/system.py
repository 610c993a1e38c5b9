"""Jobs over machine snapshots, processes, services, accounts and packages.

``options`` of a job are the parameters of the operator of the same name, such
as a pattern, a path or a number of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import accounts as acct
from fleetlens.operators import logins as login_ops
from fleetlens.operators import packages as pkg
from fleetlens.operators import services as svc
from fleetlens.operators import system as ops
from fleetlens.sources import accounts as acct_src
from fleetlens.sources import packages as pkg_src
from fleetlens.sources import services as svc_src
from fleetlens.plans import logs as log_jobs
from fleetlens.tables import CAPTURES, LOGIN_HISTORY, MACHINES, PROCESSES, read_table

END_OF_PERIOD = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def _m(spark, root):
    return read_table(spark, root, MACHINES)


def _p(spark, root):
    return read_table(spark, root, PROCESSES)


def _c(spark, root):
    return read_table(spark, root, CAPTURES)


def search_processes(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.search_processes(_p(spark, root), **options)


def top_cpu_processes(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.top_cpu_processes(_p(spark, root), **options)


def memory_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ops.memory_ranking(_p(spark, root))


def listening_sockets(spark: SparkSession, root: str) -> DataFrame:
    return ops.listening_sockets(_m(spark, root))


def resource_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.resource_summary(_m(spark, root))


def classify_platforms(spark: SparkSession, root: str) -> DataFrame:
    return ops.classify_platforms(_m(spark, root))


def short_host_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.short_host_ids(_m(spark, root))


def exposed_services(spark: SparkSession, root: str) -> DataFrame:
    return ops.exposed_services(_m(spark, root))


def process_trees(spark: SparkSession, root: str) -> DataFrame:
    return ops.process_trees(_m(spark, root), _p(spark, root))


def health_report(spark: SparkSession, root: str, as_of=END_OF_PERIOD,
                  ingested: str | None = None) -> DataFrame:
    """Per host: uptime, load, memory, root disk, five busiest processes,
    listening sockets and failed logins in the hour before ``as_of``.

    Each part is reduced to one row per host before the joins, so the joins
    are between tables the size of the fleet.  ``ingested`` is as in the log jobs.
    """
    machines = _m(spark, root)
    top5 = (ops.top_cpu_processes(_p(spark, root), k=5)
            .groupBy("host")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "cmd"))),
                             lambda s: s["cmd"]).alias("top5")))
    listening = ops.listening_sockets(machines).select("host", F.col("listen_count").alias("listening"))
    failed = log_jobs.failed_login_counts(spark, root, as_of, "1 hour", ingested) \
        .withColumnRenamed("failed", "failed_logins")
    base = machines.select("host", "uptime_s", "load1", "mem_total_kb", "mem_used_kb",
                           ops.root_used_pct(F.col("filesystems")).alias("root_used_pct"))
    return (base.join(top5, ["host"], "left").join(listening, ["host"], "left")
            .join(failed, ["host"], "left")
            .select("host", "uptime_s", "load1", "mem_total_kb", "mem_used_kb", "root_used_pct",
                    F.coalesce("top5", F.array().cast("array<string>")).alias("top5"),
                    "listening", "failed_logins"))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acct_src.read_accounts(_c(spark, root))


def read_groups(spark: SparkSession, root: str) -> DataFrame:
    return acct_src.read_groups(_c(spark, root))


def human_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acct.human_accounts(acct_src.read_accounts(_c(spark, root)))


def search_accounts(spark: SparkSession, root: str, **options) -> DataFrame:
    return acct.search_accounts(acct_src.read_accounts(_c(spark, root)), **options)


def privileged_members(spark: SparkSession, root: str) -> DataFrame:
    caps = _c(spark, root)
    return acct.privileged_members(acct_src.read_groups(caps), acct_src.read_accounts(caps))


def uid_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return acct.uid_conflicts(acct_src.read_accounts(_c(spark, root)))


def stale_accounts(spark: SparkSession, root: str) -> DataFrame:
    return acct.stale_accounts(acct_src.read_accounts(_c(spark, root)),
                               read_table(spark, root, LOGIN_HISTORY))


def recent_logins(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return login_ops.recent_logins(read_table(spark, root, LOGIN_HISTORY), n)


def login_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return login_ops.login_concurrency(read_table(spark, root, LOGIN_HISTORY))


def read_services(spark: SparkSession, root: str) -> DataFrame:
    return svc_src.read_services(_c(spark, root))


def filter_services(spark: SparkSession, root: str, **options) -> DataFrame:
    return svc.filter_services(svc_src.read_services(_c(spark, root)), **options)


def service_failures(spark: SparkSession, root: str) -> DataFrame:
    return svc.service_failures(svc_src.read_services(_c(spark, root)), _m(spark, root))


def read_packages(spark: SparkSession, root: str) -> DataFrame:
    return pkg_src.read_packages(_c(spark, root))


def search_packages(spark: SparkSession, root: str, **options) -> DataFrame:
    return pkg.search_packages(pkg_src.read_packages(_c(spark, root)), **options)


def upgradable_packages(spark: SparkSession, root: str) -> DataFrame:
    return pkg.upgradable_packages(pkg_src.read_packages(_c(spark, root)))


def package_version_spread(spark: SparkSession, root: str) -> DataFrame:
    return pkg.package_version_spread(pkg_src.read_packages(_c(spark, root)))


def package_lag(spark: SparkSession, root: str) -> DataFrame:
    return pkg.package_lag(pkg_src.read_packages(_c(spark, root)))
