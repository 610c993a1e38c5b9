"""Jobs over the file catalogue and collected text files.

``options`` of a job are the parameters of the operator of the same name, such
as a pattern, a path or a number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import diffs
from fleetlens.operators import files as ops
from fleetlens.operators import inventory as inv
from fleetlens.operators import network as net
from fleetlens.sources import dkim, firewall, ssh, whois
from fleetlens.sources.accounts import read_accounts
from fleetlens.sources.captures import scan_lines as scan
from fleetlens.tables import (ADMIN_COMMANDS, CAPTURES, DNS_RECORDS, FILE_STATS, MACHINES,
                              read_table)


def _f(spark, root):
    return read_table(spark, root, FILE_STATS)


def _c(spark, root):
    return read_table(spark, root, CAPTURES)


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    return scan(_c(spark, root))


def scan_files(spark: SparkSession, root: str, tree: str = "/srv") -> DataFrame:
    return ops.scan_files(_f(spark, root), tree)


def find_files(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.find_files(_f(spark, root), **options)


def stale_files(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.stale_files(_f(spark, root), **options)


def list_directory(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.list_directory(_f(spark, root), **options)


def list_vhosts(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.list_vhosts(_f(spark, root), **options)


def permission_drift(spark: SparkSession, root: str) -> DataFrame:
    return ops.permission_drift(_f(spark, root), read_accounts(_c(spark, root)))


def resolve_vhost_paths(spark: SparkSession, root: str) -> DataFrame:
    return ops.resolve_vhost_paths(read_table(spark, root, ADMIN_COMMANDS), _f(spark, root))


def baseline_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ops.baseline_gaps(read_table(spark, root, MACHINES), _f(spark, root), _c(spark, root))


def sync_plan(spark: SparkSession, root: str,
              source_host: str = "gw-edge-00.fleet.example") -> DataFrame:
    caps = _c(spark, root)
    eligibility = inv.deploy_eligibility(read_table(spark, root, ADMIN_COMMANDS),
                                         ssh.read_ssh_hosts(caps),
                                         inv.host_classes(ssh.read_rosters(caps)))
    return ops.sync_plan(eligibility, _f(spark, root), read_table(spark, root, MACHINES), source_host)


def drop_noise(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.drop_noise(scan(_c(spark, root)), **options)


def grep_lines(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.grep_lines(scan(_c(spark, root)), **options)


def change_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.change_summary(scan(_c(spark, root), ["git_status"]))


def revision_drift(spark: SparkSession, root: str) -> DataFrame:
    caps = _c(spark, root)
    return ops.revision_drift(caps, scan(caps, ["git_revlist"]))


def dkim_status(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.dkim_status(_f(spark, root), **options)


def blocked_addresses(spark: SparkSession, root: str) -> DataFrame:
    return firewall.blocked_addresses(_c(spark, root))


def dropped_sources(spark: SparkSession, root: str) -> DataFrame:
    return firewall.dropped_sources(_c(spark, root))


def whois_summary(spark: SparkSession, root: str) -> DataFrame:
    return whois.whois_summary(_c(spark, root))


def dkim_records(spark: SparkSession, root: str) -> DataFrame:
    return dkim.dkim_records(_c(spark, root))


def domain_mail_routes(spark: SparkSession, root: str) -> DataFrame:
    return net.domain_mail_routes(ops.list_vhosts(_f(spark, root)),
                                  read_table(spark, root, DNS_RECORDS))


def dkim_publication_check(spark: SparkSession, root: str) -> DataFrame:
    return net.dkim_publication_check(dkim.dkim_records(_c(spark, root)),
                                      read_table(spark, root, DNS_RECORDS))


def dkim_key_age(spark: SparkSession, root: str, **options) -> DataFrame:
    return ops.dkim_key_age(_f(spark, root), **options)


def config_diff(spark: SparkSession, root: str) -> DataFrame:
    return diffs.config_diff(read_table(spark, root, CAPTURES))
