"""Jobs over saved SSH targets, rosters, keys and connectivity probes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import inventory as ops
from fleetlens.plans.common import materialize, write_fresh
from fleetlens.sources import sinks, ssh
from fleetlens.sources.captures import scan_lines
from fleetlens.tables import ADMIN_COMMANDS, CAPTURES, PROBE_RESULTS, read_table


def _captures(spark, root):
    return read_table(spark, root, CAPTURES)


def targets(spark: SparkSession, root: str) -> DataFrame:
    return ssh.read_ssh_hosts(_captures(spark, root))


def read_ssh_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Parse every target file, write the table per host, and record files
    whose Port is not a number."""
    caps = _captures(spark, root)
    table = materialize(spark, ssh.read_ssh_hosts(caps), "read_ssh_hosts", "targets", ["host"])
    write_fresh(spark, ssh.non_numeric_ports(caps), "read_ssh_hosts", "bad_ports")
    return table.select(*ssh.TARGET_COLUMNS)


def read_rosters(spark: SparkSession, root: str) -> DataFrame:
    return ssh.read_rosters(_captures(spark, root))


def key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ssh.key_inventory(_captures(spark, root))


def host_classes(spark: SparkSession, root: str) -> DataFrame:
    return ops.host_classes(ssh.read_rosters(_captures(spark, root)))


def host_inventory(spark: SparkSession, root: str) -> DataFrame:
    caps = _captures(spark, root)
    return ops.host_inventory(ssh.read_ssh_hosts(caps), ops.host_classes(ssh.read_rosters(caps)))


def deploy_eligibility(spark: SparkSession, root: str) -> DataFrame:
    caps = _captures(spark, root)
    return ops.deploy_eligibility(read_table(spark, root, ADMIN_COMMANDS),
                                  ssh.read_ssh_hosts(caps),
                                  ops.host_classes(ssh.read_rosters(caps)))


def _classified(spark, root):
    caps = _captures(spark, root)
    return ops.classify_probes(ssh.read_ssh_hosts(caps), read_table(spark, root, PROBE_RESULTS),
                               ssh.read_rosters(caps))


def classify_probes(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root)


def prune_failed_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Write the pruned inventory as a new table and list removed files."""
    caps = _captures(spark, root)
    classified = materialize(spark, _classified(spark, root), "prune_failed_hosts", "status")
    write_fresh(spark, ops.removed_target_files(classified), "prune_failed_hosts", "removed")
    pruned = ops.prune_failed_hosts(ssh.read_ssh_hosts(caps), classified)
    return materialize(spark, pruned, "prune_failed_hosts", "targets")


def probe_summary(spark: SparkSession, root: str) -> DataFrame:
    return ops.probe_summary(_classified(spark, root))


def connectivity_audit(spark: SparkSession, root: str) -> DataFrame:
    """The whole audit in one run: per-target status, per-host summary with
    the passed flag, and the list of target files a prune would remove.
    Nothing is removed; the three tables are written to fresh folders and
    the status table is returned."""
    status = materialize(spark, _classified(spark, root), "connectivity_audit", "status")
    write_fresh(spark, ops.probe_summary(status), "connectivity_audit", "summary")
    write_fresh(spark, ops.removed_target_files(status), "connectivity_audit", "to_remove")
    return status


def host_config_values(spark: SparkSession, root: str) -> DataFrame:
    return ops.host_config_values(scan_lines(_captures(spark, root), ["ssh_host"]))


def ssh_target_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return ops.ssh_target_conflicts(targets(spark, root))


def shared_keys(spark: SparkSession, root: str) -> DataFrame:
    caps = _captures(spark, root)
    keys = (ssh.key_inventory(caps).select("host", "key_type", "fingerprint")
            .unionByName(ssh.authorized_keys(caps).select("host", "key_type", "fingerprint")))
    return ops.shared_keys(keys)


def export_host_configs(spark: SparkSession, root: str) -> DataFrame:
    """Write every saved target back as host files, one folder per host."""
    exported = sinks.export_host_configs(targets(spark, root))
    path = write_fresh(spark, exported.select(*sinks.CAPTURE_COLUMNS), "export_host_configs",
                       "captures", ["host"])
    return spark.read.parquet(path).select("host", "source", "path", "content")
