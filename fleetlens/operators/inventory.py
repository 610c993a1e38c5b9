"""Saved SSH target inventory: classes, deploy gates, probes and conflicts.

Inputs are the tables of :mod:`fleetlens.sources.ssh` and recorded
``probe_results`` / ``admin_commands``.  Every key includes ``host`` (the
admin machine the target is saved on).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import base_name, token
from fleetlens.session import checkpoint_root

DEFAULT_CLASS = "3.0"
GIT_PROVIDER = "github.com"
# Client output that counts as a successful connection to an ephemeral or
# git provider target.
SUCCESS_PHRASES = ["successfully authenticated", "Hi", "Permission denied (publickey)"]


def host_classes(rosters: DataFrame) -> DataFrame:
    """Per (host, name) the class of the first roster line naming it."""
    first = (rosters.filter(F.col("kind") == "class")
             .groupBy("host", "name")
             .agg(F.min_by(F.struct("line_no", "host_class"), F.col("line_no")).alias("_r")))
    return first.select("host", "name",
                        F.coalesce(F.col("_r.host_class"), F.lit(DEFAULT_CLASS)).alias("host_class"),
                        F.col("_r.line_no").alias("line_no"))


def host_inventory(targets: DataFrame, classes: DataFrame) -> DataFrame:
    """Targets with their deployment class, matched on the file name."""
    return (targets.join(classes.select("host", "name", "host_class"), ["host", "name"], "left")
            .select("host", "name", "alias", "hostname", "port", "user_name", "identity_file",
                    F.coalesce("host_class", F.lit(DEFAULT_CLASS)).alias("host_class")))


def commands_of(commands: DataFrame, names: Sequence[str]) -> DataFrame:
    """Recorded admin commands of the given kinds, copies counted once."""
    return commands.filter(F.col("command").isin(list(names))).dropDuplicates(["host", "seq"])


def deploy_eligibility(commands: DataFrame, targets: DataFrame, classes: DataFrame) -> DataFrame:
    """Verdict per recorded sync request: refused, unknown_host or allowed.

    Refused when the class's major number (text before the first dot) is
    all digits and at least 4; a request naming no saved alias only warns.
    """
    req = commands_of(commands, ["sync"]).select(
        "host", "seq", F.trim(F.get(F.col("args"), 0)).alias("target"))
    cls = classes.select("host", F.col("name").alias("target"), "host_class")
    aliases = targets.select("host", F.col("alias").alias("target")).distinct() \
        .withColumn("_known", F.lit(True))
    df = (req.join(cls, ["host", "target"], "left")
          .join(aliases, ["host", "target"], "left")
          .withColumn("host_class", F.coalesce("host_class", F.lit(DEFAULT_CLASS))))
    major = F.substring_index("host_class", ".", 1)
    refused = F.regexp_like(major, F.lit(r"^[0-9]+\z")) & (major.try_cast("decimal(38,0)") >= 4)
    verdict = (F.when(refused, "refused")
               .when(F.col("_known").isNull(), "unknown_host")
               .otherwise("allowed"))
    return df.select("host", "seq", "target", "host_class", verdict.alias("verdict"))


def latest_probes(probes: DataFrame) -> DataFrame:
    """The latest probe per (host, name); ties by larger exit code, then output."""
    order = F.struct("probed_at", "exit_code", "output")
    return (probes.groupBy("host", "name")
            .agg(F.max_by(F.struct("probed_at", "exit_code", "output"), order).alias("_p"))
            .select("host", "name", "_p.*"))


def classify_probes(targets: DataFrame, probes: DataFrame, rosters: DataFrame) -> DataFrame:
    """Kind and status of each saved target from its latest probe.

    Ephemeral and git provider targets succeed on known client output;
    regular targets on exit status 0.  Failure is OFFLINE for ephemeral
    targets and FAILED otherwise; a target never probed is UNTESTED.
    """
    eph = (rosters.filter(F.col("kind") == "ephemeral")
           .select("host", F.col("name").alias("alias")).distinct()
           .withColumn("_eph", F.lit(True)))
    df = (targets.filter(F.col("name") != "config")
          .join(latest_probes(probes), ["host", "name"], "left")
          .join(eph, ["host", "alias"], "left"))
    kind = (F.when(F.col("_eph").isNotNull(), "ephemeral")
            .when(F.col("alias") == GIT_PROVIDER, "git_provider")
            .otherwise("regular"))
    said_ok = F.lit(False)
    for phrase in SUCCESS_PHRASES:
        said_ok = said_ok | F.coalesce(F.col("output").contains(phrase), F.lit(False))
    status = (F.when(F.col("probed_at").isNull(), "UNTESTED")
              .when(F.col("kind") == "regular",
                    F.when(F.col("exit_code") == 0, "OK").otherwise("FAILED"))
              .when(said_ok, "OK")
              .when(F.col("kind") == "ephemeral", "OFFLINE")
              .otherwise("FAILED"))
    return (df.withColumn("kind", kind).withColumn("status", status)
            .select("host", "name", "alias", "kind", "status", "exit_code", "probed_at"))


def prune_failed_hosts(targets: DataFrame, classified: DataFrame) -> DataFrame:
    """The target inventory without targets whose latest probe FAILED."""
    failed = classified.filter(F.col("status") == "FAILED").select("host", "name")
    return (targets.join(failed, ["host", "name"], "left_anti")
            .select("host", "name", "alias", "hostname", "port", "user_name", "identity_file"))


def removed_target_files(classified: DataFrame) -> DataFrame:
    """Files a prune would remove: host and path of each FAILED target."""
    return (classified.filter(F.col("status") == "FAILED")
            .select("host", "name", F.concat(F.lit("/root/.ssh/hosts/"), F.col("name")).alias("path")))


def probe_summary(classified: DataFrame) -> DataFrame:
    """Counts by outcome per admin machine, with failed and offline names."""
    st = F.col("status")

    def names(s):
        return F.array_sort(F.collect_list(F.when(st == s, F.col("name"))))

    return (classified.groupBy("host")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(st == "OK").cast("bigint").alias("successful"),
                 F.count_if((st == "OK") & F.col("kind").isin("ephemeral", "git_provider"))
                 .cast("bigint").alias("special"),
                 F.count_if(st == "OFFLINE").cast("bigint").alias("offline"),
                 F.count_if(st == "FAILED").cast("bigint").alias("failed"),
                 F.count_if(st == "UNTESTED").cast("bigint").alias("untested"),
                 names("FAILED").alias("failed_names"),
                 names("OFFLINE").alias("offline_names"))
            .withColumn("passed", F.col("failed") == 0))


def host_config_values(lines: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Second token of every line of the named target files (all by default).

    ``lines`` is ``scan_lines`` output; blank lines give a null value.
    """
    df = lines.filter(F.col("source") == "ssh_host").withColumn("name", base_name("path"))
    if names is not None:
        df = df.filter(F.col("name").isin(list(names)))
    return df.select("host", "name", "line_no", token("line", 2).alias("value"))


def ssh_target_conflicts(targets: DataFrame) -> DataFrame:
    """Aliases saved with different endpoints on different admin machines."""
    endpoint = F.concat(F.lower(F.coalesce("hostname", "alias")), F.lit(":"),
                        F.coalesce(F.col("port"), F.lit(22)).cast("string"))
    return (targets.filter(F.col("name") != "config")
            .groupBy("alias")
            .agg(F.array_sort(F.collect_set(endpoint)).alias("endpoints"),
                 F.count_distinct("host").alias("admins"))
            .filter(F.size("endpoints") >= 2))


def shared_keys(keys: DataFrame) -> DataFrame:
    """Fingerprints present on two or more hosts.

    ``keys`` has host, key_type and fingerprint (saved and authorized keys).
    """
    return (keys.filter(F.col("fingerprint").isNotNull())
            .groupBy("fingerprint")
            .agg(F.min(F.struct("host", "key_type"))["key_type"].alias("key_type"),
                 F.count_distinct("host").alias("hosts"),
                 F.array_sort(F.collect_set("host")).alias("host_list"))
            .filter(F.col("hosts") >= 2))


def access_reach(targets: DataFrame, machines: DataFrame) -> DataFrame:
    """Machines that can be reached from each host over saved SSH targets, with the
    smallest number of steps.

    A target leads to the machines whose host name, full or up to the first dot,
    is its name or hostname in any case.  All hosts are followed at once, one step
    at a time, until a step reaches nothing new.
    """
    checkpoint_root(targets.sparkSession)
    names = machines.select(F.col("host").alias("reached"), F.explode(F.array_distinct(F.array(
        F.lower("host"), F.lower(F.substring_index("host", ".", 1))))).alias("_name"))
    step = (targets.select("host", F.explode(F.array(F.lower("name"), F.lower("hostname"))).alias("_name"))
            .join(names, ["_name"]).where("host != reached").select("host", "reached").distinct().checkpoint())
    onward = step.select(F.col("host").alias("_via"), F.col("reached").alias("_next"))
    level = step.withColumn("hops", F.lit(1).cast("bigint"))
    known, hops = level, 1
    while not level.isEmpty():
        hops += 1
        level = (level.join(onward, F.col("reached") == F.col("_via"))
                 .select("host", F.col("_next").alias("reached")).where("host != reached").distinct()
                 .join(known, ["host", "reached"], "left_anti")
                 .withColumn("hops", F.lit(hops).cast("bigint")).checkpoint())
        known = known.unionByName(level)
    return known
