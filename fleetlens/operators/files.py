"""File catalogue queries over ``file_stats`` and collected text.

``file_stats`` has one row per file or directory (re-sent copies repeat a
row exactly), so each query first keeps one row per (host, path).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import base_name, glob_to_regex, is_blank, parent_dir, strip_cr
from fleetlens.operators.joins import pair_all

UTC = dt.timezone.utc
END_OF_PERIOD = dt.datetime(2025, 12, 1, tzinfo=UTC)
# Warnings bash prints when started without a terminal.
JOB_CONTROL_WARNINGS = ("bash: cannot set terminal process group",
                        "bash: no job control in this shell")
# Paths below /root every managed host must have.
BASELINE_PATHS = [".bash_profile", ".bashrc", ".myrc", ".ssh", ".ssh/authorized_keys",
                  ".ssh/config", ".ssh/hosts", ".ssh/hosts/.class", ".ssh/keys", ".ssh/mux"]
# The line that loads the shared shell configuration from ~/.bashrc.
LOAD_LINE = "[[ -f ~/.sh/_shrc ]] && source ~/.sh/_shrc"
DKIM_DIR = r"^/etc/opendkim/keys/([^/]+)(/.*)?\z"
SHELL_DIR = "/root/.sh/"


def unique_files(files: DataFrame, *columns: str) -> DataFrame:
    """One row per (host, path) with the given columns.

    Copies repeat the whole row, so a distinct over the columns a query
    needs removes them: only those columns are read from the scan, and the
    distinct is a hash aggregate that combines map-side, where keeping the
    first row of each key would sort.
    """
    return files.select("host", "path", *columns).distinct()


def scan_files(files: DataFrame, root: str = "/srv") -> DataFrame:
    """Regular files at any depth below ``root``: host, path, size, mtime."""
    prefix = root.rstrip("/") + "/"
    return (unique_files(files, "kind", "size", "mtime")
            .filter((F.col("kind") == "file") & F.col("path").startswith(prefix))
            .select("host", "path", "size", "mtime"))


def find_files(files: DataFrame, pattern: str = "index") -> DataFrame:
    """Regular files whose base name contains the glob ``pattern``, any case."""
    rx = F.lit("(?i)" + glob_to_regex(pattern))
    return (unique_files(files, "kind", "size", "mtime")
            .filter((F.col("kind") == "file") & F.regexp_like(base_name("path"), rx))
            .select("host", "path", "size", "mtime"))


def stale_files(files: DataFrame, seconds: int = 7776000, as_of=END_OF_PERIOD) -> DataFrame:
    """Paths whose access time plus ``seconds`` is before ``as_of``."""
    now = F.unix_seconds(F.lit(as_of))
    last = F.unix_seconds("atime")
    return (unique_files(files, "atime")
            .filter(F.col("atime").isNotNull() & (last + F.lit(seconds) < now))
            .select("host", "path", "atime", (now - last).alias("idle_s")))


def list_directory(files: DataFrame, path: str = "/root/.ssh", hidden: bool = False) -> DataFrame:
    """A directory's entries per host, directories first, then by name."""
    target = path.rstrip("/") or "/"
    df = (unique_files(files, "kind", "size").filter(parent_dir("path") == target)
          .withColumn("name", base_name("path")))
    if not hidden:
        df = df.filter(~F.col("name").startswith("."))
    w = Window.partitionBy("host").orderBy((F.col("kind") != "dir"), F.col("name"))
    display = F.when(F.col("kind") == "dir", F.concat("name", F.lit("/"))).otherwise(F.col("name"))
    return df.select("host", F.row_number().over(w).cast("bigint").alias("rank"), "name",
                     display.alias("display"), "kind", "size")


def list_vhosts(files: DataFrame, pattern: str | None = None) -> DataFrame:
    """Virtual host names: the directories directly under /srv."""
    vhost = F.split_part(F.col("path"), F.lit("/"), F.lit(3))
    df = (files.filter(F.col("path").startswith("/srv/"))
          .select("host", vhost.alias("vhost"))
          .filter((F.col("vhost") != "") & ~F.col("vhost").startswith(".")))
    if pattern is not None:
        df = df.filter(F.regexp_like("vhost", F.lit(pattern)))
    return df.distinct()


def _octal(c):
    return F.conv(c, 8, 10).try_cast("bigint")


def permission_drift(files: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paths whose mode or owner breaks the SSH, DKIM or chroot rules."""
    fs = unique_files(files, "kind", "mode", "owner")
    is_dir = F.col("kind") == "dir"
    ssh = (fs.filter(F.regexp_like("path", F.lit(r"(^|/)\.ssh(/|\z)")))
           .select("host", "path", F.lit("ssh").alias("rule"),
                   F.when(is_dir, "700").otherwise("600").alias("expected_mode"), "mode",
                   F.lit(None).cast("string").alias("expected_owner"), "owner"))
    dkim = (fs.filter(F.regexp_like("path", F.lit(DKIM_DIR)) & ~F.col("path").contains(".deleted."))
            .select("host", "path", F.lit("dkim").alias("rule"),
                    F.when(is_dir, "700").otherwise("600").alias("expected_mode"), "mode",
                    F.lit("opendkim").alias("expected_owner"), "owner"))
    # Of accounts that share a home, the first by name owns its data.
    chroot = (accounts.filter(F.col("home").startswith("/srv/backup/"))
              .groupBy("host", "home").agg(F.min("name").alias("name")))
    home = (fs.join(chroot.withColumnRenamed("home", "path"), ["host", "path"])
            .select("host", "path", F.lit("chroot_home").alias("rule"),
                    F.lit("755").alias("expected_mode"), "mode",
                    F.lit("root").alias("expected_owner"), "owner"))
    data = (fs.join(chroot.select("host", "name", F.concat("home", F.lit("/data")).alias("path")),
                    ["host", "path"])
            .select("host", "path", F.lit("chroot_data").alias("rule"),
                    F.lit(None).cast("string").alias("expected_mode"), "mode",
                    F.col("name").alias("expected_owner"), "owner"))
    checks = ssh.unionByName(dkim).unionByName(home).unionByName(data)
    bad_mode = F.col("expected_mode").isNotNull() & ~_octal("mode").eqNullSafe(_octal("expected_mode"))
    bad_owner = F.col("expected_owner").isNotNull() & ~F.col("owner").eqNullSafe(F.col("expected_owner"))
    return checks.filter(bad_mode | bad_owner).dropDuplicates(["host", "path", "rule"])


def _prefixes(c):
    """Every prefix of a string, from '' to the whole string."""
    return F.transform(F.sequence(F.lit(0), F.length(c)), lambda n: F.substring(c, F.lit(1), n))


def resolve_vhost_paths(commands: DataFrame, files: DataFrame) -> DataFrame:
    """Web app or mailbox directories each recorded navigation would reach.

    ``DOMAIN_PREFIX`` reaches ``/srv/X/web/app`` for every X starting with
    it; ``USER@DOMAIN_PREFIX`` reaches ``/srv/X/msg/Y`` where Y ends with
    USER.  The prefix match is an equi-join on (host, prefix of X): each
    directory is listed under all prefixes of its vhost name, so only
    matching pairs are ever formed.
    """
    req = (commands.filter(F.col("command") == "goto").dropDuplicates(["host", "seq"])
           .select("host", "seq", F.get(F.col("args"), 0).alias("arg"))
           .filter(F.col("arg").isNotNull()))
    dirs = unique_files(files, "kind").filter(F.col("kind") == "dir")
    app_re, msg_re = r"^/srv/([^/]+)/web/app\z", r"^/srv/([^/]+)/msg/([^/]+)\z"
    apps = (dirs.filter(F.regexp_like("path", F.lit(app_re)))
            .select("host", "path", F.explode(_prefixes(F.regexp_extract("path", app_re, 1))).alias("key")))
    boxes = (dirs.filter(F.regexp_like("path", F.lit(msg_re)))
             .select("host", "path", F.regexp_extract("path", msg_re, 2).alias("box"),
                     F.explode(_prefixes(F.regexp_extract("path", msg_re, 1))).alias("key")))
    has_at = F.col("arg").contains("@")
    web_req = req.filter(~has_at).withColumn("key", F.col("arg"))
    mail_req = req.filter(has_at).select(
        "host", "seq", "arg",
        F.regexp_extract("arg", r"^[^@]*@(.*)\z", 1).alias("key"),
        F.regexp_extract("arg", r"^(.*)@[^@]*\z", 1).alias("user"))
    web_hits = web_req.join(apps, ["host", "key"]).select("host", "seq", "arg", "path")
    mail_hits = (mail_req.join(boxes, ["host", "key"])
                 .filter(F.col("box").endswith(F.col("user")))
                 .select("host", "seq", "arg", "path"))
    hits = web_hits.unionByName(mail_hits).distinct()
    w = Window.partitionBy("host", "seq")
    return hits.withColumn("match_count", F.count(F.lit(1)).over(w))


def baseline_gaps(machines: DataFrame, files: DataFrame, captures: DataFrame) -> DataFrame:
    """Missing baseline paths under /root, and .bashrc files without the
    line that loads the shared shell configuration."""
    required = machines.select("host", F.explode(F.array(*[F.lit(p) for p in BASELINE_PATHS])).alias("path"))
    present = files.select("host", F.col("path").alias("full")).distinct()
    missing = (required.withColumn("full", F.concat(F.lit("/root/"), F.col("path")))
               .join(present, ["host", "full"], "left_anti")
               .select("host", "path", F.lit("missing").alias("gap")))
    rc = (captures.filter((F.col("path") == "/root/.bashrc") & F.col("content").isNotNull())
          .select("host").distinct())
    loaded = (captures.filter(F.col("path") == "/root/.bashrc")
              .filter(F.exists(F.split("content", "\n", -1), lambda ln: strip_cr(ln) == LOAD_LINE))
              .select("host").distinct())
    no_load = (rc.join(loaded, ["host"], "left_anti")
               .select("host", F.lit(".bashrc").alias("path"), F.lit("no_load_line").alias("gap")))
    return missing.unionByName(no_load)


def sync_plan(eligibility: DataFrame, files: DataFrame, machines: DataFrame,
              source_host: str = "gw-edge-00.fleet.example") -> DataFrame:
    """Shell configuration files each allowed sync target must receive.

    Source files are those below /root/.sh/ on ``source_host`` outside any
    ``.git`` folder.  A target gets ``create`` for a file it lacks and
    ``update`` for one whose size or modification time differs.  Every
    target is paired with every source file through ``pair_all``, which
    broadcasts the source tree when its size allows and spreads the pairs
    over hash buckets otherwise.
    """
    fs = unique_files(files, "kind", "size", "mtime")
    source = (fs.filter((F.col("host") == source_host) & (F.col("kind") == "file")
                        & F.col("path").startswith(SHELL_DIR)
                        & ~F.regexp_like("path", F.lit(r"(^|/)\.git(/|\z)")))
              .select(F.substring("path", len(SHELL_DIR) + 1, F.length("path")).alias("rel_path"),
                      F.col("size"), F.col("mtime")))
    fleet = machines.select(F.col("host").alias("target_host"),
                            F.substring_index("host", ".", 1).alias("target"))
    targets = (eligibility.filter(F.col("verdict") != "refused")
               .join(fleet, ["target"])
               .select("host", "target_host")
               .distinct())
    wanted = pair_all(targets, source)
    have = fs.filter(F.col("path").startswith(SHELL_DIR)).select(
        F.col("host").alias("target_host"),
        F.substring("path", len(SHELL_DIR) + 1, F.length("path")).alias("rel_path"),
        F.col("size").alias("t_size"), F.col("mtime").alias("t_mtime"))
    plan = wanted.join(have, ["target_host", "rel_path"], "left")
    action = (F.when(F.col("t_size").isNull() & F.col("t_mtime").isNull(), "create")
              .when(~F.col("size").eqNullSafe(F.col("t_size"))
                    | ~F.col("mtime").eqNullSafe(F.col("t_mtime")), "update"))
    return (plan.withColumn("action", action).filter(F.col("action").isNotNull())
            .select("host", "target_host", "rel_path", "action", "size"))


def drop_noise(lines: DataFrame, phrases: Sequence[str] = JOB_CONTROL_WARNINGS) -> DataFrame:
    """Captured command output without lines containing any phrase."""
    keep = F.col("path").startswith("cmd:")
    for phrase in phrases:
        keep &= ~F.col("line").contains(phrase)
    return lines.filter(keep).select("host", "path", "line_no", "line")


def grep_lines(lines: DataFrame, pattern: str = "Failed|denied") -> DataFrame:
    """Lines with a match of the regular expression ``pattern``."""
    return lines.filter(F.regexp_like("line", F.lit(pattern))).select("host", "path", "line_no", "line")


def change_summary(lines: DataFrame) -> DataFrame:
    """Commit message per host listing the changed paths of its work tree."""
    status = lines.filter((F.col("path") == "git:status") & ~is_blank("line"))
    changed = status.select("host", "line_no", F.substring("line", 4, F.length("line")).alias("changed"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "changed")))
    return (changed.groupBy("host")
            .agg(F.transform(ordered, lambda s: s["changed"]).alias("_paths"))
            .select("host",
                    F.concat(F.lit("Update: "), F.array_join("_paths", " ")).alias("message"),
                    F.size("_paths").cast("bigint").alias("count")))


def revision_drift(captures: DataFrame, lines: DataFrame) -> DataFrame:
    """Commits ahead of and behind upstream per host, and the state."""
    sides = {"git:local": "local", "git:upstream": "upstream"}
    ids = (lines.filter(F.col("path").isin(list(sides)) & ~is_blank("line"))
           .select("host", F.col("path").alias("side"),
                   F.regexp_replace(strip_cr("line"), r"^[ \t]+|[ \t]+\z", "").alias("id"))
           .distinct())
    per_id = (ids.groupBy("host", "id")
              .agg(F.max(F.col("side") == "git:local").alias("in_local"),
                   F.max(F.col("side") == "git:upstream").alias("in_up")))
    counts = per_id.groupBy("host").agg(
        F.count_if(F.col("in_local") & ~F.col("in_up")).cast("bigint").alias("_ahead"),
        F.count_if(F.col("in_up") & ~F.col("in_local")).cast("bigint").alias("_behind"))
    have = (captures.filter(F.col("path").isin(list(sides)))
            .groupBy("host")
            .agg(F.max(F.col("path") == "git:local").alias("has_local"),
                 F.max(F.col("path") == "git:upstream").alias("has_up"))
            .filter(F.col("has_local")))
    df = have.join(counts, ["host"], "left")
    ahead = F.when(F.col("has_up"), F.coalesce("_ahead", F.lit(0)))
    behind = F.when(F.col("has_up"), F.coalesce("_behind", F.lit(0)))
    state = (F.when(~F.col("has_up"), "no_upstream").when(behind > 0, "behind")
             .when(ahead > 0, "ahead").otherwise("up_to_date"))
    return df.select("host", ahead.cast("bigint").alias("ahead"),
                     behind.cast("bigint").alias("behind"), state.alias("state"))


def dkim_status(files: DataFrame, selector: str = "mail") -> DataFrame:
    """Per mail domain: ok if SELECTOR.txt exists, missing_txt if only the
    private key does."""
    child = r"^/etc/opendkim/keys/([^/]+)/([^/]+)\z"
    df = (unique_files(files).filter(F.regexp_like("path", F.lit(child)))
          .select("host", F.regexp_extract("path", child, 1).alias("domain"),
                  F.regexp_extract("path", child, 2).alias("file"))
          .filter(~F.col("domain").contains(".deleted.")))
    agg = df.groupBy("host", "domain").agg(
        F.max(F.col("file") == f"{selector}.txt").alias("txt"),
        F.max(F.col("file") == f"{selector}.private").alias("private"))
    status = F.when(F.col("txt"), "ok").when(F.col("private"), "missing_txt")
    return agg.select("host", "domain", status.alias("status")).filter(F.col("status").isNotNull())


def dkim_key_age(files: DataFrame, as_of=END_OF_PERIOD, max_age_days: int = 180) -> DataFrame:
    """Age of each current DKIM private key, with its rotation history.

    Per (host, domain, selector) that has ``SELECTOR.private`` in a live key
    folder: the key's modification time, its age in whole days at
    ``as_of``, how many archived keys ``SELECTOR.private.yyyyMMdd-HHmmss``
    the folder holds and when the last was archived, and ``due`` when the
    key is at least ``max_age_days`` old.  A key with no archives was never
    rotated.  One algebraic aggregate per key folder, combined map-side.
    """
    child = r"^/etc/opendkim/keys/([^/]+)/([^/]+)\z"
    current_re, archived_re = r"^(.+)\.private\z", r"^(.+)\.private\.(\d{8}-\d{6})\z"
    df = (unique_files(files, "kind", "mtime")
          .filter((F.col("kind") == "file") & F.regexp_like("path", F.lit(child)))
          .select("host", "mtime", F.regexp_extract("path", child, 1).alias("domain"),
                  F.regexp_extract("path", child, 2).alias("file"))
          .filter(~F.col("domain").contains(".deleted.")))
    is_current = F.regexp_like("file", F.lit(current_re))
    is_archived = F.regexp_like("file", F.lit(archived_re))
    keys = (df.filter(is_current | is_archived)
            .select("host", "domain", "mtime", is_current.alias("_current"),
                    F.when(is_current, F.regexp_extract("file", current_re, 1))
                    .otherwise(F.regexp_extract("file", archived_re, 1)).alias("selector"),
                    F.when(is_archived, F.try_to_timestamp(
                        F.concat(F.regexp_extract("file", archived_re, 2), F.lit("Z")),
                        F.lit("yyyyMMdd-HHmmssX"))).alias("_stamp")))
    agg = (keys.groupBy("host", "domain", "selector")
           .agg(F.max(F.col("_current").cast("int")).alias("_has_key"),
                F.max(F.when(F.col("_current"), F.col("mtime"))).alias("key_mtime"),
                F.count_if(~F.col("_current")).cast("bigint").alias("rotations"),
                F.max("_stamp").alias("last_rotation")))
    age = F.floor((F.unix_seconds(F.lit(as_of)) - F.unix_seconds("key_mtime")) / 86400).cast("bigint")
    return (agg.filter(F.col("_has_key") == 1)
            .select("host", "domain", "selector", "key_mtime", age.alias("age_days"),
                    "rotations", "last_rotation", (age >= max_age_days).alias("due")))
