"""Machine snapshots: processes, sockets, services, platform and resources.

``machines`` has one row per host with nested lists (filesystems,
interfaces, sockets, services); each query explodes only the list it
needs, inside the scan's stage.  ``processes`` has one row per process of
one snapshot per host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

# Known os-release IDs kept as they are.
KNOWN_OS_IDS = ["alpine", "debian", "ubuntu", "cachyos", "manjaro", "arch", "openwrt"]
# Raw machine names and their normalised architecture.
ARCH_ALIASES = {"amd64": "x86_64", "aarch64": "arm64", "armv7l": "armv7", "armhf": "armv7"}


def search_processes(processes: DataFrame, pattern: str = "nginx") -> DataFrame:
    """Processes whose user, PID or command matches ``pattern``, minus any
    command containing ``grep``."""
    p = F.lit(pattern)
    match = (F.regexp_like("user_name", p) | F.regexp_like(F.col("pid").cast("string"), p)
             | F.regexp_like("cmd", p))
    return (processes.dropDuplicates(["host", "pid"])
            .filter(match & ~F.col("cmd").contains("grep"))
            .select("host", "pid", "user_name", "cpu_pct", "rss_kb", "cmd"))


def top_cpu_processes(processes: DataFrame, k: int = 19) -> DataFrame:
    """The ``k`` busiest processes per host, ties by smaller PID."""
    w = Window.partitionBy("host").orderBy(F.col("cpu_pct").desc(), F.col("pid").asc())
    return (processes.dropDuplicates(["host", "pid"])
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= k)
            .select("host", "rank", "pid", "user_name", "cpu_pct", "cmd"))


def memory_ranking(processes: DataFrame) -> DataFrame:
    """Processes with resident memory ranked ascending per host."""
    w = Window.partitionBy("host").orderBy(F.col("rss_kb").asc(), F.col("pid").asc())
    return (processes.dropDuplicates(["host", "pid"]).filter(F.col("rss_kb") > 0)
            .select("host", "pid", F.row_number().over(w).cast("bigint").alias("rank"),
                    "rss_kb", "user_name", "cmd"))


def socket_text(s) -> F.Column:
    return F.format_string("%s %s:%s %s", s["proto"], s["address"], s["port"], s["state"])


def listening_sockets(machines: DataFrame) -> DataFrame:
    """Each host's sockets as sorted text and its number of LISTEN entries."""
    socks = F.coalesce(F.col("sockets"), F.array())
    return machines.select(
        "host",
        F.array_sort(F.transform(socks, socket_text)).alias("sockets"),
        F.size(F.filter(socks, lambda s: F.coalesce(s["state"] == "LISTEN", F.lit(False))))
        .cast("bigint").alias("listen_count"))


def root_used_pct(filesystems) -> F.Column:
    """100 * used / size of the filesystem mounted at '/', null if unknown."""
    root = F.filter(filesystems, lambda f: f["mount"] == "/")
    fs = F.get(root, 0)
    return F.when(fs["size_kb"] > 0, F.lit(100.0) * fs["used_kb"] / fs["size_kb"])


def resource_summary(machines: DataFrame) -> DataFrame:
    """Uptime, load, memory use, temperature and disk use per host."""
    real = F.filter(F.coalesce(F.col("filesystems"), F.array()),
                    lambda f: F.coalesce(f["fstype"] != "tmpfs", F.lit(True)))
    sized = F.filter(real, lambda f: f["size_kb"].isNotNull())
    used = F.filter(real, lambda f: f["used_kb"].isNotNull())
    size_sum = F.aggregate(sized, F.lit(0).cast("bigint"), lambda a, f: a + f["size_kb"])
    used_sum = F.aggregate(used, F.lit(0).cast("bigint"), lambda a, f: a + f["used_kb"])
    return machines.select(
        "host", "uptime_s", "load1",
        F.when(F.col("mem_total_kb") != 0,
               F.lit(100.0) * F.col("mem_used_kb") / F.col("mem_total_kb")).alias("mem_used_pct"),
        (F.col("temp_milli_c") / F.lit(1000.0)).alias("temp_c"),
        root_used_pct(F.col("filesystems")).alias("root_used_pct"),
        F.when(F.size(sized) > 0, size_sum).alias("disk_size_kb"),
        F.when(F.size(used) > 0, used_sum).alias("disk_used_kb"))


def _os_release_value(key: str) -> F.Column:
    raw = F.regexp_extract("os_release", rf"(?m)^{key}=(.*)$", 1)
    clean = F.translate(raw, "\"'\r", "")
    return F.when(F.regexp_like("os_release", F.lit(rf"(?m)^{key}=")), clean)


def classify_platforms(machines: DataFrame) -> DataFrame:
    """OS family, architecture, package backend and service backend."""
    os_id = _os_release_value("ID")
    like = _os_release_value("ID_LIKE")
    kernel = F.lower("uname_s")
    with_release = (F.when(os_id.isin(KNOWN_OS_IDS), os_id)
                    .when(F.coalesce(like.contains("debian"), F.lit(False)), "debian")
                    .when(F.coalesce(like.contains("arch"), F.lit(False)), "arch")
                    .when(os_id.isNotNull(), os_id)
                    .otherwise(kernel))
    without = (F.when(F.col("has_openwrt_release"), "openwrt")
               .when(F.col("uname_s") == "Darwin", "macos")
               .otherwise(kernel))
    family = F.when(F.col("os_release").isNotNull(), with_release).otherwise(without)
    arch = F.coalesce(F.create_map(*[F.lit(x) for kv in ARCH_ALIASES.items() for x in kv])[F.col("uname_m")],
                      F.col("uname_m"))
    df = machines.select("host", family.alias("os_family"), arch.alias("arch"))
    fam = F.col("os_family")
    pkg = (F.when(fam == "openwrt", "opkg").when(fam == "alpine", "apk")
           .when(fam.isin("manjaro", "cachyos", "arch"), "pacman")
           .when(fam == "macos", "brew").otherwise("apt"))
    svc = (F.when(fam == "openwrt", "initd").when(fam == "alpine", "openrc")
           .when(fam == "macos", "launchd").otherwise("systemd"))
    return df.select("host", "os_family", "arch", pkg.alias("pkg_backend"), svc.alias("svc_backend"))


def short_host_ids(machines: DataFrame) -> DataFrame:
    """'n' plus the last five hex digits of the first e* interface's MAC."""
    eth = F.filter(F.coalesce(F.col("interfaces"), F.array()),
                   lambda i: i["iface"].startswith("e") & i["mac"].isNotNull())
    first = F.get(F.array_sort(eth, lambda a, b: F.when(a["iface"] < b["iface"], -1)
                               .when(a["iface"] > b["iface"], 1).otherwise(0)), 0)
    digits = F.translate(first["mac"], ":", "")
    tail = F.substring(digits, -5, 5)
    return machines.select("host", F.concat(F.lit("n"), F.coalesce(tail, F.lit(""))).alias("short_id"))


def exposed_services(machines: DataFrame) -> DataFrame:
    """Hosts exposing each (protocol, port) on a non-loopback address."""
    socks = machines.select("host", F.explode("sockets").alias("s")).select("host", "s.*")
    exposed = socks.filter(F.col("state").isin("LISTEN", "UNCONN")
                           & ~F.col("address").isin("127.0.0.1", "[::1]")
                           & ~F.col("address").startswith("127."))
    return (exposed.groupBy("proto", "port")
            .agg(F.count_distinct("host").alias("hosts"),
                 F.array_sort(F.collect_set("host")).alias("host_list")))


def service_units(machines: DataFrame) -> DataFrame:
    """host, unit, main_pid from the snapshot's service list."""
    return (machines.select("host", F.explode("services").alias("s"))
            .select("host", F.col("s.unit").alias("unit"), F.col("s.main_pid").alias("main_pid")))


def process_trees(machines: DataFrame, processes: DataFrame) -> DataFrame:
    """Descendants of every service's main process with their depth.

    The trees are walked level by level over process ids alone, which are read
    from the process table once and kept in the shared checkpoint folder; the
    long command lines join at the end.  A process already reached in a tree
    stops the walk there, so cycles end, and the walk stops once a level adds
    nothing.  Each level is checkpointed too, so a lost executor costs only
    the current one.
    """
    checkpoint_root(processes.sparkSession)
    snapshot = processes.select("host", "pid", "ppid", "cmd").dropDuplicates(["host", "pid"])
    ids = processes.select("host", "pid", "ppid").dropDuplicates(["host", "pid"]).checkpoint()
    parents = ids.select("host", F.col("ppid").alias("parent"), "pid")
    level = (service_units(machines)
             .filter(F.col("main_pid") != 0)
             .select("host", "unit", F.col("main_pid").alias("pid")).distinct()
             .join(ids, ["host", "pid"], "left_semi")
             .select("host", "unit", "pid", F.lit(0).cast("bigint").alias("depth")).checkpoint())
    reached = level
    depth = 0
    while not level.isEmpty():
        depth += 1
        level = (level.select("host", "unit", F.col("pid").alias("parent"))
                 .join(parents, ["host", "parent"])
                 .select("host", "unit", "pid").distinct()
                 .join(reached, ["host", "unit", "pid"], "left_anti")
                 .withColumn("depth", F.lit(depth).cast("bigint")).checkpoint())
        reached = reached.unionByName(level)
    return (reached.join(snapshot, ["host", "pid"])
            .select("host", "unit", "pid", "ppid", "depth", "cmd"))
