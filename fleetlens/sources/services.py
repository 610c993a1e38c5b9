"""One service table from systemd, OpenRC, launchd and init.d listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import tokens
from fleetlens.sources.accounts import _first_per_key
from fleetlens.sources.captures import clean_lines

SERVICE_SOURCES = ["systemd_units", "openrc_status", "launchd_list", "initd"]
BACKENDS = {"systemd_units": "systemd", "openrc_status": "openrc",
            "launchd_list": "launchd", "initd": "initd"}
COLUMNS = ["backend", "name", "state", "sub", "exit_status", "pid"]


def read_services(captures: DataFrame) -> DataFrame:
    """host, backend, name, state, sub, exit_status, pid; first line wins.

    systemd: unit lines (after an optional status bullet) whose first token
    ends in ``.service``; OpenRC: lines with a bracketed state; launchd:
    lines after the header; init.d: names except ``README*``.
    """
    lines = clean_lines(captures, SERVICE_SOURCES)
    t = tokens("line")
    # systemd: drop a leading bullet so the unit is always the first token.
    st = F.when(F.get(t, 0) == "●", F.slice(t, F.lit(2), F.greatest(F.size(t), F.lit(0)))).otherwise(t)
    unit = F.get(st, 0)
    is_systemd = (F.col("source") == "systemd_units") & F.coalesce(unit.endswith(".service"), F.lit(False))
    openrc_state = F.regexp_extract("line", r"\[[ \t]*([^ \t\]]*)[ \t]*\]", 1)
    is_openrc = (F.col("source") == "openrc_status") & F.col("line").contains("[") & F.col("line").contains("]")
    is_launchd = (F.col("source") == "launchd_list") & (F.col("line_no") > 1) & (F.size(t) >= 3)
    is_initd = (F.col("source") == "initd") & ~F.coalesce(F.get(t, 0).startswith("README"), F.lit(True))
    launchd_pid = F.when(F.get(t, 0) != "-", F.get(t, 0).try_cast("bigint"))
    df = lines.select(
        "host", "path", "line_no",
        F.when(is_systemd, "systemd").when(is_openrc, "openrc")
        .when(is_launchd, "launchd").when(is_initd, "initd").alias("backend"),
        F.when(is_systemd, F.substring(unit, F.lit(1), F.length(unit) - 8))
        .when(is_openrc | is_initd, F.get(t, 0))
        .when(is_launchd, F.get(t, 2)).alias("name"),
        F.when(is_systemd, F.get(st, 2)).when(is_openrc, openrc_state)
        .when(is_launchd, F.when(launchd_pid.isNotNull(), "running").otherwise("stopped"))
        .alias("state"),
        F.when(is_systemd, F.get(st, 3)).alias("sub"),
        F.when(is_launchd, F.get(t, 1)).alias("exit_status"),
        F.when(is_launchd, launchd_pid).alias("pid"))
    df = df.filter(F.col("backend").isNotNull() & F.col("name").isNotNull())
    return _first_per_key(df, ["host", "name"], ["backend", "state", "sub", "exit_status", "pid"]) \
        .select("host", *COLUMNS)
