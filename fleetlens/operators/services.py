"""Service selections over the ``read_services`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.system import classify_platforms


def filter_services(services: DataFrame,
                    state: str | None = "running", name: str | None = None) -> DataFrame:
    """Running, failed or named services by each service manager's rules.

    running: systemd sub ``running``, OpenRC ``started``, launchd with a pid.
    failed: systemd ``failed``, launchd exit status other than ``0`` or
    ``-``; OpenRC ``stopped`` and init.d are never failed.  For OpenRC the
    first '@' of a requested name becomes '.'.
    """
    b = F.col("backend")
    cond = F.lit(True)
    if state == "running":
        cond = ((b == "systemd") & (F.col("sub") == "running")) \
            | ((b == "openrc") & (F.col("state") == "started")) \
            | ((b == "launchd") & F.col("pid").isNotNull())
    elif state == "failed":
        cond = ((b == "systemd") & (F.col("state") == "failed")) \
            | ((b == "launchd") & ~F.col("exit_status").isin("0", "-"))
    if name is not None:
        openrc_name = name.replace("@", ".", 1)
        cond &= F.when(b == "openrc", F.col("name") == openrc_name).otherwise(F.col("name") == name)
    return (services.filter(F.coalesce(cond, F.lit(False)))
            .select("host", "backend", "name", "state", "exit_status"))


def service_failures(services: DataFrame, machines: DataFrame) -> DataFrame:
    """Failed services with each host's OS family and architecture."""
    platforms = classify_platforms(machines).select("host", "os_family", "arch")
    return (filter_services(services, state="failed")
            .join(platforms, ["host"], "left")
            .select("host", "name", "backend", "os_family", "arch"))
