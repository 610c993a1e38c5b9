"""Names and loading of the collected fleet tables.

Each table is one Parquet dataset below a root folder, named ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
CAPTURES = "captures"
FILE_STATS = "file_stats"
PROCESSES = "processes"
MACHINES = "machines"
LOGIN_HISTORY = "login_history"
PROBE_RESULTS = "probe_results"
DNS_RECORDS = "dns_records"
ADMIN_COMMANDS = "admin_commands"
AUTH_LINES = "auth_lines"

TABLES = (LOG_LINES, CAPTURES, FILE_STATS, PROCESSES, MACHINES, LOGIN_HISTORY,
          PROBE_RESULTS, DNS_RECORDS, ADMIN_COMMANDS, AUTH_LINES)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one collected table below ``root``."""
    return spark.read.parquet(table_path(root, name))
