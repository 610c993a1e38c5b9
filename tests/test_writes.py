"""Jobs that write tables: what is read back equals what was computed."""

import os

from pyspark.sql import functions as F

from conftest import data_root
from fleetlens.plans import logs
from fleetlens.sources import logs as parser
from fleetlens.sources.logs import ENTRY_COLUMNS, quarantine
from fleetlens.tables import LOG_LINES, read_table


def _rows(df, cols):
    return sorted(repr(tuple(r)) for r in df.select(*cols).collect())


def test_write_ingested_round_trip(spark, tmp_path):
    root = data_root("odd")
    out = os.path.join(str(tmp_path), "ingest")
    paths = logs.write_ingested(spark, root, out)
    written = spark.read.parquet(paths["entries"])
    expected = parser.ingest_logs(read_table(spark, root, "log_lines"))
    assert _rows(written, ENTRY_COLUMNS) == _rows(expected, ENTRY_COLUMNS)
    assert written.filter(F.col("date") != F.to_date("ts")).count() == 0
    q_cols = ["host", "path", "seq", "source", "collected_at", "raw", "reason"]
    assert _rows(spark.read.parquet(paths["quarantine"]), q_cols) == \
        _rows(quarantine(read_table(spark, root, LOG_LINES)), q_cols)
