"""Live alerts on addresses that keep failing SSH passwords on a host.

An alert stands at the first failure by which ``threshold`` of them lie within
``window``.  Only failures up to that time can move it, so these are all that is
kept between batches, and a late failure corrects the alert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FAILURE_COLUMNS = ["host", "address", "path", "seq", "ts"]
STATE_SCHEMA = "host string, address string, path string, seq bigint, ts timestamp, alert_at timestamp, failures bigint"
ALERT_SCHEMA = "host string, address string, alert_at timestamp, failures bigint, batch bigint"


def first_alerts(failures: DataFrame, threshold: int = 5, window: str = "1 day") -> DataFrame:
    """Rows (host, address, alert_at, failures) for distinct failures.

    Failures are counted per point in time first, so a busy address gives at most
    one row for each second to the task that puts its failures in order.
    """
    span = F.expr(f"unix_micros(timestamp_seconds(0) + INTERVAL {window})")
    micros = failures.sparkSession.range(1).select(span).first()[0]
    within = Window.partitionBy("host", "address").orderBy(F.unix_micros("ts")).rangeBetween(-micros, 0)
    return (failures.groupBy("host", "address", "ts").agg(F.count("*").alias("n"))
            .withColumn("failures", F.sum("n").over(within)).where(F.col("failures") >= threshold)
            .groupBy("host", "address").agg(F.min(F.struct("ts", "failures")).alias("first"))
            .select("host", "address", F.col("first.ts").alias("alert_at"), "first.failures"))


def alert_writer(out: str, threshold: int, window: str) -> Callable[[DataFrame, int], None]:
    """Batch writer: keeps failures that matter below ``out/state`` and appends new
    and changed alerts below ``out/alerts``.

    Both go to a folder named after the batch and replace it, and a batch starts
    from the state of the one before, so a batch that is run again after a
    failure neither loses nor repeats an alert.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, key = batch.sparkSession, ["host", "address"]
        state = (spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/batch={batch_id - 1}") if batch_id
                 else spark.createDataFrame([], STATE_SCHEMA))
        failures = state.select(*FAILURE_COLUMNS).unionByName(batch).distinct()
        known = state.where("alert_at is not null").select(*key, "alert_at", "failures").distinct()
        # Failures after an alert that stands cannot change it.
        failures = (failures.join(known.select(*key, F.col("alert_at").alias("_until")), key, "left")
                    .where("_until is null or ts <= _until").drop("_until"))
        (failures.join(first_alerts(failures, threshold, window), key, "left")
         .where("alert_at is null or ts <= alert_at")
         .write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}"))
        kept = spark.read.schema(STATE_SCHEMA).parquet(f"{out}/state/batch={batch_id}")
        (kept.where("alert_at is not null").select(*key, "alert_at", "failures").distinct()
         .join(known, [*key, "alert_at", "failures"], "left_anti")
         .write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}"))
    return write


def current_alerts(written: DataFrame) -> DataFrame:
    """The alert that stands for each host and address: that of the latest batch."""
    return (written.groupBy("host", "address")
            .agg(F.max_by(F.struct("alert_at", "failures"), "batch").alias("alert"))
            .select("host", "address", "alert.alert_at", "alert.failures"))
