"""Live alerts on logins that follow failed passwords from the same address.

Failures and logins are kept in folders by day.  A batch looks only at the days that its
own events can touch and at their addresses, however late they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import utc_day
from fleetlens.operators.guesses import guessed_logins

EVENT_COLUMNS = ["log", "host", "path", "seq", "ts", "address", "user_name"]
EVENT_SCHEMA = ("log string, host string, path string, seq bigint, ts timestamp, address string, "
                "user_name string, day date, batch bigint")
GUESS_SCHEMA = ("host string, address string, user_name string, login_at timestamp, failures bigint, "
                "attacked_hosts bigint, last_failure timestamp, batch bigint")


def guess_writer(out: str, threshold: int, seconds: int) -> Callable[[DataFrame, int], None]:
    """Batch writer: events below ``out/events``, and alerts that a batch raises or
    corrects below ``out/alerts``.

    A batch compares the alerts with and without its own events, and replaces what
    it wrote itself if it is run again, so no alert is lost or repeated.
    """
    reach = range(-(-seconds // 86400) + 1)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select(*EVENT_COLUMNS, utc_day("ts").alias("day"), F.lit(batch_id).alias("batch")).persist()
        days = [r["day"] for r in events.select("day").distinct().collect()]  # a row for each day
        if days:
            (events.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day", "batch").parquet(f"{out}/events"))
            after = {d + dt.timedelta(days=n) for d in days for n in reach}
            near = after | {d - dt.timedelta(days=n) for d in days for n in reach}
            # Only the folders of these days are listed.
            kept = (spark.read.schema(EVENT_SCHEMA).option("basePath", f"{out}/events")
                    .parquet(f"{out}/events/day={{{','.join(str(d) for d in sorted(near))}}}")
                    .where(F.col("batch") <= batch_id)
                    .where(F.col("user_name").isNull() | F.col("day").isin(list(after)))
                    .join(events.select("address").distinct(), "address", "left_semi"))
            now, before = (guessed_logins(rows.select(*EVENT_COLUMNS).distinct(), threshold, seconds)
                           for rows in (kept, kept.where(F.col("batch") < batch_id)))
            now.join(before, now.columns, "left_anti").write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        events.unpersist()
    return write


def current_guesses(written: DataFrame) -> DataFrame:
    """Each alert as the latest batch has corrected it."""
    key, told = ["host", "address", "user_name", "login_at"], ["failures", "attacked_hosts", "last_failure"]
    return (written.groupBy(*key).agg(F.max_by(F.struct(*told), "batch").alias("last"))
            .select(*key, *[f"last.{c}" for c in told]))
