"""Login history queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def recent_logins(logins: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest login sessions per host, rank 1 the newest."""
    w = Window.partitionBy("host").orderBy(F.col("login_at").desc(), F.col("seq").desc())
    return (logins.dropDuplicates(["host", "seq"])
            .withColumn("rank", F.row_number().over(w).cast("bigint"))
            .filter(F.col("rank") <= n)
            .select("host", "rank", "seq", "login_at", "user_name", "tty", "remote", "logout_at"))


# Running sums restart at every day, from what was open when it began.
DAY = 86_400_000_000


def login_concurrency(logins: DataFrame) -> DataFrame:
    """The most sessions open at one time per host and user, and when that first was.

    ``user_name`` is null in the row for all users of a host.  A session is open from
    ``login_at`` to ``logout_at``, both included, or for ever without the latter.
    Sessions that end before they begin are left out.

    Sessions become steps up and down, one row for each point in time.  They are summed
    by day first, so the task that puts steps in order has one day of a host.
    """
    valid = (logins.dropDuplicates(["host", "seq"])
             .filter(F.col("logout_at").isNull() | (F.col("logout_at") >= F.col("login_at"))))
    up = F.struct(F.unix_micros("login_at").alias("at"), F.lit(1).alias("step"))
    down = F.struct((F.unix_micros("logout_at") + 1).alias("at"), F.lit(-1).alias("step"))
    steps = (valid.select("host", F.explode(F.array("user_name", F.lit(None))).alias("user_name"),
                          F.array(up, down).alias("steps"))
             .select("host", "user_name", F.inline("steps")).filter(F.col("at").isNotNull())
             .groupBy("host", "user_name", "at")
             .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("sessions"))
             .withColumn("day", F.expr(f"at div {DAY}")))
    who = [F.col("host").eqNullSafe(F.col("_host")), F.col("user_name").eqNullSafe(F.col("_user"))]
    before = Window.partitionBy("_host", "_user").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (steps.groupBy(F.col("host").alias("_host"), F.col("user_name").alias("_user"), F.col("day").alias("_day"))
               .agg(F.sum("step").alias("_step"))
               .withColumn("_open", F.coalesce(F.sum("_step").over(before), F.lit(0))))
    within = (Window.partitionBy("host", "user_name", "day").orderBy("at")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    levels = (steps.withColumn("_sum", F.sum("step").over(within))
              .join(carried, [*who, F.col("day") == F.col("_day")]).withColumn("open", F.col("_sum") + F.col("_open")))
    peak = F.max(F.struct("open", (-F.col("at")).alias("at")))
    return (levels.groupBy("host", "user_name").agg(F.sum("sessions").alias("sessions"), peak.alias("_peak"))
            .select("host", "user_name", "sessions", F.col("_peak.open").alias("peak"),
                    F.timestamp_micros(-F.col("_peak.at")).alias("peak_at")))
