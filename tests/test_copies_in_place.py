"""Copies of log lines are dropped alike whether all lines move or only those that may repeat."""

import os

from pyspark.sql import functions as F

from compare import normalized
from fleetlens.operators import logs as log_ops
from fleetlens.operators.joins import may_be_among
from fleetlens.plans import logs
from fleetlens.sources.logs import ingest_entries, line_times, unique_lines, unique_lines_in_place


def _lines(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "log_lines.parquet"))


def test_lines_that_stay_in_place_are_the_same(spark):
    lines = _lines(spark)
    expected = normalized(unique_lines(lines).collect())
    assert normalized(unique_lines_in_place(lines, True).collect()) == expected
    assert normalized(unique_lines_in_place(lines, False).collect()) == expected
    assert len(expected) < lines.count()


def test_times_are_the_same(spark):
    times = [normalized(line_times(_lines(spark), in_place).collect()) for in_place in (True, False)]
    assert times[0] == times[1]


def test_only_lines_with_a_repeated_key_are_shuffled(spark):
    lines = _lines(spark).where("line is not null")
    keys = lines.groupBy(F.xxhash64("host", "path", "seq").alias("_key")).count().where("count > 1").select("_key")
    keyed = lines.withColumn("_key", F.xxhash64("host", "path", "seq"))
    found = may_be_among(keyed, keys)
    assert found.where("maybe").join(keys, "_key", "left_semi").count() == keyed.join(keys, "_key", "left_semi").count()
    assert found.where("maybe").count() < lines.count() // 5


def test_new_messages_leave_lines_in_place(spark, tmp_path):
    """A table in many files keeps its lines where they are read, but for possible copies."""
    _lines(spark).repartition(8).write.parquet(f"{tmp_path}/log_lines.parquet")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # so that each file is read by its own task
    try:
        found = logs.new_log_messages(spark, str(tmp_path))
        assert "getbit" in found._jdf.queryExecution().executedPlan().toString()
        expected = log_ops.new_log_messages(ingest_entries(_lines(spark)))
        assert normalized(found.collect()) == normalized(expected.collect())
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
