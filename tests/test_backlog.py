"""The mail backlog job equals a full per-host ranking at any backlog size."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from fleetlens.operators import logs as ops
from fleetlens.plans import logs as jobs


def _keys(df):
    return sorted(repr(tuple(r)) for r in df.select("host", "path", "seq", "cleaned").collect())


def test_backlog_cut_equals_full_ranking(spark):
    root = data_root("sf0.1")  # mail subjects appear only at this scale
    entries = jobs.entries(spark, root)
    w = Window.partitionBy("host").orderBy(
        F.col("ts").desc_nulls_last(), F.col("seq").desc(), F.col("path").desc())
    for n in (300, 3000):
        ranked = entries.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).drop("_n")
        expected = ops.mail_subjects(ranked, None)
        got = jobs.mail_subjects(spark, root, n)
        assert _keys(got) == _keys(expected)
        assert len(_keys(got)) > 0
