"""File catalogues: collected ``file_stats`` rows or a live directory scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def catalogue_directory(spark: SparkSession, root: str) -> DataFrame:
    """Recursive catalogue of the files below ``root``: path, size, mtime.

    Uses Spark's binary file source without reading file contents, so the
    listing is distributed and no bytes are loaded.  Spark's file listing
    skips names starting with '.' or '_'; collected ``file_stats`` tables
    keep them.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(root)
            .select(F.regexp_replace("path", r"^file:", "").alias("path"),
                    F.col("length").alias("size"),
                    F.col("modificationTime").alias("mtime")))
