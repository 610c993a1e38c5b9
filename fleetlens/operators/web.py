"""Summaries of web server and PHP error logs.

Input is typed log entries (the output of ``ingest_logs``).  Both queries
group by host plus a file path, so a busy host spreads over many keys, and
every aggregate combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# nginx error for a request whose file is absent: the path and the client.
MISSING_FILE = r'open\(\) "([^"]+)" failed \(2: No such file or directory\)'
CLIENT = r"client: ([^ ,]+)"
# PHP error log message: level, text, script and line number.
PHP_MESSAGE = r"(?i)^\[[^\]]*\][ \t]+PHP ([A-Za-z ]+?):[ \t]+(.*) in ([^ \t]+) on line ([0-9]+)"


def missing_web_files(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Files the web server could not find, per host and path.

    ``misses`` counts the error entries, ``clients`` the distinct client
    addresses that asked, with the first and last time; ``vhost`` is the
    folder below /srv, and ``exists_now`` tells whether the file catalogue
    lists the path as a file (the miss is then stale, or the catalogue was
    taken after a fix).  Paths outside the catalogue's trees are null there.
    """
    msg = F.col("message")
    misses = (entries.filter(F.col("parsed") & (F.col("source") == "web_error")
                             & F.regexp_like(msg, F.lit(MISSING_FILE)))
              .select("host", "ts", F.regexp_extract(msg, MISSING_FILE, 1).alias("path"),
                      F.nullif(F.regexp_extract(msg, CLIENT, 1), F.lit("")).alias("client"))
              .groupBy("host", "path")
              .agg(F.count(F.lit(1)).alias("misses"),
                   F.count_distinct("client").alias("clients"),
                   F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
    present = (files.filter(F.col("kind") == "file").select("host", "path").distinct()
               .withColumn("_present", F.lit(True)))
    vhost = F.when(F.col("path").startswith("/srv/"), F.split_part("path", F.lit("/"), F.lit(3)))
    return (misses.join(present, ["host", "path"], "left")
            .select("host", "path", vhost.alias("vhost"), "misses", "clients", "first_seen",
                    "last_seen", F.coalesce("_present", F.lit(False)).alias("exists_now")))


def php_warning_hotspots(entries: DataFrame) -> DataFrame:
    """PHP errors per host, level (lower case), script and line, with the
    number of entries, the distinct messages and the first and last time."""
    df = (entries.filter(F.col("parsed") & (F.col("source") == "php"))
          .withColumn("_m", F.col("message"))
          .filter(F.regexp_like("_m", F.lit(PHP_MESSAGE))))
    return (df.select("host", "ts",
                      F.lower(F.regexp_extract("_m", PHP_MESSAGE, 1)).alias("level"),
                      F.regexp_extract("_m", PHP_MESSAGE, 2).alias("text"),
                      F.regexp_extract("_m", PHP_MESSAGE, 3).alias("script"),
                      F.regexp_extract("_m", PHP_MESSAGE, 4).cast("bigint").alias("line"))
            .groupBy("host", "level", "script", "line")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_distinct("text").alias("messages"),
                 F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen")))
