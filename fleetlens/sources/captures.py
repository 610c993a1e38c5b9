"""Collected files and command output as numbered lines.

``captures`` holds one row per collected file or command output with its
whole text.  Order inside a file carries meaning for several parsers (the
first or last directive wins), so lines keep their 1-based position.
Splitting happens inside each row: no shuffle beyond removing re-sent
copies of the same (host, path).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_cr


def unique_captures(captures: DataFrame,
                    sources: Iterable[str] | None = None) -> DataFrame:
    """Captures of the given formats with re-sent copies counted once."""
    df = captures
    if sources is not None:
        df = df.filter(F.col("source").isin(list(sources)))
    return df.dropDuplicates(["host", "path"])


def scan_lines(captures: DataFrame,
               sources: Iterable[str] | None = None) -> DataFrame:
    """Every capture as numbered lines: host, source, path, line_no, line.

    Content splits on LF; a trailing CR stays part of the line; the empty
    piece after a final LF is dropped, so an empty file gives no rows and a
    file without a final newline keeps its last line.
    """
    df = unique_captures(captures, sources).filter(F.col("content").isNotNull())
    pieces = df.select("host", "source", "path",
                       F.split(F.col("content"), "\n", -1).alias("pieces"))
    exploded = pieces.select("host", "source", "path",
                             F.size("pieces").alias("n"),
                             F.posexplode("pieces").alias("pos", "line"))
    return (exploded
            .filter(~((F.col("pos") == F.col("n") - 1) & (F.col("line") == "")))
            .select("host", "source", "path",
                    (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"))


def clean_lines(captures: DataFrame, sources: Iterable[str] | None = None,
                skip_blank: bool = True) -> DataFrame:
    """``scan_lines`` with the trailing CR removed and blank lines skipped."""
    lines = scan_lines(captures, sources).withColumn("line", strip_cr("line"))
    if skip_blank:
        lines = lines.filter(~F.regexp_like("line", F.lit(r"^[ \t]*\z")))
    return lines


def join_lines(lines: DataFrame) -> DataFrame:
    """Inverse of ``scan_lines``: one row per file with the lines joined by LF.

    A final LF is not added; callers that know the original had one append
    it.  Used to check round trips.
    """
    return (lines.groupBy("host", "path")
            .agg(F.array_join(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                    lambda s: s["line"]), "\n").alias("content")))
