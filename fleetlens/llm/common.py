"""Helpers shared by the corpus operators: stored tables, size-checked
broadcasts and the definition of a word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from fleetlens.session import new_work_dir

#: Characters between words.
SPACES = " \t\n\x0b\f\r"

#: Most rows of a fixed-width table that are sent to every executor.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs only the tasks that it was running.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows.

    ``df`` holds numbers only and is a stored table, so the count is cheap and
    bounds the bytes; a larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= rows else df


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space, 0 for null."""
    marks = F.regexp_replace(text, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "w")
    return F.coalesce(F.length(F.rtrim(marks, F.lit(SPACES))), F.lit(0)).cast("long")


def byte_count(text: Column) -> Column:
    """UTF-8 length of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def document_key(doc_id: str, text: str) -> Column:
    """The doc_id, or for null a number above those in use that the text decides."""
    of_text = F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62)
    return F.coalesce(F.col(doc_id).cast("long"), of_text)
