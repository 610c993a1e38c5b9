"""Line differences between a host's files and the version that most of the fleet has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import strip_cr
from fleetlens.sources.captures import unique_captures


def _line_diff():
    """A column function from two lists of lines to their merged list.

    It is built here so that it travels with the job, and executors need no copy of
    this package.
    """
    def merge(old: list[str], new: list[str]) -> list[str]:
        """Lines of both in order, marked ``-`` or ``+`` if only one has them, with as
        many common lines as possible.

        Row i of the table of longest common subsequences is one number, in which bit j
        is 0 where the length grows with line j of ``new``.  It follows from the row
        before by one addition, which handles all columns at once.
        """
        start = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        rest = min(len(old), len(new)) - start
        end = next((i for i in range(rest) if old[-1 - i] != new[-1 - i]), rest)
        head, tail = old[:start], old[len(old) - end:]
        old, new = old[start:len(old) - end], new[start:len(new) - end]
        places: dict[str, int] = {}
        for j, line in enumerate(new):
            places[line] = places.get(line, 0) | 1 << j
        every = (1 << len(new)) - 1
        rows = [every]
        for line in old:
            common = rows[-1] & places.get(line, 0)
            rows.append(((rows[-1] + common) | (rows[-1] - common)) & every)
        merged, i, j = [], len(old), len(new)
        while i or j:
            if j and (not i or rows[i] >> (j - 1) & 1):
                j -= 1
                merged.append("+" + new[j])
            elif j and rows[i - 1] >> (j - 1) & 1:
                i, j = i - 1, j - 1
                merged.append(" " + old[i])
            else:
                i -= 1
                merged.append("-" + old[i])
        return [" " + line for line in head] + merged[::-1] + [" " + line for line in tail]

    @F.pandas_udf("array<string>")
    def diff(old, new):
        import pandas as pd
        return pd.Series([merge(list(a), list(b)) for a, b in zip(old, new)], dtype=object)
    return diff


def config_diff(captures: DataFrame) -> DataFrame:
    """Files that differ from the fleet's standard, with all lines of both versions.

    The standard of a path is the version that most hosts have, ties by text.  Line
    ends don't count.  Every line of ``diff`` starts with a blank if both versions
    have it, ``-`` if only the standard and ``+`` if only the host's file has it.

    Versions are told by a digest, and each is compared with the standard once,
    however many hosts have it.
    """
    files = unique_captures(captures).filter(F.col("path").startswith("/") & F.col("content").isNotNull())
    pieces = F.transform(F.split("content", "\n", -1), strip_cr)
    ended = F.expr("if(endswith(content, '\n') or content = '', slice(_lines, 1, size(_lines) - 1), _lines)")
    files = files.withColumn("_lines", pieces).select("host", "path", ended.alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: F.concat(line, F.lit("\n"))), "")
    files = files.withColumn("version", F.sha2(text, 256))
    versions = (files.withColumn("_text", text).groupBy("path", "version")
                .agg(F.count("*").alias("hosts"), F.min("_text").alias("_text"), F.first("lines").alias("lines")))
    best = Window.partitionBy("path").orderBy(F.col("hosts").desc(), "_text")
    ranked = versions.withColumn("_rank", F.row_number().over(best))
    standard = ranked.filter("_rank = 1").select("path", F.col("hosts").alias("standard_hosts"), F.col("lines").alias("_standard"))
    compared = (ranked.filter("_rank > 1").join(standard, ["path"])
                .select("path", "version", "standard_hosts", _line_diff()("_standard", "lines").alias("diff")))
    marked = lambda mark: F.size(F.filter("diff", lambda line: line.startswith(mark))).cast("bigint")
    return (files.select("host", "path", "version").join(compared, ["path", "version"])
            .select("host", "path", "standard_hosts", marked("-").alias("removed"), marked("+").alias("added"), "diff"))
