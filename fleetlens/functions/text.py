"""Column expressions for text fields, built only from Spark built-ins."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(c: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / 86_400_000_000).cast("int"))


def strip_cr(c: Column | str) -> Column:
    """Remove one carriage return at the end of a line."""
    return F.regexp_replace(col(c), r"\r\z", "")


def tokens(c: Column | str) -> Column:
    """Whitespace-separated tokens, as awk splits a line."""
    return F.regexp_extract_all(col(c), F.lit(r"[^ \t\n\r\f]+"), 0)


def token(c: Column | str, index: int) -> Column:
    """The token at 1-based ``index``, or null when the line is shorter."""
    return F.get(tokens(c), index - 1)


def rest_after_token(c: Column | str) -> Column:
    """Text after the first token and its separator, trimmed; null if none."""
    rest = F.regexp_extract(col(c), r"^[ \t]*[^ \t]+[ \t]+(.*)$", 1)
    rest = F.regexp_replace(rest, r"[ \t]+\z", "")
    return F.when(rest != "", rest)


def is_blank(c: Column | str) -> Column:
    return F.regexp_like(col(c), F.lit(r"^[ \t\r]*\z"))


def base_name(c: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col(c), "/", -1)


def parent_dir(c: Column | str) -> Column:
    """Path without its last segment ('/' for top-level entries)."""
    parent = F.regexp_extract(col(c), r"^(.*)/[^/]*$", 1)
    return F.when(parent == "", F.lit("/")).otherwise(parent)


def ipv4_sort_key(c: Column | str) -> Column:
    """Array of the four octets as numbers, so 10.9.x sorts before 10.10.x.

    Non-numeric parts become null, which sorts first.
    """
    parts = F.split(col(c), r"\.")
    return F.transform(parts, lambda p: p.try_cast("bigint"))


def glob_to_regex(glob: str) -> str:
    """Translate a shell glob fragment with ``*`` and ``?`` to a regex."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "".join(out)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` in the plan and evaluated once however often
    ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)
