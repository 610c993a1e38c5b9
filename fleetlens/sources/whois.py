"""Registrar, name server and DNSSEC lines of collected WHOIS answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.captures import scan_lines

WHOIS_FIELD = r"(?s)^(Registrar|Registrar Name|Name Server|DNSSEC):(.*)\z"


def whois_summary(captures: DataFrame) -> DataFrame:
    """host, domain, line_no, field, value; labels must start in column 1."""
    lines = scan_lines(captures, ["whois"]).filter(F.regexp_like("line", F.lit(WHOIS_FIELD)))
    value = F.regexp_replace(F.regexp_extract("line", WHOIS_FIELD, 2),
                             r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    return lines.select("host", F.col("path").alias("domain"), "line_no",
                        F.regexp_extract("line", WHOIS_FIELD, 1).alias("field"),
                        value.alias("value"))
