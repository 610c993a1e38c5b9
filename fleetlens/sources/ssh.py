"""Saved SSH targets, rosters and public keys from collected files.

A saved target is one file ``/root/.ssh/hosts/NAME`` in ssh_config syntax.
Directives compare ignoring case and the last occurrence wins.  The class
roster (``.class``) and the ephemeral list (``.ephemeral``) live in the same
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import base_name, rest_after_token, strip_cr, token, tokens
from fleetlens.sources.captures import clean_lines, scan_lines, unique_captures

HOSTS_DIR = "/root/.ssh/hosts/"
CLASS_PATH = HOSTS_DIR + ".class"
EPHEMERAL_PATH = HOSTS_DIR + ".ephemeral"
STANDARD = ["host", "hostname", "port", "user", "identityfile"]
DEFAULT_PORT = 22
DEFAULT_USER = "root"
TARGET_COLUMNS = ["host", "name", "alias", "hostname", "port", "user_name",
                  "identity_file", "options"]


def target_files(captures: DataFrame) -> DataFrame:
    """Captured target files: ssh_host captures in the hosts folder whose
    base name does not start with a dot."""
    return (captures.filter((F.col("source") == "ssh_host")
                            & F.col("path").startswith(HOSTS_DIR)
                            & ~base_name("path").startswith(".")))


def directives(captures: DataFrame) -> DataFrame:
    """host, name, directive (lower case), value, line_no for every
    non-blank line of every target file."""
    lines = clean_lines(target_files(captures))
    return lines.select("host", base_name("path").alias("name"), "line_no",
                        F.lower(token("line", 1)).alias("directive"),
                        rest_after_token("line").alias("value"))


def read_ssh_hosts(captures: DataFrame) -> DataFrame:
    """One row per (host, name): alias, hostname, port, user_name,
    identity_file and the other directives as ``options``.

    A file that is empty or could not be read has the default values."""
    files = target_files(captures).select("host", base_name("path").alias("name")).distinct()
    last = (directives(captures)
            .groupBy("host", "name", "directive")
            .agg(F.max_by("value", "line_no").alias("value")))
    last = files.join(last, ["host", "name"], "left")

    def pick(d):
        return F.max(F.when(F.col("directive") == d, F.col("value")))

    def present(d):
        return F.max(F.col("directive") == d)

    other = ~F.col("directive").isin(STANDARD)
    grouped = last.groupBy("host", "name").agg(
        pick("host").alias("_host"), pick("hostname").alias("hostname"),
        pick("port").alias("_port"), present("port").alias("_has_port"),
        pick("user").alias("_user"), pick("identityfile").alias("identity_file"),
        F.map_from_entries(F.filter(
            F.collect_list(F.when(other, F.struct("directive", "value"))),
            lambda e: e.isNotNull())).alias("options"))
    port = F.when(F.col("_has_port"), F.col("_port").try_cast("bigint")).otherwise(F.lit(DEFAULT_PORT).cast("bigint"))
    return grouped.select(
        "host", "name", F.coalesce("_host", "name").alias("alias"), "hostname",
        port.alias("port"), F.coalesce("_user", F.lit(DEFAULT_USER)).alias("user_name"),
        "identity_file", "options")


def non_numeric_ports(captures: DataFrame) -> DataFrame:
    """Target files whose last Port directive is not a number."""
    last = (directives(captures).filter(F.col("directive") == "port")
            .groupBy("host", "name").agg(F.max_by("value", "line_no").alias("port")))
    return last.filter(F.col("port").try_cast("bigint").isNull())


def read_rosters(captures: DataFrame) -> DataFrame:
    """Class roster and ephemeral lines: host, kind, line_no, name, host_class.

    Blank lines and lines whose first non-space character is '#' are skipped.
    """
    rost = captures.filter(F.col("path").isin(CLASS_PATH, EPHEMERAL_PATH))
    lines = scan_lines(rost).withColumn("line", strip_cr("line"))
    lines = lines.filter(~F.regexp_like("line", F.lit(r"^[ \t]*(#.*)?\z")))
    is_class = F.col("path") == CLASS_PATH
    trimmed = F.regexp_replace("line", r"^[ \t]+|[ \t]+\z", "")
    return lines.select(
        "host", F.when(is_class, "class").otherwise("ephemeral").alias("kind"),
        "line_no",
        F.when(is_class, token("line", 1)).otherwise(trimmed).alias("name"),
        F.when(is_class, token("line", 2)).alias("host_class"))


def parse_public_keys(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add key_type, fingerprint, comment and public_key to key lines.

    The fingerprint is ``SHA256:`` and the unpadded base64 SHA-256 of the
    decoded key blob, as ``ssh-keygen -l`` prints it; null when the blob is
    not valid base64.
    """
    line = strip_cr(line_col)
    t = tokens(line)
    blob = F.try_to_binary(F.get(t, 1), F.lit("base64"))
    digest = F.unhex(F.sha2(blob, 256))
    fingerprint = F.concat(F.lit("SHA256:"), F.regexp_replace(F.base64(digest), "=+$", ""))
    comment = F.regexp_extract(line, r"^[ \t]*[^ \t]+[ \t]+[^ \t]+[ \t]+(.*?)[ \t]*\z", 1)
    return lines.select(
        "*", F.get(t, 0).alias("key_type"),
        F.when(blob.isNotNull(), fingerprint).alias("fingerprint"),
        F.nullif(comment, F.lit("")).alias("comment"),
        line.alias("public_key"))


def key_inventory(captures: DataFrame) -> DataFrame:
    """host, name, key_type, fingerprint, comment, public_key per key file."""
    keys = unique_captures(captures, ["ssh_pubkey"]).filter(F.col("content").isNotNull())
    first = keys.select("host", F.regexp_replace(base_name("path"), r"\.pub\z", "").alias("name"),
                        F.split("content", "\n", 2)[0].alias("line"))
    return parse_public_keys(first).select("host", "name", "key_type", "fingerprint",
                                           "comment", "public_key")


def authorized_keys(captures: DataFrame) -> DataFrame:
    """Every non-blank line of authorized_keys files, parsed as keys."""
    lines = clean_lines(captures, ["authorized_keys"])
    return parse_public_keys(lines).select("host", "path", "line_no", "key_type",
                                           "fingerprint", "comment", "public_key")
