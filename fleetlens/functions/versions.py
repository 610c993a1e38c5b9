"""Package versions as text that sorts in version order.

Package systems order versions by parts, not by characters: 1.9 comes before 1.10.
``version_key`` turns a version into a string whose byte order is the order of its
package system, so that ``max``, ``sort`` and comparisons work as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes of Alpine versions from oldest to newest: before, then after the release.
BEFORE_RELEASE = ["alpha", "beta", "pre", "rc"]
AFTER_RELEASE = ["cvs", "svn", "git", "hg", "p"]


def _number(digits: Column) -> Column:
    """Digits so that byte order is numeric order: their count, then themselves."""
    bare = F.ltrim(digits, F.lit("0"))
    return F.concat(F.lpad(F.length(bare).cast("string"), 4, "0"), bare)


def _epoch(version: Column) -> Column:
    return _number(F.regexp_extract(version, r"^([0-9]+):", 1))


def _debian_part(text: Column) -> Column:
    """Runs of other characters and of digits in turn.  In the former, ``~`` sorts
    before the end of the run, letters after it and everything else after letters."""
    def piece(p: Column) -> Column:
        words = F.regexp_replace(F.regexp_extract(p, r"^[^0-9]*", 0), r"([^A-Za-z~])", "Ā$1")
        return F.concat(F.translate(words, "~", "\u0001"), F.lit("\u0002"), _number(F.regexp_extract(p, r"[0-9]*\z", 0)))
    pieces = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(r"([^0-9]*[0-9]*)")), piece), "")
    # Nothing and zero are equal at the end.
    return F.concat(F.regexp_replace(pieces, r"(?:\x{2}0000)+\z", ""), F.lit("\u00020000\u0002"))


def debian_key(version: Column) -> Column:
    """Epoch, upstream version and revision, which is what follows the last hyphen."""
    rest = F.regexp_replace(version, r"^[0-9]+:", "")
    return F.concat(_epoch(version), _debian_part(F.regexp_replace(rest, r"-[^-]*\z", "")),
                    _debian_part(F.regexp_extract(rest, r"-([^-]*)\z", 1)))


def alpine_key(version: Column) -> Column:
    """Numbers, a letter, suffixes and the build, as in ``1.2.3b_rc1-r4``.

    Where one version ends and another goes on, the first letter of a part decides:
    suffixes before a release are older than the end (``B``), all else is newer.
    After the first number, numbers with leading zeros are older than others.
    """
    def part(p: Column, at: Column) -> Column:
        digits, suffix = F.regexp_extract(p, r"([0-9]*)\z", 1), F.regexp_extract(p, r"^_([a-z]+)", 1)
        zeros = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
        place = F.array_position(F.array(*map(F.lit, BEFORE_RELEASE + AFTER_RELEASE)), suffix)
        count = F.when(digits != "", F.concat(F.lit("D"), _number(digits))).otherwise("")
        return (F.when(suffix != "", F.concat(F.when(place <= len(BEFORE_RELEASE), "A").otherwise("E"),
                                              place.cast("string"), count))
                .when(p.startswith("-r"), F.concat(F.lit("C"), _number(digits)))
                .when(digits == "", F.concat(F.lit("F"), p))
                .when((at > 0) & (zeros > 0), F.concat(F.lit("G0"), (9999 - zeros).cast("string"), _number(digits)))
                .otherwise(F.concat(F.lit("G1"), _number(digits))))
    parts = F.regexp_extract_all(version, F.lit(r"(\.?[0-9]+|_[a-z]+[0-9]*|-r[0-9]+|[a-z])"))
    return F.concat(F.array_join(F.transform(parts, part), ""), F.lit("B"))


def pacman_key(version: Column) -> Column:
    """Epoch, then runs of letters and of digits, then the release after the last hyphen.

    A number is newer than the end of a version, letters are older than it.
    """
    def part(p: Column) -> Column:
        word = F.regexp_extract(p, r"[A-Za-z]+\z", 0)
        gap = F.length(F.regexp_extract(p, r"^[^A-Za-z0-9]*", 0)).cast("string")
        return (F.when(word != "", F.concat(F.lit("A"), gap, word, F.lit("\u0001")))
                .otherwise(F.concat(F.lit("Z"), gap, _number(F.regexp_extract(p, r"[0-9]+\z", 0)))))
    def parts(text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(r"([^A-Za-z0-9]*(?:[A-Za-z]+|[0-9]+))"))
        return F.concat(F.array_join(F.transform(found, part), ""), F.lit("M"))
    rest = F.regexp_replace(version, r"^[0-9]+:", "")
    return F.concat(_epoch(version), parts(F.regexp_replace(rest, r"-[^-]*\z", "")),
                    parts(F.regexp_extract(rest, r"-([^-]*)\z", 1)))


def version_key(backend: Column, version: Column) -> Column:
    """Sortable text of a version under the order of its package system.  Homebrew
    has no order of its own for all versions; it gets Debian's, which compares dotted
    numbers part by part."""
    return (F.when(backend == "apk", alpine_key(version)).when(backend == "pacman", pacman_key(version))
            .otherwise(debian_key(version)))
