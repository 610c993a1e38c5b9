"""IP addresses, networks and ranges as text that sorts by number.

An address becomes its digits in hexadecimal: ``4`` and eight digits, or ``6`` and
32.  A set of neighbouring addresses is a first and a last one, or the few digit
prefixes under which exactly these addresses lie, so that "is this address in that
set" is an equality of prefixes and never needs every address to meet every set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import let

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"


def _hex_octets(text: Column) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: F.lpad(F.hex(o.try_cast("bigint")), 2, "0"))
    return F.lower(F.array_join(octets, ""))


def _groups(text: Column) -> Column:
    """Groups of an IPv6 address between colons, four digits each."""
    return F.transform(F.filter(F.split(text, ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0"))


def _written_out(text: Column) -> Column:
    """The 32 digits of an IPv6 address without a part in IPv4 spelling."""
    def digits(left: Column, right: Column, halves: Column) -> Column:
        missing = 8 - F.size(left) - F.size(right)
        full = F.concat(F.array_join(left, ""), F.repeat(F.lit("0000"), F.greatest(missing, F.lit(0))),
                        F.array_join(right, ""))
        return F.when(F.when(F.size(halves) == 2, missing >= 1).otherwise(missing == 0), full)
    groups = "(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?"
    shaped = F.regexp_like(text, F.lit(rf"\A{groups}(?:::{groups})?\z"))
    return F.when(shaped, let(F.split(text, "::", -1), lambda halves: let(
        F.transform(halves, _groups), lambda h: digits(F.get(h, 0), F.coalesce(F.get(h, 1), F.array()), halves))))


def address_digits(text: Column) -> Column:
    """The digits of an IPv4 or IPv6 address in any spelling, null for other texts."""
    def plain(tail: Column) -> Column:
        # The last 32 bits of an IPv6 address may be written as an IPv4 address.
        head = F.left(text, F.length(text) - F.length(tail))
        return F.lower(F.when(tail == "", text).otherwise(let(_hex_octets(tail), lambda low: F.concat(
            head, F.left(low, F.lit(4)), F.lit(":"), F.right(low, F.lit(4))))))
    return (F.when(F.regexp_like(text, F.lit(rf"\A{IPV4}\z")), F.concat(F.lit("4"), _hex_octets(text)))
            .otherwise(F.concat(F.lit("6"), let(let(F.regexp_extract(text, rf":({IPV4})\z", 1), plain), _written_out))))


def _ends(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _network(digits: Column, length: Column) -> Column:
    """First and last address of the network that holds ``digits``, if it can be that long."""
    whole, rest = F.floor(length / 4).cast("int"), F.length(digits)
    kept, digit = F.left(digits, whole + 1), F.conv(F.substring(digits, whole + 2, F.lit(1)), 16, 10).cast("int")
    # The digit in which the network's bits end leaves 16, 8, 4 or 2 values open.
    values = F.element_at(F.array(*map(F.lit, (16, 8, 4, 2))), (length % 4 + 1).cast("int"))
    low = digit - digit % values
    filled = [F.rpad(F.concat(kept, F.lower(F.hex(edge.cast("bigint")))), rest, fill)
              for edge, fill in ((low, F.lit("0")), (low + values - 1, F.lit("f")))]
    return F.when(whole + 1 == rest, F.when(length % 4 == 0, _ends(digits, digits))).when(
        whole + 1 < rest, _ends(*filled))


def address_range(text: Column) -> Column:
    """Struct (first, last) of an address, a network ``ADDRESS/LENGTH`` or a range
    ``ADDRESS-ADDRESS``; null for other texts."""
    def network(parts: Column) -> Column:
        length = F.when(F.regexp_like(F.get(parts, 1), F.lit(r"\A[0-9]{1,3}\z")), F.get(parts, 1).try_cast("int"))
        return let(address_digits(F.get(parts, 0)), lambda digits: let(length, lambda n: F.when(
            digits.isNotNull() & n.isNotNull(), _network(digits, n))))

    def between(ends: Column) -> Column:
        first, last = F.get(ends, 0), F.get(ends, 1)
        return F.when((F.left(first, F.lit(1)) == F.left(last, F.lit(1))) & (first <= last), _ends(first, last))

    slashes, dashes = F.split(text, "/", -1), F.split(text, "-", -1)
    return (F.when(F.size(slashes) == 2, let(slashes, network))
            .when(F.size(dashes) == 2, let(F.transform(dashes, address_digits), between))
            .otherwise(let(address_digits(text), lambda digits: F.when(digits.isNotNull(), _ends(digits, digits)))))


def with_prefixes(ranges: DataFrame) -> DataFrame:
    """One row with ``prefix`` for each digit prefix under which exactly the addresses
    from column ``first`` to ``last`` lie.

    Digits that are all ``0`` at the end of ``first`` and all ``f`` at the end of ``last``
    are not needed.  Of the others, the two ends first differ at one digit: what lies
    between them there belongs to the range, and after it what lies behind the first
    end or before the last one.  An address or a network that ends at a digit is one row,
    other networks at most eight.
    """
    digit = "cast(conv(substring({}, {}, 1), 16, 10) as int)".format
    under = "transform(filter(sequence(0, 15), x -> {}), x -> concat(left({}, {} - 1), lower(hex(x))))".format
    between = under(f"x > {digit('_a', '_d')} and x < {digit('_b', '_d')}", "_a", "_d")
    behind, before = under(f"x > {digit('_a', 'i')}", "_a", "i"), under(f"x < {digit('_b', 'i')}", "_b", "i")
    sides = f"flatten(transform(sequence(_d + 1, _n), i -> concat({behind}, {before})))"
    return (ranges.withColumn("_n", F.expr("greatest(length(rtrim('0', first)), length(rtrim('f', last)))"))
            .withColumns({"_a": F.expr("left(first, _n)"), "_b": F.expr("left(last, _n)")})
            .withColumn("_d", F.expr("cast(array_position(transform(sequence(1, _n), i -> "
                                     "left(_a, i) = left(_b, i)), false) as int)"))
            .withColumn("prefix", F.explode(F.expr(
                f"case when _d = 0 then array(_a) when _d = _n then concat(array(_a, _b), {between}) "
                f"else concat(array(_a, _b), {between}, {sides}) end")))
            .drop("_n", "_a", "_b", "_d"))
