"""Address texts and ranges against Python's own reading of them."""

import ipaddress
import random

from pyspark.sql import functions as F

from fleetlens.functions.addresses import address_digits, address_range, with_prefixes

GOOD = ["1.2.3.4", "0.0.0.0", "255.255.255.255", "::", "::1", "2001:db8::1", "2001:DB8:0:0::1", "1:2:3:4:5:6:7:8",
        "::ffff:192.0.2.1", "1::", "1:2:3:4:5:6:7::", "64:ff9b::192.0.2.33"]
BAD = ["", "1.2.3", "256.1.1.1", "1.2.3.4.5", "a", ":::", "1::2::3", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", "12345::",
       "1:2:3:4:5:6:7:8::", " 1.2.3.4", "::g", ":1:2:3:4:5:6:7", "1.2.3.4/", "1.2.3.4/33", "::/129", "1.2.3.4/x",
       "9.0.0.0-1.0.0.0", "1.2.3.4-::1", "1.2.3.4-"]


def _digits(text):
    address = ipaddress.ip_address(text)
    return f"{address.version}{int(address):0{address.max_prefixlen // 4}x}"


def test_addresses_in_any_spelling(spark):
    rows = spark.createDataFrame([(t,) for t in GOOD + BAD], "t string").select("t", address_digits(F.col("t")).alias("d"))
    assert {r.t: r.d for r in rows.collect()} == {t: _digits(t) for t in GOOD} | dict.fromkeys(BAD)


def test_ranges_and_their_prefixes(spark):
    rng, expected = random.Random(4), dict.fromkeys(BAD)
    for bits, kind in ((32, ipaddress.IPv4Address), (128, ipaddress.IPv6Address)):
        for length in range(0, bits + 1, 1 if bits == 32 else 5):
            net = f"{kind(rng.getrandbits(bits))}/{length}"
            whole = ipaddress.ip_network(net, strict=False)
            expected[net] = (_digits(str(whole[0])), _digits(str(whole[-1])))
        for _ in range(20):
            a, width = rng.getrandbits(bits - 1), rng.getrandbits(rng.randint(1, bits - 1))
            expected[f"{kind(a)}-{kind(a + width)}"] = (_digits(str(kind(a))), _digits(str(kind(a + width))))
    expected["10.0.0.7"] = ("40a000007",) * 2
    ranges = spark.createDataFrame([(t,) for t in expected], "t string").select("t", address_range(F.col("t")).alias("r"))
    assert {r.t: r.r and tuple(r.r) for r in ranges.collect()} == expected
    found = {}
    for r in with_prefixes(ranges.where("r is not null").select("t", "r.*")).collect():
        found.setdefault(r.t, []).append(r.prefix)
    for text, prefixes in found.items():
        # Put in order, the prefixes join up from the first address to the last without gap or overlap.
        first, last = (int(x[1:] or "0", 16) for x in expected[text])
        size = len(expected[text][0])
        spans = sorted((int(p[1:].ljust(size - 1, "0"), 16), int(p[1:].ljust(size - 1, "f"), 16)) for p in prefixes)
        assert spans[0][0] == first and spans[-1][1] == last
        assert all(a[1] + 1 == b[0] for a, b in zip(spans, spans[1:]))
    assert len(found) == len(expected) - len(BAD)
