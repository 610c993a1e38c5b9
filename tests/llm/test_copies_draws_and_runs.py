"""Exact copies, importance resampling and periodic runs against brute force, on small
rows made up for these tests: null, empty, repeated and long texts, repeated and null ids."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from fleetlens.llm.exact_dedup import exact_duplicates
from fleetlens.llm.language import letters_only
from fleetlens.llm.periodic_runs import find_runs, periodic_runs, run_digests
from fleetlens.llm.resampling import numbered, resample

SCHEMA = "doc_id bigint, text string, kept boolean, rank string, __row int"


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcÄöß", k=rng.randint(1, 5))) for _ in range(60)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    head, long = text(60), text(4000)
    return [None, "", " ", "a", "A", head + "x", head + "y", head + "x", long, long, "ab", "ba", None,
            "It's 12%! ÄÖ-it", "no " * 40] + [text(rng.randint(1, 70)) for _ in range(40)] + ["a"] * 30


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, True, "r", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies_match_brute_force(docs):
    groups = {}
    for i, t in enumerate(_texts()):
        groups.setdefault(t or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), t[:1]) for t, g in groups.items() for i in g}
    got = exact_duplicates(docs, F.substring(F.coalesce("text", F.lit("")), 1, 1).alias("begins"))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "begins"]
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(_texts())


def test_one_row_stays_of_copies_with_repeated_or_null_ids(spark):
    rows = [(1, "t"), (1, "t"), (None, "t"), (None, "u"), (None, "u"), (2, "v")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(str, (r.keep_id for r in got.where("kept").collect()))) == ["1", "2", "None"]


def _expected_draw(texts, target, percent, longest, buckets, least, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), Counter(crc32(r.encode()) % buckets for r in runs)
    ours, theirs = Counter(), Counter()
    for counts, part in ((ours, texts), (theirs, target)):
        for text in part:
            counts.update(features(text)[1])
    s, t = ours.total() + buckets, theirs.total() + buckets
    gain = lambda b: math.floor(1000 * math.log((theirs[b] + 1) * s / ((ours[b] + 1) * t)))
    rows = {}
    for i, text in enumerate(texts):
        n, found = features(text)
        weight = sum(gain(b) * k for b, k in found.items())
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2 ** 32))), None]
    best = sorted((-r[3], i) for i, r in rows.items() if r[0] >= least)
    for place, (_, i) in enumerate(best[:len(best) * percent // 100]):
        rows[i][4] = place + 1
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_brute_force(spark, docs, longest):
    target = [t for t in _texts()[15:20]] + [None]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, table, 40, longest, 500, 5, 2024)
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected_draw(_texts(), target, 40, longest, 500, 5, 2024)


def test_resampling_prefers_documents_like_the_target(spark):
    # Half of the documents are written in words of the target.
    rng = random.Random(2)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=4)) for _ in range(80))
    docs = spark.createDataFrame([(i, text("abc" if i % 2 else "xyz")) for i in range(400)], "doc_id bigint, text string")
    target = spark.createDataFrame([(text("abc"),) for _ in range(30)], "text string")
    drawn = [r.doc_id % 2 for r in resample(docs, target, 25).where("rank is not null").collect()]
    assert len(drawn) == 100 and sum(drawn) >= 98


def test_places_have_no_gaps_over_many_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("a"), (F.col("id") % 3).alias("b"))
    placed = numbered(rows.repartition(7), F.col("b").desc(), F.col("a").asc())
    expected = sorted((tuple(r) for r in rows.collect()), key=lambda r: (-r[1], r[0]))
    assert sorted((r.place, r.a, r.b) for r in placed.collect()) == [(i + 1, *r) for i, r in enumerate(expected)]


def _runs(words, repeats, shortest):
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(shortest, repeats * q):
                found.setdefault((start, i - start + q), q)
            i += i == start
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        documents = []
        for _ in range(rng.randint(1, 6)):
            kinds, n = rng.choice([1, 2, 3, 5]), rng.choice([0, 1, 5, 7, 20, 60, 200])
            words = [rng.randrange(kinds) for _ in range(n)]
            if n and rng.random() < 0.5:
                at = rng.randrange(n)
                period = 1 + (n - at) // rng.randint(3, 9)
                words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
            documents.append(words)
        documents.sort(key=len, reverse=True)
        for repeats, shortest in ((4, 6), (3, 10)):
            expected = [(d, *run) for d, words in enumerate(documents) for run in _runs(words, repeats, shortest)]
            assert find_runs(documents, repeats, shortest) == expected


def test_repeated_phrases_collapse(spark):
    texts = [None, "", "x\t" * 5, "x " * 6, "so it is " * 9 + "then", " ".join(f"w{i % 1500}" for i in range(7000))]
    docs = spark.createDataFrame([(1, t, "c") for t in texts], "doc_id bigint, text string, collapsed string")
    got = sorted((r.n_words, [tuple(x) for x in r.runs], r.collapsed[:20]) for r in periodic_runs(docs).collect())
    assert got == [(0, [], ""), (0, [], ""), (5, [], "x x x x x"), (6, [(0, 6, 1)], "x"),
                   (28, [(0, 27, 3)], "so it is then"), (7000, [(0, 7000, 1500)], "w0 w1 w2 w3 w4 w5 w6")]
    longest = {r.n_runs: tuple(r[2:6]) for r in run_digests(docs.where("text like 'so%' or text is null")).collect()}
    assert longest == {0: (None,) * 4, 1: (0, 27, 3, 9000)}
    none = run_digests(docs.where("text is null")).first()
    assert none.runs_sha256 == none.collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_fractions_and_powers_are_no_letters():
    assert letters_only("½ ² 12 -") == letters_only(None) == "" and letters_only("½ Öl, 2²") == "½ öl ²"


def test_empty_tables(docs):
    none = docs.where("doc_id < 0")
    assert exact_duplicates(none).count() == resample(none, docs).count() == periodic_runs(none).count() == 0
    long_enough = sum(len(re.findall(r"\w+", t or "")) >= 20 for t in _texts())
    assert resample(docs, none, 10).where("rank is not null").count() == long_enough // 10
