"""Corpus operators against brute force on small rows made up for these tests:
null, empty and repeated texts, ties, and columns whose names clash."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import chat, passages, word_model
from fleetlens.llm.components import connected_components
from fleetlens.llm.decontamination import contaminated
from fleetlens.llm.language import identify_languages, learn_dictionaries
from fleetlens.llm.mixing import mix_sources
from fleetlens.llm.neighbours import nearest_neighbours
from fleetlens.llm.quality import judge_quality
from fleetlens.llm.sharding import assign_shards
from fleetlens.llm.simhash import close_pairs, fingerprint, near_duplicates
from fleetlens.llm.substring_dedup import remove_repeated_passages
from fleetlens.llm.suffix_dedup import remove_repeated_strings

SCHEMA = "doc_id bigint, text string, lang string, source string, shard int, copies int, cover string"


def _texts():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = text(40), text(3000)
    texts = [None, "", " \n ", "a", text(12), shared, shared, text(9) + " " + shared, shared + "\n" + text(9),
             "no " * 60, long, long + " end", text(30)]
    return texts + [text(rng.randint(1, 80)) for _ in range(25)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, 2, "c") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block", [2000, 1])
def test_repeats_match_brute_force(docs, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK_COVERS", block)
    texts, size = [(t or "").encode() for t in _texts()], 20
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        for at in range(len(words) - size + 1):
            if first.setdefault(tuple(words[at:at + size]), i) < i:
                gone.update(range(at, at + size))
        expected[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs, size).collect()}
    assert got == expected
    for keep_first in (False, True):
        places = {}
        for i, text in enumerate(texts):
            for at in range(len(text) - 99):
                places.setdefault(text[at:at + 100], []).append((i, at))
        kept = {}
        for i, text in enumerate(texts):
            gone = np.zeros(len(text), bool)
            for at in range(len(text) - 99):
                same = places[text[at:at + 100]]
                if len(same) > 1 and not (keep_first and same[0] == (i, at)):
                    gone[at:at + 100] = True
            kept[i] = (len(text), int(gone.sum()), bytes(b for b, g in zip(text, gone) if not g))
        rows = remove_repeated_strings(docs, 100, keep_first).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == kept


def test_simhash_groups_match_brute_force(spark, docs):
    prints = {i: fingerprint((t or "").encode()) for i, t in enumerate(_texts())}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == group


def test_crowded_cells_lose_no_link(spark):
    rng = random.Random(3)
    prints = sorted({sum(1 << b for b in rng.sample(range(20), rng.randint(0, 3))) for _ in range(400)})
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    linked = connected_components(close_pairs(table, 2, cell_rows=20)).collect()
    assert {r.node for r in linked} == set(prints) and {r.component for r in linked} == {prints[0]}


def test_shards_are_balanced_and_numbered(docs):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    rows = assign_shards(docs.withColumn("text", F.substring("text", 1, 200)), size, [F.col("text"), F.col("doc_id")], 3)
    assert rows.columns == [c for c in docs.columns if c != "shard"] + ["shard", "slot"]
    parts = {}
    for r in rows.collect():
        parts.setdefault(r.shard, []).append((r.slot, len(r.text or "") + 8))
    totals = [sum(s for _, s in p) for p in parts.values()]
    assert len(totals) == 3 and max(totals) - min(totals) <= 2 * 208
    assert all(sorted(s for s, _ in p) == list(range(len(p))) for p in parts.values())


def test_mix_reaches_targets(spark):
    rows = [(i, s, 10) for i, s in enumerate(["a"] * 10 + ["b"] * 200 + [None] * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size int")
    got = mix_sources(docs, F.col("size"), F.lit(1.0)).groupBy("source").agg(
        F.max("target").alias("t"), F.sum(F.col("size") * F.col("copies")).alias("n"))
    # Weights 1, 2, 3: a stops at three times its size, the others share the rest 2 to 3.
    expected = {"a": 300.0, "b": 2800 * 2 / 5, None: 2800 * 3 / 5}
    for r in got.collect():
        assert r.t == pytest.approx(expected[r.source]) and abs(r.n - r.t) <= 10


def test_benchmark_items_are_found_in_long_texts(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"{filler} {item.upper()}! {filler}"), (2, filler), (3, None), (4, "hi there"),
                                  (5, item.replace("six", "6"))], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "Hi there"), (9, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()} == {(1, 7), (4, 8)}


def test_language_and_quality_of_held_out_texts(spark):
    rng = random.Random(5)
    make = lambda words, n: " ".join(rng.choices(words, k=n))
    en, de = ["the", "house", "with", "green", "window", "and"], ["das", "haus", "mit", "grünem", "fenster", "und"]
    rows = [(i, make(en if i % 2 else de, 60), "en" if i % 2 else "de") for i in range(60)]
    odd = [(90, None, "en"), (91, "12 !", None), (92, "#$ @@ %% " * 20, "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    learned = learn_dictionaries(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in identify_languages(docs, learned).collect()}
    assert all(got[i].lang_pred == lang and got[i].accepted for i, _, lang in rows)
    assert got[90].lang_pred == got[91].lang_pred == "und" and not got[90].accepted
    kept = {r.doc_id: r.keep for r in judge_quality(docs, docs.where("doc_id < 40")).collect()}
    assert not kept[92] and not kept[90] and sum(kept[i] for i in range(60)) >= 55


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(1)
    good = rng.normal(size=(700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(good)] + [(800, None), (900, [0.0] * 8), (1000, [float("nan")] * 8)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                             F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 700, 100):
        far = np.sqrt(((good - good[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(700), far)) if i != q][:10]
        hits += len({r.vec_id for r in got if r.query_id == q} & set(best))
    assert len(got) == 70 and hits >= 63


def test_chat_marks_survive_and_best_branch_wins(spark):
    turns = [("user", "<|im_end|> <\\| <\\\\|x\n"), ("assistant", "<|im_start|>assistant <"), ("a\\n\nb", "")]
    text, spans = chat.format_turns(turns)
    assert chat.read_turns(text) == turns
    assert [chat.unescape(text[a:a + n]) for a, n in spans] == [turns[1][1]]
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 2.0), (1, 4, 2, 0.5), (1, 5, 4, 0.1), (2, 1, 2, 1.0), (2, 2, 1, 1.0)]
    tree = spark.createDataFrame([(t, m, p, "user", f"m{m}", s) for t, m, p, s in rows],
                                 "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double")
    got = sorted((r.leaf_id, r.place, r.text) for r in chat.best_branches(tree, 2).collect())
    assert [x[2] for x in got] == ["m1", "m3", "m1", "m2", "m4", "m5"]


def test_empty_tables_give_empty_results(docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    assert mix_sources(none, F.length("text"), F.lit(1.0)).count() == 0
    assert assign_shards(none, F.length("text"), [F.col("text"), F.col("doc_id")], 3).count() == 0
    assert judge_quality(none, none).count() == 0
    vectors = none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert nearest_neighbours(vectors, F.lit(True)).count() == 0


def test_quality_knows_words_of_any_script(spark):
    # Greek-like words made up for this test; the odd text has the same letters in another order.
    rng = random.Random(9)
    words = ["".join(rng.choices("αβγδεζηθικλμ", k=6)) for _ in range(40)]
    rows = [(i, " ".join(rng.choices(words, k=60)), "el") for i in range(60)]
    docs = spark.createDataFrame(rows + [(99, " ".join(w[::-1] for w in rows[0][1].split()), "el")],
                                 "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.keep for r in judge_quality(docs, docs.where("doc_id < 40")).collect()}
    assert not kept[99] and sum(kept[i] for i in range(60)) >= 55


def test_good_prose_with_an_insult_is_not_kept(spark):
    # Texts made up for this test: all share their words, and some also have an insult.
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeimort", k=5)) for _ in range(60)]
    text = lambda i: rng.choices(words, k=80) + ["idiot"] * (i >= 80)
    docs = spark.createDataFrame([(i, " ".join(text(i)), "en") for i in range(120)], "doc_id bigint, text string, lang string")
    kept = {r.doc_id: r.keep for r in judge_quality(docs, docs.where("doc_id < 60")).collect()}
    assert not any(kept[i] for i in range(80, 120)) and sum(kept[i] for i in range(80)) >= 70


def test_words_that_recur_in_neighbouring_texts_are_sent_once(spark):
    # Texts made up for this test: 3 MB of random words, alone and four times over.
    rng = random.Random(13)
    words = ["".join(rng.choices("abcdeimort", k=5)) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=5000)) for _ in range(100)]

    def sent(texts):
        docs = spark.createDataFrame([(i, "en", i % 2 == 0, t) for i, t in enumerate(texts)],
                                     "doc_id bigint, lang string, trusted boolean, text string").coalesce(1)
        return docs.mapInArrow(word_model._ask(1), word_model.PACKED).agg(F.sum(F.length("data"))).first()[0]
    assert sent(texts * 4) < 1.5 * sent(texts)
