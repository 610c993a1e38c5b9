"""The stages of the corpus pipeline and the benchmark search on small rows made up for
these tests: null ids, repeated rows, and own columns named like those of the operators."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from fleetlens.llm.decontamination import contaminated
from fleetlens.llm.substring_dedup import remove_repeated_passages
from fleetlens.llm.suffix_dedup import remove_repeated_strings

OWN = ["score", "copies", "size", "target", "lang_pred", "accepted", "component_id", "source_size", "__key", "a.b"]
SCHEMA = "doc_id int, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in OWN)


def _text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(i, _text(i)) for i in range(20)] + [
        (20, _text(3)), (21, None), (22, ""), (4, _text(4)), (5, _text(99)), (None, _text(50)), (None, _text(50)),
        (None, _text(51)), (None, _text(7))]
    return spark.createDataFrame([(i, t, "xx", f"s{(i or 0) % 2}", *[f"{c}{i}" for c in OWN]) for i, t in texts], SCHEMA)


def own_columns_stay(rows):
    return all(r[c] == f"{c}{r.doc_id}" for r in rows for c in OWN)


def test_one_of_each_group_stays(spark, docs):
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, "")
    rows = kept.collect()
    assert kept.columns == docs.columns and own_columns_stay(rows)
    # 20 copies 3; 21 and 22 have no words; 4 and 5 are repeated; a text without id copies 7.
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == [*range(20), 21]
    assert sorted(r.text for r in rows if r.doc_id is None) == sorted([_text(50), _text(51)])


def test_documents_with_benchmark_items_go(spark, docs, tmp_path):
    items = [(1, _text(8, 20)), (None, _text(51, 20)), (2, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    rows = kept.collect()
    assert kept.columns == docs.columns and own_columns_stay(rows) and len(rows) == docs.count() - 2
    assert not {r.text for r in rows} & {_text(8), _text(51)}


def test_language_mixing_and_sharding_keep_own_columns(spark, docs):
    for stage, more in ((pipeline.keep_known_languages, []), (pipeline.mix_to_weights, []),
                        (pipeline.shard, ["shard", "slot"])):
        found = stage(spark, docs, "")
        rows = found.collect()
        assert found.columns == docs.columns + more and rows and own_columns_stay(rows)
        assert stage(spark, docs.limit(0), "").count() == 0


def test_short_items_are_found_within_sentences(spark):
    docs = spark.createDataFrame([(1, "Paris is the capital, of France."), (2, "the capital city of France"),
                                  (None, "Capital of France"), (4, "capital of"), (5, _text(1) + " yes")],
                                 "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "capital of France"), (2, "Yes!"), (3, "?"), (4, _text(1, 9)), (5, None)],
                                  "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, items).collect()}
    assert found == {(1, 1), (None, 1), (5, 2), (5, 4)}


def test_benchmark_search_finds_what_brute_force_finds(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdef", k=4)) for _ in range(400)]
    items = {i: rng.choices(words, k=rng.randint(1, 40)) for i in range(60)}
    texts = {}
    for i in range(200):
        text = rng.choices(words, k=rng.choice([5, 50, 500]))
        part = list(items[rng.randrange(60)])
        for _ in range(rng.randint(0, 2)):
            part[rng.randrange(len(part))] = "changed"
        at = rng.randrange(len(text))
        texts[i] = text[:at] + part + text[at:]
    runs = lambda ws, n: {tuple(ws[i:i + n]) for i in range(len(ws) - n + 1)}
    expected = set()
    for j, item in items.items():
        wanted = runs(item, min(5, len(item)))
        expected |= {(i, j) for i, t in texts.items() if len(wanted & runs(t, min(5, len(item)))) >= 0.8 * len(wanted)}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in rows.items()], f"{name} int, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(table(texts, "doc_id"), table(items, "item_id")).collect()}
    assert found <= expected and len(found) >= 0.99 * len(expected) > 100


def test_repeats_are_removed_from_texts_without_id(docs):
    texts = docs.where("doc_id is null or doc_id = 7")
    gone = lambda rows: sorted((r.doc_id or 0, r.n_removed > 0) for r in rows.collect())
    # Equal texts without an id count as one document, and one text copies that of 7.
    assert gone(remove_repeated_passages(texts, 20)) == [(0, False)] * 3 + [(0, True), (7, False)]
    assert gone(remove_repeated_strings(texts.where(F.col("text") != _text(50)), 100)) == [(0, False), (0, True), (7, False)]
