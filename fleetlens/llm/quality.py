"""Text quality from a model of the words and word pairs of trusted text.

Words that trusted text does not have are judged by their spelling, under an
interpolated modified Kneser-Ney model of letters: characters fall into 64
classes, and runs of four classes are counted over all trusted text.  The table
of letters has at most 64 ** 4 entries of one byte, so that it fits every task;
the counts of words grow with the corpus and stay spread over the tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.common import small_side, stored
from fleetlens.llm.word_model import surprise_of_texts
from fleetlens.tables import read_table

ORDER, CLASSES = 4, 64
#: Characters are counted and scored so many at a time.
CHUNK = 1 << 22
#: The model keeps surprise in steps of this part of a bit.
STEPS = 16
#: Bits that tell apart the characters of the last class.
OTHER_BITS = 16
#: Share of trusted documents of a language that its threshold lets through.
KEPT_SHARE = 0.995
#: What documents are judged by, and the columns of the thresholds.
MEASURES = {"perplexity": "threshold", "spelling": "spelling_threshold", "shunned": "shunned_threshold"}

_MARKS = " \n.,!?;:'\"()[]{}-_|*#$%&@/\\+=<>~^`"


def character_classes() -> np.ndarray:
    """Class of every character below U+0250; any other character is class 63.

    1 to 26 are a to z, then come upper case, digits, other letters in five
    groups, and the common marks one by one.
    """
    table = np.full(0x250, 63, np.uint32)
    for code in range(0x250):
        char = chr(code)
        if "a" <= char <= "z":
            table[code] = code - 96
        elif char.isupper():
            table[code] = 27
        elif char.isdigit():
            table[code] = 28
        elif char.isalpha():
            table[code] = 29 + code % 5
    for place, char in enumerate(_MARKS[:29]):
        table[ord(char)] = 34 + place
    return table


def grams(text: str, table: np.ndarray) -> Iterator[np.ndarray]:
    """Every character of a text with the three before it, as one number; class 0
    stands before the start."""
    last = np.zeros(ORDER - 1, np.uint32)
    for begin in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[begin:begin + CHUNK].encode("utf-32-le", "surrogatepass"), np.uint32)
        classes = np.concatenate([last, table[np.minimum(codes, 0x24F)]])
        classes[ORDER - 1:][codes >= 0x250] = CLASSES - 1
        runs = classes[:len(codes)].copy()
        for place in range(1, ORDER):
            runs = runs * CLASSES + classes[place:place + len(codes)]
        last = classes[-(ORDER - 1):]
        yield runs


def count_grams(trusted: DataFrame) -> DataFrame:
    """Rows (gram, count) over all texts; each task adds up its own first."""
    def counted(batches):
        table = character_classes()
        for batch in batches:
            found = np.zeros(CLASSES ** ORDER, np.int64)
            for text in batch["text"]:
                for runs in grams(text or "", table):
                    np.add.at(found, runs, 1)
            seen = np.flatnonzero(found)
            yield pd.DataFrame({"gram": seen, "count": found[seen]})
    return (trusted.select(F.col("text").cast("string").alias("text"))
            .mapInPandas(counted, "gram bigint, count bigint")
            .groupBy("gram").agg(F.sum("count").alias("count")))


def smoothed(counts: DataFrame) -> DataFrame:
    """Rows (gram, own, context_rest): the discounted share of a gram in its
    context, and the weight its context leaves to the next shorter one.

    Grams seen once, twice and more often are discounted by amounts estimated
    from how many grams were seen one to four times.
    """
    n = counts.agg(*[F.count_if(F.col("count") == i).alias(f"n{i}") for i in (1, 2, 3, 4)]).first()
    base = n["n1"] / (n["n1"] + 2 * n["n2"]) if n["n1"] else 0.5
    off = [min(max(i - (i + 1) * base * n[f"n{i + 1}"] / n[f"n{i}"], 0.1), i - 0.1) if n[f"n{i}"] else 0.5
           for i in (1, 2, 3)]
    count = F.col("count")
    discount = F.when(count == 1, off[0]).when(count == 2, off[1]).otherwise(off[2])
    rows = counts.withColumn("context", F.expr(f"gram div {CLASSES}"))
    contexts = rows.groupBy("context").agg(F.sum("count").alias("total"), F.sum(discount).alias("left"))
    return rows.join(contexts, "context").select(
        "gram", ((count - discount) / F.col("total")).alias("own"),
        (F.col("left") / F.col("total")).alias("context_rest"))


def learn_surprise(trusted: DataFrame) -> np.ndarray:
    """Bits of surprise of every gram, in steps, from all trusted texts.

    The counts of a shorter gram are the numbers of different characters seen
    before it.  Counting and the joins with contexts run on Spark; the driver
    receives the tables of shares, which the number of classes bounds.
    """
    counts = stored(count_grams(trusted), "gram-counts")
    levels = [counts]
    for size in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].groupBy((F.col("gram") % CLASSES ** size).alias("gram"))
                      .agg(F.count("*").alias("count")))
    chance = np.full(1, 1 / CLASSES, np.float32)
    for level in reversed(levels):
        shares = smoothed(level).toPandas()
        size = len(chance) if len(chance) > 1 else 1
        chance = np.tile(chance, CLASSES)[:size * CLASSES] if size > 1 else np.full(CLASSES, 1 / CLASSES, np.float32)
        gram = shares["gram"].to_numpy(np.int64)
        rest = np.ones(len(chance) // CLASSES, np.float32)
        rest[gram // CLASSES] = shares["context_rest"]
        chance *= np.repeat(rest, CLASSES)
        chance[gram] += shares["own"].to_numpy(np.float32)
    return np.clip(-np.log2(np.maximum(chance, 1e-30)) * STEPS, 0, 255).astype(np.uint8)


def learn_halves(trusted: DataFrame) -> list[np.ndarray]:
    """Surprise of every gram by either half of the trusted texts, which a checksum
    of the text decides, so that copies fall into one half."""
    half = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")) % 2
    return [learn_surprise(trusted.where(half == part)) for part in (0, 1)]


def speller(halves: Broadcast) -> Callable[[], Callable[[str], np.ndarray]]:
    """In a task, gives the function from a text to the bits of each character and of the
    space after it.

    A text is judged by the half that it doesn't fall into.  So no trusted text is
    judged by a model that has learned from it, and thresholds hold for others too.
    """
    def ready():
        table, tables = character_classes(), halves.value

        def spelled(text: str) -> np.ndarray:
            bits = tables[1 - zlib.crc32(text.encode("utf-8", "replace")) % 2]
            runs = np.concatenate(list(grams(text + " ", table)))
            return bits[runs] / STEPS + np.where(runs % CLASSES == CLASSES - 1, OTHER_BITS, 0)
        return spelled
    return ready


def judge_quality(docs: DataFrame, trusted_ids: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Rows (doc_id, lang, perplexity, threshold, spelling, spelling_threshold, shunned,
    shunned_threshold, keep) for every document.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; ``trusted_ids`` has the bigint
    ``doc_id`` of documents known to be good.  ``perplexity`` is that of a
    character, from the surprise of the words, and ``spelling`` that of a letter from
    the three before it.  ``shunned`` is high if a document has a word, such as an
    insult, that many texts have but hardly any trusted one.  A document is kept if each is at most that of a share of
    ``kept_share`` of the trusted ones in its language; a language without trusted documents, or null, uses the
    threshold of all.  Null and empty texts are not kept.  Without trusted
    documents there is no threshold, and every text is kept.
    """
    ids = stored(trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True)), "trusted")
    trusted = small_side(ids)
    docs = docs.select("doc_id", "text", "lang").join(trusted, "doc_id", "left").withColumn(
        "trusted", F.coalesce("trusted", F.lit(False)))
    if trusted is ids:  # A shuffle may deal rows out in another order each time.
        docs = stored(docs, "trusted-marked")
    surprise = docs.sparkSession.sparkContext.broadcast(learn_halves(docs.where("trusted")))
    bits = surprise_of_texts(docs, speller(surprise))
    per_char = {name: F.when(F.sum(size) > 0, F.pow(F.lit(2.0), F.sum(total) / F.sum(size))).alias(name)
                for name, total, size in (("perplexity", "bits", "chars"), ("spelling", "spelled", "letters"))}
    scored = stored(bits.groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", "lang", "trusted")],
                                            *per_char.values(), F.max("shunned").alias("shunned")), "perplexities")
    limits = stored(scored.where("trusted").rollup("lang").agg(
        F.grouping("lang").alias("overall"),
        *[F.percentile_approx(m, kept_share, 10_000).alias(t) for m, t in MEASURES.items()]), "quality-limits")
    general = limits.where("overall = 1").first()
    own = limits.where("overall = 0 and lang is not null").drop("overall")
    judged = scored.join(F.broadcast(own), "lang", "left").withColumns({
        t: F.coalesce(t, F.lit(general[t] if general else None).cast("double")) for t in MEASURES.values()})
    keep = F.col("perplexity").isNotNull()
    for measure, limit in MEASURES.items():
        keep &= F.coalesce(F.col(measure) <= F.col(limit), F.lit(True))
    return judged.select("doc_id", "lang", *[c for pair in MEASURES.items() for c in pair], keep.alias("keep"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and
    whether to keep it."""
    good = read_table(spark, root, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return judge_quality(read_table(spark, root, "documents"), good)
