"""Language identification by compression.

For each language, some labelled text becomes a raw-content dictionary of the
Zstandard compressor.  A text is encoded with every dictionary, and the language
whose dictionary makes it smallest wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from fleetlens.llm.common import stored
from fleetlens.tables import read_table

#: Bytes of labelled text that make up the dictionary of one language.
DICTIONARY_BYTES = 100_000
#: Most documents that make up the dictionary of one language.
DICTIONARY_ROWS = 1_000
#: Texts are encoded in pieces of this many characters, so that a long text is
#: compared with the dictionaries throughout and not with itself.
PIECE = 2_000
#: Least lead of the best language over the second, as a share of its size.
MIN_MARGIN = 0.005
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """A text in lower case with one space for digits, marks and spaces, or nothing if
    that leaves no letter but, say, fractions."""
    found = _NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return found if any(map(str.isalpha, found)) else ""


def learn_dictionaries(labelled: DataFrame, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """Dictionary text by language, from a bounded sample of labelled rows.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; null languages and texts
    without letters teach nothing.  A hash of the doc_id draws about twice
    ``DICTIONARY_ROWS`` documents of each language, or all of a smaller one.
    They are taken in hashed order until a language has ``size`` bytes or
    ``DICTIONARY_ROWS`` documents, so one task ranks, and the driver receives, no
    more than that, however large the table is.
    """
    spread = Window.partitionBy("lang").orderBy("rank", "doc_id")
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    keys = stored(rows.select("lang", "doc_id", F.xxhash64(F.lit("language"), "doc_id").alias("rank"),
                              F.octet_length("text").alias("bytes")), "language-keys")
    share = 2 * DICTIONARY_ROWS / F.count(F.lit(1))
    place = F.shiftrightunsigned("rank", 11) / float(1 << 53)
    # One number a language is far less than its dictionary, which every task gets too.
    shares = F.broadcast(keys.groupBy("lang").agg(share.alias("share")))
    drawn = (keys.join(shares, "lang").where(place < F.col("share"))
             .withColumn("place", F.row_number().over(spread)).where(F.col("place") <= DICTIONARY_ROWS)
             .withColumn("before", F.sum("bytes").over(spread) - F.col("bytes"))
             .where(F.col("before") < size).select("lang", "doc_id", "rank", "before"))
    texts = (rows.join(F.broadcast(drawn), ["lang", "doc_id"])
             .select("lang", "rank", "doc_id", F.substring("text", 1, size).alias("text")).collect())
    joined: dict[str, list[str]] = {}
    for row in sorted(texts, key=lambda r: (r["lang"], r["rank"], r["doc_id"], r["text"])):
        joined.setdefault(row["lang"], []).append(letters_only(row["text"]))
    return {lang: " ".join(parts).encode()[:size] for lang, parts in joined.items()}


class Encoders:
    """One compressor per language, built when a task first needs them."""

    def __init__(self, dictionaries: dict[str, bytes], level: int = 6):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for lang in self.languages:
            learned = zstandard.ZstdCompressionDict(dictionaries[lang],
                                                    dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            learned.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(
                dict_data=learned, write_content_size=False, write_dict_id=False))

    def best(self, text: str | None) -> tuple[str, float]:
        """The language that encodes a text smallest, and its lead from 0 to 1."""
        letters = letters_only(text)
        if not letters or not self.languages:
            return UNKNOWN, 0.0
        pieces = [letters[i:i + PIECE].encode() for i in range(0, len(letters), PIECE)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), lang)
                       for c, lang in zip(self.compressors, self.languages))
        if len(sizes) == 1:
            return sizes[0][1], 1.0
        return sizes[0][1], 1.0 - sizes[0][0] / sizes[1][0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes],
                       min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to rows with a ``text``.

    ``score`` is the lead of the best language over the second: 0 is a tie, which
    goes to the first by name.  A text is accepted if its lead reaches
    ``min_margin``.  Null texts, and texts without letters, are ``und`` and never
    accepted, and so is every text if no language was learned.  Input columns
    of these names are replaced.
    """
    @F.pandas_udf("lang string, score double")
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoders = Encoders(dictionaries)
        for batch in texts:
            yield pd.DataFrame([encoders.best(t) for t in batch], columns=["lang", "score"])

    names = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    found = docs.select(*names, guess(F.col("text").cast("string")).alias("__guess"))
    lang, score = F.col("__guess.lang"), F.col("__guess.score")
    return found.select(*names, lang.alias("lang_pred"), score.alias("score"),
                        ((lang != UNKNOWN) & (score >= min_margin)).alias("accepted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, told by a checksum of their ids, is held out:
    no dictionary is learned from it.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = identify_languages(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")
