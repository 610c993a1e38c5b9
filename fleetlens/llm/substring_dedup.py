"""Removal of passages that an earlier document has, by relative Lempel-Ziv parsing."""

from __future__ import annotations

from itertools import accumulate, compress

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.passages import Cover, Search, Words, covered, recurring_windows, with_text_id
from fleetlens.tables import read_table

WINDOW_WORDS = 50
GRAM_WORDS = 10


def parse_block(covers: list[Cover], length: int) -> list[list[tuple[int, int]]]:
    """Factor each text against the block's texts from earlier documents.

    The index holds the runs of ``length`` words that were new when their text
    was read, and where they stand.  A run found there is followed word by word
    through the text it points to, which gives the factor.  The next run tried is
    the first that sticks out over the factor's end, so that copies across the
    boundary of two factors are found as well.  Gives ranges of run starts.
    """
    index: dict[bytes, tuple[list[bytes], int]] = {}
    fresh: dict[bytes, tuple[list[bytes], int]] = {}
    found, current = [], None
    for cover in covers:
        if cover.doc_id != current:
            index.update(fresh)
            fresh, current = {}, cover.doc_id
        words = cover.text.split(b" ")
        edges = [0, *accumulate(len(w) + 1 for w in words)]
        factors, at = [], 0
        while at + length <= len(words):
            run = cover.text[edges[at]:edges[at + length] - 1]
            if run not in index:
                fresh.setdefault(run, (words, at))
                at += 1
                continue
            source, place = index[run]
            size = length
            while (at + size < len(words) and place + size < len(source)
                   and words[at + size] == source[place + size]):
                size += 1
            factors.append((at, at + size - length))
            at += size - length + 1
        found.append(factors)
    return found


def repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Rows (doc_id, text_id, ranges): word runs that a smaller doc_id has too.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null and short
    texts give no row.  Rows that repeat a doc_id count as one document.
    """
    search = Search(Words, length, min(GRAM_WORDS, length), lambda: F.col("doc_id") > F.col("first.doc_id"),
                    lambda covers: parse_block(covers, length))
    return recurring_windows(with_text_id(docs), search)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Rows (doc_id, n_words, n_removed, kept): each text without the passages of
    ``length`` words or more that a document with a smaller id has.

    Passages are judged on the texts as given.  Kept words are joined by one
    space.  A null text has no words; every input row gives one row.
    Rows without a doc_id count as documents with larger ids than all others.
    """
    texts = with_text_id(docs)
    joined = texts.join(repeated_passages(docs, length), ["doc_id", "text_id"], "left")

    @F.pandas_udf("n_words bigint, n_removed bigint, kept string")
    def keep(texts, ranges):
        import pandas as pd
        out = []
        for text, spans in zip(texts, ranges):
            words = (text or b"").split()
            gone = covered(spans, length, len(words))
            out.append((len(words), int(gone.sum()), b" ".join(compress(words, ~gone)).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])
    return (joined.select(F.col("given_id").cast("bigint").alias("doc_id"), keep("text", "ranges").alias("out"))
            .select("doc_id", "out.*"))


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document, and a digest of those that stay."""
    kept = remove_repeated_passages(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
