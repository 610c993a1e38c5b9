"""Removal of byte strings that occur more than once, by suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm.passages import Cover, Octets, Search, covered, recurring_windows, with_text_id
from fleetlens.tables import read_table

WINDOW_BYTES = 400
GRAM_BYTES = 96


def previous_matches(order: np.ndarray, same_as_last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order, whether an earlier one and whether any other
    shares the prefix looked for.

    ``order`` has the text position of each suffix, ``same_as_last`` whether its
    prefix equals that of the suffix before it.  The longest previous factor of a
    position is its match with the nearest smaller positions on either side in
    this order.  It is long enough exactly if one of them lies in the same run of
    equal prefixes, that is, if the position is not the smallest of its run.
    """
    run = np.cumsum(~same_as_last) - 1
    starts = np.flatnonzero(~same_as_last)
    smallest = np.minimum.reduceat(order, starts) if len(order) else order
    return order != smallest[run], np.diff(np.append(starts, len(order)))[run] > 1


def suffix_order(text: bytes, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of ``starts`` in order of the ``length`` bytes that begin there, ties
    by index, and whether each string equals the one before it.

    Starts are dealt by their leading bytes first, so that only strings that share
    these are copied from the text at a time.
    """
    octets, heads = np.frombuffer(text, np.uint8), np.zeros(len(starts), np.uint64)
    for i in range(min(8, length)):
        heads = (heads << np.uint64(8)) | octets[starts + i]
    order = np.argsort(heads, kind="stable")
    edges = np.concatenate([[0], np.flatnonzero(np.diff(heads[order])) + 1, [len(order)]])
    shared = np.flatnonzero(np.diff(edges) > 1)
    order, places, same = order.tolist(), starts.tolist(), [False] * len(order)
    for begin, end in zip(edges[shared].tolist(), edges[shared + 1].tolist()):
        run = sorted((text[places[i]:places[i] + length], i) for i in order[begin:end])
        order[begin:end] = [i for _, i in run]
        same[begin + 1:end] = [x[0] == y[0] for x, y in zip(run, run[1:])]
    return np.array(order, np.int64), np.array(same, bool)


def match_block(covers: list[Cover], length: int, keep_first: bool) -> list[list[tuple[int, int]]]:
    """Ranges of starts in each text of strings of ``length`` bytes that recur in
    the block: earlier only with ``keep_first``, else anywhere."""
    sizes = [len(c.text) - length + 1 for c in covers]
    # Each text has ``length`` - 1 more bytes than starts.
    starts = np.arange(sum(sizes)) + np.repeat(np.arange(len(sizes)) * (length - 1), sizes)
    positions, same = suffix_order(b"".join(c.text for c in covers), starts, length)
    earlier, anywhere = previous_matches(positions, same)
    flags = np.zeros(len(positions) + 2, np.int8)
    flags[positions + 1] = earlier if keep_first else anywhere
    found, begin = [], 1
    for size in sizes:
        part = np.concatenate([[0], flags[begin:begin + size], [0]])
        edges = np.diff(part)
        found.append(list(zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1)))
        begin += size
    return found


def repeated_strings(docs: DataFrame, length: int = WINDOW_BYTES, keep_first: bool = True) -> DataFrame:
    """Rows (doc_id, text_id, ranges): starts of strings of ``length`` bytes that
    occur more than once.

    With ``keep_first``, the occurrence with the smallest doc_id and place is left
    out.  Needs ``doc_id`` and ``text``; other columns are ignored.  Null and short
    texts give no row; matches never cross documents.
    """
    def repeats():
        if not keep_first:
            return F.col("n") > 1
        return F.struct("doc_id", "start") > F.struct("first.doc_id", "first.start")
    search = Search(Octets, length, min(GRAM_BYTES, length), repeats,
                    lambda covers: match_block(covers, length, keep_first))
    return recurring_windows(with_text_id(docs), search)


def remove_repeated_strings(docs: DataFrame, length: int = WINDOW_BYTES, keep_first: bool = True) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept): each text, as bytes,
    without the strings of ``length`` bytes or more that occur more than once.

    Strings are judged on the texts as given.  ``n_spans`` counts maximal removed
    runs.  A null text is empty; every input row gives one row.
    Rows without a doc_id count as documents with larger ids than all others.
    """
    texts = with_text_id(docs)
    joined = texts.join(repeated_strings(docs, length, keep_first), ["doc_id", "text_id"], "left")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def keep(texts, ranges):
        import pandas as pd
        out = []
        for text, spans in zip(texts, ranges):
            octets = np.frombuffer(text or b"", np.uint8)
            gone = covered(spans, length, len(octets))
            runs = int((np.diff(np.append(False, gone).astype(np.int8)) == 1).sum())
            out.append((len(octets), int(gone.sum()), runs, octets[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])
    return (joined.select(F.col("given_id").cast("bigint").alias("doc_id"), keep("text", "ranges").alias("out"))
            .select("doc_id", "out.*"))


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from each document if no copy of a repeated string stays,
    and a digest of the rest."""
    kept = remove_repeated_strings(read_table(spark, root, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
