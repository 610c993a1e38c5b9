"""Surprise of texts under a model of the words and word pairs of trusted text.

The counts of the model grow with the corpus, so no task holds all of them.
Neighbouring documents form a block, and the distinct words and pairs of a block
are sent as sorted hashes to shards.  A shard adds up how often trusted text has
each of them and answers every block, where its texts are then scored.  The larger
a block, the fewer keys are sent for the same text; its texts are read in groups, so
that a task holds the distinct keys of a block but the single words of one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.common import SPACES
from fleetlens.llm.passages import RunHashes

#: Characters that are read at a time, and bytes of text in a block.
PIECE, BLOCK = 1 << 20, 1 << 25
#: Share of words that the model expects to be new, and to be spelled letter by letter.
NEW_WORDS = 0.1
#: A word's followers weigh as much as its successor's own frequency from so many on.
PAIR_WEIGHT = 20
#: Bits of a key within its range, and bytes of text for each range.  About one new pair in a
#: thousand meets another's key.
KEY_BITS, RANGE = 28, 1 << 22
#: Bits of a key within its shard, which has four ranges.
SHARD_BITS = KEY_BITS + 2
#: Keys of the number of all words and of the start of a text.
ALL_WORDS, START = np.uint64(0), np.uint64(1)
#: From here on, scripts mostly have no spaces; each character is a word.
UNSPACED = 0x2E80
#: ``n`` keys are packed in ``data``, of which ``words`` are those of words.
PACKED = "block bigint, shard int, n int, words int, data binary"


class Words(NamedTuple):
    """Words in order; every text begins with the word ``START``."""

    key: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    spelled: np.ndarray
    letters: np.ndarray


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def read_words(texts: list[str], hashes: RunHashes, spelling=None) -> Words:
    """Words of some texts; ``spelling`` gives the bits of each character of a text, and of
    the space after it."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    alone, space = codes >= UNSPACED, np.zeros(len(codes), bool)
    for char in SPACES:
        space |= codes == ord(char)
    begin = ~space & (np.append(True, (space | alone)[:-1]) | alone)
    starts, stops = np.flatnonzero(begin), np.flatnonzero(begin | space)
    ends = stops[np.searchsorted(stops, starts, "right")]
    key = hashes.runs(hashes.sums(_mixed(codes.astype(np.uint64) + np.uint64(1 << 40))), starts, ends)
    firsts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    at = np.searchsorted(starts, firsts)
    text = np.searchsorted(firsts, starts, "right") - 1
    spelled = np.zeros(len(starts))
    if spelling is not None:
        sums = np.append(0, np.cumsum(np.concatenate([spelling(t) for t in texts])))
        spelled = sums[ends + ~alone[starts]] - sums[starts]
    key, text = np.insert(key, at, START), np.insert(text, at, np.arange(len(texts)))
    pair = _mixed(np.append(START, key[:-1]) * np.uint64(0x9E3779B97F4A7C15) + key)
    return Words(key, pair, text, np.insert(spelled, at, 0), np.insert(ends - starts, at, 0))


def placed(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Range of each key, followed by ``KEY_BITS`` of the key."""
    half, bits = np.uint64(32), np.uint64(KEY_BITS)
    return ((keys >> half) * np.uint64(ranges) >> half) << bits | keys & np.uint64((1 << KEY_BITS) - 1)


def pack(*columns: np.ndarray) -> bytes:
    """Whole numbers below 2 ** 32, all first bytes before all second ones."""
    planes = [np.ascontiguousarray(c.astype("<u4")).view(np.uint8).reshape(-1, 4).T.tobytes() for c in columns]
    return pa.Codec("zstd", 3).compress(b"".join(planes), asbytes=True)


def unpack(data: bytes, n: int, columns: int) -> list[np.ndarray]:
    octets = np.frombuffer(pa.Codec("zstd").decompress(data, 4 * n * columns, asbytes=True), np.uint8)
    return [np.ascontiguousarray(c.T).view("<u4").ravel() for c in octets.reshape(columns, 4, n)]


def _pieces(text: str) -> Iterator[str]:
    """A text in parts of at most ``PIECE`` characters, between words if possible."""
    begin = 0
    while len(text) - begin > PIECE:
        cut = max(text.rfind(c, begin, begin + PIECE) for c in " \n") + 1
        cut = cut if cut > begin else begin + PIECE
        yield text[begin:cut]
        begin = cut
    yield text[begin:]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    """Numbered blocks of (row, doc_id, lang, trusted, text), the same in each pass."""
    first = TaskContext.get().partitionId() << 32
    row, block, held, size = first, first, [], 0
    for batch in batches:
        for doc_id, lang, trusted, text in zip(*(c.to_pylist() for c in batch.columns)):
            for piece in _pieces(text or ""):
                held.append((row, doc_id, lang, trusted, piece))
                size += len(piece.encode("utf-8", "replace")) + 1
                if size >= BLOCK:
                    yield block, held
                    block, held, size = block + 1, [], 0
            row += 1
    if held:
        yield block, held


def _groups(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``PIECE`` characters, with the place of the first."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > PIECE:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(text) + 1
    yield begin, texts[begin:]


def _placed_keys(words: Words, ranges: int) -> np.ndarray:
    """Keys of the number of all words, of each word and of each pair."""
    return placed(np.concatenate([[ALL_WORDS], words.key, words.pair]), ranges)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Values without repeats.  ``values`` is sorted in place, which takes less memory than
    a copy and less time than hashing."""
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _texts_with(words: Words, at: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words, once for each trusted text and for each other text with them."""
    place, size = at[1:len(words.key) + 1], int(at.max()) + 1
    return tuple(_distinct(words.text[own].astype(np.int64) * size + place[own]) % size for own in (good, ~good))


def _counted(words: Words, good: np.ndarray, ranges: int) -> list[np.ndarray]:
    """Distinct keys of a group, and three numbers for each: how often its trusted texts
    repeat the key, and for words how many trusted and how many other texts have it.

    A pair counts as repeated each time, a word each time but the first in a text.
    """
    keys, at = np.unique(_placed_keys(words, ranges), return_inverse=True)
    total = np.concatenate([[(good & (words.key != START)).sum()], good, good])
    texts, others = (np.bincount(x, minlength=len(keys)) for x in _texts_with(words, at, good))
    return [keys, *(x.astype(np.uint32) for x in (np.bincount(at, total, len(keys)) - texts, texts, others))]


def _ask(ranges: int):
    """Rows for each shard: the keys of a block with their numbers."""
    edges = np.arange((ranges - 1 >> SHARD_BITS - KEY_BITS) + 2, dtype=np.uint64) << np.uint64(SHARD_BITS)

    def rows(batches):
        for block, held in _blocks(batches):
            hashes, trusted, found = RunHashes(2 * PIECE + len(held)), np.array([h[3] for h in held]), []
            for begin, texts in _groups([h[-1] for h in held]):
                words = read_words(texts, hashes)
                found.append(_counted(words, trusted[begin:][words.text], ranges))
            cuts, sent = [np.searchsorted(f[0], edges) for f in found], []
            for shard, first in enumerate(edges[:-1]):
                keys, *numbers = (np.concatenate([f[i][c[shard]:c[shard + 1]] for f, c in zip(found, cuts)])
                                  for i in range(4))
                if len(keys):
                    keys, at = np.unique(keys, return_inverse=True)
                    repeats, texts, others = (np.bincount(at, x) for x in numbers)
                    sent.append((shard, len(keys), np.count_nonzero(texts + others),
                                 pack(np.diff(keys - first, prepend=np.uint64(0)), repeats, texts, others)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(sent), pa.int64()), *(pa.array(c, t) for c, t in zip(
                    zip(*sent), (pa.int32(), pa.int32(), pa.int32(), pa.binary())))], ["block", "shard", "n", "words", "data"])
    return rows


def _answer(asked: pd.DataFrame) -> pd.DataFrame:
    """The sums over all blocks for each key that a block sent to a shard: repeats of all
    keys, then the numbers of texts for those of words only."""
    read = [unpack(data, n, 4) for data, n in zip(asked["data"], asked["n"])]
    keys, at = np.unique(np.concatenate([np.cumsum(r[0], dtype=np.uint32) for r in read]), return_inverse=True)
    sums = [np.minimum(np.bincount(at, np.concatenate([r[i] for r in read]), len(keys)), 2 ** 32 - 1)[at]
            for i in (1, 2, 3)]
    edges = np.append(0, np.cumsum(asked["n"]))
    word = [r[2] + r[3] > 0 for r in read]
    return asked.assign(data=[pack(np.concatenate([sums[0][a:b], sums[1][a:b][w], sums[2][a:b][w]]))
                              for a, b, w in zip(edges, edges[1:], word)])


def _answers(rows: pd.DataFrame, word: np.ndarray) -> np.ndarray:
    """The three sums for each key of a block; ``word`` tells which are keys of words."""
    read = [np.split(unpack(data, n + 2 * words, 1)[0], [n, n + words])
            for data, n, words in zip(rows["data"], rows["n"], rows["words"])]
    repeats, texts, others = (np.concatenate(x) for x in zip(*read))
    sums = np.zeros((3, len(word)), np.uint32)
    sums[0], sums[1, word], sums[2, word] = repeats, texts, others
    return sums


def _send_texts(schema: pa.Schema):
    def rows(batches):
        for block, held in _blocks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))) as out:
                out.write_batch(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)],
                                                           schema=schema))
            yield pa.RecordBatch.from_arrays(
                [pa.array([block]), *(pa.array([x], pa.int32()) for x in (-1, 0, 0)),
                 pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["block", "shard", "n", "words", "data"])
    return rows


def word_bits(words: Words, trusted: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Bits of surprise of each word.

    ``at`` gives the places in ``counts`` of the number of all words, of each
    word and of each pair.  A trusted text is judged by the others: its own words
    are taken off the counts.
    """
    seen, n = counts[at].astype(np.float64), len(words.key)
    total = np.full(len(trusted), seen[0])
    own = trusted[words.text]
    total -= np.bincount(words.text, own & (words.key != START), len(trusted))
    for part in (slice(1, n + 1), slice(n + 1, None)):
        _, same, often = np.unique(words.text[own] * len(counts) + at[part][own], return_inverse=True, return_counts=True)
        seen[part][own] -= often[same]
    single, pair = seen[1:n + 1], seen[n + 1:]
    before = np.append(0, single[:-1])
    total = total[words.text]
    new = np.where(total > 0, NEW_WORDS, 1)
    chance = (1 - new) * single / np.maximum(total, 1) + new * np.exp2(-np.minimum(words.spelled, 1000))
    chance = (pair + PAIR_WEIGHT * chance) / (before + PAIR_WEIGHT)
    return np.where(words.key == START, 0, -np.log2(chance))


def shunned(words: Words, trusted: np.ndarray, at: np.ndarray, texts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each text, how clearly trusted texts avoid one of its words: the bits of
    surprise that so few of the texts with that word are trusted, the text itself aside.

    An insult that many texts have and no trusted one stands out, a rare word doesn't.
    """
    place, own = at[1:len(words.key) + 1], trusted[words.text]
    start = place[words.key == START][0]
    usual = texts[start] / max(texts[start] + others[start], 1)
    good, rest = texts[place] - own.astype(float), others[place] - (~own).astype(float)
    share = good / np.maximum(good + rest, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(good > 0, good * np.log2(share / usual), 0) + np.where(rest > 0, rest * np.log2((1 - share) / (1 - usual)), 0)
    most = np.zeros(len(trusted))
    np.maximum.at(most, words.text, np.where((share < usual) & (words.key != START), bits, 0))
    return most


def _score(ranges: int, spelling):
    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard")
        texts = pa.ipc.open_stream(rows["data"].iloc[0]).read_all().to_pydict()
        said, trusted = texts.pop("text"), np.array(texts["trusted"])
        hashes, spelled = RunHashes(2 * PIECE + len(said)), spelling()
        asked = []
        for _, group in _groups(said):
            keys, at = np.unique(_placed_keys(read_words(group, hashes), ranges), return_inverse=True)
            asked.append((keys, at.astype(np.int32)))
        keys = _distinct(np.concatenate([own for own, _ in asked]))
        asked = [(np.searchsorted(keys, own).astype(np.int32), at) for own, at in asked]
        word = np.zeros(len(keys), bool)
        for place, at in asked:
            # After the number of all words come the words, then as many pairs.
            word[place[at[1:len(at) // 2 + 1]]] = True
        if rows["shard"].iloc[0] != -1 or rows["n"].sum() != len(keys) or rows["words"].sum() != word.sum():
            raise RuntimeError("documents came in another order when they were read again")
        answers, found = _answers(rows.iloc[1:], word), []
        for (begin, group), (place, at) in zip(_groups(said), asked):
            words, own = read_words(group, hashes, spelled), trusted[begin:begin + len(group)]
            repeats, good, others = answers[:, place].astype(np.int64)
            found.append(pd.DataFrame({
                "chars": [len(t) for t in group], "letters": np.bincount(words.text, words.letters, len(group)),
                "bits": np.bincount(words.text, word_bits(words, own, at, repeats + good), len(group)),
                "spelled": np.bincount(words.text, words.spelled, len(group)),
                "shunned": shunned(words, own, at, good, others)}))
        return pd.concat([pd.DataFrame(texts), pd.concat(found, ignore_index=True)], axis=1)
    return scored


def surprise_of_texts(docs: DataFrame, spelling) -> DataFrame:
    """Rows (row, doc_id, lang, trusted, chars, letters, bits, spelled, shunned), one or,
    for very long texts, several for each row of ``docs``, which has ``doc_id``, ``lang``,
    ``trusted`` and ``text``.  ``bits`` is the surprise of the words, ``spelled`` that
    of their ``letters`` and the space after each word, and ``shunned`` tells how clearly trusted texts avoid a word.

    ``spelling`` returns, in a task, the function that gives the bits of each
    character of a text and of the space after it.  ``docs`` is read twice and must come in the same order.
    """
    docs = docs.select("doc_id", F.col("lang").cast("string"), "trusted", F.col("text").cast("string"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE + 1
    kind = dict(docs.dtypes)["doc_id"]
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("trusted", pa.bool_()),
                        ("text", pa.string())])
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    answers = docs.mapInArrow(_ask(ranges), PACKED).groupBy("shard").applyInPandas(_answer, PACKED)
    scores = "row bigint, doc_id bigint, lang string, trusted boolean, chars bigint, letters double, bits double, " \
             "spelled double, shunned double"
    return (docs.mapInArrow(_send_texts(schema), PACKED).union(answers).groupBy("block")
            .applyInPandas(_score(ranges, spelling), scores)
            .withColumn("doc_id", F.col("doc_id").cast(kind)))
