"""Conversations for chat training, from trees of replies."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, functions as F, Window

from fleetlens.llm.common import stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: str) -> str:
    """Put one more backslash into each ``<|``, so that no text holds a mark."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turns(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One string for (role, text) turns, and where (start, length) it holds the
    texts of the ``trained`` role, which count for the loss."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        name = escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
        head, body = f"{START}{name}\n", escape(text)
        if role == trained:
            spans.append((length + len(head), len(body)))
        parts += [head, body, END + "\n"]
        length += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    turns = []
    for part in formatted.split(START)[1:]:
        name, _, body = part.partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((role, unescape(body[:-len(END) - 1])))
    return turns


def _jumps(nodes: DataFrame) -> list[DataFrame]:
    """For each power of two, the message that many replies above each message,
    and the score of the messages passed.  Found by joining the table with itself;
    a table is written once per power."""
    tree, step = F.col("tree_id"), []
    parents = nodes.select("tree_id", F.col("message_id").alias("up"))
    jump = nodes.withColumnRenamed("parent_id", "up").join(parents, ["tree_id", "up"]).select(
        "tree_id", "message_id", "up", "score")
    longest = nodes.count()
    while 2 ** len(step) <= longest:
        jump = stored(jump, "reply-jumps")
        if jump.isEmpty():
            break
        step.append(jump)
        higher = jump.select(tree, F.col("message_id").alias("up"), F.col("up").alias("top"),
                             F.col("score").alias("more"))
        jump = jump.join(higher, ["tree_id", "up"]).select(
            "tree_id", "message_id", F.col("top").alias("up"), (F.col("score") + F.col("more")).alias("score"))
    return step


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Rows (tree_id, leaf_id, place, role, text): the messages from root to leaf
    of the ``branches`` best branches of each tree, in order of ``place``.

    ``messages`` has bigint ``tree_id``, ``message_id`` and ``parent_id``, and
    ``role``, ``text`` and ``score``; other columns are ignored.  A branch ranks
    by the sum of its scores, null counting as 0, ties to the smaller leaf.  A
    message whose parent is null or missing is a root.  Messages that reply to
    each other in a circle have no root and are left out.  Of rows with one
    tree_id and message_id, one is used.
    """
    messages = stored(messages.select("tree_id", "message_id", "parent_id", "role", "text",
                                      F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
                      .dropDuplicates(["tree_id", "message_id"]), "replies")
    nodes = messages.select("tree_id", "message_id", "parent_id", "score")
    jumps = _jumps(nodes)
    replied = nodes.select("tree_id", F.col("parent_id").alias("message_id"))
    ends = nodes.join(replied, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf_id"), F.col("message_id").alias("at"), F.lit(0.0).alias("total"))
    for jump in reversed(jumps):
        step = jump.withColumnRenamed("message_id", "at")
        ends = ends.join(step, ["tree_id", "at"], "left").select(
            "tree_id", "leaf_id", F.coalesce("up", "at").alias("at"),
            (F.col("total") + F.coalesce("score", F.lit(0.0))).alias("total"))
    roots = nodes.select("tree_id", F.col("message_id").alias("at"), "score")
    rank = Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf_id")
    chosen = (ends.join(roots, ["tree_id", "at"]).withColumn("total", F.col("total") + F.col("score"))
              .withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= branches))
    # Each step doubles the messages found on a branch, from far apart to all.
    found = stored(chosen.select("tree_id", "leaf_id", F.col("leaf_id").alias("at"), F.lit(0).alias("above")),
                   "reply-branches")
    for power, jump in reversed(list(enumerate(jumps))):
        step = jump.select("tree_id", F.col("message_id").alias("at"), "up")
        own = F.struct("at", "above")
        higher = F.struct(F.col("up").alias("at"), (F.col("above") + 2 ** power).alias("above"))
        both = F.when(F.col("up").isNull(), F.array(own)).otherwise(F.array(own, higher))
        found = found.join(step, ["tree_id", "at"], "left").select(
            "tree_id", "leaf_id", F.explode(both).alias("node")).select("tree_id", "leaf_id", "node.*")
    texts = messages.select("tree_id", F.col("message_id").alias("at"), "role", "text")
    return found.join(texts, ["tree_id", "at"]).select(
        "tree_id", "leaf_id", (-F.col("above")).alias("place"), "role", "text")


def format_branches(branches: DataFrame) -> DataFrame:
    """Rows (tree_id, leaf_id, formatted, loss_spans), one conversation each.

    Null roles and texts are empty.  A conversation is one string, so its turns
    meet in one task; different branches are spread.
    """
    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,length:int>>")
    def formatted(turns: pd.Series) -> pd.DataFrame:
        out = []
        for conversation in turns:
            text, spans = format_turns([(t["role"] or "", t["text"] or "") for t in conversation])
            out.append((text, [{"start": a, "length": n} for a, n in spans]))
        return pd.DataFrame(out, columns=["formatted", "loss_spans"])
    turns = branches.groupBy("tree_id", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))
    return turns.select("tree_id", "leaf_id", formatted("turns").alias("out")).select("tree_id", "leaf_id", "out.*")


def linear_replies(turns: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each turn answers the one
    before it.  Needs ``conv_id``, ``turn``, ``role`` and ``text``; null turns
    come first, and turns of one number are ordered by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    place = F.row_number().over(order).cast("bigint")
    return turns.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give a digest of what was read:
    all turns, and the texts that count for the loss."""
    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digest(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, masked in zip(formatted, spans):
            read = read_turns(text)
            every = "".join(f"{role}\n{said}\n" for role, said in read)
            loss = "".join(unescape(text[s["start"]:s["start"] + s["length"]]) for s in masked)
            out.append((len(read), hashlib.sha256(every.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
    done = format_branches(best_branches(linear_replies(turns)))
    return done.select(F.col("tree_id").alias("conv_id"), digest("formatted", "loss_spans").alias("out")).select(
        "conv_id", "out.*")
