"""Approximate nearest neighbours with balanced posting lists.

Centroids of a sample divide the vectors into posting lists.  A vector near the
boundary of several lists goes into each.  A search walks a graph of the
centroids in memory, takes the lists whose centroids are nearly as close as the
closest, and compares the query with every vector in them.  Lists that grow far
beyond the others are split over several tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F, Window

from fleetlens.llm.common import stored
from fleetlens.tables import read_table

#: Vectors from which centroids are learned, at most about this many.
SAMPLE = 20_000
LIST_SIZE, MAX_LISTS = 200, 4096
#: Vectors, and queries, of one list that one task compares at a time.
PART_ROWS = 5_000
#: A vector joins up to so many lists, if no farther than this times the closest.
REPLICAS, REPLICA_RATIO = 8, 1.15
#: A query reads up to so many lists, if no farther than this times the closest.
PROBES, PROBE_RATIO = 64, 1.6


class Centroids:
    """Points and a graph that links each to its nearest, searched greedily."""

    def __init__(self, points: np.ndarray, links: int = 24) -> None:
        self.points = points
        self.links = np.stack([np.argsort(((points - p) ** 2).sum(1), kind="stable")[:links] for p in points])
        self.entries = np.linspace(0, len(points) - 1, min(len(points), 32)).astype(int)

    def nearest(self, vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of about the ``count`` nearest points, nearest first.

        All vectors walk at once: each step looks at the neighbours of the
        nearest point not yet visited, until the best ``count`` all are.
        """
        count, rows = min(count, len(self.points)), np.arange(len(vectors))[:, None]
        width = max(count, min(len(self.points), 16))
        ids = np.tile(self.entries, (len(vectors), 1))
        seen = np.zeros((len(vectors), len(self.points)), bool)
        seen[rows, ids] = True
        far = self._distances(vectors, ids)
        done = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            ids, far, done = (np.take_along_axis(x, order, 1) for x in (ids, far, done))
            open_ = ~done & np.isfinite(far)
            if not open_.any():
                return ids[:, :count], far[:, :count]
            pick = open_.argmax(1)
            done[rows[:, 0], pick] = True
            more = self.links[ids[rows[:, 0], pick]]
            known = seen[rows, more] | ~open_.any(1)[:, None]
            seen[rows, more] = True
            ids = np.hstack([ids, more])
            far = np.hstack([far, np.where(known, np.inf, self._distances(vectors, more))])
            done = np.hstack([done, known])

    def _distances(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return np.sqrt(((self.points[ids] - vectors[:, None, :]) ** 2).sum(2))


def learn_centroids(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means from evenly spaced rows of the sample."""
    points = sample[np.linspace(0, len(sample) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        norms = (points ** 2).sum(1)
        own = np.concatenate([(norms - 2 * part @ points.T).argmin(1)
                              for part in np.array_split(sample, len(sample) // 2048 + 1)])
        sums, sizes = np.zeros_like(points), np.bincount(own, minlength=count)
        np.add.at(sums, own, sample)
        points[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return np.unique(points, axis=0)


def usable_vectors(rows: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) whose vector is not null, empty or zero, holds only
    finite numbers, and has the most common length."""
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = rows.select("vec_id", vector.alias("vector")).where(fine & F.exists(vector, lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def nearest_neighbours(rows: DataFrame, is_query, k: int = 10) -> DataFrame:
    """Rows (query_id, rank, vec_id, score): the ``k`` nearest found for each row
    where ``is_query`` holds, by Euclidean distance, ties to the smaller vec_id.

    Needs ``vec_id`` and ``embedding``; other columns are ignored.  Vectors that
    are null, zero, not finite or of an unusual length take no part.  A query is
    not its own neighbour.  All candidates are found if there are no more than
    ``k``.  An empty table gives an empty result.
    """
    vectors = stored(usable_vectors(rows), "vectors")
    total = vectors.count()
    share = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1e6 * SAMPLE / max(total, SAMPLE))
    sample = [r["vector"] for r in vectors.where(share).orderBy("vec_id").collect()] or [[0.0]]
    lists = min(-(-total // LIST_SIZE) or 1, MAX_LISTS, len(sample))
    index = Centroids(learn_centroids(np.array(sample), lists))

    def placed(batches):
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 1000 + 1):
                some = batch.iloc[part]
                if len(some):
                    ids, far = index.nearest(np.stack(some["vector"].tolist()), REPLICAS)
                    yield some.assign(lists=[i[d <= REPLICA_RATIO * d[0]] for i, d in zip(ids, far)])
    posting = stored(vectors.mapInPandas(placed, "vec_id bigint, vector array<double>, lists array<int>")
                     .select("vec_id", "vector", F.explode("lists").alias("list")), "posting-lists")
    sizes = {r["list"]: r["count"] for r in posting.groupBy("list").count().collect()}

    def chosen(batches):
        need = (k + 1) * REPLICAS
        for batch in batches:
            for part in np.array_split(np.arange(len(batch)), len(batch) // 1000 + 1):
                some = batch.iloc[part]
                if len(some):
                    ids, far = index.nearest(np.stack(some["vector"].tolist()), PROBES)
                    held = np.cumsum([[sizes.get(int(i), 0) for i in row] for row in ids], axis=1)
                    short = np.hstack([np.zeros((len(ids), 1)), held[:, :-1]]) < need
                    yield some.assign(lists=[i[near] for i, near in zip(ids, short | (far <= PROBE_RATIO * far[:, :1]))])
    asked = stored(vectors.where(is_query).mapInPandas(chosen, "vec_id bigint, vector array<double>, lists array<int>")
                   .select("vec_id", "vector", F.explode("lists").alias("list")), "vector-queries")
    askers = {r["list"]: r["count"] for r in asked.groupBy("list").count().collect()}

    def parts(counts: dict[int, int]):
        """How many parts a list has; most have one."""
        split = [F.when(F.col("list") == i, -(-n // PART_ROWS)) for i, n in counts.items() if n > PART_ROWS]
        return F.coalesce(*split, F.lit(1))

    def dealt(side: DataFrame, own, other, names: list[str]) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), other - 1))
        return side.select("*", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(names[0]), every.alias(names[1]))

    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(members):
            ids, points = members["vec_id"].to_numpy(), np.stack(members["vector"].tolist())
            for query, vector in zip(queries["vec_id"], queries["vector"]):
                score = np.sqrt(((points - vector) ** 2).sum(1))
                order = np.lexsort((ids, score))
                best = order[ids[order] != query][:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    group = ["list", "part", "query_part"]
    members = dealt(posting, parts(sizes), parts(askers), ["part", "query_part"])
    queries = dealt(asked, parts(askers), parts(sizes), ["query_part", "part"])
    found = (queries.groupBy(*group).cogroup(members.groupBy(*group))
             .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
