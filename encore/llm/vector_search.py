"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and broadcast; every vector is filed
under one leaf.  A query visits leaves best-bin-first: a priority queue holds
the branches seen so far, nearest centre first.  How many leaves it visits is
calibrated on the sample: widened until the recall aimed at is reached.
Neighbouring leaves are stored in one block, which is compared as a whole.

Searching for the largest inner product becomes a nearest-point search with
one more coordinate, which lifts all vectors to the same length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint

#: Vectors sampled to fit the tree, sampled queries that calibrate it, and children of a node.
SAMPLE, PROBES, BRANCHES = 20_000, 300, 8
#: Vectors per leaf aimed at, most leaves, and most vectors that one task compares at once.
PER_LEAF, MAX_LEAVES, BLOCK = 400, 4096, 20_000
#: Blocks that even a small table is cut into, and queries whose visits are listed at once.
FEWEST_BLOCKS, SENT = 16, 256


class Tree:
    """Centres of a k-means hierarchy; ``children[n]`` are node numbers, or None at a leaf."""

    def __init__(self, points: np.ndarray, per_leaf: float, seed: int = 0):
        self.centres: list[np.ndarray] = [points.mean(axis=0)]
        self.children: list[np.ndarray | None] = [None]
        rng, todo = np.random.default_rng(seed), [(0, points)]
        while todo:
            node, own = todo.pop()
            if len(own) <= max(per_leaf, BRANCHES) or len(self.centres) >= 2 * MAX_LEAVES:
                continue
            centres = own[rng.choice(len(own), BRANCHES, replace=False)]
            for _ in range(8):
                near = self._nearest(own, centres)
                centres = np.array([own[near == c].mean(axis=0) if (near == c).any() else centres[c]
                                    for c in range(BRANCHES)])
            near = self._nearest(own, centres)
            sizes = np.bincount(near, minlength=BRANCHES)
            if sizes.max() == len(own):
                continue
            first = len(self.centres)
            used = np.nonzero(sizes)[0]
            self.children[node] = np.arange(first, first + len(used))
            self.centres += list(centres[used])
            self.children += [None] * len(used)
            todo += [(first + i, own[near == c]) for i, c in enumerate(used)]
        self.matrix = np.array(self.centres)

    @staticmethod
    def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(axis=1) - 2 * points @ centres.T, axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        at, todo = np.zeros(len(points), dtype=np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            at[rows] = node
            if self.children[node] is not None and len(rows):
                near = self._nearest(points[rows], self.matrix[self.children[node]])
                todo += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return at

    def best_bins(self, query: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves reached when the nearest open branch is always followed."""
        distance = ((self.matrix - query) ** 2).sum(axis=1).tolist()
        queue, leaves = [(0.0, 0)], []
        while queue and len(leaves) < visits:
            _, node = heapq.heappop(queue)
            if self.children[node] is None:
                leaves.append(node)
            else:
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (distance[child], child))
        return leaves


def calibrated_visits(tree: Tree, points: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
    """The fewest leaves to visit (of a growing series) that find ``recall`` of the sample's true neighbours."""
    scores = queries @ points.T
    true = np.argsort(-scores, axis=1)[:, :k + 1]
    leaf = tree.leaf_of(points)
    order = [{node: i for i, node in enumerate(tree.best_bins(q, len(tree.centres)))} for q in queries]
    needed = np.sort([order[q][int(leaf[p])] + 1 for q in range(len(queries)) for p in true[q]])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) if len(needed) else 1


def leaf_blocks(sizes: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The first block and the number of blocks of every leaf, given the leaves' vector counts.

    Neighbouring small leaves share a block, so that a query that visits
    several of them is sent once; a leaf with many vectors has several blocks.
    """
    full = min(BLOCK, -(-sum(sizes.values()) // FEWEST_BLOCKS))
    places, following, room = {}, 0, 0
    for leaf, size in sorted(sizes.items()):
        if size <= room:
            places[leaf] = (following - 1, 1)
            room -= size
        else:
            needed = -(-size // full)
            places[leaf] = (following, needed)
            following += needed
            room = full - size if needed == 1 else 0
    return places


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of largest inner product found for each query row.

    Returns ``(query_id, rank, id, score)``; ranks start at 1, ties go to the
    smaller id, and scores are exact in double precision.  Queries search all
    rows but their own id.

    Vectors that are null, empty or zero, hold a null or non-finite component
    or have another length than most take no part, nor do null ids.  Rows that
    repeat an id and a vector count once.
    """
    spark = vectors.sparkSession
    v = F.col("_v")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(vector_col).cast("array<double>").alias("_v"),
                          F.coalesce(is_query, F.lit(False)).alias("_query")).where(F.col("_id").isNotNull() & sound)
    lengths = rows.groupBy(F.size("_v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    if lengths is None:
        return empty
    rows = rows.where(F.size("_v") == lengths["n"]).withColumn("_key", F.xxhash64("_v"))
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    copies = Window.partitionBy("_key", "_v").orderBy("_id")
    kept = reliable_checkpoint(rows.select("_key", "_v", "_id").withColumn("_n", F.dense_rank().over(copies))
                               .where(F.col("_n") <= k + 1).dropDuplicates(["_key", "_v", "_id"]))
    asked = rows.where("_query").select("_id", "_key", "_v").dropDuplicates(["_id", "_key", "_v"])

    norm = F.sqrt(F.aggregate("_v", F.lit(0.0), lambda s, x: s + x * x))
    longest, n = kept.agg(F.max(norm), F.count("*")).first()
    share = min(1.0, SAMPLE / n)
    sample = np.array([r[0] for r in kept.where(F.pmod(F.xxhash64("_id", F.lit("sample")), F.lit(10 ** 15))
                                                < share * 10 ** 15).select("_v").collect()]).reshape(-1, lengths["n"])
    if not len(sample):
        sample = np.array([kept.first()["_v"]])
    points = _lifted(sample, longest)
    tree = Tree(points, max(PER_LEAF, n / MAX_LEAVES) * share)
    probes = np.random.default_rng(0).choice(len(sample), min(PROBES, len(sample)), replace=False)
    lift = lambda q: np.column_stack([q * (longest / np.linalg.norm(q, axis=1))[:, None], np.zeros(len(q))])
    visits = calibrated_visits(tree, points, lift(sample[probes]), k, recall)
    shared = spark.sparkContext.broadcast((tree, visits))

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaf = shared.value[0].leaf_of(_lifted(np.stack(batch["_v"]), longest))
                yield batch[["_id", "_v"]].assign(leaf=leaf)

    filed = reliable_checkpoint(kept.select("_id", "_v").mapInPandas(file, "_id long, _v array<double>, leaf long"))
    # A row per leaf, of which there are at most about twice MAX_LEAVES.
    places = leaf_blocks({r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()})
    cut = spark.createDataFrame([(leaf, *place) for leaf, place in places.items()], "leaf long, first long, n long")
    filed = filed.join(F.broadcast(cut), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("_id"), F.col("n"))).alias("block"), "_id", "_v")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, visits = shared.value
        for batch in batches:
            # A query goes out once per block it visits, so a few are sent at a time.
            for at in range(0, len(batch), SENT):
                some = batch.iloc[at: at + SENT]
                out = [(key, v, block) for key, v, q in zip(some["_key"], some["_v"], lift(np.stack(some["_v"])))
                       for block in sorted({first + i for first, n in map(places.get, tree.best_bins(q, visits), repeat((0, 0)))
                                            for i in range(n)})]
                yield pd.DataFrame(out, columns=["_key", "_v", "block"])

    visited = reliable_checkpoint(asked.select("_key", "_v").dropDuplicates(["_key"])
                                  .mapInPandas(visit, "_key long, _v array<double>, block long"))
    # Where many queries visit a block, several tasks share them, each with the block's vectors.
    parts = visited.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    queries = visited.join(parts, "block").withColumn("part", F.pmod("_key", "parts")).drop("parts")
    filed = filed.join(parts, "block").select(
        "block", "_id", "_v", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))

    def compare(queries: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        keys, found = [], []
        if len(queries) and len(own):
            own = own.sort_values("_id")
            ids, matrix = own["_id"].to_numpy(), np.stack(own["_v"])
            for at in range(0, len(queries), 256):
                some = queries.iloc[at: at + 256]
                for key, row in zip(some["_key"], np.stack(some["_v"]) @ matrix.T):
                    best = np.arange(len(row))
                    if len(row) > k + 1:  # ties at the last place stay in
                        best = np.nonzero(row >= np.partition(row, -k - 1)[-k - 1] - 1e-9)[0]
                    best = best[np.lexsort((ids[best], -row[best]))][:k + 1]
                    keys.append(key)
                    found.append((ids[best], row[best]))
        return pd.DataFrame({"_key": keys, "ids": [i for i, _ in found], "scores": [x for _, x in found]})

    found = (queries.groupBy("block", "part").cogroup(filed.groupBy("block", "part"))
             .applyInPandas(compare, "_key long, ids array<long>, scores array<double>"))
    ranked = F.transform(F.arrays_zip("ids", "scores"),
                         lambda x: F.struct((-x["scores"]).alias("minus"), x["ids"].alias("id")))
    best = reliable_checkpoint(found.groupBy("_key").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, k + 1).alias("_best")))
    asked = asked.select("_key", F.col("_id").alias("query_id"))
    hot = hot_keys(asked.groupBy("_key").count(), "_key", "count")
    others = F.slice(F.filter("_best", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (lookup_join(asked, best, "_key", hot=hot)
            .select("query_id", F.posexplode(others).alias("_at", "_x"))
            .select("query_id", (F.col("_at") + 1).alias("rank"), F.col("_x.id").alias(id_col),
                    (-F.col("_x.minus")).alias("score")))
