"""SimHash near-duplicates: fingerprints linked by a sharded vantage-point tree.

A vantage-point tree splits fingerprints by their Hamming distance from a
chosen point.  By the triangle inequality two fingerprints within ``bits`` of
each other have distances that differ by at most ``bits``, so only points close
below a split radius must also be looked up on the far side.  A tree over a
bounded sample deals all fingerprints to shards; inside a shard the same
splits go on until brute force is cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.components import connected_components
from encore.session import reliable_checkpoint

#: Fingerprints sampled to choose the shards' vantage points, whatever the input size.
SAMPLE = 100_000
#: Fingerprints per shard aimed at, and points compared by brute force in a shard.
PER_SHARD, LEAF = 20_000, 512

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str, width: int = 3) -> int:
    """The 64-bit majority of the XXH64 hashes of all ``width``-word shingles, as a signed integer."""
    # ASCII white space separates words; bytes.split() splits at exactly these characters.
    found = text.encode("utf-8", "replace").translate(ASCII_LOWER).split()
    if not found:
        return 0
    joined, n = b" ".join(found), max(1, len(found) - width + 1)
    ends = np.cumsum([len(w) + 1 for w in found])
    first = [0, *ends[: n - 1].tolist()]
    last = (ends[min(width, len(found)) - 1:] - 1).tolist()
    digest, view = xxhash.xxh64_intdigest, memoryview(joined)
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in zip(first, last)), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _distance(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def split(points: np.ndarray, bits: int) -> tuple[np.uint64, int] | None:
    """A vantage point and radius that part ``points`` with little overlap, or None.

    Of a few radii near the median distance, the one with the smallest larger
    side, overlap included, is taken.
    """
    vantage = points[len(points) // 2]
    upto = np.cumsum(np.bincount(_distance(points, vantage), minlength=65))
    # Inside: distance <= radius.  Outside gets the inner rim of width ``bits`` too.
    rim = upto - np.concatenate([np.zeros(bits, np.int64), upto])[:65]
    cost = np.maximum(upto, len(points) - upto + rim)
    radius = int(np.argmin(cost))
    return (vantage, radius) if cost[radius] < 0.9 * len(points) else None


def _near(points: np.ndarray, homes: np.ndarray, bits: int, found: list) -> None:
    """Append index pairs within ``bits``; ``homes``: positions of ``points`` in the shard."""
    cut = split(points, bits) if len(points) > LEAF else None
    if cut:
        far = _distance(points, cut[0]).astype(np.int64)
        inside, outside = far <= cut[1], far > cut[1] - bits
        _near(points[inside], homes[inside], bits, found)
        _near(points[outside], homes[outside], bits, found)
        return
    for at in range(0, len(points), LEAF):
        block = points[at: at + LEAF]
        a, b = np.nonzero(np.bitwise_count(block[:, None] ^ points[None, at:]) <= bits)
        keep = a < b
        found.append((homes[at + a[keep]], homes[at + b[keep]]))
        if sum(len(x) for x, _ in found) > 2_000_000:
            found[:] = [_forest(found)]


def _forest(found: list) -> tuple[np.ndarray, np.ndarray]:
    """Links that keep the same components with fewer than one link per node."""
    a, b = (np.concatenate([x[i] for x in found]) for i in (0, 1))
    root = np.arange(max(a.max(initial=-1), b.max(initial=-1)) + 1)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low != high
        if not open_.any():
            break
        np.minimum.at(root, high[open_], low[open_])
        while not np.array_equal(root, up := root[root]):
            root = up
    nodes = np.nonzero(root != np.arange(len(root)))[0]
    return root[nodes], nodes


def _tree(sample: np.ndarray, per_leaf: int, bits: int, leaves: list) -> tuple | int:
    """A nested ``(vantage, radius, inside, outside)`` with leaf numbers at its ends."""
    cut = split(sample, bits) if len(sample) > per_leaf else None
    if not cut:
        leaves.append(len(leaves))
        return leaves[-1]
    inside = _distance(sample, cut[0]) <= cut[1]
    return (*cut, _tree(sample[inside], per_leaf, bits, leaves), _tree(sample[~inside], per_leaf, bits, leaves))


def _deal(points: np.ndarray, tree, bits: int, emit: Callable[[int, np.ndarray], None]) -> None:
    if not len(points):
        return
    if isinstance(tree, int):
        emit(tree, points)
        return
    vantage, radius, inner, outer = tree
    far = _distance(points, vantage).astype(np.int64)
    _deal(points[far <= radius], inner, bits, emit)
    _deal(points[far > radius - bits], outer, bits, emit)


def near_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct ``fingerprint`` values within ``bits``.

    In each shard the links are thinned to a forest, so they never outnumber
    the shard's points, and components stay the same.
    """
    spark = prints.sparkSession
    n = prints.count()
    # A bounded sample for the tree's upper part, drawn by hash.
    share = min(1.0, SAMPLE / max(1, n))
    sample = np.array([r[0] for r in prints.where(
        F.pmod(F.xxhash64("fingerprint"), F.lit(1_000_000)) < int(1_000_000 * share)).collect()],
        dtype=np.int64).view(np.uint64)
    np.random.default_rng(0).shuffle(sample)
    tree = spark.sparkContext.broadcast(_tree(sample, max(8, int(PER_SHARD * share)), bits, []))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            _deal(batch["fingerprint"].to_numpy().view(np.uint64), tree.value, bits,
                  lambda shard, points: out.append(pd.DataFrame({"shard": shard, "point": points.view(np.int64)})))
            if out:
                yield pd.concat(out)

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["point"].to_numpy()).view(np.uint64)
        found: list = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        _near(points, np.arange(len(points)), bits, found)
        a, b = _forest(found)
        return pd.DataFrame({"a": points[a].view(np.int64), "b": points[b].view(np.int64)})

    return (prints.mapInPandas(deal, "shard int, point long").groupBy("shard")
            .applyInPandas(link, "a long, b long"))


def simhash_groups(docs: DataFrame, width: int = 3, bits: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id, text_hash, group_key)`` for every row of ``docs``.

    Texts are compared in ASCII lower case.  Documents whose fingerprints differ
    in at most ``bits`` bits are linked; ``component_id`` is the least id that
    links can reach, and ``group_key`` tells groups apart where ids repeat.  Texts without words, null included, have fingerprint 0 and
    are linked like others.  Rows with a null id are grouped too, but a null is
    never a component's id unless no other is there.
    """
    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_id": batch["_id"].astype("Int64"), "text_hash": batch["text_hash"],
                                "fingerprint": [fingerprint(t, width) for t in batch["_text"]]})

    rows = reliable_checkpoint(
        docs.select(F.col(id_col).cast("long").alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"),
                    F.xxhash64(text_col).alias("text_hash"))
        .mapInPandas(prints, "_id long, text_hash long, fingerprint long"))
    distinct = reliable_checkpoint(rows.groupBy("fingerprint").agg(F.min("_id").alias("_least")))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), bits))
    grouped = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = grouped.groupBy("component").agg(F.min("_least").alias("component_id"))
    named = reliable_checkpoint(grouped.join(least, "component").select("fingerprint", "component_id", F.col("component").alias("group_key")))
    return rows.join(named, "fingerprint").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id",
        "text_hash", "group_key")


def drop_near_duplicates(docs: DataFrame, width: int = 3, bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: the one with the group's least id.

    Of rows that repeat that id, the one with the least text hash stays.  All columns
    come back as they were, whatever their names.
    """
    groups = simhash_groups(docs, width, bits, id_col, text_col)
    # The group's representative is known by id and text, whatever else its row holds.
    kept = groups.groupBy("group_key", "component_id").agg(F.min("text_hash").alias("_any"), F.min(
        F.when(F.col(id_col) == F.col("component_id"), F.col("text_hash"))).alias("_own"))
    kept = kept.select(F.col("component_id").alias("id"), F.coalesce("_own", "_any").alias("hash"))
    same = (F.col(f"d.`{id_col}`").cast("long").eqNullSafe(F.col("kept.id"))
            & (F.xxhash64(F.col(f"d.`{text_col}`")) == F.col("kept.hash")))
    out = docs.alias("d").join(kept.alias("kept"), same, "left_semi")
    # Only rows that repeat both id and text are left to tell apart, and most tables have none.
    repeated = groups.groupBy(id_col, "text_hash").count().where("count > 1").limit(1).count()
    return out.dropDuplicates([id_col, text_col]) if repeated else out
