"""Sharding documents by best-fit-decreasing bin packing.

Documents with equal texts form a group that stays in one shard.  Groups enter
shards in order of falling size, each the shard with the least free space that
still holds it.  The few groups large enough to matter for the balance are
placed on the driver; the many small ones are placed in parallel, where every
task fills its own part of each shard's free space.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.ordinal import dense_ordinal
from encore.session import reliable_checkpoint

#: A group above 1/LARGE of a shard is placed on the driver: at most LARGE * shards groups.
LARGE = 1000
#: A group above the size of a shard is cut into pieces of about 1/CUT of a shard.
CUT = 20
#: Small groups that one task places.
PER_TASK = 50_000


def best_fit(sizes: list[int], free: list[float]) -> list[int]:
    """The bin of each item; ``sizes`` must fall, and ``free`` (changed) is the bins' free space.

    The bins are kept in order of free space, so bisection finds the tightest
    one that fits.  An item that fits nowhere enters the emptiest bin.
    """
    order = sorted((space, b) for b, space in enumerate(free))
    chosen = []
    for size in sizes:
        space, b = order.pop(min(bisect_left(order, (size,)), len(order) - 1))
        free[b] = space - size
        insort(order, (free[b], b))
        chosen.append(b)
    return chosen


def pack_shards(docs: DataFrame, shards: int, overhead: int = 16, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    A row's size is its text's UTF-8 bytes plus ``overhead``.  Returns ``(id,
    size, text_crc32, shard, slot)``; slots number a shard's rows from 0 without
    gaps.  Equal texts share a shard, unless together they exceed a shard; then
    they are cut into pieces by a hash of the id.

    A null text counts as empty and equals an empty one.  Repeated rows and null
    ids are kept; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = reliable_checkpoint(docs.select(
        F.col(id_col).alias("_id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("_text")))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    capacity = max(1.0, total / shards)
    groups = rows.groupBy("_text").agg(F.sum("size").alias("_size"))
    # Fewer than ``shards`` groups can exceed a shard, so these rows are safe to broadcast.
    cut = groups.where(F.col("_size") > capacity).select(
        "_text", F.ceil(F.col("_size") * CUT / capacity).alias("_cuts"))
    rows = rows.join(F.broadcast(cut), "_text", "left").withColumn(
        "_cut", F.coalesce(F.pmod(F.xxhash64("_id"), F.col("_cuts")), F.lit(0))).drop("_cuts")
    groups = reliable_checkpoint(rows.groupBy("_text", "_cut").agg(F.sum("size").alias("_size")))

    large = sorted(((r["_size"], r["_text"], r["_cut"])
                    for r in groups.where(F.col("_size") > capacity / LARGE).collect()), reverse=True)
    free = [capacity] * shards
    placed = best_fit([size for size, _, _ in large], free)
    spark = docs.sparkSession
    placement = "_text string, _cut long, shard int"
    placed_large = spark.createDataFrame([(t, c, b) for (_, t, c), b in zip(large, placed)], placement)

    small = groups.where(F.col("_size") <= capacity / LARGE)
    n, small_total = small.agg(F.count("*"), F.sum("_size")).first()
    tasks = -(-n // PER_TASK) or 1
    # What an over-full shard lacks is taken from the others in proportion.
    room = [max(0.0, space) for space in free]
    share = [space / (sum(room) or 1) for space in room]

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["_size", "_text", "_cut"], ascending=[False, True, True])
        part_total = int(part["_size"].sum())
        part["shard"] = best_fit(part["_size"].tolist(), [part_total * s for s in share])
        return part[["_text", "_cut", "shard"]]

    placed_small = (small.groupBy(F.pmod(F.xxhash64("_text", "_cut"), F.lit(tasks)).alias("_task"))
                    .applyInPandas(place, placement))
    out = rows.join(placed_large.unionByName(placed_small), ["_text", "_cut"]).select(
        "_id", "size", "text_crc32", "shard")
    ordered, _ = dense_ordinal(reliable_checkpoint(out), [F.col(c) for c in ("shard", "_id", "text_crc32", "size")],
                               "_place")
    # One row per shard.
    starts = ordered.groupBy("shard").agg(F.min("_place").alias("_start"))
    return ordered.join(F.broadcast(starts), "shard").select(
        F.col("_id").alias(id_col), "size", "text_crc32", "shard", (F.col("_place") - F.col("_start")).alias("slot"))
