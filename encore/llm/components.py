"""Connected components of a link table, by alternating star operations.

Large-star links a node's greater neighbours to its least neighbour; small-star
links its lesser neighbours there.  Repeated, they turn every component into a
star around its least node in a number of steps that grows with the logarithm
of its size.  No task gathers a node's neighbours, however many it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import reliable_checkpoint


def _star(links: DataFrame) -> DataFrame:
    """Link every ``b`` of a node ``a`` to the least of ``a`` and all its ``b``."""
    least = links.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
    joined = links.join(least, "a")
    return joined.select("a", "b", "_least")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links (a, b)``; a component is its least node.

    Nodes are of one orderable type and not null.  Repeated links, reversed
    links and links of a node to itself are allowed.
    """
    edge = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    links = reliable_checkpoint(links.select(*edge("a", "b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("_least").alias("b"))
        # A node that is the least of its component keeps a link to itself.
        large = large.union(links.where("a = b")).distinct()
        starred = _star(large)
        small = starred.select(F.col("b").alias("a"), F.col("_least").alias("b")).union(
            starred.select("a", F.col("_least").alias("b"))).distinct()
        links = reliable_checkpoint(small)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.union(links.select("b", "b")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
