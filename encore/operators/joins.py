"""Joins against one-row-per-key lookup tables that stay safe under key skew.

Play data is heavily skewed: one track can hold a large share of all rows.  A
plain shuffle join sends every row of that track to one task.  These helpers
broadcast the lookup table when its size is known to be small.  Otherwise
the facts are read once: a map-side join with a broadcast slice of the
lookup (the rows of a bounded set of hot keys) gives hot rows their values
and a salt that spreads them over many shuffle partitions where they match
nothing; all other rows take an ordinary shuffle join on (key, salt 0).  The
cost is that of one shuffle join, and no task receives a hot key's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookup tables up to this many rows are broadcast outright (tens of MB for
#: string ids of a few dozen bytes and a number or two per row).
BROADCAST_ROWS = 1_000_000
#: Number of most frequent keys joined map-side when the lookup is too large.
HOT_KEYS = 10_000


def hot_keys(freq: DataFrame, key: str | list[str], weight: str, n: int = HOT_KEYS) -> DataFrame:
    """Keys holding more than 1/n of the total ``weight``.

    At most n keys can pass, so the set is safe to broadcast, and it is found
    with a map-side filter against one scalar total -- no global sort and no
    single task merging every partition's candidates; the total is a scalar
    subquery, computed once.  Keys below the bar
    hold too little to skew a shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    total = freq.agg(F.sum(weight)).scalar()
    return freq.where(F.col(weight) * F.lit(n) > total).select(*keys)


def lookup_join(facts: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner",
                lookup_rows: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Join ``facts`` to ``lookup`` (one row per key) on ``key``.

    ``how`` is ``inner`` or ``left``; the columns come out as in
    ``facts.join(lookup, key, how)``.  With ``lookup_rows`` known and at most
    ``BROADCAST_ROWS`` the lookup is broadcast.  Otherwise, given ``hot`` (a
    bounded frame of the keys that may be skewed), hot rows take their values
    map-side and are spread by a salt, and the rest use a shuffle join (see
    the module notes).  Without either, the join is left to adaptive execution.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    keys = [key] if isinstance(key, str) else list(key)
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), keys, how)
    if hot is None:
        return facts.join(lookup, keys, how)
    values = [c for c in lookup.columns if c not in keys]
    spread = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Lookup rows of the hot keys: at most as many as hot keys, so broadcast.
    hot_lookup = lookup.join(F.broadcast(hot.select(*keys)), keys, "left_semi").select(
        *keys, F.lit(True).alias("_hot"), *[F.col(c).alias(f"_hot_{c}") for c in values])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if how == "inner":
        # A null key matches nothing: such rows leave before any shuffle.
        facts = facts.where(~null_key)
    tagged = facts.join(F.broadcast(hot_lookup), keys, "left")
    # A hot row's salt is a hash of the row itself, so a rerun of a lost task picks
    # the same salts in whatever order it reads its rows.
    spread_by = F.pmod(F.xxhash64(*facts.columns), F.lit(spread))
    # Rows with a null key match nothing either; salted, they spread like hot rows.
    tagged = tagged.withColumn("_salt", F.when(F.col("_hot") | null_key, spread_by + 1)
                               .otherwise(F.lit(0)))
    # The cold rows' salt is 0, from an expression the optimizer cannot fold: a
    # constant would become a join filter, and the shuffle would ignore the salt.
    cold_salt = (F.spark_partition_id() * F.lit(0)).cast("bigint")
    cold = lookup.select(*keys, cold_salt.alias("_salt"),
                         F.lit(True).alias("_cold"), *[F.col(c).alias(f"_cold_{c}") for c in values])
    joined = tagged.join(cold, keys + ["_salt"], "left")
    if how == "inner":
        joined = joined.where(F.col("_hot").isNotNull() | F.col("_cold").isNotNull())
    rest = [c for c in facts.columns if c not in keys]
    return joined.select(*keys, *rest, *[
        F.when(F.col("_hot"), F.col(f"_hot_{c}")).otherwise(F.col(f"_cold_{c}")).alias(c)
        for c in values])


def popular_join(facts: DataFrame, lookup: DataFrame, key: str, popular: DataFrame, how: str = "inner",
                 hot: DataFrame | None = None) -> DataFrame:
    """``lookup_join`` for lookups too large to broadcast, whose ``popular`` keys hold most of ``facts``.

    Rows of popular keys take their values map-side and are never shuffled; only the
    others are.  ``facts`` are read twice, so they should be cheap to read, and
    ``popular`` must be small enough to broadcast.
    """
    near = F.broadcast(lookup.join(F.broadcast(popular.select(key)), key, "left_semi"))
    rest = facts.join(near.select(key), key, "left_anti")
    return facts.join(near, key).unionByName(lookup_join(rest, lookup, key, how, hot=hot))
