"""Operators on interaction rows: ordering, truth sets, users to score, list shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_interactions(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows ordered by user ascending, count descending, then track id (a total order)."""
    keys = keys or ["user_id"]
    return df.orderBy(*[F.col(k).asc() for k in keys], F.col("count").desc(),
                      F.col("track_id").asc())


def ground_truth(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per user (and extra keys): the distinct tracks, by largest count descending
    then track id, as ``truth`` with its size ``n_tracks``.

    Sorting happens inside each user's aggregate, not as a global sort before it.
    """
    keys = keys or ["user_id"]
    pairs = df.groupBy(*keys, "track_id").agg(F.max("count").alias("c"))
    return (pairs.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(-F.col("c"), F.col("track_id"))))
                 .alias("s"))
            .select(*keys, F.col("s.track_id").alias("truth"),
                    F.size("s").cast("bigint").alias("n_tracks")))


def evaluation_users(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The distinct users of held-out rows."""
    keys = keys or ["user_id"]
    return df.select(*keys).distinct()


def recommended_items(recs: DataFrame, list_col: str = "recommendations",
                      item_field: str = "track_id", out_col: str = "predicted") -> DataFrame:
    """Turn an array of (item, score) structs into the array of items, order kept."""
    return recs.withColumn(out_col, F.col(f"{list_col}.{item_field}")).drop(list_col)


def align_with_truth(recs: DataFrame, truth: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Pair each user's list with their truth: an inner join on the user."""
    return recs.join(truth, user_col, "inner")


def lists_to_arrays(recs: DataFrame, user_col: str = "user_id",
                    item_col: str = "track_id", out_col: str = "predicted") -> DataFrame:
    """(user, rank, item) rows to one ordered array per user (at most k items each)."""
    return (recs.groupBy(user_col)
            .agg(F.sort_array(F.collect_list(F.struct("rank", item_col))).alias("_l"))
            .select(user_col, F.col(f"_l.{item_col}").alias(out_col)))


def arrays_to_lists(df: DataFrame, list_col: str = "predicted", user_col: str = "user_id",
                    item_col: str = "track_id") -> DataFrame:
    """One ordered array per user to (user, rank, item) rows."""
    return df.select(user_col, F.posexplode(list_col).alias("_pos", item_col)).select(
        user_col, (F.col("_pos") + 1).cast("int").alias("rank"), item_col)


def list_overlap(left: DataFrame, right: DataFrame, users: DataFrame, user_col: str = "user_id",
                 item_col: str = "track_id") -> DataFrame:
    """Per user of ``users``: the sizes of two lists and the number of items in both.

    ``left`` and ``right`` hold (user, item) rows with no item twice for a user,
    such as top-k lists; a user missing from a list has an empty one.  The
    lists meet in a join on (user, item), so no user's list is ever gathered.
    """
    def sizes(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(user_col).agg(F.count(F.lit(1)).alias(name))

    shared = (left.select(user_col, item_col).join(right.select(user_col, item_col),
                                                   [user_col, item_col])
              .groupBy(user_col).agg(F.count(F.lit(1)).alias("shared")))
    out = (users.select(user_col).distinct()
           .join(sizes(left, "left_items"), user_col, "left")
           .join(sizes(right, "right_items"), user_col, "left")
           .join(shared, user_col, "left"))
    return out.select(user_col, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in ("left_items", "right_items", "shared")])
