"""Tracks related by their listeners, and recommendations from them.

Two tracks are as similar as the share of listeners they have in common (the cosine
of their listener sets).  Pairs arise from each listener's own tracks: each track is sent
with the listener's more popular ones, as a short array, to the task that counts its pairs.
So no pair is shuffled, and a track that most people play meets few others in its own task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.joins import BROADCAST_ROWS, hot_keys, lookup_join, popular_join
from encore.operators.ordinal import dense_ordinal
from encore.session import reliable_checkpoint

#: Most tracks of one listener that are sent together to be paired with another.
TRACKS_PER_GROUP = 500
#: Pairs that one task counts on average, few enough for its memory.
PAIRS_PER_TASK = 4_000_000


def related_tracks(plays: DataFrame, k: int = 10, tracks_per_group: int = TRACKS_PER_GROUP) -> DataFrame:
    """``(track_id, rank, related_track_id, common_listeners, similarity)``: each track's ``k`` most similar ones.

    ``plays`` holds usable rows; repeats and counts don't matter.  Similarity is the
    number of common listeners over the root of the product of both numbers of listeners,
    rounded to 12 decimals; ties go by id.  Tracks without a common listener are not related.
    """
    pairs = reliable_checkpoint(plays.select("user_id", "track_id").repartition("user_id").distinct())
    listeners = pairs.groupBy("track_id").agg(F.count("*").alias("listeners"))
    # Numbered by id, tracks are compared and ranked as numbers.
    tracks, count = dense_ordinal(listeners, [F.col("track_id")], "track")
    tracks = reliable_checkpoint(tracks)
    # One number holds a track's listeners and, in its lower half, the track: the more popular, the greater.
    codes = tracks.select("track_id", F.shiftleft("listeners", 32).bitwiseOR(F.col("track")).alias("code"))
    own = (lookup_join(pairs, codes, "track_id", lookup_rows=count) if count <= BROADCAST_ROWS else
           popular_join(pairs, codes, "track_id", hot_keys(tracks, "track_id", "listeners", BROADCAST_ROWS)))
    own = reliable_checkpoint(own.groupBy("user_id").agg(F.sort_array(F.collect_list("code")).alias("own"))
                              .select("own", F.size("own").alias("n")).where("n > 1"))
    made = own.agg(F.sum(F.col("n").cast("double") * (F.col("n") - 1) / 2)).first()[0] or 0
    tasks = max(int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(made / PAIRS_PER_TASK))
    sent = (own.select("own", "n", F.posexplode("own").alias("place", "x")).where("place < n - 1")
            .select("own", "x", F.explode(F.sequence(F.col("place") + 2, F.col("n"), F.lit(tracks_per_group))).alias("start"))
            .select("x", F.slice("own", F.col("start"), F.lit(tracks_per_group)).alias("others")).repartition(tasks, "x"))
    track, listeners = lambda code: F.col(code).bitwiseAND(F.lit(2 ** 32 - 1)), lambda code: F.shiftright(code, 32)
    common = (sent.select("x", F.explode("others").alias("y")).groupBy("x", "y").agg(F.count("*").alias("common_listeners"))
              .select(track("x").alias("a"), listeners("x").alias("a_listeners"), track("y").alias("b"),
                      listeners("y").alias("b_listeners"), "common_listeners"))
    similarity = F.round(F.col("common_listeners") / F.sqrt(F.col("a_listeners").cast("double") * F.col("b_listeners")), 12)
    common = common.select(F.explode(F.array(F.struct(F.col("a").alias("track"), F.col("b").alias("other")),
                                             F.struct(F.col("b").alias("track"), F.col("a").alias("other")))).alias("p"),
                           "common_listeners", similarity.alias("similarity")).select("p.*", "common_listeners", "similarity")
    # Each task keeps its k best of a track, so a popular track's pairs don't meet in one.
    best = Window.partitionBy("track").orderBy(F.col("similarity").desc(), "other")
    listed = common.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    names = lambda number, name: tracks.select(F.col("track").alias(number), F.col("track_id").alias(name))
    hot = hot_keys(tracks, "track", "listeners").withColumnRenamed("track", "other")
    listed = lookup_join(listed, names("other", "related_track_id"), "other", lookup_rows=count, hot=hot)
    return lookup_join(listed, names("track", "track_id"), "track", lookup_rows=count).select(
        "track_id", "rank", "related_track_id", "common_listeners", "similarity")


def recommend_related(plays: DataFrame, related: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """``(user_id, rank, track_id, score)``: the ``k`` tracks most related to those each of ``users`` played.

    A track's score is the sum of its similarities in the lists ``related`` of the user's own
    tracks, rounded to 12 decimals; ties go by id.  Played tracks are left out.
    """
    own = reliable_checkpoint(plays.select("user_id", "track_id").distinct()
                              .join(users.select("user_id").distinct(), "user_id", "left_semi"))
    lists = related.groupBy("track_id").agg(F.collect_list(F.struct("related_track_id", "similarity")).alias("related"))
    played = own.groupBy("track_id").agg(F.count("*").alias("n"))
    # Each user's lists are sent together, with the played track itself as an entry without similarity.
    entry = F.array(F.struct(F.col("track_id").alias("related_track_id"), F.lit(None).cast("double").alias("similarity")))
    found = (lookup_join(own, lists, "track_id", "left", hot=hot_keys(played, "track_id", "n"))
             .select("user_id", F.when(F.col("related").isNull(), entry).otherwise(F.concat("related", entry)).alias("related"))
             .repartition("user_id").select("user_id", F.explode("related").alias("r"))
             .groupBy("user_id", F.col("r.related_track_id").alias("track_id"))
             .agg(F.round(F.sum("r.similarity"), 12).alias("score"), F.every(F.col("r.similarity").isNotNull()).alias("unplayed"))
             .where("unplayed").drop("unplayed"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "track_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "track_id", "score")
