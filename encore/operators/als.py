"""Implicit-feedback ALS (Hu, Koren and Volinsky) on encoded play counts.

A thin layer over ``pyspark.ml.recommendation.ALS`` that keeps the fitted
dictionaries with the model, so scores and recommendations come back with
original ids.  Preference is 1 for a positive count and confidence
1 + alpha * count; the regularisation of a user or track is scaled by its
number of positive rows.  Top-k compares each user with the tracks of longest
vectors only, as many as may matter, never all users with all tracks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.dictionary import (
    Dictionary,
    apply_dictionary,
    decode_items,
    decode_users,
    encode_interactions,
    index_items,
    index_users,
)

from encore.operators.best_tracks import best_tracks, spread
from encore.operators.joins import hot_keys, lookup_join
from encore.session import ensure_checkpoint_dir

SEED = 125
#: Tracks that MLlib's own top-k scores at once, at least.  Every further group of tracks adds k candidates
#: per user, so large catalogues are scored in this many groups of more tracks.
TRACKS_PER_BLOCK, SCORING_BLOCKS = 4096, 16
#: Rows that one block of users or tracks may hold on average.
ROWS_PER_BLOCK = 5_000_000
#: Most blocks of users and of tracks: a sweep keeps a buffer for every pair of them.
MOST_USER_BLOCKS, MOST_ITEM_BLOCKS = 4096, 32


@dataclass(frozen=True)
class FactorModel:
    model: ALSModel
    users: Dictionary
    tracks: Dictionary
    rank: int
    reg: float


def block_counts(tracks: Dictionary) -> tuple[int, int]:
    """Numbers of user and item blocks for a fit on the rows ``tracks`` was fitted on.

    User blocks grow with the rows, from one per core on, so that a block fits a
    task.  More item blocks would not part the plays of the most popular track.
    """
    rows = tracks.table.agg(F.sum("freq")).first()[0] or 0
    by_rows = -(-rows // ROWS_PER_BLOCK)
    cores = tracks.table.sparkSession.sparkContext.defaultParallelism
    return (max(cores, min(by_rows, MOST_USER_BLOCKS)),
            min(max(1, -(-tracks.size // TRACKS_PER_BLOCK), by_rows), MOST_ITEM_BLOCKS))


def scoring_block(tracks: int) -> int:
    """How many tracks MLlib's own top-k scores at once."""
    return max(TRACKS_PER_BLOCK, -(-tracks // SCORING_BLOCKS))


def fit_als(encoded: DataFrame, rank: int, reg: float, max_iter: int = 5, alpha: float = 1.0,
            seed: int = SEED, num_user_blocks: int | None = None,
            num_item_blocks: int | None = None, checkpoint_interval: int = 2) -> ALSModel:
    """Fit implicit ALS on (user_idx, track_idx, count) rows, repeats counted.

    Factors are checkpointed to the shared folder every ``checkpoint_interval``
    sweeps, so a lost executor does not replay the whole fit.  Users and
    tracks are split into one block per core unless given.  The fit reads its rows
    more than once, so they are kept until it ends.
    """
    spark = encoded.sparkSession
    ensure_checkpoint_dir(spark)
    # One block per core: more blocks than cores only copy factors to more
    # blocks, fewer leave cores idle in each sweep.
    blocks = spark.sparkContext.defaultParallelism
    als = ALS(userCol="user_idx", itemCol="track_idx", ratingCol="count", rank=rank,
              regParam=reg, maxIter=max_iter, alpha=alpha, implicitPrefs=True,
              coldStartStrategy="drop", seed=seed, nonnegative=False,
              numUserBlocks=num_user_blocks or blocks, numItemBlocks=num_item_blocks or blocks,
              checkpointInterval=checkpoint_interval)
    rows = encoded.select("user_idx", "track_idx", F.col("count").cast("float").alias("count"))
    if encoded.storageLevel != StorageLevel.NONE:
        return als.fit(rows)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return als.fit(rows)
    finally:
        rows.unpersist()


def fit_factor_model(train: DataFrame, rank: int, reg: float, max_iter: int = 5,
                     alpha: float = 1.0, seed: int = SEED) -> FactorModel:
    """Fit dictionaries on usable ``train`` rows, encode them and fit ALS."""
    users, tracks = index_users(train), index_items(train)
    encoded = encode_interactions(train, users, tracks, unknown="error")
    user_blocks, item_blocks = block_counts(tracks)
    model = fit_als(encoded, rank, reg, max_iter=max_iter, alpha=alpha, seed=seed,
                    num_user_blocks=user_blocks, num_item_blocks=item_blocks)
    return FactorModel(model.setBlockSize(scoring_block(tracks.size)), users, tracks, rank, reg)


def factors(fm: FactorModel) -> DataFrame:
    """(side 'user' or 'track', id, features array<float>) for every fitted id."""
    user_f = decode_users(fm.model.userFactors.select(F.col("id").alias("user_idx"), "features"),
                          fm.users)
    track_f = decode_items(fm.model.itemFactors.select(F.col("id").alias("track_idx"), "features"),
                           fm.tracks)
    return (user_f.select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "features")
            .unionByName(track_f.select(F.lit("track").alias("side"),
                                        F.col("track_id").alias("id"), "features")))


def warm_pairs(fm: FactorModel, pairs: DataFrame) -> DataFrame:
    """Rows of ``pairs`` whose user and track both have factors, with their indexes."""
    encoded = apply_dictionary(pairs, fm.users, unknown="drop")
    return apply_dictionary(encoded, fm.tracks, unknown="drop")


def score_pairs(fm: FactorModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` (user_id, track_id, ...) that the model can score, plus ``prediction``.

    The prediction is the product of both vectors.  The most popular tracks' vectors are
    taken to their rows, so no task receives all rows of a track.
    """
    vectors = lambda side, name: side.select(F.col("id").alias(f"{name}_idx"), F.col("features").alias(f"_{name}"))
    scored = lookup_join(warm_pairs(fm, pairs), vectors(fm.model.itemFactors, "track"), "track_idx",
                         hot=hot_keys(fm.tracks.table, "track_idx", "freq"))
    scored = lookup_join(scored, vectors(fm.model.userFactors, "user"), "user_idx",
                         hot=hot_keys(fm.users.table, "user_idx", "freq"))
    product = F.aggregate(F.zip_with("_user", "_track", lambda u, t: u.cast("double") * t), F.lit(0.0), lambda total, x: total + x)
    return scored.select(*pairs.columns, product.cast("float").alias("prediction"))


def lists_for_users(fm: FactorModel, users: DataFrame, k: int = 500) -> DataFrame:
    """``users`` that the model knows, with their top-k tracks in the column ``recommendations``.

    ``users`` has one row per ``user_id``; its other columns stay.  A list is an array of
    (track_id, score), best first, and may hold tracks the user played.
    """
    return best_tracks(spread(with_vectors(fm, users), fm.users.size), track_vectors(fm), k)


def with_vectors(fm: FactorModel, users: DataFrame) -> DataFrame:
    """``users`` that the model knows, with their vectors in the column ``features``."""
    vectors = fm.model.userFactors.select(F.col("id").alias("user_idx"), "features")
    return apply_dictionary(users, fm.users, unknown="drop").join(vectors, "user_idx").drop("user_idx")


def recommend_for_users(fm: FactorModel, users: DataFrame, k: int = 500) -> DataFrame:
    """Top-k tracks by score for the given known users: (user_id, rank, track_id, score).

    Users the model does not know are left out; played tracks are included.
    """
    return list_rows(lists_for_users(fm, users.select("user_id").distinct(), k))


def recommend_for_all(fm: FactorModel, k: int = 500) -> DataFrame:
    """Top-k tracks for every user with factors."""
    return list_rows(lists_for_users(fm, fm.users.table.select("user_id"), k))


def list_rows(lists: DataFrame) -> DataFrame:
    """One row for each entry of the column ``recommendations``."""
    return lists.select("user_id", F.posexplode("recommendations").alias("pos", "rec")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"), "rec.track_id", "rec.score")


def track_vectors(fm: FactorModel) -> DataFrame:
    """``(track_id, features)`` of every fitted track."""
    return decode_items(fm.model.itemFactors.select(F.col("id").alias("track_idx"), "features"),
                        fm.tracks).select("track_id", "features")
