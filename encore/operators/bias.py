"""Bias baseline: prediction = global mean + track bias + user bias.

Fitted sequentially and without damping: mu = mean count; a track's bias is
its mean residual from mu; a user's bias is their mean residual after mu and
the track biases.  Unknown users or tracks contribute 0 and predictions are
not clipped.

Everything derives from one per-track aggregate of (rows, plays): mu is
sum(plays) / sum(rows), and a track's mean of (count - mu) is
(plays - rows * mu) / rows, so the raw rows are never joined with mu.  Joins
of raw rows on track or user ids go through ``lookup_join`` with the most
frequent ids salted, since one track can hold a large share of rows.  The
fitted tables (one row per track, one per user) are checkpointed to the
shared folder, so every later join reads them instead of re-aggregating train.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import BROADCAST_ROWS, hot_keys, lookup_join, popular_join
from encore.session import reliable_checkpoint


@dataclass(frozen=True)
class BiasModel:
    """``mean`` is a one-row frame (global_mean), used as a scalar subquery;
    biases are (id, rows, bias)."""

    mean: DataFrame
    track_bias: DataFrame
    user_bias: DataFrame


def track_stats(train: DataFrame) -> DataFrame:
    """(track_id, rows, plays) over usable train rows."""
    return train.groupBy("track_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum("count").alias("plays"))


def global_mean(stats: DataFrame) -> DataFrame:
    """One row: the mean count over all rows, from per-track sums."""
    return stats.agg((F.sum("plays").cast("double") / F.sum("rows")).alias("global_mean"))


def item_bias(stats: DataFrame, mean: DataFrame) -> DataFrame:
    """(track_id, rows, bias, global_mean): each track's mean of count - mu."""
    mu = mean.select("global_mean").scalar()
    return stats.select(
        "track_id", "rows", ((F.col("plays") - F.col("rows") * mu) / F.col("rows")).alias("bias"),
        mu.alias("global_mean"))


def user_bias(train: DataFrame, track_bias: DataFrame) -> DataFrame:
    """(user_id, rows, bias): each user's mean of count - mu - b_t.

    Popular tracks' biases, a bounded number, are taken to their rows.  Only the
    few rows of the other tracks are shuffled to meet theirs.
    """
    rows = train.select("user_id", "track_id", "count")
    tb = track_bias.select("track_id", F.col("bias").alias("b_t"))
    joined = popular_join(rows, tb, "track_id", hot_keys(track_bias, "track_id", "rows", BROADCAST_ROWS))
    sums = joined.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"),
                                         F.sum("count").alias("plays"),
                                         F.sum("b_t").alias("sum_b_t"))
    mu = track_bias.agg(F.max("global_mean")).scalar()
    return sums.select(
        "user_id", "rows",
        ((F.col("plays") - F.col("rows") * mu - F.col("sum_b_t")) / F.col("rows")).alias("bias"))


def fit_track_bias(train: DataFrame) -> DataFrame:
    """The checkpointed (track_id, rows, bias, global_mean) table of usable ``train`` rows."""
    stats = track_stats(train)
    return reliable_checkpoint(item_bias(stats, global_mean(stats)))


def fit_bias(train: DataFrame) -> BiasModel:
    """Fit both halves of the bias model; each table is checkpointed once."""
    tb = fit_track_bias(train)
    ub = reliable_checkpoint(user_bias(train, tb))
    # One row even for an empty train (then null), read from the small track table.
    mean = tb.agg(F.max("global_mean").alias("global_mean"))
    return BiasModel(mean, tb, ub)


def predict_bias(model: BiasModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction`` = mu + b_t + b_u, 0 for unknown ids."""
    tb = model.track_bias.select("track_id", F.col("bias").alias("_b_t"))
    ub = model.user_bias.select("user_id", F.col("bias").alias("_b_u"))
    out = lookup_join(pairs, tb, "track_id", "left",
                      hot=hot_keys(model.track_bias, "track_id", "rows"))
    out = lookup_join(out, ub, "user_id", "left",
                      hot=hot_keys(model.user_bias, "user_id", "rows"))
    prediction = (model.mean.select("global_mean").scalar()
                  + F.coalesce(F.col("_b_t"), F.lit(0.0)) + F.coalesce(F.col("_b_u"), F.lit(0.0)))
    return out.withColumn("prediction", prediction).drop("_b_t", "_b_u")
