"""Bounded-memory estimates of cardinalities, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``), whose
per-group state is a fixed register array whatever the group's size, so the
hottest track costs no more than a rare one.  Quantiles use the
Greenwald-Khanna sketch behind ``percentile_approx``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.reports import with_all_groups
from encore.sources import SPLITS, read_split, usable

#: Binary logarithm of the registers in a track's listener sketch (about 1.6% standard error).
LISTENER_LOG_REGISTERS = 12
#: Relative standard deviation of the split-level sketches.
SPLIT_RSD = 0.01
#: percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)


def _usable_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [usable(read_split(spark, data_dir, s)).select(F.lit(s).alias("split"), "*")
              for s in SPLITS]
    return reduce(DataFrame.unionByName, frames)


def approx_distinct_listeners_per_track(spark: SparkSession, data_dir: str,
                                        log_registers: int = LISTENER_LOG_REGISTERS) -> DataFrame:
    """Every train track with an estimate of its distinct listeners.

    One sketch serves all tracks: it lists its first few listeners exactly and
    turns into a fixed number of registers as it fills, so rare tracks are not
    miscounted and a hot one needs no more memory.
    """
    train = usable(read_split(spark, data_dir, "train"))
    sketch = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_registers))
    return train.groupBy("track_id").agg(sketch.alias("listeners_estimate"))


def approx_play_count_quantiles(spark: SparkSession, data_dir: str, quantiles=QUANTILES,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per split: approximate play-count quantiles, with the exact row count."""
    rows = _usable_splits(spark, data_dir)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = rows.groupBy("split").agg(
        F.percentile_approx("count", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("rows"))
    return agg.select("split", F.posexplode("values").alias("i", "value"), "rows").select(
        "split", qs[F.col("i")].alias("q"), F.col("value").cast("bigint").alias("value"),
        "rows")


def approx_top_tracks(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most popular train tracks by rows.

    Counts are partially aggregated map-side and the top n are kept per task
    before a bounded merge, so the estimate here is in fact exact.
    """
    train = usable(read_split(spark, data_dir, "train"))
    top = (train.groupBy("track_id").agg(F.count(F.lit(1)).alias("rows_estimate"))
           .orderBy(F.col("rows_estimate").desc(), F.col("track_id")).limit(n))
    # At most n rows reach this window.
    order = Window.orderBy(F.col("rows_estimate").desc(), F.col("track_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "track_id",
                      "rows_estimate")


def approx_split_cardinalities(spark: SparkSession, data_dir: str,
                               rsd: float = SPLIT_RSD) -> DataFrame:
    """Per split: exact usable rows and estimated distinct users, tracks and pairs."""
    rows = _usable_splits(spark, data_dir)
    report = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_estimate"),
        F.approx_count_distinct("track_id", rsd).cast("bigint").alias("tracks_estimate"),
        F.approx_count_distinct(F.struct("user_id", "track_id"), rsd).cast("bigint")
        .alias("pairs_estimate"))
    return with_all_groups(report, split=SPLITS)
