"""Jobs that hand the play tables on: cleaned, split anew, or in another layout."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.joins import hot_keys, lookup_join
from encore.operators.ordinal import ordinal_within_groups
from encore.operators.sampling import hash_share
from encore.session import job_folder, reliable_checkpoint
from encore.sources import SPLITS, read_split, usable
from encore.sources.plays import split_path, to_ratings

#: The characters with Unicode's White_Space property.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

_ALL = """
SELECT 'train' AS split, user_id, track_id, "count" FROM plays_train
UNION ALL SELECT 'validation', user_id, track_id, "count" FROM plays_validation
UNION ALL SELECT 'test', user_id, track_id, "count" FROM plays_test
"""


def _stack(frames: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(split).alias("split"), "*")
                                          for split, df in frames.items()])


CLEAN_PLAY_MATRIX_SQL = f"""
WITH a AS ({_ALL}),
r AS (SELECT split, translate(trim(user_id, '{WHITE_SPACE}'), '{UPPER}', '{LOWER}') AS user_id,
             translate(trim(track_id, '{WHITE_SPACE}'), '{LOWER}', '{UPPER}') AS track_id, "count" FROM a)
SELECT split, user_id, track_id, max("count")::BIGINT AS "count", count(*)::BIGINT AS "rows" FROM r
WHERE regexp_full_match(user_id, '[0-9a-f]{{40}}') AND regexp_full_match(track_id, 'TR[A-Z0-9]{{16}}')
  AND "count" IS NOT NULL
GROUP BY split, user_id, track_id
"""


def _repaired(column: str, old: str, new: str) -> Column:
    return F.translate(F.trim(F.col(column), F.lit(WHITE_SPACE)), old, new)


def clean_play_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per split, listener and track, with damaged ids repaired and repeats merged.

    Outer white space and the letter case of ids are repaired.  Rows whose ids
    are still malformed, or without a count, go to a quarantine table as they
    came, with a reason.  Of repeated pairs the largest count stays, with the
    number of rows.  Both tables are partitioned by split; the clean one is returned.
    """
    out_dir = out_dir or job_folder(spark, "play-matrix", data_dir)
    user, track = _repaired("user_id", UPPER, LOWER), _repaired("track_id", LOWER, UPPER)
    bad = lambda value, form: ~F.coalesce(value.rlike(form), F.lit(False))
    reason = (F.when(bad(user, r"\A[0-9a-f]{40}\z"), "bad_user_id")
              .when(bad(track, r"\ATR[A-Z0-9]{16}\z"), "bad_track_id")
              .when(F.col("count").isNull(), "null_count"))
    rows = _stack({s: read_split(spark, data_dir, s) for s in SPLITS}).withColumn("reason", reason)
    clean = (rows.where(F.col("reason").isNull())
             .groupBy("split", user.alias("user_id"), track.alias("track_id"))
             .agg(F.max("count").alias("count"), F.count(F.lit(1)).alias("rows")))
    for name, table in (("quarantine", rows.where(F.col("reason").isNotNull())), ("clean", clean)):
        table.write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, name))
    return spark.read.schema(clean.schema).parquet(os.path.join(out_dir, "clean")).select(*clean.columns)


def rebuild_holdout_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           share: float = 0.1, seed: int = 125) -> DataFrame:
    """All usable plays divided anew into train, validation and test.

    A ``share`` of the listeners goes to each holdout with half of their
    tracks, rounded down; everything else is train.  Draws are hashes of the
    ids and ``seed``, so the order of the rows does not matter.  Each split is
    written as a table below ``out_dir/splits``, which the other jobs can take
    as their data folder.
    """
    out_dir = os.path.join(out_dir or job_folder(spark, "rebuilt", data_dir), "splits")
    rows = reduce(DataFrame.unionByName, [usable(read_split(spark, data_dir, s)) for s in SPLITS])
    draw = hash_share(["user_id"], f"listener{seed}")
    held = (rows.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("split", F.when(draw < share, "validation").when(draw < 2 * share, "test"))
            .where(F.col("split").isNotNull())
            .withColumn("_draw", F.xxhash64("track_id", "user_id", F.lit(seed))))
    # Every second track in random order: half of them, without counting a listener's tracks.
    chosen = reliable_checkpoint(
        ordinal_within_groups(held, ["user_id"], [F.col("_draw").asc(), F.col("track_id").asc()], "_place")
        .where(F.col("_place") % 2 == 0))
    pair = ["user_id", "track_id"]
    dealt = reliable_checkpoint(
        lookup_join(rows, chosen.select(*pair, "split"), pair, "left", hot=hot_keys(chosen, pair, "n"))
        .withColumn("split", F.coalesce("split", F.lit("train"))))
    for split in SPLITS:
        (dealt.where(F.col("split") == split).drop("split")
         .write.mode("overwrite").parquet(split_path(out_dir, split)))
    return _stack({s: read_split(spark, out_dir, s) for s in SPLITS})


RATINGS_SQL = f"""
SELECT split, user_id AS "user", track_id AS item, "count" AS rating FROM ({_ALL})
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
"""


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row of the splits as (split, user, item, rating), for outside toolkits."""
    return _stack({s: to_ratings(usable(read_split(spark, data_dir, s))) for s in SPLITS})
