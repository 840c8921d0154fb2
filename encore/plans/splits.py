"""Jobs that profile, clean and relate the train and holdout splits."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import odd_track_id, odd_user_id, power_of_two_bucket
from encore.operators.interactions import evaluation_users as evaluation_users_of
from encore.operators.interactions import ground_truth
from encore.operators.joins import hot_keys, lookup_join
from encore.operators.ordinal import ordinal_within_groups
from encore.operators.reports import with_all_groups
from encore.session import job_folder, reliable_checkpoint
from encore.sources import HOLDOUT_SPLITS, SPLITS, read_holdouts, read_split, usable
from encore.sources.plays import usable_condition


def _all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [read_split(spark, data_dir, s).select(F.lit(s).alias("split"), "*") for s in SPLITS]
    return reduce(DataFrame.unionByName, frames)


HOLDOUT_GROUND_TRUTH_SQL = """
WITH h AS (
  SELECT 'validation' AS split, * FROM plays_validation
  UNION ALL SELECT 'test', * FROM plays_test),
p AS (
  SELECT split, user_id, track_id, max("count") AS c FROM h
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
  GROUP BY ALL)
SELECT split, user_id, list(track_id ORDER BY c DESC, track_id) AS truth,
       count(*)::BIGINT AS n_tracks
FROM p GROUP BY split, user_id
"""


def holdout_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout user's distinct tracks, most played first: the ranking truth."""
    return ground_truth(read_holdouts(spark, data_dir), ["split", "user_id"])


EVALUATION_USERS_SQL = """
WITH h AS (
  SELECT 'validation' AS split, * FROM plays_validation
  UNION ALL SELECT 'test', * FROM plays_test),
u AS (SELECT DISTINCT split, user_id FROM h
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
t AS (SELECT DISTINCT user_id FROM plays_train
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL)
SELECT u.split, u.user_id, t.user_id IS NOT NULL AS warm
FROM u LEFT JOIN t ON u.user_id = t.user_id
"""


def evaluation_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users of each holdout split, and whether train knows them."""
    users = evaluation_users_of(read_holdouts(spark, data_dir), ["split", "user_id"])
    train_users = usable(read_split(spark, data_dir, "train")).select("user_id").distinct()
    return (users.join(train_users.withColumn("warm", F.lit(True)), "user_id", "left")
            .select("split", "user_id", F.coalesce("warm", F.lit(False)).alias("warm")))


WARM_HOLDOUT_PAIRS_SQL = """
WITH h AS (
  SELECT 'validation' AS split, * FROM plays_validation
  UNION ALL SELECT 'test', * FROM plays_test),
t AS (SELECT * FROM plays_train
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL)
SELECT split, user_id, track_id, "count" FROM h
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
  AND user_id IN (SELECT user_id FROM t) AND track_id IN (SELECT track_id FROM t)
"""


def warm_rows(holdout: DataFrame, train: DataFrame) -> DataFrame:
    """Holdout rows whose user and track both occur in (usable) train rows.

    The per-user and per-track train counts serve as lookup and as the source
    of hot keys; each is checkpointed once instead of re-aggregating train.
    """
    users = reliable_checkpoint(
        train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_train_rows")))
    tracks = reliable_checkpoint(
        train.groupBy("track_id").agg(F.count(F.lit(1)).alias("_train_rows")))
    kept = lookup_join(holdout, users.select("user_id"), "user_id", "inner",
                       hot=hot_keys(users, "user_id", "_train_rows"))
    kept = lookup_join(kept, tracks.select("track_id"), "track_id", "inner",
                       hot=hot_keys(tracks, "track_id", "_train_rows"))
    return kept.select(*holdout.columns)


def warm_holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows a factor model fitted on train can score."""
    train = usable(read_split(spark, data_dir, "train"))
    return warm_rows(read_holdouts(spark, data_dir), train).select(
        "split", "user_id", "track_id", "count")


COLD_START_REPORT_SQL = """
WITH h AS (
  SELECT 'validation' AS split, * FROM plays_validation
  UNION ALL SELECT 'test', * FROM plays_test),
hu AS (SELECT * FROM h
       WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
t AS (SELECT * FROM plays_train
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
f AS (SELECT hu.*, user_id IN (SELECT user_id FROM t) AS uw,
             track_id IN (SELECT track_id FROM t) AS tw FROM hu)
SELECT split,
       count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT CASE WHEN NOT uw THEN user_id END)::BIGINT AS cold_users,
       count(DISTINCT track_id)::BIGINT AS tracks,
       count(DISTINCT CASE WHEN NOT tw THEN track_id END)::BIGINT AS cold_tracks,
       count(*)::BIGINT AS "rows",
       sum(CASE WHEN uw AND tw THEN 0 ELSE 1 END)::BIGINT AS cold_rows,
       sum(CASE WHEN uw AND tw THEN 1 ELSE 0 END)::BIGINT AS warm_rows
FROM f GROUP BY split
"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout split: users, tracks and rows that train has never seen.

    Flags are set on distinct users and distinct tracks, never on raw rows:
    cold rows = rows of cold users + rows of cold tracks - rows of pairs
    where both are cold, and that last set is found among the pairs of cold
    users only.
    """
    holdout = read_holdouts(spark, data_dir)
    train = usable(read_split(spark, data_dir, "train"))

    def flagged(key: str, flag: str) -> DataFrame:
        counts = holdout.groupBy("split", key).agg(F.count(F.lit(1)).alias("n"))
        known = train.select(key).distinct().withColumn(flag, F.lit(True))
        # Read twice below (totals and cold ids): flag the distinct ids once.
        return reliable_checkpoint(counts.join(known, key, "left")
                                   .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))

    users = flagged("user_id", "warm")
    tracks = flagged("track_id", "warm")
    user_side = users.groupBy("split").agg(
        F.count(F.lit(1)).alias("users"), F.count_if(~F.col("warm")).alias("cold_users"),
        F.sum("n").alias("rows"),
        F.sum(F.when(~F.col("warm"), F.col("n")).otherwise(0)).alias("cold_user_rows"))
    track_side = tracks.groupBy("split").agg(
        F.count(F.lit(1)).alias("tracks"), F.count_if(~F.col("warm")).alias("cold_tracks"),
        F.sum(F.when(~F.col("warm"), F.col("n")).otherwise(0)).alias("cold_track_rows"))
    cold_users = users.where(~F.col("warm")).select("split", "user_id")
    cold_tracks = tracks.where(~F.col("warm")).select("split", "track_id")
    both = (holdout.join(cold_users, ["split", "user_id"], "left_semi")
            .join(cold_tracks, ["split", "track_id"], "left_semi")
            .groupBy("split").agg(F.count(F.lit(1)).alias("both_rows")))
    cold_rows = (F.col("cold_user_rows") + F.col("cold_track_rows")
                 - F.coalesce(F.col("both_rows"), F.lit(0)))
    report = (user_side.join(track_side, "split").join(both, "split", "left")
            .select("split", "users", "cold_users", "tracks", "cold_tracks",
                    F.col("rows").cast("bigint").alias("rows"),
                    cold_rows.cast("bigint").alias("cold_rows"),
                    (F.col("rows") - cold_rows).cast("bigint").alias("warm_rows")))
    return with_all_groups(report, split=HOLDOUT_SPLITS)


SPLIT_LEAKAGE_PAIRS_SQL = """
WITH ok AS (SELECT 'train' AS split, * FROM plays_train
            UNION ALL SELECT 'validation', * FROM plays_validation
            UNION ALL SELECT 'test', * FROM plays_test),
p AS (SELECT split, user_id, track_id, count(*) AS n FROM ok
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
      GROUP BY ALL),
tr AS (SELECT * FROM p WHERE split = 'train'),
v AS (SELECT * FROM p WHERE split = 'validation'),
te AS (SELECT * FROM p WHERE split = 'test')
SELECT h.split, h.user_id, h.track_id, tr.n::BIGINT AS train_rows, h.n::BIGINT AS holdout_rows
FROM p h JOIN tr USING (user_id, track_id) WHERE h.split <> 'train'
UNION ALL
SELECT 'both', v.user_id, v.track_id, coalesce(tr.n, 0)::BIGINT, (v.n + te.n)::BIGINT
FROM v JOIN te USING (user_id, track_id) LEFT JOIN tr USING (user_id, track_id)
"""


def split_leakage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, track) pairs of a holdout split that also occur in train, and in both holdouts."""
    keys = ["user_id", "track_id"]
    # Each input is read once: the holdout pair counts, and the train pair
    # counts of just the pairs a holdout has, are checkpointed and read twice.
    hold = reliable_checkpoint(read_holdouts(spark, data_dir).groupBy("split", *keys)
                               .agg(F.count(F.lit(1)).alias("holdout_rows")))
    train = reliable_checkpoint(
        usable(read_split(spark, data_dir, "train")).groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("train_rows"))
        .join(hold.select(*keys).distinct(), keys, "left_semi"))
    leaked = hold.join(train, keys).select("split", *keys, "train_rows", "holdout_rows")
    val = hold.where(F.col("split") == "validation").select(*keys, F.col("holdout_rows").alias("v"))
    test = hold.where(F.col("split") == "test").select(*keys, F.col("holdout_rows").alias("t"))
    both = (val.join(test, keys).join(train, keys, "left")
            .select(F.lit("both").alias("split"), *keys,
                    F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    (F.col("v") + F.col("t")).alias("holdout_rows")))
    return leaked.unionByName(both)


SPLIT_QUALITY_REPORT_SQL = """
WITH a AS (SELECT 'train' AS split, * FROM plays_train
           UNION ALL SELECT 'validation', * FROM plays_validation
           UNION ALL SELECT 'test', * FROM plays_test),
base AS (
  SELECT split, count(*) AS "rows",
         count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         count(*) FILTER (WHERE track_id IS NULL) AS null_track_id,
         count(*) FILTER (WHERE "count" IS NULL) AS null_count,
         count(*) FILTER (WHERE "count" = 0) AS zero_count,
         count(*) FILTER (WHERE "count" < 0) AS negative_count,
         count(*) FILTER (WHERE track_id IS NOT NULL
                          AND NOT regexp_full_match(track_id, 'TR[A-Z0-9]{16}')) AS odd_track_id,
         count(*) FILTER (WHERE user_id IS NOT NULL
                          AND NOT regexp_full_match(user_id, '[0-9a-f]{40}')) AS odd_user_id
  FROM a GROUP BY split),
d AS (SELECT split, count(*) AS n FROM (SELECT DISTINCT split, user_id, track_id, "count" FROM a)
      GROUP BY split),
pr AS (SELECT split, count(*) AS n_rows, count(DISTINCT (user_id, track_id)) AS n_pairs FROM a
       WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY split)
SELECT base.split, "rows"::BIGINT AS "rows", null_user_id::BIGINT AS null_user_id,
       null_track_id::BIGINT AS null_track_id, null_count::BIGINT AS null_count,
       zero_count::BIGINT AS zero_count, negative_count::BIGINT AS negative_count,
       ("rows" - d.n)::BIGINT AS repeated_rows,
       coalesce(pr.n_rows - pr.n_pairs, 0)::BIGINT AS repeated_pairs,
       odd_track_id::BIGINT AS odd_track_id, odd_user_id::BIGINT AS odd_user_id
FROM base JOIN d USING (split) LEFT JOIN pr USING (split)
"""


def split_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw split: nulls, zero and negative counts, repeats and ids of unusual form.

    One scan: rows are counted per distinct row (map-side partial aggregation
    collapses copies before the shuffle), those per (user, track) pair, and the
    pairs per split; every figure is a sum over one of those levels.
    """
    raw = _all_splits(spark, data_dir)
    # Grouping keys treat null as equal to null, as the repeat test requires.
    per_row = raw.groupBy("split", "user_id", "track_id", "count").agg(
        F.count(F.lit(1)).alias("n"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0)))

    per_pair = per_row.groupBy("split", "user_id", "track_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        rows_where(F.col("count").isNull()).alias("null_count"),
        rows_where(F.col("count") == 0).alias("zero_count"),
        rows_where(F.col("count") < 0).alias("negative_count"))

    def pair_rows_where(cond):
        return F.sum(F.when(cond, F.col("rows")).otherwise(F.lit(0)))

    full_pair = F.col("user_id").isNotNull() & F.col("track_id").isNotNull()
    out = per_pair.groupBy("split").agg(
        F.sum("rows").alias("rows"),
        pair_rows_where(F.col("user_id").isNull()).alias("null_user_id"),
        pair_rows_where(F.col("track_id").isNull()).alias("null_track_id"),
        F.sum("null_count").alias("null_count"),
        F.sum("zero_count").alias("zero_count"),
        F.sum("negative_count").alias("negative_count"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_rows"),
        (pair_rows_where(full_pair) - F.count_if(full_pair)).alias("repeated_pairs"),
        pair_rows_where(odd_track_id()).alias("odd_track_id"),
        pair_rows_where(odd_user_id()).alias("odd_user_id"))
    report = out.select("split", *[F.col(c).cast("bigint").alias(c) for c in (
        "rows", "null_user_id", "null_track_id", "null_count", "zero_count", "negative_count",
        "repeated_rows", "repeated_pairs", "odd_track_id", "odd_user_id")])
    return with_all_groups(report, split=SPLITS)


QUARANTINE_BAD_ROWS_SQL = """
WITH a AS (SELECT 'train' AS split, * FROM plays_train
           UNION ALL SELECT 'validation', * FROM plays_validation
           UNION ALL SELECT 'test', * FROM plays_test)
SELECT split, user_id, track_id, "count",
       CASE WHEN user_id IS NULL THEN 'null_user_id'
            WHEN track_id IS NULL THEN 'null_track_id'
            ELSE 'null_count' END AS reason
FROM a WHERE user_id IS NULL OR track_id IS NULL OR "count" IS NULL
"""


def bad_row_reason():
    return (F.when(F.col("user_id").isNull(), F.lit("null_user_id"))
            .when(F.col("track_id").isNull(), F.lit("null_track_id"))
            .when(F.col("count").isNull(), F.lit("null_count")))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write bad rows (a null user, track or count) with a reason to a quarantine
    table and usable rows to a clean table, both partitioned by split; return
    the quarantine table."""
    out_dir = out_dir or job_folder(spark, "quarantine", data_dir)
    raw = _all_splits(spark, data_dir)
    (raw.where(~usable_condition()).withColumn("reason", bad_row_reason())
     .write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "quarantine")))
    (raw.where(usable_condition())
     .write.mode("overwrite").partitionBy("split").parquet(os.path.join(out_dir, "clean")))
    # Without bad rows there is no file to take the columns from.
    schema = raw.withColumn("reason", F.lit("")).schema
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "quarantine")).select(
        "split", "user_id", "track_id", "count", "reason")


SPLIT_SUMMARY_SQL = """
WITH a AS (SELECT 'train' AS split, * FROM plays_train
           UNION ALL SELECT 'validation', * FROM plays_validation
           UNION ALL SELECT 'test', * FROM plays_test)
SELECT split, count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL
                        AND "count" IS NOT NULL)::BIGINT AS usable_rows,
       count(DISTINCT user_id) FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL
                        AND "count" IS NOT NULL)::BIGINT AS users,
       count(DISTINCT track_id) FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL
                        AND "count" IS NOT NULL)::BIGINT AS tracks,
       sum("count") FILTER (WHERE user_id IS NOT NULL AND track_id IS NOT NULL
                        AND "count" IS NOT NULL)::BIGINT AS plays
FROM a GROUP BY split
"""


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: all rows, usable rows, distinct users and tracks, total plays."""
    raw = _all_splits(spark, data_dir)
    ok = usable_condition()
    # One scan: null ids of unusable rows drop out of the distinct counts.
    counts = raw.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ok).alias("usable_rows"),
        F.countDistinct(F.when(ok, F.col("user_id"))).alias("users"),
        F.countDistinct(F.when(ok, F.col("track_id"))).alias("tracks"),
        F.sum(F.when(ok, F.col("count"))).cast("bigint").alias("plays"))
    report = counts.select("split", "rows", "usable_rows", F.col("users").cast("bigint"),
                         F.col("tracks").cast("bigint"), "plays")
    return with_all_groups(report, split=SPLITS)


HOLDOUT_PLAY_ORDER_SQL = """
WITH h AS (
  SELECT 'validation' AS split, * FROM plays_validation
  UNION ALL SELECT 'test', * FROM plays_test)
SELECT split, user_id,
       row_number() OVER (PARTITION BY split, user_id ORDER BY "count" DESC, track_id)::INT
         AS position,
       track_id, "count"
FROM h WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
"""


def holdout_play_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holdout row's position in its user's rows, most played first."""
    rows = read_holdouts(spark, data_dir).withColumn("_tie", F.monotonically_increasing_id())
    ordered = ordinal_within_groups(
        rows, ["split", "user_id"],
        [F.col("count").desc(), F.col("track_id").asc(), F.col("_tie").asc()], "position")
    return ordered.select("split", "user_id", F.col("position").cast("int").alias("position"),
                          "track_id", "count")


PLAY_COUNT_HISTOGRAM_SQL = """
WITH a AS (SELECT 'train' AS split, * FROM plays_train
           UNION ALL SELECT 'validation', * FROM plays_validation
           UNION ALL SELECT 'test', * FROM plays_test),
b AS (SELECT split, "count",
             CASE WHEN "count" IS NULL THEN NULL WHEN "count" < 0 THEN -1
                  WHEN "count" = 0 THEN 0
                  ELSE length(bin("count"::BIGINT))::INT END AS bucket
      FROM a)
SELECT split, bucket, min("count")::BIGINT AS low, max("count")::BIGINT AS high,
       count(*)::BIGINT AS "rows"
FROM b GROUP BY split, bucket
"""


def play_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split, rows per power-of-two bucket of play count, with its min and max."""
    raw = _all_splits(spark, data_dir).withColumn("bucket", power_of_two_bucket())
    return raw.groupBy("split", "bucket").agg(F.min("count").alias("low"),
                                             F.max("count").alias("high"),
                                             F.count(F.lit(1)).alias("rows"))


USER_LISTENING_SUMMARY_SQL = """
WITH t AS (SELECT * FROM plays_train
           WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
p AS (SELECT user_id, track_id, count(*) AS n, sum("count") AS s FROM t GROUP BY ALL)
SELECT user_id, sum(n)::BIGINT AS "rows", count(*)::BIGINT AS tracks, sum(s)::BIGINT AS plays,
       arg_min(track_id, (-s, track_id)) AS top_track, max(s)::BIGINT AS top_track_plays
FROM p GROUP BY user_id
"""


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train listener: rows, distinct tracks, total plays and most-played track."""
    train = usable(read_split(spark, data_dir, "train"))
    pairs = train.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("count").alias("s"))
    per_user = pairs.groupBy("user_id").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("tracks"), F.sum("s").alias("plays"),
        F.min(F.struct((-F.col("s")).alias("neg"), F.col("track_id"))).alias("top"))
    return per_user.select("user_id", F.col("rows").cast("bigint").alias("rows"), "tracks",
                           F.col("plays").cast("bigint").alias("plays"),
                           F.col("top.track_id").alias("top_track"),
                           (-F.col("top.neg")).cast("bigint").alias("top_track_plays"))


DICTIONARY_REFIT_DRIFT_SQL = """
WITH a AS (SELECT 'train' AS split, * FROM plays_train
           UNION ALL SELECT 'validation', * FROM plays_validation
           UNION ALL SELECT 'test', * FROM plays_test),
ok AS (SELECT * FROM a WHERE user_id IS NOT NULL AND track_id IS NOT NULL
       AND "count" IS NOT NULL),
ids AS (SELECT split, 'user' AS kind, user_id AS id FROM ok
        UNION ALL SELECT split, 'track', track_id FROM ok),
f AS (SELECT split, kind, id, count(*) AS freq FROM ids GROUP BY ALL),
d AS (SELECT *, row_number() OVER (PARTITION BY split, kind ORDER BY freq DESC, id) - 1 AS idx
      FROM f),
tr AS (SELECT kind, id, idx FROM d WHERE split = 'train')
SELECT h.split, h.kind, count(*)::BIGINT AS ids,
       count(*) FILTER (WHERE tr.id IS NULL)::BIGINT AS unknown,
       count(*) FILTER (WHERE tr.idx = h.idx)::BIGINT AS same_index,
       count(*) FILTER (WHERE tr.id IS NOT NULL AND tr.idx <> h.idx)::BIGINT AS moved
FROM d h LEFT JOIN tr ON h.kind = tr.kind AND h.id = tr.id
WHERE h.split <> 'train'
GROUP BY h.split, h.kind
"""


def dictionary_refit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holdout split and id kind: how many ids a refitted dictionary would move."""
    raw = usable(_all_splits(spark, data_dir))
    ids = (raw.select("split", F.lit("user").alias("kind"), F.col("user_id").alias("id"))
           .unionByName(raw.select("split", F.lit("track").alias("kind"),
                                   F.col("track_id").alias("id"))))
    freq = ids.groupBy("split", "kind", "id").agg(F.count(F.lit(1)).alias("freq"))
    indexed = ordinal_within_groups(freq, ["split", "kind"],
                                    [F.col("freq").desc(), F.col("id").asc()], "idx", start=0)
    train = indexed.where(F.col("split") == "train").select("kind", "id",
                                                             F.col("idx").alias("train_idx"))
    hold = indexed.where(F.col("split").isin(*HOLDOUT_SPLITS))
    joined = hold.join(train, ["kind", "id"], "left")
    report = joined.groupBy("split", "kind").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("train_idx").isNull()).alias("unknown"),
        F.count_if(F.col("train_idx") == F.col("idx")).alias("same_index"),
        F.count_if(F.col("train_idx").isNotNull() & (F.col("train_idx") != F.col("idx")))
        .alias("moved"))
    return with_all_groups(report, split=HOLDOUT_SPLITS, kind=("user", "track"))
