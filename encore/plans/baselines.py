"""Popularity and bias baselines fitted on train and scored on the holdouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import bias as bias_ops
from encore.operators.dictionary import apply_dictionary, index_items, lookup_items
from encore.operators.metrics import hit_places, mean_ranking_metrics, ranking_metrics_of_places, rmse_per_user
from encore.operators.popularity import (
    item_popularity,
    popular_arrays,
    popular_items_report,
    rank_popularity,
    track_popularity as popularity_table,
)
from encore.operators.sampling import preview
from encore.plans.encoding import TRACK_DICTIONARY_SQL
from encore.session import job_folder, reliable_checkpoint
from encore.sources import read_holdouts, read_split, usable

_USABLE = 'user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL'

TRACK_POPULARITY_SQL = f"""
SELECT track_id,
       row_number() OVER (ORDER BY count(*) DESC, track_id)::BIGINT AS rank,
       count(*)::BIGINT AS "rows", count(DISTINCT user_id)::BIGINT AS listeners,
       sum("count")::BIGINT AS plays
FROM plays_train WHERE {_USABLE} GROUP BY track_id
"""


def track_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train track's popularity (rows), rank, listeners and plays."""
    train = usable(read_split(spark, data_dir, "train"))
    ranked = rank_popularity(popularity_table(train), "rows")
    return ranked.select("track_id", F.col("rank").cast("bigint").alias("rank"), "rows",
                         "listeners", F.col("plays").cast("bigint").alias("plays"))


TRACK_BIAS_SQL = f"""
WITH t AS (SELECT * FROM plays_train WHERE {_USABLE}),
m AS (SELECT avg("count") AS mu FROM t)
SELECT track_id, count(*)::BIGINT AS "rows", avg("count" - mu) AS bias, any_value(mu) AS global_mean
FROM t, m GROUP BY track_id
"""

USER_BIAS_SQL = f"""
WITH t AS (SELECT * FROM plays_train WHERE {_USABLE}),
m AS (SELECT avg("count") AS mu FROM t),
tb AS (SELECT track_id, avg("count" - mu) AS b_t FROM t, m GROUP BY track_id)
SELECT user_id, count(*)::BIGINT AS "rows", avg("count" - mu - b_t) AS bias
FROM t JOIN tb USING (track_id), m GROUP BY user_id
"""

_BIAS_PREDICTIONS_CTE = f"""
t AS (SELECT * FROM plays_train WHERE {_USABLE}),
m AS (SELECT avg("count") AS mu FROM t),
tb AS (SELECT track_id, avg("count" - mu) AS b_t FROM t, m GROUP BY track_id),
ub AS (SELECT user_id, avg("count" - mu - b_t) AS b_u FROM t JOIN tb USING (track_id), m
       GROUP BY user_id),
h AS (SELECT 'validation' AS split, * FROM plays_validation WHERE {_USABLE}
      UNION ALL SELECT 'test', * FROM plays_test WHERE {_USABLE}),
pred AS (SELECT h.split, h.user_id, h.track_id, h."count",
                mu + coalesce(b_t, 0) + coalesce(b_u, 0) AS prediction
         FROM h LEFT JOIN tb USING (track_id) LEFT JOIN ub USING (user_id), m)
"""

BIAS_HOLDOUT_PREDICTIONS_SQL = f"WITH {_BIAS_PREDICTIONS_CTE} SELECT * FROM pred"

BIAS_RMSE_PER_USER_SQL = f"""
WITH {_BIAS_PREDICTIONS_CTE}
SELECT split, user_id, count(*)::BIGINT AS "rows",
       sqrt(avg((prediction - "count") * (prediction - "count"))) AS rmse
FROM pred GROUP BY split, user_id
"""


def _bias_evaluation_sql(split: str) -> str:
    return f"""
WITH {_BIAS_PREDICTIONS_CTE},
p AS (SELECT * FROM pred WHERE split = '{split}'),
pu AS (SELECT user_id, sqrt(avg((prediction - "count") * (prediction - "count"))) AS r
       FROM p GROUP BY user_id)
SELECT (SELECT mu FROM m) AS global_mean, (SELECT count(*) FROM p)::BIGINT AS scored_rows,
       (SELECT sqrt(avg((prediction - "count") * (prediction - "count"))) FROM p) AS rmse,
       (SELECT count(*) FROM pu)::BIGINT AS users, (SELECT avg(r) FROM pu) AS mean_user_rmse
"""


BIAS_BASELINE_EVALUATION_SQL = _bias_evaluation_sql("validation")
BIAS_TEST_EVALUATION_SQL = _bias_evaluation_sql("test")


def _bias_model(spark: SparkSession, data_dir: str) -> bias_ops.BiasModel:
    return bias_ops.fit_bias(usable(read_split(spark, data_dir, "train")))


def track_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global mean and each train track's bias (mean residual from it)."""
    train = usable(read_split(spark, data_dir, "train"))
    return bias_ops.fit_track_bias(train).select("track_id", "rows", "bias", "global_mean")


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train user's bias after the global mean and track biases."""
    return _bias_model(spark, data_dir).user_bias.select("user_id", "rows", "bias")


def _bias_predictions(spark: SparkSession, data_dir: str, splits=("validation", "test")):
    model = _bias_model(spark, data_dir)
    return bias_ops.predict_bias(model, read_holdouts(spark, data_dir, splits)), model


def bias_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable holdout row with its bias-model prediction."""
    pred, _ = _bias_predictions(spark, data_dir)
    return pred.select("split", "user_id", "track_id", "count", "prediction")


PREVIEW_BIAS_PREDICTIONS_SQL = f"""
WITH {_BIAS_PREDICTIONS_CTE}
SELECT user_id, track_id, "count", prediction FROM pred WHERE split = 'validation'
ORDER BY user_id, track_id, "count" LIMIT 5
"""


def preview_bias_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five validation predictions of the bias model, by user, track and count."""
    rows = preview(usable(read_split(spark, data_dir, "validation")), 5, ["user_id", "track_id", "count"])
    return bias_ops.predict_bias(_bias_model(spark, data_dir), rows).select(
        "user_id", "track_id", "count", "prediction")


def bias_rmse_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bias model's RMSE for each holdout user."""
    pred, _ = _bias_predictions(spark, data_dir)
    return rmse_per_user(pred, ["split", "user_id"]).select("split", "user_id", "rows", "rmse")


def evaluate_bias(spark: SparkSession, data_dir: str, split: str = "validation") -> DataFrame:
    """One row: global mean, scored rows, RMSE, users and mean per-user RMSE on ``split``.

    Squared errors are summed per user once; the overall RMSE and the mean of
    per-user RMSEs both come from those per-user sums.
    """
    pred, model = _bias_predictions(spark, data_dir, (split,))
    err = F.col("prediction") - F.col("count").cast("double")
    per_user = pred.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.sum(err * err).alias("sse"))
    overall = per_user.agg(
        F.sum("n").cast("bigint").alias("scored_rows"),
        F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
        F.count(F.lit(1)).alias("users"),
        F.avg(F.sqrt(F.col("sse") / F.col("n"))).alias("mean_user_rmse"))
    return overall.select(model.mean.select("global_mean").scalar().alias("global_mean"),
                          F.coalesce("scored_rows", F.lit(0)).alias("scored_rows"),
                          "rmse", "users", "mean_user_rmse")


def bias_baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias model fitted on train; validation (not training) error."""
    return evaluate_bias(spark, data_dir, "validation")


def bias_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias model fitted on train; test error."""
    return evaluate_bias(spark, data_dir, "test")


# Popularity lists in SQL: every user against every track, seen ones removed.
def _popular_lists_sql(users_sql: str, k: int) -> str:
    return f"""
t AS (SELECT * FROM plays_train WHERE {_USABLE}),
pop AS (SELECT track_id, count(*) AS popularity FROM t GROUP BY track_id),
us AS ({users_sql}),
seen AS (SELECT DISTINCT user_id, track_id FROM t),
cand AS (SELECT us.user_id, pop.track_id, pop.popularity FROM us CROSS JOIN pop
         WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.user_id = us.user_id
                           AND s.track_id = pop.track_id)),
lists AS (SELECT * FROM (
   SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY popularity DESC, track_id)
          AS rank, track_id, popularity FROM cand) WHERE rank <= {k})
"""


_VALIDATION_USERS = f"SELECT DISTINCT user_id FROM plays_validation WHERE {_USABLE}"
_TEST_USERS = f"SELECT DISTINCT user_id FROM plays_test WHERE {_USABLE}"
_TRAIN_USERS = f"SELECT DISTINCT user_id FROM plays_train WHERE {_USABLE}"

POPULAR_TRACKS_REPORT_SQL = f"""
WITH {_popular_lists_sql(_VALIDATION_USERS, 10)}
SELECT user_id, rank::INT AS rank, track_id, popularity::BIGINT AS popularity FROM lists
"""

POPULAR_RECOMMEND_ALL_USERS_SQL = f"""
WITH {_popular_lists_sql(_TRAIN_USERS, 10)}
SELECT user_id, rank::INT AS rank, track_id, popularity::BIGINT AS popularity FROM lists
"""


def _per_user_metrics_sql(users_sql: str, truth_table: str, k: int) -> str:
    return f"""
{_popular_lists_sql(users_sql, k)},
truth AS (SELECT DISTINCT user_id, track_id FROM {truth_table} WHERE {_USABLE}),
nt AS (SELECT user_id, count(*) AS n_truth FROM truth GROUP BY user_id),
hits AS (SELECT l.user_id, l.rank,
                row_number() OVER (PARTITION BY l.user_id ORDER BY l.rank) AS m
         FROM lists l JOIN truth USING (user_id, track_id)),
agg AS (SELECT user_id, count(*) AS hits, sum(m / rank) AS ap_sum,
               sum(1 / log2(rank + 1)) AS dcg FROM hits GROUP BY user_id),
per_user AS (
  SELECT us.user_id, nt.n_truth::BIGINT AS n_truth, coalesce(agg.hits, 0)::BIGINT AS hits,
         coalesce(agg.ap_sum, 0) / nt.n_truth AS ap,
         coalesce(agg.hits, 0) / {k} AS precision_at_k,
         coalesce(agg.dcg, 0) / (SELECT sum(1 / log2(j + 1))
                                 FROM range(1, least(nt.n_truth, {k}) + 1) r(j)) AS ndcg_at_k
  FROM us JOIN nt USING (user_id) LEFT JOIN agg USING (user_id))
"""


POPULARITY_PER_USER_METRICS_SQL = f"""
WITH {_per_user_metrics_sql(_VALIDATION_USERS, 'plays_validation', 500)}
SELECT * FROM per_user
"""

POPULARITY_RANKING_EVALUATION_SQL = " UNION ALL ".join(f"""
SELECT * FROM (WITH {_per_user_metrics_sql(_VALIDATION_USERS, 'plays_validation', k)}
SELECT {k}::INT AS k, count(*)::BIGINT AS users, avg(ap) AS map,
       avg(precision_at_k) AS precision_at_k, avg(ndcg_at_k) AS ndcg_at_k FROM per_user)
""" for k in (10, 500))

POPULARITY_TEST_EVALUATION_SQL = f"""
WITH {_per_user_metrics_sql(_TEST_USERS, 'plays_test', 500)}
SELECT 500::INT AS k, count(*)::BIGINT AS users, avg(ap) AS map,
       avg(precision_at_k) AS precision_at_k, avg(ndcg_at_k) AS ndcg_at_k FROM per_user
"""

RANKING_METRIC_INPUT_SQL = f"""
WITH {_popular_lists_sql(_VALIDATION_USERS, 500)},
truth AS (SELECT DISTINCT user_id, track_id FROM plays_validation WHERE {_USABLE})
SELECT us.user_id,
       coalesce((SELECT list(track_id ORDER BY rank) FROM lists l WHERE l.user_id = us.user_id),
                []::VARCHAR[]) AS predicted,
       (SELECT list(track_id ORDER BY track_id) FROM truth r WHERE r.user_id = us.user_id) AS truth
FROM us
"""


def popular_lists(spark: SparkSession, data_dir: str, users: DataFrame, k: int) -> DataFrame:
    """(user_id, rank, track_id, popularity): k most popular unseen train tracks per user."""
    return popular_items_report(usable(read_split(spark, data_dir, "train")), users, k)


def _holdout_users(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return usable(read_split(spark, data_dir, split)).select("user_id").distinct()


def popular_tracks_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every validation user, the k most popular train tracks they have not played."""
    return popular_lists(spark, data_dir, _holdout_users(spark, data_dir, "validation"), k)


LISTED_TRACK_IDS_SQL = f"""
SELECT track_idx, track_id FROM ({TRACK_DICTIONARY_SQL})
WHERE track_id IN (SELECT track_id FROM ({POPULAR_TRACKS_REPORT_SQL}))
"""


def listed_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original ids behind the dictionary indexes that ``popular_tracks_report`` names."""
    tracks = index_items(usable(read_split(spark, data_dir, "train")))
    listed = popular_tracks_report(spark, data_dir).select("track_id").distinct()
    return lookup_items(tracks, apply_dictionary(listed, tracks, "error"))


def popular_recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                k: int = 10) -> DataFrame:
    """Write every train user's k popular unseen tracks to a recommendations table
    (replacing an earlier run's rows) and return the table."""
    out_dir = out_dir or job_folder(spark, "popular-recommendations", data_dir)
    users = _holdout_users(spark, data_dir, "train")
    path = os.path.join(out_dir, "recommendations")
    popular_lists(spark, data_dir, users, k).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _popularity_per_user(spark: SparkSession, data_dir: str, split: str, k: int) -> DataFrame:
    return _popularity_per_user_for(spark, data_dir, split, (k,))[k]


def _popularity_per_user_for(spark: SparkSession, data_dir: str, split: str,
                             ks: tuple[int, ...]) -> dict[int, DataFrame]:
    """Per-user metrics for several k from one set of lists: a user's top-k
    unseen list is the first k entries of their longest list."""
    lists = _lists_with_truth(spark, data_dir, split, max(ks))
    if len(ks) > 1:
        # Every k reads the same lists, so only the places of their hits are kept.
        lists = reliable_checkpoint(hit_places(lists))
    else:
        lists = hit_places(lists)
    return {k: ranking_metrics_of_places(lists, k) for k in ks}


def _lists_with_truth(spark: SparkSession, data_dir: str, split: str, k: int) -> DataFrame:
    """(user_id, truth, predicted): each holdout user's sorted truth set and popular unseen tracks."""
    truth = (usable(read_split(spark, data_dir, split)).groupBy("user_id")
             .agg(F.sort_array(F.collect_set("track_id")).alias("truth")))
    train = usable(read_split(spark, data_dir, "train"))
    return popular_arrays(rank_popularity(item_popularity(train)), train, truth, k)


def popularity_per_user_metrics(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Each validation user's AP, precision@k and NDCG@k for the popularity lists."""
    return _popularity_per_user(spark, data_dir, "validation", k)


def popularity_ranking_evaluation(spark: SparkSession, data_dir: str,
                                  ks: tuple[int, ...] = (10, 500)) -> DataFrame:
    """MAP, precision@k and NDCG@k of the popularity lists on validation, per k."""
    per_user = _popularity_per_user_for(spark, data_dir, "validation", tuple(ks))
    frames = [mean_ranking_metrics(per_user[k]).select(F.lit(k).cast("int").alias("k"), "*")
              for k in ks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def popularity_test_evaluation(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """MAP, precision@k and NDCG@k of the popularity lists on test."""
    return mean_ranking_metrics(_popularity_per_user(spark, data_dir, "test", k)).select(
        F.lit(k).cast("int").alias("k"), "*")


def ranking_metric_input(spark: SparkSession, data_dir: str, k: int = 500) -> DataFrame:
    """Each validation user's ordered popularity list beside their sorted truth set."""
    return _lists_with_truth(spark, data_dir, "validation", k).select("user_id", "predicted", "truth")
