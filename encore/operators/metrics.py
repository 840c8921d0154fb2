"""Error and ranking metrics as DataFrame aggregates.

Ranking metrics follow Spark's ``RankingMetrics`` with binary relevance.  For
one user with truth set L and 1-based hit positions h_1 < h_2 < ... in the
recommended list:

    AP     = (sum_m m / h_m) / |L|                  over all hits
    P@k    = #{m : h_m <= k} / k                    k even if the list is shorter
    NDCG@k = sum_{h_m <= k} 1/log2(h_m + 1) / sum_{j=1..min(|L|,k)} 1/log2(j + 1)

An empty truth set or list scores 0.  Lists are taken in long form
(user, rank, item) and matched to the truth by a join on (user, item), so
neither side's arrays are ever built for the whole truth; per user only the
hit positions (at most the list length) are gathered.  Lists that are made as
one array per user are compared with the user's truth in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def average_precision(hits: Column, n_truth: Column) -> Column:
    """AP from a sorted array of 1-based hit positions and the truth size."""
    total = F.aggregate(F.transform(hits, lambda h, i: (i + 1).cast("double") / h),
                        F.lit(0.0), lambda acc, x: acc + x)
    return _safe_div(total, n_truth)


def precision_at(hits: Column, k: int) -> Column:
    return F.size(F.filter(hits, lambda h: h <= k)).cast("double") / F.lit(float(k))


def ndcg_at(hits: Column, n_truth: Column, k: int) -> Column:
    dcg = F.aggregate(F.filter(hits, lambda h: h <= k), F.lit(0.0),
                      lambda acc, h: acc + F.lit(1.0) / F.log2(h + 1))
    ideal_len = F.least(n_truth, F.lit(k))
    idcg = F.when(ideal_len > 0, F.aggregate(
        F.sequence(F.lit(1).cast("bigint"), F.greatest(ideal_len, F.lit(1)).cast("bigint")),
        F.lit(0.0), lambda acc, j: acc + F.lit(1.0) / F.log2(j + 1))).otherwise(F.lit(0.0))
    return _safe_div(dcg, idcg)


def ranking_metrics_per_user(recs: DataFrame, truth: DataFrame, users: DataFrame,
                             k: int, user_col: str = "user_id",
                             item_col: str = "track_id") -> DataFrame:
    """Per scored user: n_truth, hits, ap, precision_at_k, ndcg_at_k.

    ``recs``: (user, rank 1-based, item), each user's list without repeats.
    ``truth``: (user, item) rows, repeats allowed (the truth is a set).
    ``users``: the users being scored; each gets a row, 0 when nothing hits.
    """
    truth_set = truth.select(user_col, item_col).distinct()
    sizes = truth_set.groupBy(user_col).agg(F.count(F.lit(1)).alias("n_truth"))
    hit_rows = (recs.select(user_col, item_col, F.col("rank").cast("int").alias("rank"))
                .join(truth_set, [user_col, item_col]))
    hits = hit_rows.groupBy(user_col).agg(F.array_sort(F.collect_list("rank")).alias("hit_ranks"))
    per_user = (users.select(user_col).distinct()
                .join(sizes, user_col, "left").join(hits, user_col, "left")
                .select(user_col,
                        F.coalesce(F.col("n_truth"), F.lit(0)).cast("bigint").alias("n_truth"),
                        F.coalesce(F.col("hit_ranks"), F.array().cast("array<int>")).alias("h")))
    return per_user.select(
        user_col, "n_truth",
        F.size(F.filter("h", lambda x: x <= k)).cast("bigint").alias("hits"),
        average_precision(F.col("h"), F.col("n_truth")).alias("ap"),
        precision_at(F.col("h"), k).alias("precision_at_k"),
        ndcg_at(F.col("h"), F.col("n_truth"), k).alias("ndcg_at_k"))


def hit_places(lists: DataFrame) -> DataFrame:
    """``(user_id, n_truth, places)``: where in each user's list the relevant items stand, from 1 on.

    ``lists`` has ``user_id``, ``predicted``, the list in order without repeats, and ``truth``,
    the distinct relevant items; null arrays are empty.  Nothing is shuffled.
    """
    empty = F.array().cast("array<string>")
    places = F.transform(F.coalesce("truth", empty), lambda item: F.array_position(F.coalesce("predicted", empty), item))
    return lists.select("user_id", F.size(F.coalesce("truth", empty)).cast("bigint").alias("n_truth"),
                        F.array_sort(F.filter(places, lambda place: place > 0)).alias("places"))


def hit_rows(lists: DataFrame) -> DataFrame:
    """``(user_id, track_id, rank)`` of the relevant items that stand in the lists of ``hit_places``, from 1 on."""
    places = F.transform("truth", lambda item: F.struct(item.alias("track_id"), F.array_position("predicted", item).alias("rank")))
    return lists.select("user_id", F.explode(places).alias("hit")).select("user_id", "hit.*").where("rank > 0")


def ranking_metrics_of_places(found: DataFrame, k: int) -> DataFrame:
    """The columns of ``ranking_metrics_per_user`` for each list's first ``k`` items, from ``hit_places``."""
    found = found.select("user_id", "n_truth", F.filter("places", lambda place: place <= k).alias("h"))
    return found.select(
        "user_id", "n_truth", F.size("h").cast("bigint").alias("hits"),
        average_precision(F.col("h"), F.col("n_truth")).alias("ap"),
        precision_at(F.col("h"), k).alias("precision_at_k"),
        ndcg_at(F.col("h"), F.col("n_truth"), k).alias("ndcg_at_k"))


def weighted_ndcg_per_user(recs: DataFrame, truth: DataFrame, k: int) -> DataFrame:
    """``(user_id, ndcg_at_k, corrected_ndcg_at_k)`` for every user of ``truth``.

    ``truth (user_id, track_id, weight)`` holds each pair once, with a positive weight.  The
    corrected figure counts a hit by its weight, and its ideal list has the heaviest tracks first.
    """
    ideal = F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("weight").desc()))
    placed = truth.withColumn("ideal", ideal).join(
        recs.select("user_id", "track_id", "rank"), ["user_id", "track_id"], "left")

    def gain(weight: Column, position: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(position) <= k, weight / F.log2(F.col(position) + 1))), F.lit(0.0))

    # Both sums of a perfect list are equal but for rounding.
    share = lambda weight: F.least(gain(weight, "rank") / gain(weight, "ideal"), F.lit(1.0))
    return placed.groupBy("user_id").agg(share(F.lit(1.0)).alias("ndcg_at_k"),
                                         share(F.col("weight")).alias("corrected_ndcg_at_k"))


def mean_ranking_metrics(per_user: DataFrame) -> DataFrame:
    """One row: users, map, precision_at_k, ndcg_at_k as plain means."""
    return per_user.agg(F.count(F.lit(1)).alias("users"),
                        F.avg("ap").alias("map"),
                        F.avg("precision_at_k").alias("precision_at_k"),
                        F.avg("ndcg_at_k").alias("ndcg_at_k"))


def ranking_metrics_from_arrays(df: DataFrame, predicted: str, truth: str, k: int) -> DataFrame:
    """The same metrics when lists and truth already sit in array columns."""
    truth_set = F.array_distinct(F.col(truth))
    hits = F.filter(F.transform(F.col(predicted),
                                lambda x, i: F.when(F.array_contains(truth_set, x), i + 1)),
                    lambda h: h.isNotNull())
    n = F.size(truth_set)
    return df.select("*", hits.alias("_h"), n.alias("_n")).select(
        *df.columns,
        average_precision(F.col("_h"), F.col("_n")).alias("ap"),
        precision_at(F.col("_h"), k).alias("precision_at_k"),
        ndcg_at(F.col("_h"), F.col("_n"), k).alias("ndcg_at_k"))


def _mean_of(aligned: DataFrame, metric: str, k: int, predicted: str, truth: str) -> DataFrame:
    scored = ranking_metrics_from_arrays(aligned.select(predicted, truth), predicted, truth, k)
    return scored.agg(F.count(F.lit(1)).alias("users"), F.avg(metric).alias(metric))


def mean_average_precision(aligned: DataFrame, predicted: str = "predicted",
                           truth: str = "truth") -> DataFrame:
    """One row: users and ``map``, the mean AP of (predicted list, truth) array pairs."""
    out = _mean_of(aligned, "ap", 1, predicted, truth)
    return out.select("users", F.col("ap").alias("map"))


def precision_at_k(aligned: DataFrame, k: int = 500, predicted: str = "predicted",
                   truth: str = "truth") -> DataFrame:
    """One row: users and ``precision_at_k`` over (predicted list, truth) array pairs."""
    return _mean_of(aligned, "precision_at_k", k, predicted, truth)


def ndcg_at_k(aligned: DataFrame, k: int = 500, predicted: str = "predicted",
              truth: str = "truth") -> DataFrame:
    """One row: users and ``ndcg_at_k`` over (predicted list, truth) array pairs."""
    return _mean_of(aligned, "ndcg_at_k", k, predicted, truth)


def rmse(predictions: DataFrame, prediction_col: str = "prediction",
         label_col: str = "count") -> DataFrame:
    """One row: scored_rows and rmse (null when there is nothing to score)."""
    err = F.col(prediction_col).cast("double") - F.col(label_col).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("scored_rows"),
                           F.sqrt(F.avg(err * err)).alias("rmse"))


def rmse_per_user(predictions: DataFrame, keys: list[str] | None = None,
                  prediction_col: str = "prediction", label_col: str = "count") -> DataFrame:
    """Per user (and any extra keys): rows and rmse."""
    keys = keys or ["user_id"]
    err = F.col(prediction_col).cast("double") - F.col(label_col).cast("double")
    return predictions.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                          F.sqrt(F.avg(err * err)).alias("rmse"))


def mean_user_rmse(per_user: DataFrame) -> DataFrame:
    """One row: users and the unweighted mean of per-user rmse."""
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("rmse").alias("mean_user_rmse"))
