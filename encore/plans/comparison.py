"""ALS against popularity: is a difference real, and does it hold for rare tracks?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.als import lists_for_users
from encore.operators.intervals import mean_intervals
from encore.operators.joins import hot_keys, lookup_join
from encore.operators.metrics import hit_places, hit_rows, ranking_metrics_of_places, weighted_ndcg_per_user
from encore.operators.popularity import item_popularity, popular_arrays, rank_popularity
from encore.plans.als_jobs import CHOSEN_RANK, CHOSEN_REG, TOP_K, PreparedHoldout, PreparedTrain
from encore.session import reliable_checkpoint
from encore.sources import read_split, usable


class ValidationLists:
    """Both models' top-k lists for the validation users that train knows, beside those users' truth.

    A list is one array in its user's row, so that no list entry is ever shuffled.
    """

    def __init__(self, spark: SparkSession, data_dir: str, rank: int, reg: float, k: int):
        rows = usable(read_split(spark, data_dir, "train"))
        train = PreparedTrain(rows)
        holdout = PreparedHoldout(usable(read_split(spark, data_dir, "validation")), train)
        self.tracks = train.tracks
        self.users = reliable_checkpoint(holdout.truth.join(holdout.known, "user_id", "left_semi")
                                         .groupBy("user_id").agg(F.collect_list("track_id").alias("truth")))
        popular = popular_arrays(rank_popularity(item_popularity(rows)), rows, self.users, k)
        # Nothing can be fitted on an empty train table; its lists are empty for both models.
        als = lists_for_users(train.fit(rank, reg), self.users, k).withColumn(
            "predicted", F.col("recommendations.track_id")) if train.tracks.size else popular
        self.by_model = {"als": als, "popularity": popular}


def model_comparison_intervals(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                               reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """MAP, precision@k and NDCG@k of ALS, of popularity and of their difference, with 95% intervals.

    The difference is taken user by user, so its interval is narrower than those of
    the models suggest: if it excludes 0, one model is better.
    """
    lists = ValidationLists(spark, data_dir, rank, reg, k)
    metrics = {"map": "ap", "precision_at_k": "precision_at_k", "ndcg_at_k": "ndcg_at_k"}
    als, popularity = (
        ranking_metrics_of_places(hit_places(found), k).select(
            "user_id", *[F.col(c).alias(f"{model}_{metric}") for metric, c in metrics.items()])
        for model, found in lists.by_model.items())
    per_user = reliable_checkpoint(als.join(popularity, "user_id").select("*", *[
        (F.col(f"als_{m}") - F.col(f"popularity_{m}")).alias(f"difference_{m}") for m in metrics]))
    intervals = mean_intervals(per_user, [c for c in per_user.columns if c != "user_id"])
    name = F.split("name", "_", 2)
    return intervals.select(name[1].alias("metric"), name[0].alias("model"), F.col("rows").alias("users"),
                            "value", "low", "high")


def popularity_corrected_evaluation(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                                    reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """NDCG@k of ALS and popularity, plain and with each hit weighted by one over the track's train rows.

    Held-out plays favour popular tracks as all plays do; the weights take that advantage away.
    """
    lists = ValidationLists(spark, data_dir, rank, reg, k)
    plays = lists.tracks.table.select("track_id", "freq")
    truth = reliable_checkpoint(
        lookup_join(lists.users.select("user_id", F.explode("truth").alias("track_id")), plays, "track_id", "left", lookup_rows=lists.tracks.size,
                    hot=hot_keys(plays, "track_id", "freq"))
        .select("user_id", "track_id", (1 / F.coalesce("freq", F.lit(1))).alias("weight")))
    return reduce(DataFrame.unionByName, [
        weighted_ndcg_per_user(hit_rows(found), truth, k).agg(
            F.lit(model).alias("model"), F.lit(k).cast("int").alias("k"), F.count(F.lit(1)).alias("users"),
            F.avg("ndcg_at_k").alias("ndcg_at_k"), F.avg("corrected_ndcg_at_k").alias("corrected_ndcg_at_k"))
        for model, found in lists.by_model.items()])
