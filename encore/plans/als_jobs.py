"""ALS jobs: fit implicit-feedback factor models on train, score and rank holdouts.

Dictionaries are fitted once on the rows a model is trained on and applied to
every split.  Recommendations come back with original track ids, so the truth
keeps tracks the model has never seen, as it should.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.als import (
    FactorModel,
    block_counts,
    factors,
    fit_als,
    lists_for_users,
    recommend_for_all,
    recommend_for_users,
    score_pairs,
    scoring_block,
    track_vectors,
    with_vectors,
)
from encore.operators.best_tracks import best_tracks, spread
from encore.operators.dictionary import decode_users, encode_interactions, index_items, index_users
from encore.operators.diversify import diversify_lists
from encore.operators.fold_in import recommend_for_new_listeners, save_factor_model
from encore.operators.joins import hot_keys, lookup_join
from encore.operators.metrics import hit_places, mean_ranking_metrics, ranking_metrics_of_places, rmse
from encore.operators.popularity import item_popularity, popular_rank_arrays, rank_popularity
from encore.operators.reasons import recommendation_reasons
from encore.operators.sampling import sample_interactions
from encore.operators.similar import similar_vectors
from encore.session import job_folder, path_exists, reliable_checkpoint, run_folder
from encore.sources import read_holdouts, read_split, usable

GRID_RANKS = (10, 50, 100, 150)
GRID_REGS = (0.01, 0.1, 1.0, 1.5)
CHOSEN_RANK = 8
CHOSEN_REG = 0.01
TOP_K = 500
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 125


class PreparedTrain:
    """Usable train rows with dictionaries fitted on them and the encoded rows
    persisted, so several fits share one preparation."""

    def __init__(self, train: DataFrame, persist: bool = False):
        self.rows = train
        self.users = index_users(train)
        self.tracks = index_items(train)
        self.encoded = encode_interactions(train, self.users, self.tracks, unknown="error")
        self.blocks = block_counts(self.tracks)
        if persist:
            self.encoded = self.encoded.persist(StorageLevel.MEMORY_AND_DISK)

    def fit(self, rank: int, reg: float, max_iter: int = 5) -> FactorModel:
        model = fit_als(self.encoded, rank, reg, max_iter=max_iter,
                        num_user_blocks=self.blocks[0], num_item_blocks=self.blocks[1])
        return FactorModel(model.setBlockSize(scoring_block(self.tracks.size)), self.users, self.tracks, rank, reg)

    def release(self) -> None:
        self.encoded.unpersist()


def _train(spark: SparkSession, data_dir: str, sample: bool) -> DataFrame:
    raw = read_split(spark, data_dir, "train")
    if not sample:
        return usable(raw)
    # Drawn once: the dictionaries and the encoder must see the same rows, and
    # another draw could differ if the files were split differently.
    return reliable_checkpoint(usable(sample_interactions(raw, SAMPLE_FRACTION, SAMPLE_SEED)))


def _holdout(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return usable(read_split(spark, data_dir, split))


def als_factors(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                reg: float = CHOSEN_REG) -> DataFrame:
    """User and track factor vectors of ALS fitted on all of train."""
    return factors(PreparedTrain(_train(spark, data_dir, sample=False)).fit(rank, reg))


def als_holdout_scores(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                       reg: float = CHOSEN_REG) -> DataFrame:
    """Each warm validation row with the model's preference score."""
    fm = PreparedTrain(_train(spark, data_dir, sample=False)).fit(rank, reg)
    scored = score_pairs(fm, _holdout(spark, data_dir, "validation"))
    return scored.select("user_id", "track_id", "count", "prediction")


def als_top500_holdout_users(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                             reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """Top-k tracks for every validation user the model knows."""
    fm = PreparedTrain(_train(spark, data_dir, sample=False)).fit(rank, reg)
    return recommend_for_users(fm, _holdout(spark, data_dir, "validation"), k)


def diversified_recommendations(spark: SparkSession, data_dir: str, weight: float = 0.5, rank: int = CHOSEN_RANK,
                                reg: float = CHOSEN_REG, n: int = 10) -> DataFrame:
    """``n`` varied tracks for each validation user, chosen from the ALS top 500.

    ``weight`` says how much variety counts against the score, from 0 to 1.
    """
    fm = PreparedTrain(_train(spark, data_dir, sample=False)).fit(rank, reg)
    users = _holdout(spark, data_dir, "validation").select("user_id").distinct()
    # Tracks take their vectors along into the lists, which are then varied in place.
    tracks = track_vectors(fm).select(F.struct("track_id", "features").alias("track_id"), "features")
    return diversify_lists(best_tracks(spread(with_vectors(fm, users), fm.users.size), tracks, TOP_K), n, weight)


def als_recommendation_reasons(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                               reg: float = CHOSEN_REG, k: int = 10) -> DataFrame:
    """The k best tracks that each train listener has not played, with the three played ones that speak most for each."""
    prepared = PreparedTrain(_train(spark, data_dir, sample=False), persist=True)
    try:
        return recommendation_reasons(prepared.fit(rank, reg), prepared.encoded, k)
    finally:
        prepared.release()


def similar_listeners(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK, reg: float = CHOSEN_REG,
                      k: int = 10) -> DataFrame:
    """The k other train listeners whose ALS vectors point most nearly the same way as each listener's own.

    Listeners whose vector is zero have no direction and are left out.
    """
    train = _train(spark, data_dir, sample=False)
    if not train.take(1):
        return spark.createDataFrame([], "user_id string, rank int, similar_user_id string, similarity double")
    fm = PreparedTrain(train).fit(rank, reg)
    lists = reliable_checkpoint(similar_vectors(fm.model.userFactors, k))
    # Where thousands of listeners are alike, all list the same few.
    hot = hot_keys(lists.groupBy("other").agg(F.count("*").alias("n")), "other", "n")
    names = fm.users.table.select(F.col("user_idx").alias("other"), F.col("user_id").alias("similar_user_id"))
    others = lookup_join(lists, names, "other", lookup_rows=fm.users.size, hot=hot)
    return decode_users(others, fm.users, "id").select("user_id", "rank", "similar_user_id", "similarity")


class PreparedHoldout:
    """A holdout split's rows, truth set and the users a model fitted on
    ``train`` can rank, shared by every fit that scores it."""

    def __init__(self, rows: DataFrame, train: PreparedTrain, persist: bool = False):
        self.rows = rows
        self.truth = rows.select("user_id", "track_id").distinct()
        self.known = rows.select("user_id").distinct().join(
            train.users.table.select("user_id"), "user_id", "left_semi")
        self._cached = []
        if persist:
            self.rows, self.truth, self.known = (
                df.persist(StorageLevel.MEMORY_AND_DISK) for df in (rows, self.truth, self.known))
            self._cached = [self.rows, self.truth, self.known]

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()


def _ranking_per_user(fm: FactorModel, holdout: PreparedHoldout, k: int) -> DataFrame:
    truth = holdout.truth.groupBy("user_id").agg(F.collect_list("track_id").alias("truth"))
    lists = lists_for_users(fm, truth, k).withColumn("predicted", F.col("recommendations.track_id"))
    return ranking_metrics_of_places(hit_places(lists), k)


def als_per_user_metrics(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                         reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """Each known validation user's AP, precision@k and NDCG@k under ALS on all of train."""
    prepared = PreparedTrain(_train(spark, data_dir, sample=False))
    holdout = PreparedHoldout(_holdout(spark, data_dir, "validation"), prepared)
    return _ranking_per_user(prepared.fit(rank, reg), holdout, k)


def popularity_vs_als_overlap(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                              reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """Per validation user known to ALS on all of train: how many of the ALS top-k
    tracks are also among the user's k most popular unseen tracks.

    ALS lists may hold tracks the user played in train and popularity lists
    never do, so a share near 1 means ALS mostly recommends popular tracks the
    user has not played, and learns little beyond popularity.
    """
    rows = _train(spark, data_dir, sample=False)
    prepared = PreparedTrain(rows)
    holdout = PreparedHoldout(_holdout(spark, data_dir, "validation"), prepared)
    fm = prepared.fit(rank, reg)
    # Both lists name tracks by popularity rank and meet in the listener's row.
    ranked = rank_popularity(item_popularity(rows))
    popular = popular_rank_arrays(ranked, rows, with_vectors(fm, holdout.known), k)
    tracks = lookup_join(track_vectors(fm), ranked.select("track_id", F.col("rank").cast("int").alias("rank")), "track_id",
                         lookup_rows=fm.tracks.size)
    lists = best_tracks(popular, tracks.select(F.col("rank").alias("track_id"), "features"), k)
    size = lambda column: F.size(column).cast("bigint")
    overlap = lists.select("user_id", size("recommendations").alias("left_items"), size("ranks").alias("right_items"),
                           size(F.array_intersect(F.col("recommendations.track_id"), "ranks")).alias("shared"))
    return overlap.select(
        "user_id", F.col("left_items").alias("als_tracks"),
        F.col("right_items").alias("popular_tracks"), "shared",
        F.when(F.col("left_items") > 0, F.col("shared") / F.col("left_items"))
        .alias("shared_share"))


def als_fold_in_new_listeners(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                              reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """Top-k tracks for holdout listeners without train rows, from their own plays.

    The model fitted on train is saved with its track dictionary, and the lists
    come from the saved model without another fit.
    """
    prepared = PreparedTrain(_train(spark, data_dir, sample=False))
    folder = run_folder(spark, "als-model")
    save_factor_model(prepared.fit(rank, reg), folder)
    history = read_holdouts(spark, data_dir).drop("split").join(
        prepared.users.table.select("user_id"), "user_id", "left_anti")
    return recommend_for_new_listeners(spark, folder, history, reg, k)


def recommendation_coverage_report(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                                   reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """How much of the catalogue the ALS and popularity lists reach, and how popular
    the listed tracks are, for the validation users that train knows.

    Lists are arrays of track numbers, counted per track before they meet the tracks' popularity.
    """
    rows = _train(spark, data_dir, sample=False)
    prepared = PreparedTrain(rows)
    users = reliable_checkpoint(
        PreparedHoldout(_holdout(spark, data_dir, "validation"), prepared).known)
    # The dictionary numbers tracks by popularity, and the model knows them by the same numbers.
    ranked = prepared.tracks.table.select("track_id", (F.col("track_idx") + 1).cast("bigint").alias("rank"))
    popular = popular_rank_arrays(ranked, rows, users, k).select(
        F.explode("ranks").alias("rank")).select((F.col("rank") - 1).alias("track_idx"))
    als = popular
    # Nothing can be fitted on an empty train table; its lists are empty for both models.
    if prepared.tracks.size:
        fm = prepared.fit(rank, reg)
        tracks = fm.model.itemFactors.select(F.col("id").alias("track_id"), "features")
        als = best_tracks(spread(with_vectors(fm, users), fm.users.size), tracks, k).select(
            F.explode("recommendations.track_id").alias("track_idx"))
    catalogue = F.lit(prepared.tracks.size).cast("bigint")

    def report(model: str, listed: DataFrame) -> DataFrame:
        entries = listed.groupBy("track_idx").agg(F.count(F.lit(1)).alias("n")).join(
            prepared.tracks.table.select("track_idx", "freq"), "track_idx")
        return entries.agg(
            F.count(F.lit(1)).alias("listed_tracks"),
            (F.sum(F.col("n") * F.col("freq")) / F.sum("n")).alias("mean_popularity")).select(
            F.lit(model).alias("model"), users.agg(F.count(F.lit(1))).scalar().alias("users"),
            catalogue.alias("catalogue"), "listed_tracks",
            F.when(catalogue > 0, F.col("listed_tracks") / catalogue).alias("coverage"), "mean_popularity")

    return report("als", als).unionByName(report("popularity", popular))


def als_recommend_all_users(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            rank: int = CHOSEN_RANK, reg: float = CHOSEN_REG,
                            k: int = TOP_K) -> DataFrame:
    """Write the top-k tracks of every train user to a recommendations table,
    replacing an earlier run's rows, and return the table."""
    out_dir = out_dir or job_folder(spark, "als-recommendations", data_dir)
    fm = PreparedTrain(_train(spark, data_dir, sample=False)).fit(rank, reg)
    path = os.path.join(out_dir, "recommendations")
    recommend_for_all(fm, k).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _rmse_row(fm: FactorModel, holdout: DataFrame | PreparedHoldout) -> DataFrame:
    rows = holdout.rows if isinstance(holdout, PreparedHoldout) else holdout
    return rmse(score_pairs(fm, rows)).select(
        F.lit(fm.rank).cast("int").alias("rank"), F.lit(float(fm.reg)).alias("reg"),
        "scored_rows", "rmse")


def _ranking_row(fm: FactorModel, holdout: PreparedHoldout, k: int) -> DataFrame:
    means = mean_ranking_metrics(_ranking_per_user(fm, holdout, k))
    return means.select(F.lit(fm.rank).cast("int").alias("rank"),
                        F.lit(float(fm.reg)).alias("reg"), F.lit(k).cast("int").alias("k"),
                        F.col("users").alias("users_scored"), "map", "precision_at_k",
                        "ndcg_at_k")


def evaluate_als_rmse(spark: SparkSession, data_dir: str, rank: int, reg: float,
                      split: str = "validation", sample: bool = True) -> DataFrame:
    """Fit on a 10% train sample; RMSE of preference scores against raw counts
    on the ``split`` rows the model can score (null when there are none)."""
    prepared = PreparedTrain(_train(spark, data_dir, sample=sample))
    return _rmse_row(prepared.fit(rank, reg), _holdout(spark, data_dir, split))


def evaluate_als_ranking(spark: SparkSession, data_dir: str, rank: int, reg: float,
                         split: str = "validation", k: int = TOP_K,
                         sample: bool = True) -> DataFrame:
    """Fit on a 10% train sample; MAP, precision@k and NDCG@k on ``split``."""
    prepared = PreparedTrain(_train(spark, data_dir, sample=sample))
    holdout = PreparedHoldout(_holdout(spark, data_dir, split), prepared)
    return _ranking_row(prepared.fit(rank, reg), holdout, k)


def evaluate_on_test(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                     reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    """Refit the chosen configuration on a 10% train sample and rank the whole test split."""
    return evaluate_als_ranking(spark, data_dir, rank, reg, "test", k)


def als_validation_rmse(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                        reg: float = CHOSEN_REG) -> DataFrame:
    return evaluate_als_rmse(spark, data_dir, rank, reg, "validation")


def als_test_rmse(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                  reg: float = CHOSEN_REG) -> DataFrame:
    return evaluate_als_rmse(spark, data_dir, rank, reg, "test")


def als_validation_ranking(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                           reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    return evaluate_als_ranking(spark, data_dir, rank, reg, "validation", k)


def als_test_ranking(spark: SparkSession, data_dir: str, rank: int = CHOSEN_RANK,
                     reg: float = CHOSEN_REG, k: int = TOP_K) -> DataFrame:
    return evaluate_on_test(spark, data_dir, rank, reg, k)


GRID_COLUMNS = ["rank", "reg", "k", "users_scored", "map", "precision_at_k", "ndcg_at_k"]
GRID_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("reg", T.DoubleType()),
    T.StructField("k", T.IntegerType()), T.StructField("users_scored", T.LongType()),
    T.StructField("map", T.DoubleType()), T.StructField("precision_at_k", T.DoubleType()),
    T.StructField("ndcg_at_k", T.DoubleType()),
    T.StructField("scored_rows", T.LongType()), T.StructField("rmse", T.DoubleType()),
])


def grid_shared_fit(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                    ranks=GRID_RANKS, regs=GRID_REGS, k: int = TOP_K) -> DataFrame:
    """Validation ranking metrics and RMSE of ALS on all of train, per grid cell, from one fit each.

    A cell's row is recorded in ``results_dir`` as soon as it is measured, and a rerun
    fits only the cells still missing.  The jobs that need a grid share one folder unless
    another is given.  A cell is known by its rank, reg, ``k`` and the input's rows.
    """
    results_dir = results_dir or job_folder(spark, "als-grid")
    rows = [_holdout(spark, data_dir, s).agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("user_id", "track_id", "count").cast("decimal(38,0)"))).first()
        for s in ("train", "validation")]
    key = hashlib.sha256(f"all@{k}|{[tuple(map(str, r)) for r in rows]}".encode()).hexdigest()[:12]
    prepared = None
    validation = None
    try:
        for rank in ranks:
            for reg in regs:
                cell = os.path.join(results_dir, f"cell-r{rank}-g{reg}-{key}")
                if path_exists(spark, os.path.join(cell, "_SUCCESS")):
                    continue
                if prepared is None:
                    prepared = PreparedTrain(_train(spark, data_dir, sample=False), persist=True)
                    validation = PreparedHoldout(_holdout(spark, data_dir, "validation"),
                                                 prepared, persist=True)
                fm = prepared.fit(rank, reg)
                row = _ranking_row(fm, validation, k).join(_rmse_row(fm, validation), ["rank", "reg"])
                row.select(*[F.col(f.name).cast(f.dataType) for f in GRID_SCHEMA.fields]) \
                    .coalesce(1).write.mode("overwrite").parquet(cell)
    finally:
        if prepared is not None:
            prepared.release()
            validation.release()
    cells = [os.path.join(results_dir, f"cell-r{r}-g{g}-{key}") for r in ranks for g in regs]
    return spark.read.schema(GRID_SCHEMA).parquet(*cells)


def grid_search_als(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                    ranks=GRID_RANKS, regs=GRID_REGS, k: int = TOP_K) -> DataFrame:
    """Validation MAP, precision@k and NDCG@k of ALS on all of train, per cell of ``grid_shared_fit``."""
    return grid_shared_fit(spark, data_dir, results_dir, ranks, regs, k).select(*GRID_COLUMNS)


def als_grid_shared_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking metrics and RMSE of all sixteen configurations."""
    return grid_shared_fit(spark, data_dir)


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_search_als(spark, data_dir)


def als_grid_rmse(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                  ranks=GRID_RANKS, regs=GRID_REGS) -> DataFrame:
    """Validation RMSE of ALS on all of train over the rows it can score, per cell of ``grid_shared_fit``."""
    return grid_shared_fit(spark, data_dir, results_dir, ranks, regs).select("rank", "reg", "scored_rows", "rmse")


def best_config(grid: DataFrame) -> DataFrame:
    """The cell with the largest map; ties to larger ndcg, then smaller rank and reg."""
    return (grid.orderBy(F.col("map").desc(), F.col("ndcg_at_k").desc(), F.col("rank").asc(),
                         F.col("reg").asc()).limit(1)
            .select("rank", "reg", "map", "precision_at_k", "ndcg_at_k"))


def als_grid_best_config(spark: SparkSession, data_dir: str,
                         results_dir: str | None = None) -> DataFrame:
    """The grid configuration to refit for the final test evaluation."""
    return best_config(grid_search_als(spark, data_dir, results_dir))


def grid_test_refit(spark: SparkSession, data_dir: str, results_dir: str | None = None,
                    ranks=GRID_RANKS, regs=GRID_REGS, k: int = TOP_K) -> DataFrame:
    """Refit the grid's best configuration on all of train and rank the test split.

    The grid cells are read from ``results_dir`` when a grid search has
    recorded them there, and fitted otherwise.  Only the chosen (rank, reg)
    reaches the driver: ALS takes them as parameters.
    """
    best = best_config(grid_search_als(spark, data_dir, results_dir, ranks, regs, k)).first()
    prepared = PreparedTrain(_train(spark, data_dir, sample=False))
    holdout = PreparedHoldout(_holdout(spark, data_dir, "test"), prepared)
    row = _ranking_row(prepared.fit(int(best["rank"]), float(best["reg"])), holdout, k)
    return row.select("rank", "reg", F.lit(best["map"]).cast("double").alias("validation_map"),
                      "k", "users_scored", "map", "precision_at_k", "ndcg_at_k")


def als_grid_test_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_test_refit(spark, data_dir)


def model_comparison_report(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """ALS (rank 8, reg 0.01, all of train), popularity and bias side by side on validation."""
    from encore.plans.baselines import _popularity_per_user, evaluate_bias

    prepared = PreparedTrain(_train(spark, data_dir, sample=False), persist=True)
    try:
        fm = prepared.fit(CHOSEN_RANK, CHOSEN_REG)
        validation = PreparedHoldout(_holdout(spark, data_dir, "validation"), prepared)
        als_rank = _ranking_row(fm, validation, k)
        als_err = _rmse_row(fm, validation)
        als = als_rank.join(als_err, ["rank", "reg"]).select(
            F.lit("als").alias("model"), F.col("users_scored").alias("users"), "map",
            "precision_at_k", "ndcg_at_k", "scored_rows", "rmse")
        pop = mean_ranking_metrics(_popularity_per_user(spark, data_dir, "validation", k)).select(
            F.lit("popularity").alias("model"), "users", "map", "precision_at_k", "ndcg_at_k",
            F.lit(None).cast("bigint").alias("scored_rows"),
            F.lit(None).cast("double").alias("rmse"))
        bias = evaluate_bias(spark, data_dir, "validation").select(
            F.lit("bias").alias("model"), "users",
            *[F.lit(None).cast("double").alias(c) for c in ("map", "precision_at_k", "ndcg_at_k")],
            "scored_rows", "rmse")
        out = reduce(DataFrame.unionByName, [als, pop, bias])
        # Materialise while the encoded train rows are still cached.
        rows = out.collect()
    finally:
        prepared.release()
    return spark.createDataFrame(rows, out.schema)
