"""Ranking metrics against hand-computed cases, in array and long form."""

import pytest
from pyspark.sql import functions as F

from encore.operators.metrics import (
    mean_average_precision,
    ndcg_at_k,
    precision_at_k,
    ranking_metrics_from_arrays,
    ranking_metrics_per_user,
    rmse,
)

# predicted, truth, AP, P@3, NDCG@3, P@500, NDCG@500
CASES = [
    ([1, 2, 3, 4, 5], [1, 3, 9], 0.555556, 0.666667, 0.703918, 0.004, 0.703918),
    ([1, 2, 3, 4, 5], [9, 3, 1], 0.555556, 0.666667, 0.703918, 0.004, 0.703918),
    ([4, 5, 6], [6], 0.333333, 0.333333, 0.5, 0.002, 0.5),
    ([1, 2], [7, 8], 0, 0, 0, 0, 0),
    ([1, 2, 3], [], 0, 0, 0, 0, 0),
    ([], [1], 0, 0, 0, 0, 0),
    ([2], [1, 2, 3, 4], 0.25, 0.333333, 0.469279, 0.002, 0.390380),
    ([1, 2, 3], [1, 2, 3, 4, 5], 0.6, 1, 1, 0.006, 0.722727),
    ([1, 2, 3], [1, 1, 3], 0.833333, 0.666667, 0.919721, 0.004, 0.919721),
    ([1, 1, 2], [1, 2], 1.5, 1, 1.306574, 0.006, 1.306574),
]


def _frame(spark):
    rows = [(i, p, t) for i, (p, t, *_) in enumerate(CASES)]
    return spark.createDataFrame(rows, "user_id int, predicted array<int>, truth array<int>")


@pytest.mark.parametrize("k,pi,ni", [(3, 3, 4), (500, 5, 6)])
def test_array_form(spark, k, pi, ni):
    got = {r.user_id: r for r in
           ranking_metrics_from_arrays(_frame(spark), "predicted", "truth", k).collect()}
    for i, case in enumerate(CASES):
        assert got[i].ap == pytest.approx(case[2], abs=1e-6)
        assert got[i].precision_at_k == pytest.approx(case[pi], abs=1e-6)
        assert got[i].ndcg_at_k == pytest.approx(case[ni], abs=1e-6)


@pytest.mark.parametrize("k,pi,ni", [(3, 3, 4), (500, 5, 6)])
def test_long_form(spark, k, pi, ni):
    df = _frame(spark)
    recs = df.select("user_id", F.posexplode("predicted").alias("pos", "track_id")).select(
        "user_id", (F.col("pos") + 1).alias("rank"), "track_id")
    truth = df.select("user_id", F.explode("truth").alias("track_id"))
    got = {r.user_id: r for r in
           ranking_metrics_per_user(recs, truth, df.select("user_id"), k).collect()}
    for i, case in enumerate(CASES):
        assert got[i].ap == pytest.approx(case[2], abs=1e-6)
        assert got[i].precision_at_k == pytest.approx(case[pi], abs=1e-6)
        assert got[i].ndcg_at_k == pytest.approx(case[ni], abs=1e-6)


def test_matches_spark_ranking_metrics(spark):
    from pyspark.mllib.evaluation import RankingMetrics

    valid = [(p, t) for p, t, *_ in CASES if len(set(p)) == len(p)]
    rdd = spark.sparkContext.parallelize([(p, t) for p, t in valid])
    ref = RankingMetrics(rdd)
    df = spark.createDataFrame([(p, t) for p, t in valid], "predicted array<int>, truth array<int>")
    ours = ranking_metrics_from_arrays(df, "predicted", "truth", 3).agg(
        F.avg("ap"), F.avg("precision_at_k"), F.avg("ndcg_at_k")).first()
    assert ours[0] == pytest.approx(ref.meanAveragePrecision, abs=1e-12)
    assert ours[1] == pytest.approx(ref.precisionAt(3), abs=1e-12)
    assert ours[2] == pytest.approx(ref.ndcgAt(3), abs=1e-12)


def test_rmse_on_empty_input_is_null(spark):
    empty = spark.createDataFrame([], "prediction double, count bigint")
    (r,) = rmse(empty).collect()
    assert r.scored_rows == 0 and r.rmse is None


def test_rmse_matches_regression_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    df = spark.createDataFrame([(1.0, 2), (3.5, 1), (-0.5, 4)], "prediction double, count bigint")
    want = RegressionEvaluator(labelCol="count", metricName="rmse").evaluate(
        df.withColumn("count", F.col("count").cast("double")))
    assert rmse(df).first().rmse == pytest.approx(want, abs=1e-12)


def test_mean_metrics_of_aligned_lists_match_spark(spark):
    from pyspark.mllib.evaluation import RankingMetrics

    valid = [(p, t) for p, t, *_ in CASES if len(set(p)) == len(p)]
    ref = RankingMetrics(spark.sparkContext.parallelize(valid))
    aligned = spark.createDataFrame(valid, "predicted array<int>, truth array<int>")
    (m,) = mean_average_precision(aligned).collect()
    (p,) = precision_at_k(aligned, 3).collect()
    (n,) = ndcg_at_k(aligned, 3).collect()
    assert m.users == p.users == n.users == len(valid)
    assert m.map == pytest.approx(ref.meanAveragePrecision, abs=1e-12)
    assert p.precision_at_k == pytest.approx(ref.precisionAt(3), abs=1e-12)
    assert n.ndcg_at_k == pytest.approx(ref.ndcgAt(3), abs=1e-12)


def test_hit_rows_name_the_relevant_items_of_each_list(spark):
    from encore.operators.metrics import hit_rows

    lists = spark.createDataFrame([("u", ["a", "b", "c"], ["c", "x", "a"]), ("v", [], ["a"])],
                                  "user_id string, predicted array<string>, truth array<string>")
    assert sorted(map(tuple, hit_rows(lists).collect())) == [("u", "a", 1), ("u", "c", 3)]
