"""Intervals against plain resampling, corrected metrics and varied lists against brute force."""

from collections import defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.diversify import diversify, diversify_lists
from encore.operators.intervals import mean_intervals
from encore.operators.metrics import weighted_ndcg_per_user
from encore.plans import als_jobs, baselines, comparison
from encore.sources import read_split, usable
from tests.fixtures import TINY_TRAIN, write_splits


def test_intervals_agree_with_plain_resampling(spark):
    random = np.random.default_rng(7)
    a = np.where(random.random(400) < 0.6, 0.0, random.exponential(size=400))
    b = random.normal(size=400)
    rows = spark.createDataFrame([(float(x), float(y)) for x, y in zip(a, b)], "a double, b double").repartition(5)
    got = {r.name: r for r in mean_intervals(rows, ["a", "b"]).collect()}
    for name, values in (("a", a), ("b", b)):
        means = values[random.integers(0, 400, (20_000, 400))].mean(axis=1)
        low, high = np.quantile(means, [0.025, 0.975])
        assert got[name].rows == 400 and got[name].value == pytest.approx(values.mean())
        assert abs(got[name].low - low) < 0.1 * (high - low)
        assert abs(got[name].high - high) < 0.1 * (high - low)


def test_intervals_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(2.5,)], "a double")
    assert [tuple(r) for r in mean_intervals(one, ["a"]).collect()] == [("a", 1, 2.5, 2.5, 2.5)]
    assert [tuple(r) for r in mean_intervals(one.where("a < 0"), ["a"]).collect()] == [("a", 0, None, None, None)]


def test_interval_values_equal_the_models_metrics(spark, sf001):
    got = {(r.metric, r.model): r for r in comparison.model_comparison_intervals(spark, sf001).collect()}
    assert len(got) == 9
    train = usable(read_split(spark, sf001, "train")).select("user_id")
    per_user = baselines.popularity_per_user_metrics(spark, sf001).join(train, "user_id", "left_semi")
    want = per_user.agg(F.count("*").alias("users"), F.avg("ap").alias("map"), F.avg("precision_at_k").alias("precision_at_k"),
                        F.avg("ndcg_at_k").alias("ndcg_at_k")).first()
    for metric in ("map", "precision_at_k", "ndcg_at_k"):
        als, popularity, difference = (got[metric, m] for m in ("als", "popularity", "difference"))
        assert popularity.users == want.users and popularity.value == pytest.approx(want[metric])
        assert difference.value == pytest.approx(als.value - popularity.value)
        assert all(r.low <= r.value <= r.high for r in (als, popularity, difference))


def test_weighted_ndcg_equals_its_definition(spark):
    lists = {"u": ["a", "b", "c"], "v": ["c", "a"]}
    truth = {"u": {"b": 0.5, "c": 1.0, "x": 0.1}, "v": {"a": 0.25, "y": 0.25}, "w": {"a": 1.0}}
    recs = spark.createDataFrame([(u, i, t) for u, ts in lists.items() for i, t in enumerate(ts, 1)],
                                 "user_id string, rank int, track_id string")
    pairs = spark.createDataFrame([(u, t, w) for u, ts in truth.items() for t, w in ts.items()],
                                  "user_id string, track_id string, weight double")
    for k in (2, 3):
        got = {r.user_id: r for r in weighted_ndcg_per_user(recs, pairs, k).collect()}
        assert set(got) == set(truth)
        for user, weights in truth.items():
            def gain(ws):
                return sum(w / log2(i + 1) for i, w in enumerate(ws[:k], 1))
            listed = lists.get(user, [])
            assert got[user].corrected_ndcg_at_k == pytest.approx(
                gain([weights.get(t, 0) for t in listed]) / gain(sorted(weights.values(), reverse=True)))
            assert got[user].ndcg_at_k == pytest.approx(gain([t in weights for t in listed]) / gain([1] * len(weights)))


def test_corrected_evaluation_keeps_the_plain_metric(spark, sf001):
    got = {r.model: r for r in comparison.popularity_corrected_evaluation(spark, sf001).collect()}
    plain = {r.model: r for r in comparison.model_comparison_intervals(spark, sf001).where("metric = 'ndcg_at_k'").collect()}
    for model in ("als", "popularity"):
        assert got[model].users == plain[model].users
        assert got[model].ndcg_at_k == pytest.approx(plain[model].value, rel=1e-4)
        assert 0 <= got[model].corrected_ndcg_at_k <= 1


def test_comparisons_without_known_users_are_null(spark):
    for train, validation in ((TINY_TRAIN, []), ([], [("u", "t", 1)])):
        data = write_splits(train, validation)
        assert {tuple(r)[2:] for r in comparison.model_comparison_intervals(spark, data).collect()} == {(0, None, None, None)}
        assert {tuple(r)[2:] for r in comparison.popularity_corrected_evaluation(spark, data).collect()} == {(0, None, None)}


def _greedy(rows, vectors, k, weight):
    """Varied choice in plain loops: ``rows`` are (als_rank, track, score)."""
    def likeness(a, b):
        lengths = np.linalg.norm(vectors[a]) * np.linalg.norm(vectors[b])
        return float(np.dot(vectors[a], vectors[b]) / lengths) if lengths else 0.0
    best, chosen = rows[0][2], [(rows[0][1], None)]
    while len(chosen) < min(k, len(rows)):
        left = [(max(likeness(t, c) for c, _ in chosen), n, t, s) for n, t, s in rows if t not in {c for c, _ in chosen}]
        near, _, track, _ = max(left, key=lambda x: ((1 - weight) * x[3] / best - weight * x[0], -x[1]))
        chosen.append((track, near))
    return chosen


def test_varied_lists_equal_a_greedy_loop(spark):
    random = np.random.default_rng(3)
    vectors = {f"t{i}": random.normal(size=4) for i in range(30)} | {"zero": np.zeros(4)}
    lists = {}
    for user in ("u", "v"):
        scores = sorted(map(float, random.random(len(vectors)).astype(np.float32)), reverse=True)
        lists[user] = [(n, t, s) for n, (t, s) in enumerate(zip(random.permutation(list(vectors)).tolist(), scores), 1)]
    lists["short"] = [(1, "t1", 0.5), (2, "zero", -0.25)]
    lists["unloved"] = [(1, "t1", 0.0), (2, "t2", -1.0)]
    recs = spark.createDataFrame([(u, *r) for u, rows in lists.items() for r in rows],
                                 "user_id string, rank int, track_id string, score float")
    table = spark.createDataFrame([(t, v.tolist()) for t, v in vectors.items()], "track_id string, features array<double>")
    for weight in (0.0, 0.5, 1.0):
        got = defaultdict(list)
        for r in diversify(recs, table, len(vectors), 10, weight).orderBy("user_id", "rank").collect():
            got[r.user_id].append((r.track_id, r.max_similarity))
        assert set(got) == {"u", "v", "short"}
        for user in got:
            want = _greedy(lists[user], vectors, 10, weight)
            assert [t for t, _ in got[user]] == [t for t, _ in want]
            assert [s for _, s in got[user][1:]] == pytest.approx([s for _, s in want[1:]]) and got[user][0][1] is None


def test_varied_lists_come_from_the_best_tracks(spark, sf001):
    got = als_jobs.diversified_recommendations(spark, sf001).collect()
    users = defaultdict(list)
    for r in got:
        users[r.user_id].append(r)
    assert users and all(len({r.track_id for r in rows}) == len(rows) == 10 for rows in users.values())
    assert all(r.als_rank == 1 for r in got if r.rank == 1)


def test_lists_are_varied_where_they_stand(spark):
    entry = ((("a", [1.0, 0.0]), 0.9), (("b", [1.0, 0.1]), 0.8), (("c", [0.0, 1.0]), 0.5))
    lists = spark.createDataFrame([("u", list(entry)), ("none", []), ("null", None), ("unloved", [(("a", [1.0, 0.0]), 0.0)])], "user_id string, "
                                  "recommendations array<struct<track_id: struct<track_id: string, features: array<float>>, score: float>>")
    got = diversify_lists(lists, 2)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert [(r.user_id, r["rank"], r.track_id, r.als_rank, r.max_similarity) for r in got.collect()] == [("u", 1, "a", 1, None), ("u", 2, "c", 3, 0.0)]
