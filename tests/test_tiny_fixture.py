"""Hand-checkable expectations on a tiny train and validation split."""

import pytest

from encore.plans import baselines, encoding, splits
from tests.fixtures import TINY_TRAIN, TINY_VALIDATION, write_splits


@pytest.fixture(scope="module")
def tiny():
    return write_splits(TINY_TRAIN, TINY_VALIDATION)


def test_dictionaries_order_by_frequency_then_id(spark, tiny):
    users = encoding.user_dictionary(spark, tiny).orderBy("user_idx").collect()
    tracks = encoding.track_dictionary(spark, tiny).orderBy("track_idx").collect()
    assert [r.user_id for r in users] == ["u3", "u1", "u2", "u4"]
    assert [r.track_id for r in tracks] == ["tA", "tB", "tC", "tD"]
    assert [r.user_idx for r in users] == [0, 1, 2, 3]


def test_holdout_keeps_train_indexes_and_nulls_unknown_ids(spark, tiny):
    rows = {(r.user_id, r.track_id): (r.user_idx, r.track_idx)
            for r in encoding.encode_holdout(spark, tiny).where("split = 'validation'").collect()}
    assert rows[("u1", "tC")] == (1, 2)
    assert rows[("u4", "tE")] == (3, None)
    assert rows[("u5", "tA")] == (None, 0)


def test_ground_truth(spark, tiny):
    got = {r.user_id: r.truth for r in
           splits.holdout_ground_truth(spark, tiny).where("split = 'validation'").collect()}
    assert got == {"u1": ["tC", "tD"], "u2": ["tB"], "u4": ["tE"], "u5": ["tA", "tC"]}


def test_bias_model(spark, tiny):
    tb = {r.track_id: r for r in baselines.track_bias(spark, tiny).collect()}
    assert tb["tA"].global_mean == pytest.approx(4.0)
    assert {t: r.bias for t, r in tb.items()} == pytest.approx(
        {"tA": 0.0, "tB": -2.0, "tC": -1.5, "tD": 7.0})
    ub = {r.user_id: r.bias for r in baselines.user_bias(spark, tiny).collect()}
    assert ub == pytest.approx({"u1": 1.0, "u2": -0.75, "u3": -2 / 3, "u4": 1.5})
    pred = {(r.user_id, r.track_id): r.prediction for r in
            baselines.bias_holdout_predictions(spark, tiny).where("split = 'validation'")
            .collect()}
    assert pred == pytest.approx({("u1", "tC"): 3.5, ("u1", "tD"): 12.0, ("u2", "tB"): 1.25,
                                  ("u4", "tE"): 5.5, ("u5", "tA"): 4.0, ("u5", "tC"): 2.5})
    (ev,) = baselines.bias_baseline_evaluation(spark, tiny).collect()
    assert ev.rmse == pytest.approx(5.071366, abs=1e-6)
    assert ev.mean_user_rmse == pytest.approx(4.637689, abs=1e-6)
    assert ev.scored_rows == 6 and ev.users == 4


def test_popularity_lists_and_metrics(spark, tiny):
    got = {}
    for r in baselines.popular_tracks_report(spark, tiny, k=2).orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append(r.track_id)
    assert got == {"u1": ["tC", "tD"], "u2": ["tB", "tD"], "u4": ["tA", "tB"],
                   "u5": ["tA", "tB"]}
    (ev,) = baselines.popularity_ranking_evaluation(spark, tiny, ks=(2,)).collect()
    assert (ev.map, ev.precision_at_k, ev.ndcg_at_k) == pytest.approx((0.625, 0.5, 0.653287),
                                                                      abs=1e-6)


def test_popularity_by_rows_not_plays(spark, tiny):
    pop = {r.track_id: (r.rank, r.rows) for r in baselines.track_popularity(spark, tiny).collect()}
    assert pop == {"tA": (1, 3), "tB": (2, 2), "tC": (3, 2), "tD": (4, 1)}


def test_cold_start_and_warm_rows(spark, tiny):
    (r,) = splits.cold_start_report(spark, tiny).where("split = 'validation'").collect()
    assert (r.users, r.cold_users, r.tracks, r.cold_tracks, r.rows, r.cold_rows) == \
        (4, 1, 5, 1, 6, 3)
    warm = splits.warm_holdout_pairs(spark, tiny).where("split = 'validation'").collect()
    assert sorted((w.user_id, w.track_id) for w in warm) == [("u1", "tC"), ("u1", "tD"),
                                                              ("u2", "tB")]


def test_refit_drift(spark, tiny):
    rows = {r.kind: r for r in
            splits.dictionary_refit_drift(spark, tiny).where("split = 'validation'").collect()}
    # Refitted on validation the users would be u1, u5, u2, u4 and the tracks tC, tA, tB, tD, tE.
    assert (rows["user"].ids, rows["user"].unknown, rows["user"].same_index) == (4, 1, 2)
    assert (rows["track"].ids, rows["track"].unknown, rows["track"].same_index) == (5, 1, 1)
