
from encore.operators.interactions import (
    align_with_truth,
    arrays_to_lists,
    ground_truth,
    list_overlap,
    lists_to_arrays,
    recommended_items,
    sort_interactions,
)


def _rows(spark):
    return spark.createDataFrame(
        [("u2", "tB", 1), ("u1", "tA", 2), ("u1", "tC", 5), ("u1", "tB", 5), ("u1", "tA", 7)],
        "user_id string, track_id string, count bigint")


def test_sort_interactions_is_total(spark):
    got = [(r.user_id, r.track_id, r["count"]) for r in sort_interactions(_rows(spark)).collect()]
    assert got == [("u1", "tA", 7), ("u1", "tB", 5), ("u1", "tC", 5), ("u1", "tA", 2),
                   ("u2", "tB", 1)]


def test_ground_truth_dedupes_and_orders(spark):
    got = {r.user_id: (r.truth, r.n_tracks) for r in ground_truth(_rows(spark)).collect()}
    assert got == {"u1": (["tA", "tB", "tC"], 3), "u2": (["tB"], 1)}


def test_list_shapes_round_trip(spark):
    recs = spark.createDataFrame(
        [("u1", [("tC", 0.9), ("tA", 0.5)]), ("u2", [("tB", 0.7)])],
        "user_id string, recommendations array<struct<track_id:string,score:double>>")
    arrays = recommended_items(recs)
    assert {r.user_id: r.predicted for r in arrays.collect()} == {"u1": ["tC", "tA"],
                                                                  "u2": ["tB"]}
    long = arrays_to_lists(arrays)
    assert {(r.user_id, r.rank, r.track_id) for r in long.collect()} == {
        ("u1", 1, "tC"), ("u1", 2, "tA"), ("u2", 1, "tB")}
    back = lists_to_arrays(long)
    assert {r.user_id: r.predicted for r in back.collect()} == {"u1": ["tC", "tA"],
                                                                "u2": ["tB"]}
    truth = spark.createDataFrame([("u1", ["tA"])], "user_id string, truth array<string>")
    aligned = align_with_truth(back, truth).collect()
    assert [(r.user_id, r.predicted, r.truth) for r in aligned] == [("u1", ["tC", "tA"], ["tA"])]


def test_list_overlap_matches_sets(spark):
    left = [("u1", "a"), ("u1", "b"), ("u1", "c"), ("u2", "a"), ("u4", "z")]
    right = [("u1", "c"), ("u1", "a"), ("u1", "d"), ("u2", "b"), ("u3", "a"), ("u4", "z")]
    # u3 has no left list, u5 has neither, u6 has lists but is not asked about.
    left += [("u6", "a")]
    right += [("u6", "a")]
    users = ["u1", "u2", "u3", "u4", "u5", "u1"]
    schema = "user_id string, track_id string"
    got = {r.user_id: (r.left_items, r.right_items, r.shared) for r in list_overlap(
        spark.createDataFrame(left, schema), spark.createDataFrame(right, schema),
        spark.createDataFrame([(u,) for u in users], "user_id string")).collect()}
    want = {}
    for u in set(users):
        a = {t for v, t in left if v == u}
        b = {t for v, t in right if v == u}
        want[u] = (len(a), len(b), len(a & b))
    assert got == want
