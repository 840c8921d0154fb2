"""Best tracks by product: equal to comparing all pairs, from few of them."""

import numpy as np
import pytest

from encore.operators import best_tracks as best
from encore.operators.metrics import hit_places, ranking_metrics_of_places, ranking_metrics_per_user
from pyspark.sql import functions as F


@pytest.mark.parametrize("components", [8_000_000, 900])
def test_lists_equal_all_products(spark, monkeypatch, components):
    """Also where the tracks fill several slices, and for listeners whose best products are negative or zero."""
    monkeypatch.setattr(best, "SLICE_COMPONENTS", components)
    monkeypatch.setattr(best, "FIRST_STEP", 16)
    rng = np.random.default_rng(3)
    tracks = (rng.normal(size=(1000, 3)) * rng.pareto(1, size=(1000, 1))).astype(np.float32)
    tracks[:, 0] = abs(tracks[:, 0])
    users = np.vstack([rng.normal(size=(60, 3)), [[-1, 0, 0], [0, 0, 0]]]).astype(np.float32)
    frame = lambda rows, name: spark.createDataFrame([(f"{i:04}", r.tolist()) for i, r in enumerate(rows)], f"{name} string, features array<float>")
    got = best.best_tracks(frame(users, "user_id").withColumn("own", F.col("user_id")), frame(tracks, "track_id"), 20).collect()
    assert len(got) == len(users)
    for row in got:
        products = tracks.astype(float) @ users[int(row.user_id)].astype(float)
        assert row.own == row.user_id
        assert [r.score for r in row.recommendations] == pytest.approx(np.sort(products)[:-21:-1], abs=1e-4, rel=1e-4)
        assert [products[int(r.track_id)] for r in row.recommendations] == pytest.approx([r.score for r in row.recommendations], abs=1e-4, rel=1e-4)
        assert len({r.track_id for r in row.recommendations}) == 20


def test_few_tracks_are_compared():
    """Long vectors settle a listener, however many short ones follow."""
    class Counted(np.ndarray):
        rows = 0

        def __getitem__(self, key):
            part = super().__getitem__(key)
            Counted.rows += len(part)
            return part

    tracks = np.ones((200_000, 2), np.float32) / np.arange(1, 200_001, dtype=np.float32)[:, None]
    places, _ = best.best_products(np.ones((1, 2), np.float32), tracks.view(Counted), np.linalg.norm(tracks, axis=1), 500)
    assert places[0].tolist() == list(range(500))
    assert Counted.rows == best.FIRST_STEP


def test_metrics_of_lists_equal_those_of_rows(spark):
    lists = spark.createDataFrame([("a", ["x", "y", "z"], ["z", "q", "x"]), ("b", [], ["x"]), ("c", None, ["x"]), ("d", ["x", "y"], ["y"])],
                                  "user_id string, predicted array<string>, truth array<string>")
    rows = lists.select("user_id", F.posexplode("predicted").alias("pos", "track_id")).withColumn("rank", F.col("pos") + 1).where("rank <= 2")
    truth = lists.select("user_id", F.explode("truth").alias("track_id"))
    assert sorted(ranking_metrics_of_places(hit_places(lists), 2).collect()) == sorted(ranking_metrics_per_user(rows, truth, lists, 2).collect())
