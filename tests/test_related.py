import pytest

from encore.operators.related import recommend_related, related_tracks
from encore.plans import related
from encore.sources import read_split, usable
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("job, sql", [(related.related_tracks, related.RELATED_TRACKS_SQL),
                                      (related.related_tracks_evaluation, related.RELATED_TRACKS_EVALUATION_SQL)])
def test_related_tracks_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_heavy_listeners_are_paired_in_groups(spark, odd):
    plays = usable(read_split(spark, odd, "train"))
    assert_same(related_tracks(plays, tracks_per_group=3), odd, related.RELATED_TRACKS_SQL)


def test_pairs_are_counted_without_a_shuffle(spark, sf001):
    """Only listeners' tracks and each task's best lists are shuffled."""
    plan = related_tracks(usable(read_split(spark, sf001, "train")))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_tracks_beyond_a_broadcast_are_related_alike(spark, odd, monkeypatch):
    monkeypatch.setattr("encore.operators.related.BROADCAST_ROWS", 3)
    assert_same(related_tracks(usable(read_split(spark, odd, "train"))), odd, related.RELATED_TRACKS_SQL)


def test_recommendations_meet_in_their_listeners_task(spark):
    """Scores are summed and ranked where a listener's lists arrive; played tracks and those without a list are no trouble."""
    plays = spark.createDataFrame([("u", "a"), ("u", "b"), ("u", "alone"), ("v", "a")], "user_id string, track_id string")
    related = spark.createDataFrame([("a", "b", 0.5), ("a", "c", 0.25), ("b", "a", 0.5), ("b", "c", 0.5), ("b", "d", 0.5)],
                                    "track_id string, related_track_id string, similarity double")
    lists = recommend_related(plays, related, plays.select("user_id"))
    assert sorted(map(tuple, lists.collect())) == [("u", 1, "c", 0.75), ("u", 2, "d", 0.5), ("v", 1, "b", 0.5), ("v", 2, "c", 0.25)]
    plan = lists._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan
