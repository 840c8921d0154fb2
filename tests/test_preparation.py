"""Cleaned, rebuilt and re-laid splits, and the coverage report."""

from collections import Counter, defaultdict

import pytest

from encore.plans import als_jobs, baselines, preparation
from encore.sources import SPLITS, read_split, usable
from tests.compare import assert_same, duck
from tests.fixtures import TINY_TRAIN, write_splits


@pytest.mark.parametrize("job,sql", [
    (preparation.clean_play_matrix, preparation.CLEAN_PLAY_MATRIX_SQL),
    (preparation.ratings, preparation.RATINGS_SQL)], ids=["clean_play_matrix", "ratings"])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_clean_matrix_repairs_ids_and_keeps_every_row(spark, tmp_path):
    user, track = "0a" * 20, "TR" + "A1" * 8
    # Ids damaged on purpose for this test.
    rows = [(user, track, 3), (f"\u2003{user.upper()}\xa0", f" {track.lower()}\u3000\n", 7),
            (f"{user}|{user}", track, 1), (user, track + "A", 1), (user, track, None), (None, track, 1)]
    got = preparation.clean_play_matrix(spark, write_splits(rows, [], []), str(tmp_path)).collect()
    assert [tuple(r) for r in got] == [("train", user, track, 7, 2)]
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert Counter((r.split, r.reason) for r in bad) == {
        ("train", "bad_user_id"): 2, ("train", "bad_track_id"): 1, ("train", "null_count"): 1}


def test_rebuilt_splits_hold_out_half_the_tracks_of_some_listeners(spark, odd, tmp_path):
    got = [tuple(r) for r in preparation.rebuild_holdout_splits(spark, odd, str(tmp_path), share=0.3).collect()]
    before = [tuple(r) for s in SPLITS for r in usable(read_split(spark, odd, s)).collect()]
    assert Counter(r[1:] for r in got) == Counter(before)
    tracks = defaultdict(lambda: defaultdict(set))
    for split, user, track, _ in got:
        tracks[user][split].add(track)
    for by_split in tracks.values():
        held = [s for s in by_split if s != "train"]
        assert len(held) <= 1 and by_split["train"]
        if held:
            assert not by_split["train"] & by_split[held[0]]
            assert len(by_split["train"]) - len(by_split[held[0]]) in (0, 1)
    assert {s for by_split in tracks.values() for s in by_split} == set(SPLITS)
    again = preparation.rebuild_holdout_splits(spark, odd, share=0.3).collect()
    assert Counter(map(tuple, again)) == Counter(got)


def test_coverage_report(spark, sf001):
    als, popular = sorted(als_jobs.recommendation_coverage_report(spark, sf001, rank=2, k=10).collect())
    (want,), _ = duck(sf001, f"""
        WITH l AS ({baselines.POPULAR_TRACKS_REPORT_SQL}),
        t AS (SELECT * FROM plays_train WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL)
        SELECT count(DISTINCT user_id), (SELECT count(DISTINCT track_id) FROM t), count(DISTINCT track_id),
               avg(popularity) FROM l WHERE user_id IN (SELECT user_id FROM t)""")
    assert (popular.users, popular.catalogue, popular.listed_tracks) == want[:3]
    assert popular.mean_popularity == pytest.approx(want[3])
    assert (als.model, als.users, als.catalogue) == ("als", *want[:2])
    assert 0 < als.coverage == als.listed_tracks / als.catalogue <= 1


@pytest.mark.parametrize("train", [TINY_TRAIN, []], ids=["no users", "no catalogue"])
def test_coverage_report_without_users(spark, train):
    rows = als_jobs.recommendation_coverage_report(spark, write_splits(train, [], []), rank=2).collect()
    assert [(r.users, r.listed_tracks, r.mean_popularity) for r in rows] == [(0, 0, None)] * 2
    assert all((r.coverage is None) == (not train) for r in rows)


def test_coverage_counts_entries_without_naming_their_listeners(spark):
    """Lists are counted as arrays of numbers: made into rows with the listener's id, they outgrow the plays."""
    data = write_splits(TINY_TRAIN, [(TINY_TRAIN[0][0], TINY_TRAIN[0][1], 1)], [])
    report = als_jobs.recommendation_coverage_report(spark, data, rank=2, k=1)
    assert "posexplode" not in report._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.model, r.users, r.listed_tracks) for r in report.collect()] == [("als", 1, 1), ("popularity", 1, 1)]
