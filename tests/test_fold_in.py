"""Listeners folded into a saved model are served like those it was fitted on."""

from collections import defaultdict

import pytest
from encore.plans import als_jobs
from tests.fixtures import TINY_TRAIN, write_splits


def _lists(recs):
    out = defaultdict(dict)
    for r in recs.collect():
        out[r.user_id][r.track_id] = r.score
    return out


def test_only_new_listeners_are_served(spark):
    track, user = TINY_TRAIN[0][1], TINY_TRAIN[0][0]
    data = write_splits(TINY_TRAIN, [("newcomer", track, 2), (user, track, 1)], [("idle", track, 0)])
    got = als_jobs.als_fold_in_new_listeners(spark, data, rank=2).collect()
    assert {r.user_id for r in got} == {"newcomer"}
    assert sorted(r["rank"] for r in got) == list(range(1, len({r[1] for r in TINY_TRAIN if None not in r}) + 1))


def test_without_new_listeners_there_are_no_lists(spark):
    assert als_jobs.als_fold_in_new_listeners(spark, write_splits(TINY_TRAIN, [], []), rank=2).collect() == []
