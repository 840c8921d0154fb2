import math

import pytest

from encore.plans import sketches
from tests.compare import duck

USABLE = 'user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL'


@pytest.fixture(scope="module")
def data(sf01):
    return sf01


def test_listener_estimates_within_bounds(spark, data):
    job = sketches.approx_distinct_listeners_per_track(spark, data)
    got = {r.track_id: r.listeners_estimate for r in job.collect()}
    exact, _ = duck(data, f"SELECT track_id, count(DISTINCT user_id) FROM plays_train "
                          f"WHERE {USABLE} GROUP BY track_id")
    exact = dict(exact)
    assert set(got) == set(exact)
    big = []
    for t, n in exact.items():
        assert got[t] >= 1
        assert abs(got[t] - n) <= 0.1 * n, (t, got[t], n)
        if n >= 1000:
            big.append(((got[t] - n) / n) ** 2)
    if big:
        assert math.sqrt(sum(big) / len(big)) <= 0.03


def test_quantiles_within_rank_error(spark, data):
    rows = sketches.approx_play_count_quantiles(spark, data).collect()
    assert len(rows) == 12
    for split in ("train", "validation", "test"):
        counts, _ = duck(data, f'SELECT "count" FROM plays_{split} WHERE {USABLE} ORDER BY 1')
        values = [c for (c,) in counts]
        n = len(values)
        for r in (r for r in rows if r.split == split):
            assert r.rows == n
            lo, hi = r.q * n - (0.001 * n + 1), r.q * n + (0.001 * n + 1)
            positions = [i + 1 for i, v in enumerate(values) if v == r.value]
            assert any(lo <= p <= hi for p in positions), (split, r.q, r.value)


def test_top_tracks_match_exact_counts(spark, data):
    rows = sketches.approx_top_tracks(spark, data).collect()
    exact, _ = duck(data, f"SELECT track_id, count(*) FROM plays_train WHERE {USABLE} "
                          f"GROUP BY track_id ORDER BY 2 DESC, 1 LIMIT 100")
    assert [(r.track_id, r.rows_estimate) for r in sorted(rows, key=lambda r: r.rank)] == \
        [tuple(e) for e in exact]
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, 101))


def test_split_cardinalities_within_five_percent(spark, data):
    rows = sketches.approx_split_cardinalities(spark, data).collect()
    for r in rows:
        (exact,), _ = duck(data, f"SELECT count(*), count(DISTINCT user_id), "
                                 f"count(DISTINCT track_id), count(DISTINCT (user_id, track_id)) "
                                 f"FROM plays_{r.split} WHERE {USABLE}")
        assert r.rows == exact[0]
        for est, ex in zip((r.users_estimate, r.tracks_estimate, r.pairs_estimate), exact[1:]):
            assert abs(est - ex) <= 0.05 * ex
