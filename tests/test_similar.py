"""Nearest vectors against all pairs; all vectors are made up for the test."""

import numpy as np
import pytest
from encore.plans import als_jobs
from tests.fixtures import TINY_TRAIN, TINY_VALIDATION, write_splits


def _frame(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id int, features array<float>")


def _check(rows, x, k):
    x = np.asarray(x, np.float32).astype(float)
    kept = np.flatnonzero(np.abs(x).sum(axis=1) > 0)
    unit = x / np.maximum(np.linalg.norm(x, axis=1), 1e-300)[:, None]
    lists = {}
    for r in sorted(rows, key=lambda r: (r.id, r["rank"])):
        lists.setdefault(r.id, []).append((r.other, r.similarity))
    assert set(lists) == (set(kept.tolist()) if len(kept) > 1 else set())
    seen = {}
    for i, found in lists.items():
        others = [o for o, _ in found]
        assert len(set(others)) == len(others) == min(k, len(kept) - 1) and i not in others
        similarities = [s for _, s in found]
        assert similarities == sorted(similarities, reverse=True) and -1 <= similarities[-1] <= similarities[0] <= 1
        cosines = unit[kept[kept != i]] @ unit[i]
        assert similarities == pytest.approx((unit[others] @ unit[i]).tolist(), abs=1e-9)
        assert similarities == pytest.approx(np.sort(cosines)[::-1][:len(found)].tolist(), abs=2e-6)
        seen |= {(i, o): s for o, s in found}
    assert all(seen.get((o, i), s) == s for (i, o), s in seen.items())


def test_listeners_of_the_same_plays_are_alike(spark):
    twins = TINY_TRAIN + [("U1", t, c) for u, t, c in TINY_TRAIN if u == "u1"] + [(None, "tA", 1)]
    rows = als_jobs.similar_listeners(spark, write_splits(twins, TINY_VALIDATION), rank=3).collect()
    assert {r.user_id for r in rows} == {"u1", "u2", "u3", "u4", "U1"} and len(rows) == 20
    assert [r.similarity for r in rows if {r.user_id, r.similar_user_id} == {"u1", "U1"}] == pytest.approx([1, 1], abs=1e-3)
