"""ALS invariants: the implicit normal equation, exact top-k, planted clusters."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.operators.als import block_counts, fit_als, scoring_block
from encore.operators.dictionary import Dictionary
from encore.plans import als_jobs
from encore.sources import read_split, usable


@pytest.fixture(scope="module")
def factors(spark, sf001):
    rows = als_jobs.als_factors(spark, sf001, rank=4, reg=0.05).collect()
    return {(r.side, r.id): np.array(r.features, dtype=np.float64) for r in rows}


def test_one_vector_per_id_of_rank_length(spark, sf001, factors):
    train = usable(read_split(spark, sf001, "train"))
    users = {r.user_id for r in train.select("user_id").distinct().collect()}
    tracks = {r.track_id for r in train.select("track_id").distinct().collect()}
    assert {i for s, i in factors if s == "user"} == users
    assert {i for s, i in factors if s == "track"} == tracks
    assert all(len(v) == 4 for v in factors.values())


def test_user_vectors_solve_the_implicit_normal_equation(spark, sf001, factors):
    reg = 0.05
    train = usable(read_split(spark, sf001, "train")).collect()
    ids = sorted(i for s, i in factors if s == "track")
    Y = np.stack([factors[("track", t)] for t in ids])
    row = {t: n for n, t in enumerate(ids)}
    yty = Y.T @ Y
    by_user = {}
    for r in train:
        by_user.setdefault(r.user_id, []).append((row[r.track_id], float(r["count"])))
    worst = 0.0
    for user, obs in by_user.items():
        a = yty.copy()
        b = np.zeros(4)
        n = 0
        for t, c in obs:
            y = Y[t]
            a += abs(c) * np.outer(y, y)
            if c > 0:
                b += (1 + c) * y
                n += 1
        a += reg * n * np.eye(4)
        x = factors[("user", user)]
        resid = np.linalg.norm(a @ x - b) / max(np.linalg.norm(b), 1e-12)
        if n == 0:
            assert np.allclose(x, 0.0)
        else:
            worst = max(worst, resid)
    assert worst < 1e-4


def test_top_k_equals_brute_force(spark, sf001):
    recs = als_jobs.als_top500_holdout_users(spark, sf001, rank=4, reg=0.05).collect()
    f = {(r.side, r.id): np.array(r.features) for r in
         als_jobs.als_factors(spark, sf001, rank=4, reg=0.05).collect()}
    tracks = sorted(i for s, i in f if s == "track")
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert by_user
    for user, lst in by_user.items():
        lst.sort(key=lambda r: r.rank)
        assert [r.rank for r in lst] == list(range(1, min(500, len(tracks)) + 1))
        assert len({r.track_id for r in lst}) == len(lst)
        scores = np.array([f[("user", user)] @ f[("track", t)] for t in tracks])
        listed = np.array([r.score for r in lst])
        assert np.all(np.diff(listed) <= 1e-6)
        unlisted = [s for t, s in zip(tracks, scores) if t not in {r.track_id for r in lst}]
        if unlisted:
            assert max(unlisted) <= listed[-1] + 1e-5 * max(1.0, abs(listed[-1]))
        for r in lst:
            assert r.score == pytest.approx(f[("user", user)] @ f[("track", r.track_id)],
                                            rel=1e-4, abs=1e-5)


@pytest.mark.parametrize("seed", [125, 1, 2])
def test_planted_clusters_are_recovered(spark, seed):
    rows, held = [], {}
    for u in range(40):
        block = u // 20
        out = 10 * block + u % 10
        held[u] = out
        rows += [(u, i, 5.0) for i in range(10 * block, 10 * block + 10) if i != out]
    train = spark.createDataFrame(rows, "user_idx int, track_idx int, count double")
    model = fit_als(train, rank=2, reg=0.01, seed=seed)
    recs = model.recommendForAllUsers(500).collect()
    assert len(recs) == 40
    for r in recs:
        items = [x.track_idx for x in r.recommendations]
        block = r.user_idx // 20
        assert len(items) == 20
        assert set(items[:10]) == set(range(10 * block, 10 * block + 10))
        played = {i for (u, i, _) in rows if u == r.user_idx}
        assert next(i for i in items if i not in played) == held[r.user_idx]


def test_scores_only_warm_rows(spark, sf001):
    scored = als_jobs.als_holdout_scores(spark, sf001, rank=4, reg=0.05)
    train = usable(read_split(spark, sf001, "train"))
    val = usable(read_split(spark, sf001, "validation"))
    warm = (val.join(train.select("user_id").distinct(), "user_id", "left_semi")
            .join(train.select("track_id").distinct(), "track_id", "left_semi"))
    assert scored.count() == warm.count()
    assert scored.schema["prediction"].dataType.simpleString() == "float"


def test_single_fit_jobs_report_one_row(spark, sf001):
    (r,) = als_jobs.als_validation_rmse(spark, sf001, rank=4, reg=0.05).collect()
    assert r.rank == 4 and r.scored_rows >= 0
    (m,) = als_jobs.als_validation_ranking(spark, sf001, rank=4, reg=0.05).collect()
    for v in (m.map, m.precision_at_k, m.ndcg_at_k):
        assert 0.0 <= v <= 1.0


def test_grid_resumes_without_refitting(spark, sf001, tmp_path):
    out = str(tmp_path / "grid")
    first = als_jobs.grid_search_als(spark, sf001, out, ranks=(2, 3), regs=(0.1,))
    assert first.count() == 2
    stamp = {p.name: p.stat().st_mtime for p in (tmp_path / "grid").iterdir()}
    again = als_jobs.grid_search_als(spark, sf001, out, ranks=(2, 3, 4), regs=(0.1,))
    assert again.count() == 3
    for name, mtime in stamp.items():
        assert (tmp_path / "grid" / name).stat().st_mtime == mtime
    best = als_jobs.best_config(again).first()
    assert best.map == again.agg(F.max("map")).first()[0]


def test_rmse_equals_brute_force_dot_products(spark, sf001):
    from encore.operators.als import factors as factor_rows

    prepared = als_jobs.PreparedTrain(usable(read_split(spark, sf001, "train")))
    fm = prepared.fit(4, 0.05)
    val = usable(read_split(spark, sf001, "validation"))
    (row,) = als_jobs._rmse_row(fm, val).collect()
    f = {(r.side, r.id): np.array(r.features, dtype=np.float64)
         for r in factor_rows(fm).collect()}
    errs = [f[("user", r.user_id)] @ f[("track", r.track_id)] - r["count"]
            for r in val.collect()
            if ("user", r.user_id) in f and ("track", r.track_id) in f]
    assert row.scored_rows == len(errs)
    assert row.rmse == pytest.approx(float(np.sqrt(np.mean(np.square(errs)))), rel=1e-5)


def test_zero_count_users_get_zero_vectors(spark):
    from encore.operators.als import fit_factor_model, factors as factor_rows

    # Invented rows: u0 only ever has zero counts.
    rows = [("u0", "t1", 0), ("u0", "t2", 0), ("u1", "t1", 3), ("u1", "t2", 1),
            ("u2", "t2", 4), ("u2", "t3", 2), ("u3", "t1", 1), ("u3", "t3", 5)]
    train = spark.createDataFrame(rows, "user_id string, track_id string, count bigint")
    fm = fit_factor_model(train, rank=2, reg=0.1)
    vec = {r.id: r.features for r in factor_rows(fm).where("side = 'user'").collect()}
    assert np.allclose(vec["u0"], 0.0)
    assert not np.allclose(vec["u1"], 0.0)


def test_popularity_overlap_equals_the_two_lists(spark, sf001):
    k = 50
    got = {r.user_id: r for r in
           als_jobs.popularity_vs_als_overlap(spark, sf001, rank=4, reg=0.05, k=k).collect()}
    als_lists = {}
    for r in als_jobs.als_top500_holdout_users(spark, sf001, rank=4, reg=0.05, k=k).collect():
        als_lists.setdefault(r.user_id, set()).add(r.track_id)
    from encore.plans.baselines import popular_lists
    known = spark.createDataFrame([(u,) for u in als_lists], "user_id string")
    pop_lists = {}
    for r in popular_lists(spark, sf001, known, k).collect():
        pop_lists.setdefault(r.user_id, set()).add(r.track_id)
    assert set(got) == set(als_lists)
    for user, row in got.items():
        shared = len(als_lists[user] & pop_lists.get(user, set()))
        assert (row.als_tracks, row.popular_tracks, row.shared) == (
            len(als_lists[user]), len(pop_lists.get(user, set())), shared)
        assert row.shared_share == pytest.approx(shared / len(als_lists[user]))


def test_grid_refit_uses_the_best_cell_on_test(spark, sf001, tmp_path):
    grid = dict(ranks=(2, 3), regs=(0.1, 1.0), k=20)
    folder = str(tmp_path / "grid")
    best = als_jobs.best_config(als_jobs.grid_search_als(spark, sf001, folder, **grid)).first()
    got = als_jobs.grid_test_refit(spark, sf001, folder, **grid).first()
    want = als_jobs.evaluate_als_ranking(spark, sf001, best["rank"], best["reg"], "test", k=20,
                                         sample=False).first()
    assert (got["rank"], got["reg"]) == (best["rank"], best["reg"])
    assert got["validation_map"] == pytest.approx(best["map"])
    for c in ("users_scored", "map", "precision_at_k", "ndcg_at_k"):
        assert got[c] == pytest.approx(want[c])


@pytest.mark.parametrize("tracks,rows,item_blocks", [(0, None, 1), (4096, 9, 1), (4097, 9, 2), (3, 50_000_001, 11), (10 ** 6, 9, 32)])
def test_blocks_follow_tracks_and_rows(spark, tracks, rows, item_blocks):
    table = spark.createDataFrame([("t", 0, rows)], "track_id string, track_idx int, freq bigint")
    cores = spark.sparkContext.defaultParallelism
    assert block_counts(Dictionary(table, "track_id", "track_idx", tracks)) == (max(cores, (rows or 0) // 5_000_000 + 1), item_blocks)


def test_blocks_stay_bounded(spark):
    """Ten billion rows of a million tracks."""
    table = spark.createDataFrame([("t", 0, 10 ** 10)], "track_id string, track_idx int, freq bigint")
    users, items = block_counts(Dictionary(table, "track_id", "track_idx", 10 ** 6))
    assert users == 2000 and items == 32
    assert scoring_block(100) == 4096 and -(-10 ** 6 // scoring_block(10 ** 6)) == 16


def test_one_fit_gives_all_figures_of_a_cell(spark, sf001, tmp_path, monkeypatch):
    fits = []
    fit = als_jobs.fit_als
    monkeypatch.setattr(als_jobs, "fit_als", lambda *a, **k: fits.append(1) or fit(*a, **k))
    folder = str(tmp_path / "grid")
    both = als_jobs.grid_shared_fit(spark, sf001, folder, (2,), (0.1,)).first()
    ranking = als_jobs.grid_search_als(spark, sf001, folder, (2,), (0.1,)).first()
    rmse = als_jobs.als_grid_rmse(spark, sf001, folder, (2,), (0.1,)).first()
    assert len(fits) == 1 and {**ranking.asDict(), **rmse.asDict()} == both.asDict()
    assert both["users_scored"] > 0 and both["scored_rows"] > 0 and both["rmse"] > 0


def test_a_fit_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(u, t, 1 + u) for u in range(6) for t in range(5)], "user_idx int, track_idx int, count long")
    fit_als(rows.mapInPandas(count, rows.schema), 2, 0.1, max_iter=1)
    assert read.value == 30
