import pytest

from encore.plans import sketches, splits
from tests.compare import assert_same
from tests.fixtures import TINY_TRAIN, TINY_VALIDATION, write_splits

CASES = [
    (splits.holdout_ground_truth, splits.HOLDOUT_GROUND_TRUTH_SQL),
    (splits.evaluation_users, splits.EVALUATION_USERS_SQL),
    (splits.warm_holdout_pairs, splits.WARM_HOLDOUT_PAIRS_SQL),
    (splits.cold_start_report, splits.COLD_START_REPORT_SQL),
    (splits.split_leakage_pairs, splits.SPLIT_LEAKAGE_PAIRS_SQL),
    (splits.split_quality_report, splits.SPLIT_QUALITY_REPORT_SQL),
    (splits.quarantine_bad_rows, splits.QUARANTINE_BAD_ROWS_SQL),
    (splits.split_summary, splits.SPLIT_SUMMARY_SQL),
    (splits.holdout_play_order, splits.HOLDOUT_PLAY_ORDER_SQL),
    (splits.play_count_histogram, splits.PLAY_COUNT_HISTOGRAM_SQL),
    (splits.user_listening_summary, splits.USER_LISTENING_SUMMARY_SQL),
    (splits.dictionary_refit_drift, splits.DICTIONARY_REFIT_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_split_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,rows", [
    (splits.split_summary, 1), (splits.split_quality_report, 1), (splits.cold_start_report, 1),
    (splits.dictionary_refit_drift, 2), (sketches.approx_split_cardinalities, 1)],
    ids=lambda x: getattr(x, "__name__", ""))
def test_an_empty_split_is_reported_with_zeros(spark, job, rows):
    report = job(spark, write_splits(TINY_TRAIN, TINY_VALIDATION, [])).collect()
    empty = [r for r in report if r["split"] == "test"]
    assert len(empty) == rows
    assert all(value == 0 for r in empty for name, value in r.asDict().items() if name not in ("split", "kind"))
    assert all(max(v for v in r if isinstance(v, int)) > 0 for r in report if r["split"] != "test")


def test_splits_without_bad_rows_have_no_quarantine(spark):
    assert splits.quarantine_bad_rows(spark, write_splits(TINY_TRAIN[:1], TINY_TRAIN[:1], TINY_TRAIN[:1])).collect() == []
