import pytest

from encore.plans import baselines, encoding
from tests.compare import assert_same

CASES = [
    (encoding.user_dictionary, encoding.USER_DICTIONARY_SQL),
    (encoding.track_dictionary, encoding.TRACK_DICTIONARY_SQL),
    (encoding.encode_train, encoding.ENCODE_TRAIN_SQL),
    (encoding.encode_holdout, encoding.ENCODE_HOLDOUT_SQL),
    (encoding.preview_encoded_train, encoding.PREVIEW_ENCODED_TRAIN_SQL),
    (encoding.hash_sample_train_rows, encoding.HASH_SAMPLE_TRAIN_ROWS_SQL),
    (encoding.preview_encoded_validation, encoding.PREVIEW_ENCODED_VALIDATION_SQL),
    (baselines.preview_bias_predictions, baselines.PREVIEW_BIAS_PREDICTIONS_SQL),
    (baselines.listed_track_ids, baselines.LISTED_TRACK_IDS_SQL),
    (baselines.track_popularity, baselines.TRACK_POPULARITY_SQL),
    (baselines.track_bias, baselines.TRACK_BIAS_SQL),
    (baselines.user_bias, baselines.USER_BIAS_SQL),
    (baselines.bias_holdout_predictions, baselines.BIAS_HOLDOUT_PREDICTIONS_SQL),
    (baselines.bias_rmse_per_user, baselines.BIAS_RMSE_PER_USER_SQL),
    (baselines.bias_baseline_evaluation, baselines.BIAS_BASELINE_EVALUATION_SQL),
    (baselines.bias_test_evaluation, baselines.BIAS_TEST_EVALUATION_SQL),
    (baselines.popular_tracks_report, baselines.POPULAR_TRACKS_REPORT_SQL),
    (baselines.popular_recommend_all_users, baselines.POPULAR_RECOMMEND_ALL_USERS_SQL),
    (baselines.popularity_per_user_metrics, baselines.POPULARITY_PER_USER_METRICS_SQL),
    (baselines.popularity_ranking_evaluation, baselines.POPULARITY_RANKING_EVALUATION_SQL),
    (baselines.popularity_test_evaluation, baselines.POPULARITY_TEST_EVALUATION_SQL),
    (baselines.ranking_metric_input, baselines.RANKING_METRIC_INPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_baseline_jobs_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
