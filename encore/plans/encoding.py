"""Jobs that fit id dictionaries on train and encode the splits with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dictionary import (
    apply_dictionary,
    encode_interactions,
    index_items,
    index_users,
)
from encore.operators.sampling import preview, sample_interactions
from encore.sources import read_holdouts, read_split, usable

USER_DICTIONARY_SQL = """
SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INT AS user_idx,
       count(*)::BIGINT AS freq
FROM plays_train
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
GROUP BY user_id
"""

TRACK_DICTIONARY_SQL = """
SELECT track_id, (row_number() OVER (ORDER BY count(*) DESC, track_id) - 1)::INT AS track_idx,
       count(*)::BIGINT AS freq
FROM plays_train
WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL
GROUP BY track_id
"""

ENCODE_TRAIN_SQL = f"""
WITH u AS ({USER_DICTIONARY_SQL}), t AS ({TRACK_DICTIONARY_SQL})
SELECT u.user_idx, t.track_idx, p."count"
FROM plays_train p JOIN u USING (user_id) JOIN t USING (track_id)
WHERE p."count" IS NOT NULL
"""

ENCODE_HOLDOUT_SQL = f"""
WITH u AS ({USER_DICTIONARY_SQL}), t AS ({TRACK_DICTIONARY_SQL}),
h AS (SELECT 'validation' AS split, * FROM plays_validation
      UNION ALL SELECT 'test', * FROM plays_test)
SELECT h.split, h.user_id, h.track_id, u.user_idx, t.track_idx, h."count"
FROM h LEFT JOIN u USING (user_id) LEFT JOIN t USING (track_id)
WHERE h.user_id IS NOT NULL AND h.track_id IS NOT NULL AND h."count" IS NOT NULL
"""

PREVIEW_ENCODED_TRAIN_SQL = f"""
SELECT * FROM ({ENCODE_TRAIN_SQL}) ORDER BY user_idx, track_idx, "count" LIMIT 5
"""


def user_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train user's dense index, most frequent first."""
    return index_users(usable(read_split(spark, data_dir, "train"))).table


def track_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train track's dense index, most frequent first."""
    return index_items(usable(read_split(spark, data_dir, "train"))).table


def encode_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable train rows as (user_idx, track_idx, count)."""
    train = usable(read_split(spark, data_dir, "train"))
    return encode_interactions(train, index_users(train), index_items(train), unknown="error")


def encode_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows with train-fitted indexes; ids unseen in train get a null index."""
    train = usable(read_split(spark, data_dir, "train"))
    users, tracks = index_users(train), index_items(train)
    rows = read_holdouts(spark, data_dir)
    encoded = apply_dictionary(apply_dictionary(rows, users, "keep"), tracks, "keep")
    return encoded.select("split", "user_id", "track_id", "user_idx", "track_idx", "count")


def preview_encoded_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five encoded train rows by user_idx, track_idx and count."""
    return preview(encode_train(spark, data_dir), 5, ["user_idx", "track_idx", "count"])


def sample_train_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                      seed: int = 125) -> DataFrame:
    """The seeded Bernoulli sample of train rows (nulls included) that single-fit jobs use."""
    return sample_interactions(read_split(spark, data_dir, "train"), fraction, seed)


HASH_SAMPLE_TRAIN_ROWS_SQL = """
SELECT user_id, track_id, "count" FROM plays_train
WHERE CAST('0x' || substr(md5(concat_ws('|', user_id, track_id, CAST("count" AS VARCHAR),
                                        'sample125')), 1, 8) AS BIGINT) / 4294967296 < 0.1
"""


def hash_sample_train_rows(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                           seed: int = 125) -> DataFrame:
    """A 10% train sample that does not depend on partitioning: rows whose salted
    md5 hash lies in the first tenth of its range, so any engine with md5 draws the same rows."""
    return sample_interactions(read_split(spark, data_dir, "train"), fraction, seed,
                               method="hash", cols=["user_id", "track_id", "count"])


PREVIEW_ENCODED_VALIDATION_SQL = f"""
WITH u AS ({USER_DICTIONARY_SQL}), t AS ({TRACK_DICTIONARY_SQL})
SELECT u.user_idx, t.track_idx, v."count"
FROM plays_validation v LEFT JOIN u USING (user_id) LEFT JOIN t USING (track_id)
WHERE v.user_id IS NOT NULL AND v.track_id IS NOT NULL AND v."count" IS NOT NULL
ORDER BY u.user_idx NULLS LAST, t.track_idx NULLS LAST, v."count" LIMIT 5
"""


def preview_encoded_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five validation rows encoded with the train dictionaries, unknown
    ids as null indexes, ordered by user_idx, track_idx and count; known ids come first."""
    encoded = encode_holdout(spark, data_dir).where(F.col("split") == "validation")
    return (encoded.select("user_idx", "track_idx", "count")
            .orderBy(F.asc_nulls_last("user_idx"), F.asc_nulls_last("track_idx"), "count").limit(5))
