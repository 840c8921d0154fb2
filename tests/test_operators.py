"""Dictionaries, sampling, reading and ordinals on edge inputs."""

import math
import os

import pytest
from pyspark.sql import functions as F

from encore.operators.dictionary import encode_interactions, fit_dictionary, index_items, index_users
from encore.operators.ordinal import dense_ordinal, ordinal_within_groups
from encore.operators.sampling import sample_interactions
from encore.plans import encoding
from encore.sources import read_plays, read_split
from tests.fixtures import write_splits


def test_dictionary_order_is_binary_with_frequency_first(spark):
    df = spark.createDataFrame([(x,) for x in ["b", "b", "t10", "t9", "a", "Z", "c", "c"]],
                               "track_id string")
    d = fit_dictionary(df, "track_id", "track_idx")
    got = [r.track_id for r in d.table.orderBy("track_idx").collect()]
    assert got == ["b", "c", "Z", "a", "t10", "t9"]
    assert d.size == 6


def test_dictionary_matches_string_indexer(spark, sf001):
    from pyspark.ml.feature import StringIndexer

    train = read_split(spark, sf001, "train").where("user_id is not null and track_id is not null "
                                                    "and count is not null")
    ours = {r.track_id: r.track_idx for r in index_items(train).table.collect()}
    model = StringIndexer(inputCol="track_id", outputCol="i").fit(train)
    assert {label: i for i, label in enumerate(model.labels)} == ours


def test_encode_round_trip_and_unknown_modes(spark):
    train = spark.createDataFrame([("u1", "t1", 1), ("u2", "t2", 3), ("u1", "t2", 2)],
                                  "user_id string, track_id string, count bigint")
    users, tracks = index_users(train), index_items(train)
    enc = encode_interactions(train, users, tracks)
    back = (enc.join(users.table, "user_idx").join(tracks.table, "track_idx")
            .select("user_id", "track_id", "count"))
    assert sorted(back.collect()) == sorted(train.collect())
    new = spark.createDataFrame([("u1", "t9", 1), ("u3", "t1", 2)],
                                "user_id string, track_id string, count bigint")
    assert encode_interactions(new, users, tracks, unknown="drop").count() == 0
    kept = encode_interactions(new, users, tracks, unknown="keep").collect()
    assert len(kept) == 2 and any(r.track_idx is None for r in kept)
    with pytest.raises(Exception, match="not in the dictionary"):
        encode_interactions(new, users, tracks, unknown="error").collect()


def test_ordinals_are_dense_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    numbered, total = dense_ordinal(df, [F.col("v").desc()], "o", num_partitions=7)
    assert total == 5000
    rows = numbered.collect()
    assert sorted(r.o for r in rows) == list(range(5000))
    assert all(r.o == 4999 - r.v for r in rows)
    grouped = ordinal_within_groups(df.withColumn("g", F.col("v") % 3), ["g"],
                                    [F.col("v").asc()], "pos")
    for r in grouped.collect():
        assert r.pos == r.v // 3 + 1


def test_bernoulli_sample_bounds(spark, sf01):
    train = read_split(spark, sf01, "train")
    n = train.count()
    sample = sample_interactions(train, 0.1, 125)
    m = sample.count()
    assert abs(m - 0.1 * n) <= 5 * math.sqrt(0.09 * n)
    hot = train.groupBy("track_id").count().orderBy(F.desc("count")).first()
    kept = sample.where(F.col("track_id") == hot.track_id).count()
    assert abs(kept - 0.1 * hot["count"]) <= 5 * math.sqrt(0.09 * hot["count"])
    # A sub-multiset of train: no row is kept more often than it occurs.
    keys = ["user_id", "track_id", "count"]
    s = sample.groupBy(*keys).agg(F.count("*").alias("s")).alias("s")
    t = train.groupBy(*keys).agg(F.count("*").alias("t")).alias("t")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
    over = s.join(t, cond, "left").where("t.t is null or s.s > t.t")
    assert over.count() == 0
    assert sample.count() == m


def test_reader_rejects_wrong_schema(spark, tmp_path):
    path = str(tmp_path / "bad.parquet")
    spark.createDataFrame([("u", "t", "x")], "user_id string, track_id string, count string") \
        .write.parquet(path)
    with pytest.raises(TypeError, match="count"):
        read_plays(spark, path)
    path2 = str(tmp_path / "missing.parquet")
    spark.createDataFrame([("u", 1)], "user_id string, count int").write.parquet(path2)
    with pytest.raises(ValueError, match="track_id"):
        read_plays(spark, path2)


def test_reader_ignores_extra_columns_and_widens_count(spark, tmp_path):
    path = str(tmp_path / "extra.parquet")
    spark.createDataFrame([("u", "t", 3, "x")],
                          "user_id string, track_id string, count int, note string") \
        .write.parquet(path)
    df = read_plays(spark, path)
    assert df.columns == ["user_id", "track_id", "count"]
    assert df.schema["count"].dataType.simpleString() == "bigint"


def test_preview_is_first_five_in_order(spark, sf001):
    rows = encoding.preview_encoded_train(spark, sf001).collect()
    assert len(rows) == 5
    keys = [(r.user_idx, r.track_idx, r["count"]) for r in rows]
    assert keys == sorted(keys) and keys[0][0] == 0


def test_repeated_pairs_count_twice_for_frequency(spark):
    folder = write_splits([("u1", "t1", 1), ("u1", "t1", 1), ("u2", "t2", 5)], [("u1", "t2", 1)])
    d = {r.user_id: r.freq for r in encoding.user_dictionary(spark, folder).collect()}
    assert d == {"u1": 2, "u2": 1}
    assert os.path.exists(os.path.join(folder, "plays_train.parquet"))
