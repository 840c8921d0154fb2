"""Skew-safe lookup joins equal plain joins and spread a hot key over many tasks."""

import pytest
from pyspark.sql import functions as F

from encore.operators.joins import hot_keys, lookup_join, popular_join
from tests.compare import rows_of


@pytest.fixture(scope="module")
def facts(spark):
    # Key "hot" holds most rows, several of them identical; "x" has no lookup
    # row, and one row has a null key.
    rows = [("hot", i % 3) for i in range(300)] + [("hot", 7)] * 50
    rows += [("a", 1), ("a", 2), ("b", 5), ("x", 9), (None, 4)]
    return spark.createDataFrame(rows, "k string, v int")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("hot", 10.0, "H"), ("a", 1.5, None), ("b", None, "B"),
                                  ("unused", 3.0, "U")], "k string, w double, tag string")


def _nulls_first(row):
    return tuple((v is not None, "" if v is None else v) for v in row)


def _hot(facts):
    freq = facts.where(F.col("k").isNotNull()).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    return hot_keys(freq, "k", "n", n=10)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_matches_plain_join(spark, facts, lookup, how):
    got, got_cols = rows_of(lookup_join(facts, lookup, "k", how, hot=_hot(facts)))
    want, want_cols = rows_of(facts.join(lookup, "k", how))
    assert got_cols == want_cols
    assert sorted(got, key=_nulls_first) == sorted(want, key=_nulls_first)


def test_hot_key_is_found(facts):
    assert [r["k"] for r in _hot(facts).collect()] == ["hot"]


def test_hot_rows_spread_over_partitions(spark, facts, lookup):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # One input partition: any spread of the hot key comes from the join itself.
        joined = lookup_join(facts.coalesce(1), lookup, "k", "inner", hot=_hot(facts))
        parts = (joined.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p"))
                 .distinct().count())
        plain = (facts.coalesce(1).join(lookup, "k").where(F.col("k") == "hot")
                 .select(F.spark_partition_id().alias("p")).distinct().count())
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert plain == 1
    assert parts > 1


def test_null_keys_spread_in_left_joins(spark, lookup):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    previous = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = [(None, i) for i in range(200)] + [("a", 1)]
        facts = spark.createDataFrame(rows, "k string, v int").coalesce(1)
        hot = spark.createDataFrame([("a",)], "k string")
        joined = lookup_join(facts, lookup, "k", "left", hot=hot)
        nulls = joined.where(F.col("k").isNull())
        parts = nulls.select(F.spark_partition_id().alias("p")).distinct().count()
        assert nulls.count() == 200
        assert nulls.where(F.col("w").isNotNull() | F.col("tag").isNotNull()).count() == 0
        assert lookup_join(facts, lookup, "k", "inner", hot=hot).count() == 1
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert parts > 1


@pytest.mark.parametrize("unknown", ["drop", "keep"])
def test_dictionary_encoding_is_the_same_without_broadcast(spark, sf001, monkeypatch, unknown):
    from encore.operators import joins
    from encore.operators.dictionary import apply_dictionary, decode_items, index_items
    from encore.sources import read_split, usable

    train = usable(read_split(spark, sf001, "train"))
    holdout = read_split(spark, sf001, "validation")
    tracks = index_items(train)
    broadcast = rows_of(apply_dictionary(holdout, tracks, unknown))
    decoded = rows_of(decode_items(apply_dictionary(holdout, tracks, "drop"), tracks))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    salted = rows_of(apply_dictionary(holdout, tracks, unknown))
    salted_decoded = rows_of(decode_items(apply_dictionary(holdout, tracks, "drop"), tracks))
    assert salted[1] == broadcast[1]
    assert sorted(salted[0], key=_nulls_first) == sorted(broadcast[0], key=_nulls_first)
    assert sorted(salted_decoded[0], key=_nulls_first) == sorted(decoded[0], key=_nulls_first)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_popular_join_shuffles_rare_keys_only(spark, how):
    facts = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("c", 2), ("x", 3), (None, 4)], "k string, n int")
    lookup = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    popular = lookup.where("k <> 'c'").select("k")
    got = popular_join(facts, lookup, "k", popular, how, hot=popular)
    assert sorted(map(str, got.collect())) == sorted(map(str, facts.join(lookup, "k", how).collect()))
    # A popular key needs no other row of the lookup, and meets its value once.
    assert got.where("k = 'a'").count() == 50
