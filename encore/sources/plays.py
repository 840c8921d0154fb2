"""Play-count tables: one row per (user, track, count) observation.

A data folder holds one Parquet table per split, named ``plays_<split>.parquet``
for the splits ``train``, ``validation`` and ``test``.  Ids are opaque strings:
nothing is trimmed, case-folded or deduplicated on read.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLAY_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType(), True),
    T.StructField("track_id", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

SPLITS = ("train", "validation", "test")
HOLDOUT_SPLITS = ("validation", "test")


def split_path(data_dir: str, split: str) -> str:
    """Location of one split's table inside a data folder."""
    return os.path.join(data_dir, f"plays_{split}.parquet")


def _check_schema(df: DataFrame, user_col: str, item_col: str, count_col: str,
                  source: str) -> None:
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name, want in ((user_col, "string"), (item_col, "string"), (count_col, "numeric")):
        if name not in fields:
            raise ValueError(f"{source}: column {name!r} is missing; found {sorted(fields)}")
        got = fields[name]
        ok = isinstance(got, T.StringType) if want == "string" else isinstance(got, T.NumericType)
        if not ok:
            raise TypeError(f"{source}: column {name!r} must be {want}, not {got.simpleString()}")


def read_plays(spark: SparkSession, path: str, user_col: str = "user_id",
               item_col: str = "track_id", count_col: str = "count") -> DataFrame:
    """Read one split as (user_id string, track_id string, count).

    Fails clearly when a column is missing or of the wrong type.  An integral
    count becomes bigint; a fractional one is kept as double.  Extra columns
    are dropped, so the scan reads only these three.
    """
    raw = spark.read.parquet(path)
    _check_schema(raw, user_col, item_col, count_col, path)
    count_type = raw.schema[count_col].dataType
    count = F.col(count_col)
    count = count.cast("bigint") if isinstance(count_type, T.IntegralType) else count.cast("double")
    return raw.select(F.col(user_col).alias("user_id"), F.col(item_col).alias("track_id"),
                      count.alias("count"))


#: Any interaction table (a split, a sample written earlier) reads the same way.
read_interactions = read_plays


def read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read the named split of a data folder."""
    return read_plays(spark, split_path(data_dir, split))


def usable_condition() -> Column:
    return F.col("user_id").isNotNull() & F.col("track_id").isNotNull() & F.col("count").isNotNull()


def usable(df: DataFrame) -> DataFrame:
    """Rows every job can use: user, track and count all present."""
    return df.where(usable_condition())


def read_holdouts(spark: SparkSession, data_dir: str, splits=HOLDOUT_SPLITS,
                  only_usable: bool = True) -> DataFrame:
    """The holdout splits stacked, with a leading ``split`` column."""
    frames = []
    for split in splits:
        df = read_split(spark, data_dir, split)
        if only_usable:
            df = usable(df)
        frames.append(df.select(F.lit(split).alias("split"), "*"))
    return reduce(DataFrame.unionByName, frames)


def to_ratings(df: DataFrame, user_col: str = "user", item_col: str = "item",
               rating_col: str = "rating") -> DataFrame:
    """Rename (user_id, track_id, count) to a generic ratings layout."""
    return df.select(F.col("user_id").alias(user_col), F.col("track_id").alias(item_col),
                     F.col("count").alias(rating_col))
