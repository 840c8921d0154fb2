"""The tracks whose vectors give the largest products with a listener's vector.

A product is at most the product of both lengths.  Tracks are therefore compared from the
longest vector on, and a listener is done once the next length cannot beat the ``k``-th best
product so far: a few thousand tracks are enough for most, whatever the catalogue's size.

Tasks take the tracks in bounded slices.  Nearly always the first slice settles everyone; the
listeners it may not settle are compared with as many further slices as they need.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.operators.ordinal import dense_ordinal
from encore.session import reliable_checkpoint

#: Vector components in a slice of tracks.
SLICE_COMPONENTS = 8_000_000
#: Tracks compared at once at first; each further step doubles their number.
FIRST_STEP = 2048
#: Listeners compared at once, and listeners per task on average.
LISTENERS_AT_ONCE, LISTENERS_PER_TASK = 512, 20_000
#: Allows for the rounding of single-precision products when lengths are compared.
ROUNDING = 1e-5


def best_products(users: np.ndarray, tracks: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(places, scores)`` of the ``k`` best ``tracks`` for each row of ``users``, best first.

    ``tracks`` are sorted by falling length.
    """
    k = min(k, len(tracks))
    places, scores = np.zeros((len(users), k), np.int32), np.full((len(users), k), -np.inf, np.float32)
    own = np.linalg.norm(users, axis=1) * (1 + ROUNDING)
    start, step = 0, max(FIRST_STEP, k)
    going = np.arange(len(users))
    while start < len(tracks) and len(going):
        end = min(start + step, len(tracks))
        found = np.hstack([scores[going], users[going] @ tracks[start:end].T])
        best = np.argpartition(found, found.shape[1] - k, axis=1)[:, -k:]
        known = np.take_along_axis(places[going], np.minimum(best, k - 1), axis=1)
        places[going] = np.where(best < k, known, best - k + start)
        scores[going] = np.take_along_axis(found, best, axis=1)
        start, step = end, 2 * step
        if start < len(tracks):
            going = going[own[going] * lengths[start] > scores[going].min(axis=1)]
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(places, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False).reshape(rows, -1)


def _lists_of(tracks: DataFrame) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField("track_id", tracks.schema["track_id"].dataType),
                                     T.StructField("score", T.FloatType())]))


class _Slice:
    """Consecutive tracks by length, sent to the tasks once."""

    def __init__(self, placed: DataFrame, first: int, size: int):
        table = placed.where(F.col("place").between(first, first + size - 1)).toArrow().sort_by("place")
        vectors = _matrix(table["features"], len(table))
        self.shortest, self.longest = (float(table["length"][i].as_py()) for i in (-1, 0))
        self.entries = _lists_of(placed)
        self.sent = placed.sparkSession.sparkContext.broadcast(
            (table["track_id"].combine_chunks(), vectors, np.linalg.norm(vectors, axis=1)))

    def lists(self, users: DataFrame, k: int) -> DataFrame:
        """``users`` with their best tracks of this slice instead of ``features``."""
        sent, kept = self.sent, [c for c in users.columns if c != "features"]

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, vectors, lengths = sent.value
            for batch in batches:
                for start in range(0, batch.num_rows, LISTENERS_AT_ONCE):
                    part = batch.slice(start, LISTENERS_AT_ONCE)
                    places, scores = best_products(_matrix(part["features"], part.num_rows), vectors, lengths, k)
                    entries = pa.StructArray.from_arrays([ids.take(pa.array(places.ravel())), pa.array(scores.ravel())], ["track_id", "score"])
                    ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * places.shape[1])
                    yield pa.RecordBatch.from_arrays([part[c] for c in kept] + [pa.ListArray.from_arrays(ends, entries)], kept + ["recommendations"])

        schema = T.StructType([users.schema[c] for c in kept] + [T.StructField("recommendations", self.entries)])
        return users.mapInArrow(score, schema)

    def unsettled(self, users: DataFrame, k: int) -> DataFrame:
        """``users`` with a column that says whether tracks after this slice might be among their ``k`` best."""
        sent, shortest = self.sent, self.shortest

        def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, vectors, lengths = sent.value
            for batch in batches:
                for start in range(0, batch.num_rows, LISTENERS_AT_ONCE):
                    part = batch.slice(start, LISTENERS_AT_ONCE)
                    own = _matrix(part["features"], part.num_rows)
                    # The longest tracks alone give a bound that settles nearly everyone.
                    few = vectors[:max(FIRST_STEP, k)]
                    scores = best_products(own, few, lengths, k)[1]
                    bound = np.linalg.norm(own, axis=1) * (1 + ROUNDING) * shortest
                    open_ = (bound > scores[:, -1]) | (len(few) < k)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(open_)], [*part.schema.names, "_open"])

        return users.mapInArrow(check, T.StructType([*users.schema.fields, T.StructField("_open", T.BooleanType())]))


def best_tracks(users: DataFrame, tracks: DataFrame, k: int) -> DataFrame:
    """``users`` with ``recommendations``, their ``k`` best tracks as (track_id, score), best first.

    ``users`` has one row per ``user_id`` with a vector ``features``, which is left out of the
    result; other columns stay.  ``tracks`` has ``track_id`` and ``features``.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed, size = dense_ordinal(tracks.select("track_id", "features", length.alias("length")),
                                 [F.col("length").desc(), F.col("track_id").asc()], "place")
    if not size:
        return users.drop("features").withColumn("recommendations", F.array().cast(_lists_of(tracks))).limit(0)
    rank = len(placed.first().features)
    rows = max(SLICE_COMPONENTS // rank, k)
    first = _Slice(placed, 0, rows)
    if size <= rows:
        return first.lists(users, k)
    users = reliable_checkpoint(first.unsettled(users, k))
    settled = first.lists(users.where("NOT _open").drop("_open"), k)
    rest = users.where("_open").drop("_open")
    if rest.isEmpty():
        return settled
    lists = [first.lists(rest, k)] + [_Slice(placed, start, rows).lists(rest, k) for start in range(rows, size, rows)]
    others = [c for c in rest.columns if c not in ("user_id", "features")]
    by_score = lambda a, b: F.when(a.score > b.score, -1).when(a.score < b.score, 1).otherwise(0)
    merged = reduce(DataFrame.unionByName, lists).groupBy("user_id").agg(
        *[F.first(c).alias(c) for c in others], F.flatten(F.collect_list("recommendations")).alias("all"))
    return settled.unionByName(merged.select(
        "user_id", *others, F.slice(F.array_sort("all", by_score), 1, k).cast(_lists_of(tracks)).alias("recommendations")))


def spread(users: DataFrame, most: int) -> DataFrame:
    """``users``, at most ``most`` rows, dealt to enough tasks to score them."""
    tasks = max(2 * users.sparkSession.sparkContext.defaultParallelism, -(-most // LISTENERS_PER_TASK))
    return users.repartition(tasks, "user_id")
