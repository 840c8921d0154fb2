"""Short varied lists chosen from long ranked ones.

Each further track is the one whose score, less its likeness to the tracks already
chosen, is greatest (maximal marginal relevance).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint


def varied(score: np.ndarray, vector: np.ndarray, k: int, weight: float) -> tuple[list[int], list[float]]:
    """Places of ``k`` varied tracks in one list, and each one's greatest likeness to those before it."""
    vector = vector.astype(float)
    length = np.linalg.norm(vector, axis=1, keepdims=True)
    vector = np.divide(vector, length, out=np.zeros_like(vector), where=length > 0)
    value = (1 - weight) * score / score.max()
    chosen, likeness = [int(score.argmax())], [np.nan]
    nearest = vector @ vector[chosen[0]]
    while len(chosen) < min(k, len(score)):
        value[chosen[-1]] = -np.inf
        best = int((value - weight * nearest).argmax())
        chosen.append(best)
        likeness.append(nearest[best])
        nearest = np.maximum(nearest, vector @ vector[best])
    return chosen, likeness


def diversify_lists(lists: DataFrame, k: int = 10, weight: float = 0.5) -> DataFrame:
    """The result of ``diversify`` for lists that stand in one row each, with their tracks' vectors.

    ``lists`` has ``user_id`` and ``recommendations``, an array of ((track_id, features), score),
    best first.  Each list is read where it stands, so nothing is shuffled.
    """
    if not 0 <= weight <= 1:
        raise ValueError(f"weight must lie between 0 and 1, not {weight}")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["recommendations"]
            entries = lists.flatten()
            if not len(entries):
                continue
            tracks, scores = entries.field("track_id"), entries.field("score")
            score = scores.to_numpy(zero_copy_only=False).astype(float)
            vector = tracks.field("features").flatten().to_numpy(zero_copy_only=False).reshape(len(entries), -1)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            rows, places, first, ranks, likeness = [], [], [], [], []
            for row, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
                if start < end and score[start:end].max() > 0:
                    chosen, near = varied(score[start:end], vector[start:end], k, weight)
                    rows += [row] * len(chosen)
                    places += chosen
                    first += [start] * len(chosen)
                    ranks += range(1, len(chosen) + 1)
                    likeness += near
            at = pa.array(np.array(first, np.int64) + np.array(places, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["user_id"].take(pa.array(rows, pa.int64())), pa.array(ranks, pa.int32()), tracks.field("track_id").take(at),
                 pa.array(np.array(places, np.int32) + 1, pa.int32()), scores.take(at), pa.array(likeness, pa.float64(), from_pandas=True)],
                ["user_id", "rank", "track_id", "als_rank", "score", "max_similarity"])

    return lists.select("user_id", "recommendations").mapInArrow(
        choose, "user_id string, rank int, track_id string, als_rank int, score float, max_similarity double")


def diversify(lists: DataFrame, vectors: DataFrame, n_tracks: int, k: int = 10, weight: float = 0.5) -> DataFrame:
    """``(user_id, rank, track_id, als_rank, score, max_similarity)``: ``k`` varied tracks of each list.

    ``lists (user_id, rank, track_id, score)`` holds a bounded list per user, ranked from 1 on, and ``vectors
    (track_id, features)`` a vector for each of the ``n_tracks`` tracks.  A track's value is
    (1 - weight) * score / best score - weight * max_similarity, its greatest cosine with a track
    chosen before; a vector of zeros is like no other.  Ties go to the better ``als_rank``.
    Users without a positive score are left out.
    """
    lists = reliable_checkpoint(lists)
    listed = lists.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    entries = lookup_join(lists, vectors, "track_id", lookup_rows=n_tracks, hot=hot_keys(listed, "track_id", "n")).select(
        "user_id", F.struct("rank", F.struct("track_id", "features").alias("track_id"), "score").alias("entry"))
    return diversify_lists(entries.groupBy("user_id").agg(F.sort_array(F.collect_list("entry")).alias("recommendations")), k, weight)
