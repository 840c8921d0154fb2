"""Related tracks, and how well recommending them works."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import related as related_ops
from encore.operators.metrics import mean_ranking_metrics, ranking_metrics_per_user
from encore.session import reliable_checkpoint
from encore.sources import read_split, usable

RELATED_TRACKS_SQL = """
WITH p AS (SELECT DISTINCT user_id, track_id FROM plays_train
           WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
n AS (SELECT track_id, count(*) AS listeners FROM p GROUP BY track_id),
c AS (SELECT a.track_id, b.track_id AS related_track_id, count(*) AS common_listeners
      FROM p a JOIN p b ON a.user_id = b.user_id AND a.track_id <> b.track_id GROUP BY ALL),
s AS (SELECT c.*, round(common_listeners / sqrt(x.listeners::DOUBLE * y.listeners), 12) AS similarity
      FROM c JOIN n x USING (track_id) JOIN n y ON y.track_id = related_track_id)
SELECT track_id, rank::INT AS rank, related_track_id, common_listeners::BIGINT AS common_listeners, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY similarity DESC, related_track_id) AS rank FROM s)
WHERE rank <= 10
"""


def related_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every train track, the k tracks that share its listeners most closely."""
    return related_ops.related_tracks(usable(read_split(spark, data_dir, "train")), k)


RELATED_TRACKS_EVALUATION_SQL = f"""
WITH r AS ({RELATED_TRACKS_SQL}),
p AS (SELECT DISTINCT user_id, track_id FROM plays_train
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
t AS (SELECT DISTINCT user_id, track_id FROM plays_validation
      WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL),
u AS (SELECT user_id, count(*) AS n FROM t GROUP BY user_id),
s AS (SELECT p.user_id, related_track_id AS track_id, round(sum(similarity), 12) AS score
      FROM p JOIN u USING (user_id) JOIN r USING (track_id) GROUP BY ALL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS rank
                     FROM s ANTI JOIN p USING (user_id, track_id)) WHERE rank <= 10),
h AS (SELECT user_id, rank, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS m
      FROM l JOIN t USING (user_id, track_id)),
g AS (SELECT user_id, count(*) AS hits, sum(m / rank) AS ap, sum(1 / log2(rank + 1)) AS dcg FROM h GROUP BY user_id)
SELECT 10::INT AS k, count(*)::BIGINT AS users, (SELECT count(DISTINCT user_id) FROM l)::BIGINT AS listed_users,
       avg(coalesce(ap, 0) / n) AS map, avg(coalesce(hits, 0) / 10) AS precision_at_k,
       avg(coalesce(dcg, 0) / (SELECT sum(1 / log2(j + 1)) FROM range(1, least(n, 10) + 1) x(j))) AS ndcg_at_k
FROM u LEFT JOIN g USING (user_id)
"""


def related_tracks_evaluation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """MAP, precision@k and NDCG@k of recommending validation users the tracks most related to their own."""
    plays, truth = (usable(read_split(spark, data_dir, split)) for split in ("train", "validation"))
    users = truth.select("user_id").distinct()
    lists = reliable_checkpoint(related_ops.recommend_related(plays, related_ops.related_tracks(plays), users, k))
    listed = lists.agg(F.count_distinct("user_id")).scalar()
    return mean_ranking_metrics(ranking_metrics_per_user(lists, truth, users, k)).select(
        F.lit(k).cast("int").alias("k"), "users", listed.alias("listed_users"), "map", "precision_at_k", "ndcg_at_k")
