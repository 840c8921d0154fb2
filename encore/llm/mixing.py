"""Mixing sources to target weights with hash-threshold histograms.

Every document has a fixed hash.  A source that shall give part of its words
gives the documents whose hash lies below a threshold.  The threshold comes
from a histogram of words by hash bucket; only the bucket in which the budget
runs out is looked at more closely.  Nothing is sorted, and a larger budget
always takes what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.words import word_count
from encore.operators.joins import hot_keys, lookup_join
from encore.operators.ordinal import dense_ordinal
from encore.session import reliable_checkpoint

#: Each of the two histogram levels splits its range of hashes into 2 ** BITS buckets.
BITS = 12


def _source_key(source: str):
    """A key for joins and grouping in which a null source equals itself only."""
    return F.when(F.col(source).isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), F.col(source)))


def repeating_weights(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """``(source, weight)`` for each source in code point order, null last, cycling through ``weights``."""
    ranked, _ = dense_ordinal(docs.select(source).distinct(), [F.col(source).asc_nulls_last()], "_rank")
    return ranked.select(source, F.element_at(
        F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float, most: int = 2,
                id_col: str = "doc_id", text_col: str = "text", source: str = "source") -> DataFrame:
    """How often the mix takes each document, so that sources reach their target sizes.

    Sizes are words.  The mix holds ``share`` times all words, split over the
    sources by ``weights`` (``source, weight``; one row per source).  No source
    gives more than ``most`` times its size; what it cannot give is shared among
    the others by weight.  Returns, for every row of ``docs``, ``(id, source,
    text_hash, size, source_size, target, repeats, taken)`` with ``taken = repeats * size``.

    Null is a source of its own, a null or empty text has size 0, and a source
    without a weight gives nothing.  Rows that repeat both id and text share a
    hash, so a threshold takes all of them or none.
    """
    rows = reliable_checkpoint(docs.select(
        F.col(id_col).alias("_id"), F.col(source).alias("_name"), _source_key(source).alias("_source"),
        F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - 2 * BITS).alias("_hash")))
    sizes = rows.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = reliable_checkpoint(
        sizes.join(weights.select(_source_key(source).alias("_source"), "weight"), "_source", "left")
        .select("_source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
                (F.col("source_size") * most).cast("double").alias("_cap")))
    level = _level(sources, share)
    sources = sources.withColumn("target", F.least("_cap", F.col("weight") * F.lit(level)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select("_source", "source_size", "target", whole.alias("_whole"),
                             (F.col("target") - whole * F.col("source_size")).alias("_rest"))

    coarse = rows.groupBy("_source", F.shiftright("_hash", BITS).alias("_bucket")).agg(F.sum("size").alias("_words"))
    edge = _boundary(coarse.join(sources.select("_source", "_rest"), "_source")
                     .withColumn("_below", F.lit(0)))
    inside = (coarse.select("_source").distinct().join(edge, "_source")
              .select("_source", F.col("_bucket").alias("_edge"), "_rest", "_below"))
    count = sources.count()
    hot = hot_keys(sizes, "_source", "source_size")
    fine = (lookup_join(rows.select("_source", "_hash", "size"), inside, "_source", lookup_rows=count, hot=hot)
            .where(F.shiftright("_hash", BITS) == F.col("_edge"))
            .groupBy("_source", F.col("_hash").alias("_bucket"), "_rest", "_below").agg(F.sum("size").alias("_words")))
    # The last bucket is taken if that comes nearer to the budget than leaving it.
    limits = _boundary(fine).select("_source", (F.col("_bucket") + F.when(
        2 * F.col("_rest") > 2 * F.col("_below") + F.col("_words"), 1).otherwise(0)).alias("_limit"))
    table = reliable_checkpoint(sources.join(limits, "_source", "left"))
    repeats = F.col("_whole") + F.when(F.col("_hash") < F.col("_limit"), 1).otherwise(0)
    return (lookup_join(rows, table, "_source", lookup_rows=count, hot=hot)
            .select(F.col("_id").alias(id_col), F.col("_name").alias(source), "text_hash", "size", "source_size",
                    "target", repeats.cast("int").alias("repeats"), (repeats * F.col("size")).cast("long").alias("taken")))


def _level(sources: DataFrame, share: float) -> float:
    """Words per unit of weight, once sources at their cap have passed on their excess.

    Each step is one aggregate over the table of sources; a source that reaches
    its cap stays there, so the steps end.
    """
    budget = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        at_cap = F.col("_cap") <= F.col("weight") * F.lit(level)
        given, weight, n = sources.agg(
            F.coalesce(F.sum(F.when(at_cap, F.col("_cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_cap, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(at_cap, 1))).first()
        if n == full or not weight:
            return level
        level, full = max(level, (budget - given) / weight), n


def _boundary(buckets: DataFrame) -> DataFrame:
    """Each source's bucket in which its running sum passes ``_rest``; ``_below``: the sum before it."""
    upto = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    return (buckets.withColumn("_upto", F.col("_below") + F.sum("_words").over(upto))
            .withColumn("_below", F.col("_upto") - F.col("_words"))
            .where((F.col("_below") < F.col("_rest")) & (F.col("_rest") <= F.col("_upto"))).drop("_upto"))


def mix_documents(docs: DataFrame, weights: DataFrame, share: float, most: int = 2, id_col: str = "doc_id",
                  text_col: str = "text", source: str = "source") -> DataFrame:
    """``docs`` with every row as often as ``mix_sources`` takes it.

    The thresholds come from ``mix_sources``; rows without words have no size
    and stay once.  All columns come back as they were, whatever their names.
    """
    mix = mix_sources(docs, weights, share, most, id_col, text_col, source)
    # Rows that repeat id, source and text are taken equally often.
    repeats = mix.groupBy(F.col(id_col).alias("id"), F.col(source).alias("source"), F.col("text_hash")).agg(
        F.max("repeats").alias("repeats"), F.max("size").alias("size"))
    own = lambda name: F.col(f"d.`{name}`")
    joined = docs.alias("d").join(
        repeats.alias("m"), own(id_col).eqNullSafe(F.col("m.id")) & own(source).eqNullSafe(F.col("m.source"))
        & (F.xxhash64(own(text_col)) == F.col("m.text_hash")))
    times = F.when(F.col("m.size") > 0, F.col("m.repeats")).otherwise(1)
    # Told apart by place, columns of any name can stand beside the repeats.
    repeated = joined.select(F.explode(F.array_repeat(F.struct(*[own(c).alias(c) for c in docs.columns]), times)).alias("row"))
    return repeated.select("row.*")
