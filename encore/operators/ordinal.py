"""Dense ordinals over a total order, computed without a single-task window.

An unpartitioned ``row_number()`` funnels every row through one task.  Here the
rows are range-partitioned on the order, numbered inside each partition, and
shifted by the sizes of the partitions before them.  The numbered rows are
checkpointed before the partition sizes are read, so the sampled range bounds
cannot change between the two steps, even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.session import reliable_checkpoint

INT32_MAX = 2**31 - 1
_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def dense_ordinal(df: DataFrame, order: list[Column], name: str, start: int = 0,
                  num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Number the rows of ``df`` ``start, start + 1, ...`` in ``order``.

    ``order`` must be a total order (it ends with a unique key), so the result
    is deterministic.  Returns the numbered frame (``df``'s columns plus
    ``name`` as bigint) and the number of rows.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    numbered = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .select(*cols, F.spark_partition_id().alias("_part"),
                        F.monotonically_increasing_id().alias("_mid")))
    numbered = reliable_checkpoint(numbered)
    # One small row per partition: a bounded collect.
    sizes = sorted((r["_part"], r["n"]) for r in
                   numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start
    for part, n in sizes:
        offsets.append((part, running))
        running += n
    total = running - start
    offset_schema = T.StructType([T.StructField("_part", T.IntegerType(), False),
                                  T.StructField("_offset", T.LongType(), False)])
    offset_df = spark.createDataFrame(offsets, offset_schema)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    out = (numbered.join(F.broadcast(offset_df), "_part")
           .select(*cols, (F.col("_offset") + local).alias(name)))
    return out, total


def ordinal_within_groups(df: DataFrame, groups: list[str], order: list[Column], name: str,
                          start: int = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` within each group, in ``order``.

    ``groups + order`` must be a total order.  The numbering is one global
    range-partitioned ordinal, so a group holding a large share of the rows is
    spread over many tasks instead of one window partition; each row is then
    shifted by its group's first ordinal.
    """
    from encore.operators.joins import hot_keys, lookup_join

    numbered, _ = dense_ordinal(df, [F.col(g).asc() for g in groups] + list(order), "_g_ord")
    starts = numbered.groupBy(*groups).agg(F.min("_g_ord").alias("_g_start"),
                                           F.count(F.lit(1)).alias("_g_rows"))
    joined = lookup_join(numbered, starts.select(*groups, "_g_start"), groups, "inner",
                         hot=hot_keys(starts, groups, "_g_rows"))
    return joined.select(*df.columns,
                         (F.col("_g_ord") - F.col("_g_start") + start).alias(name))
