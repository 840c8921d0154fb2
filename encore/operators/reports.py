"""Reports with a fixed list of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_all_groups(report: DataFrame, **groups: tuple[str, ...]) -> DataFrame:
    """``report`` with a row for every combination of the named columns' values.

    A group that had no rows to count comes out with zeros.
    """
    names = report.sparkSession.range(1).select()
    for column, values in groups.items():
        names = names.select("*", F.explode(F.array(*map(F.lit, values))).alias(column))
    joined = names.join(report.withColumn("_found", F.lit(True)), list(groups), "left")
    return joined.select(*[
        F.col(c) if c in groups else F.when(F.col("_found"), F.col(c)).otherwise(F.lit(0)).alias(c)
        for c in report.columns])
