"""Confidence intervals of means by a Poisson bootstrap.

Drawing n rows with replacement gives each row a count that is close to a
Poisson number of mean 1, and independent of all others.  So every task draws
the counts of its own rows and returns one sum per draw, and the data is read once
for all draws.  Equal rows are counted first: c copies share a number of mean c.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
#: Rows whose counts are drawn together: a matrix of this many rows by the number of draws.
ROWS_AT_ONCE = 1000


def mean_intervals(values: DataFrame, columns: list[str], level: float = 0.95, draws: int = DRAWS,
                   seed: int = 125) -> DataFrame:
    """``(name, rows, value, low, high)`` for each of ``columns``, which hold numbers and no nulls.

    ``value`` is the mean, and ``low`` and ``high`` enclose the middle ``level`` of the means
    of as many rows drawn with replacement.  Without rows all three are null.  ``values``
    is read twice, so it should be cheap to read.
    """
    sums = [f"sum{i}" for i in range(len(columns))]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        totals = np.zeros((draws, len(columns) + 1))
        for batch in batches:
            copies, rows = batch["copies"].to_numpy(), batch[columns].to_numpy(float)
            rows = np.column_stack([np.ones(len(rows)), rows])
            for start in range(0, len(rows), ROWS_AT_ONCE):
                part = slice(start, start + ROWS_AT_ONCE)
                totals += random.poisson(copies[part], (draws, len(copies[part]))) @ rows[part]
        yield pd.DataFrame(totals, columns=["drawn", *sums]).rename_axis("draw").reset_index()

    schema = ", ".join(["draw long", "drawn double", *[f"{c} double" for c in sums]])
    means = (values.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).mapInPandas(draw, schema)
             .groupBy("draw").agg(*[F.sum(c).alias(c) for c in ["drawn", *sums]]).where("drawn > 0"))
    tails = F.array(F.lit((1 - level) / 2), F.lit((1 + level) / 2))
    bounds = means.agg(*[F.percentile(F.col(s) / F.col("drawn"), tails).alias(c) for s, c in zip(sums, columns)])
    exact = values.agg(F.count(F.lit(1)).alias("rows"), *[F.avg(c).alias(c) for c in columns])
    return exact.unpivot("rows", columns, "name", "value").join(
        bounds.unpivot([], columns, "name", "bounds"), "name").select(
        "name", "rows", "value", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))
