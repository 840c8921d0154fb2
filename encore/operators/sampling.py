"""Row sampling and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_share(cols: list[str], salt: str) -> Column:
    """A number in ``[0, 1)`` from an md5 hash of the columns and a salt.

    Unlike ``DataFrame.sample`` it does not depend on how the data is
    partitioned, and any SQL engine with md5 can reproduce it.
    """
    digest = F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in cols], F.lit(salt)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2.0 ** 32)


def sample_interactions(df: DataFrame, fraction: float = 0.1, seed: int = 125,
                        method: str = "bernoulli", cols: list[str] | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    ``bernoulli`` uses Spark's seeded sampler: every row, repeats included, is
    an independent draw, and the choice is repeatable for the same input
    files and partitioning.  ``hash`` keeps rows whose salted hash, as a share
    of its range, is below ``fraction``; identical rows share a fate.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    if method == "bernoulli":
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    if method == "hash":
        cols = cols or df.columns
        return df.where(hash_share(cols, f"sample{seed}") < F.lit(float(fraction)))
    raise ValueError(f"unknown sampling method {method!r}")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending by default)."""
    order = order_by or df.columns
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
