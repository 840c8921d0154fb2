"""Id dictionaries: dense integer indexes for string ids, fitted once on train.

Factor models need integer ids.  A dictionary numbers the distinct ids of the
rows it is fitted on from 0, most frequent first (frequency counts rows, not
plays), ties by id in binary order -- the order Spark's ``StringIndexer`` uses
by default.  The same dictionary encodes every split, so one id has one index
everywhere; ids it has never seen are unknown rather than renumbered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.joins import BROADCAST_ROWS, lookup_join, popular_join
from encore.operators.ordinal import INT32_MAX, dense_ordinal

#: Ids of this many most frequent entries are joined map-side when encoding.
HOT_IDS = 10_000


@dataclass(frozen=True)
class Dictionary:
    """A fitted dictionary: ``table`` has (id column, index column int, freq bigint)."""

    table: DataFrame
    id_col: str
    idx_col: str
    size: int

    def hot(self, n: int = HOT_IDS) -> DataFrame:
        """The ``n`` most frequent ids: indexes are ordered by frequency."""
        return self.table.where(F.col(self.idx_col) < n).select(self.id_col)


def fit_dictionary(df: DataFrame, id_col: str, idx_col: str) -> Dictionary:
    """Fit a dictionary on the (non-null) values of ``df[id_col]``.

    Raises if the ids do not fit the 32-bit index range factor models accept.
    """
    freq = (df.where(F.col(id_col).isNotNull()).groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("freq")))
    numbered, size = dense_ordinal(freq, [F.col("freq").desc(), F.col(id_col).asc()], idx_col)
    if size > INT32_MAX + 1:
        raise OverflowError(
            f"{size} distinct {id_col} values exceed the 32-bit index range")
    table = numbered.select(id_col, F.col(idx_col).cast("int").alias(idx_col), "freq")
    return Dictionary(table, id_col, idx_col, size)


def index_users(df: DataFrame) -> Dictionary:
    """Dictionary of ``user_id`` -> ``user_idx``."""
    return fit_dictionary(df, "user_id", "user_idx")


def index_items(df: DataFrame) -> Dictionary:
    """Dictionary of ``track_id`` -> ``track_idx``."""
    return fit_dictionary(df, "track_id", "track_idx")


def apply_dictionary(df: DataFrame, dictionary: Dictionary, unknown: str = "error",
                     popular: bool = False) -> DataFrame:
    """Add ``dictionary.idx_col`` to ``df``, looking ids up in ``dictionary``.

    ``unknown`` decides what happens to an id the dictionary lacks: ``error``
    fails the job, ``drop`` removes the row, ``keep`` leaves a null index.
    ``popular`` says that few ids hold most rows of ``df``, which is cheap to read
    again: then only the rows of rarer ids are shuffled.
    """
    if unknown not in ("error", "drop", "keep"):
        raise ValueError(f"unknown must be error, drop or keep, not {unknown!r}")
    lookup = dictionary.table.select(dictionary.id_col, dictionary.idx_col)
    how = "inner" if unknown == "drop" else "left"
    if popular and dictionary.size > BROADCAST_ROWS:
        out = popular_join(df, lookup, dictionary.id_col, dictionary.hot(BROADCAST_ROWS), how, hot=dictionary.hot())
    else:
        out = lookup_join(df, lookup, dictionary.id_col, how, lookup_rows=dictionary.size,
                          hot=dictionary.hot())
    if unknown == "error":
        idx = F.col(dictionary.idx_col)
        out = out.withColumn(dictionary.idx_col, F.when(idx.isNotNull(), idx).otherwise(
            F.raise_error(F.concat(F.lit(f"{dictionary.id_col} not in the dictionary: "),
                                   F.coalesce(F.col(dictionary.id_col), F.lit("null"))))
        ).cast("int"))
    return out


def encode_interactions(df: DataFrame, users: Dictionary, items: Dictionary,
                        unknown: str = "error", keep_ids: bool = False) -> DataFrame:
    """Encode (user_id, track_id, count) rows as (user_idx, track_idx, count).

    With ``keep_ids`` the string ids are kept beside the indexes.
    """
    out = apply_dictionary(apply_dictionary(df, items, unknown, popular=True), users, unknown)
    cols = ["user_idx", "track_idx", "count"]
    if keep_ids:
        cols = ["user_id", "track_id"] + cols
    extra = [c for c in df.columns if c not in ("user_id", "track_id", "count")]
    return out.select(*extra, *cols)


def decode_items(df: DataFrame, items: Dictionary, idx_col: str = "track_idx") -> DataFrame:
    """Replace track indexes by their original ids (by join, one row per index)."""
    lookup = items.table.select(F.col(items.idx_col).alias(idx_col), items.id_col)
    hot = items.table.where(F.col(items.idx_col) < HOT_IDS).select(
        F.col(items.idx_col).alias(idx_col))
    return lookup_join(df, lookup, idx_col, "inner", lookup_rows=items.size, hot=hot)


def decode_users(df: DataFrame, users: Dictionary, idx_col: str = "user_idx") -> DataFrame:
    """Replace user indexes by their original ids."""
    lookup = users.table.select(F.col(users.idx_col).alias(idx_col), users.id_col)
    return lookup_join(df, lookup, idx_col, "inner", lookup_rows=users.size)


def lookup_items(items: Dictionary, indexes: DataFrame, idx_col: str = "track_idx") -> DataFrame:
    """Original ids of the given track indexes, via a semi-join."""
    return items.table.join(indexes.select(F.col(idx_col).alias(items.idx_col)),
                            items.idx_col, "left_semi").select(items.idx_col, items.id_col)


__all__ = [
    "BROADCAST_ROWS",
    "Dictionary",
    "apply_dictionary",
    "decode_items",
    "decode_users",
    "encode_interactions",
    "fit_dictionary",
    "index_items",
    "index_users",
    "lookup_items",
]
