"""Compressing vectors to short codes: one codebook entry for each part of a vector.

Components become integers, so every distance, mean and tie is exact and a rerun
gives the same codebooks on any cluster.  Distances come from matrix products of
integer limbs in floating-point BLAS.  Each round reads the vectors once and sums up
the parts of each entry in its tasks; the driver holds the codebooks alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.integers import exact_product, finite_vector, scaled_floors
from encore.operators.joins import hot_keys, lookup_join
from encore.session import reliable_checkpoint


def nearest_entries(x: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of the rows of ``x``, and its squared distance; ties go to the first.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    codes, distances = [], []
    for part, book in zip(np.split(x, len(codebooks), axis=1), codebooks):
        beyond = (book * book).sum(axis=1) - 2 * exact_product(part, book.T)
        code = beyond.argmin(axis=1)
        codes.append(code)
        distances.append((part * part).sum(axis=1) + beyond[np.arange(len(x)), code])
    return np.stack(codes, axis=1), np.stack(distances, axis=1)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8,
                  entries: int = 16, rounds: int = 6, scale: int = 4096) -> np.ndarray:
    """Codebooks with the axes part, entry and position, fitted on every usable row.

    Components are ``floor(scale * x)``.  A part's codebook begins with that part of the
    ``entries`` vectors of smallest id; equal ids go by their vectors, and rows without
    an id come last.  In each round all parts go to their nearest entries, and each
    entry becomes the floor of its parts' mean; unused entries stay.  With fewer rows
    there are fewer entries, and none without any.  ``vectors`` is read ``rounds + 1`` times.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(finite_vector("vector"))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    start = scaled_floors(first.column("vector").combine_chunks(), scale)
    if start.shape[1] % parts:
        raise ValueError(f"{start.shape[1]} components can't be cut into {parts} equal parts")
    codebooks = start.reshape(len(start), parts, -1).swapaxes(0, 1)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], dtype=np.int64)
        for batch in batches:
            x = scaled_floors(batch.column("vector"), scale)
            codes, _ = nearest_entries(x, codebooks)
            for part, (own, code) in enumerate(zip(np.split(x, parts, axis=1), codes.T)):
                np.add.at(totals[part], code, own)
                counts[part] += np.bincount(code, minlength=codebooks.shape[1])
        part, entry, position = np.indices(totals.shape).reshape(3, -1)
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "position": position,
                                          "total": totals.ravel(), "n": counts[part, entry]})

    for _ in range(rounds):
        found = usable.select("vector").mapInArrow(sums, "part long, entry long, position long, total long, n long")
        means = found.groupBy("part", "entry", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        codebooks = codebooks.copy()
        for part, entry, position, total, n in means.collect():
            codebooks[part, entry, position] = total // n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 4096) -> DataFrame:
    """``(id, label, code, error, label_error)`` for every row with a usable vector.

    ``code`` has two hexadecimal digits for each part, ``error`` is the squared distance
    between a vector and its code's entries, and ``label_error`` its sum over all rows of
    the same label, with missing labels as one.  Vectors that are null or hold null or
    non-finite components are left out; repeated rows are kept.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, distances = nearest_entries(scaled_floors(batch.column("vector"), scale), codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)], pa.string()),
                 pa.array(distances.sum(axis=1))], ["id", "label", "code", "error"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    kinds = dict(rows.dtypes)
    coded = reliable_checkpoint(rows.where(finite_vector("vector")).mapInArrow(
        encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long"))
    same = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("same")
    labels = reliable_checkpoint(coded.groupBy(same).agg(F.sum("error").alias("label_error"), F.count("*").alias("n")))
    return lookup_join(coded.select("*", same), labels.drop("n"), "same", hot=hot_keys(labels, "same", "n")).select(
        F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error", "label_error")
