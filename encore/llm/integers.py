"""Vectors as integers, and exact matrix products of integers through floating-point BLAS."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_vector(column: str) -> Column:
    """Whether a row has a vector with components, and all of them are finite numbers."""
    return F.coalesce((F.size(column) > 0) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))


def scaled_floors(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` for every component, one row for each vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    if len(sizes) and (sizes != sizes[0]).any():
        raise ValueError(f"vectors have {sizes.min()} to {sizes.max()} components; all must have the same number")
    floors = np.floor(scale * values)
    if len(floors) and np.abs(floors).max() >= 2 ** 53:
        raise ValueError("components are too large to be compared exactly")
    return floors.astype(np.int64).reshape(len(vectors), -1 if len(floors) else 0)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integers, exactly.

    Both are split into limbs so short that no sum of limb products reaches 2 ** 53,
    up to which doubles hold every integer.  The limbs' products are recombined as
    64-bit integers; a result that might not fit those raises an error.
    """
    inner = max(1, a.shape[1])
    sizes = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if inner * sizes[0] * sizes[1] >= 2 ** 63:
        raise OverflowError("the product does not fit 64 bits")
    bits = (53 - inner.bit_length()) // 2
    out = np.zeros((a.shape[0], b.shape[1]), dtype=np.int64)
    for i in range(0, max(1, sizes[0].bit_length()), bits):
        for j in range(0, max(1, sizes[1].bit_length()), bits):
            out += (_limb(a, i, bits) @ _limb(b, j, bits)).astype(np.int64) << (i + j)
    return out


def _limb(x: np.ndarray, at: int, bits: int) -> np.ndarray:
    """``bits`` bits of the absolute values from bit ``at`` on, with the numbers' signs."""
    return (np.sign(x) * ((np.abs(x) >> at) & ((1 << bits) - 1))).astype(np.float64)
