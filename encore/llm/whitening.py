"""Whitening vectors: principal components from an exact characteristic polynomial.

Components become integers, so the sums of their products, n times the sums less the
product of the totals, are an exact integer *scatter* matrix, n squared times the
covariance.  Spark sums it up and computes its characteristic polynomial modulo many
primes, one at a time in a task; Chinese remaindering joins the coefficients.  Since
a scatter matrix has real roots only, counting sign changes isolates them to any
precision.  Each root's null space is found by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import islice
from math import prod, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.integers import exact_product, finite_vector, scaled_floors

#: Bits of a root below the sum of all roots that are found.
PRECISION = 80


def _total_products(usable: DataFrame, scale: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of rows, their sum and the sum of their products with themselves, exactly."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            x = scaled_floors(batch.column("vector"), scale)
            x = np.hstack([np.ones((len(x), 1), np.int64), x])
            total = total + exact_product(x.T, x).astype(object)
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))})

    found = (usable.select("vector").mapInArrow(products, "i long, j long, total decimal(38,0)")
             .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    size = max((r["i"] for r in found), default=0) + 1
    total = np.zeros((size, size), dtype=object)
    for i, j, value in found:
        total[i, j] = total[j, i] = int(value)
    return total[0, 0], total[0, 1:], total[1:, 1:]


def characteristic_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo a prime below 2 ** 31, from the constant on."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(n - 2):
        # Similar row and column steps clear the column below the subdiagonal.
        below = np.flatnonzero(h[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    # The polynomials of the leading blocks follow from each other.
    minors = np.zeros((n + 1, n + 1), dtype=np.int64)
    minors[0, 0] = 1
    for k in range(1, n + 1):
        minors[k, 1:] = minors[k - 1, :-1]
        weights, chain = np.zeros(k, dtype=np.int64), 1
        for i in range(k - 1, -1, -1):
            weights[i] = int(h[i, k - 1]) * chain % p
            chain = chain * int(h[i, i - 1]) % p
        minors[k] = (minors[k] - (weights[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[n]


def _is_prime(n: int) -> bool:
    """Whether an odd number below 3.2 billion is prime; there, these four bases expose all others."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        powers = [pow(base, (n - 1) >> i, n) for i in range(1, twos + 1)]
        if powers[-1] != 1 and n - 1 not in powers:
            return False
    return True


def _primes(bits: int) -> list[int]:
    """The largest primes below 2 ** 31 whose product has more than ``bits`` bits."""
    odd = range(2 ** 31 - 1, 2 ** 30, -2)
    return list(islice(filter(_is_prime, odd), bits // 30 + 1))


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, from the constant on, for a positive semidefinite integer matrix."""
    n, trace = len(matrix), int(np.trace(matrix))
    # A coefficient is at most binomial(n, k) * (trace / n) ** k; one more bit is for its sign.
    primes = _primes(n * (max(2, trace // n + 1).bit_length() + 1) + 1)
    content = spark.sparkContext.broadcast(matrix)

    def images(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = batch.column("p").to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("p"), pa.array(
                [characteristic_modulo(content.value, x).tolist() for x in p], pa.list_(pa.int64()))], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks)
            .mapInArrow(images, "p long, c array<long>").collect())
    modulus = prod(primes)
    shares = [(modulus // p) * pow(modulus // p, -1, p) for p, _ in rows]
    joined = [sum(share * c[k] for share, (_, c) in zip(shares, rows)) % modulus for k in range(n + 1)]
    return [c - modulus if 2 * c > modulus else c for c in joined]


def roots_above(polynomial: list[int], at: int) -> int:
    """How many roots are greater than ``at``, for a polynomial with real roots only."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int, shift: int) -> list[int]:
    """The ``count`` largest positive roots with multiplicity, times ``2 ** shift`` and rounded up.

    All roots are real and at most ``bound``; there may be fewer positive ones.
    """
    top = len(polynomial) - 1
    fine = [c << shift * (top - k) for k, c in enumerate(polynomial)]
    known = {0: roots_above(fine, 0), bound << shift: 0}
    found = []
    for nth in range(1, min(count, known[0]) + 1):
        low = max(x for x, n in known.items() if n >= nth)
        high = min(x for x, n in known.items() if n < nth)
        while high - low > 1:
            middle = (low + high) // 2
            known[middle] = roots_above(fine, middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        found.append(high)
    return found


def null_vectors(matrix: np.ndarray, roots: list[float]) -> np.ndarray:
    """Unit vectors, one in a column for each root, that ``matrix`` multiplies by it; equal roots get orthogonal ones."""
    found = np.zeros((len(matrix), 0))
    start = np.random.default_rng(0).normal(size=(len(matrix), len(roots)))
    for root, vector in zip(roots, start.T):
        # Just beside the root, the system can be solved.
        shifted = matrix - (root * (1 + 1e-15)) * np.eye(len(matrix))
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            vector /= np.linalg.norm(vector)
            for _ in range(2):
                vector -= found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return found


@dataclass(frozen=True)
class Whitening:
    """Maps integer vectors to uncorrelated components of unit variance.

    ``n`` rows were fitted on, with the sums ``total``.  The columns of ``directions``
    are unit vectors, by falling variance; ``deviations`` are the components' standard
    deviations and ``explained`` their shares of all variance.
    """

    scale: int
    n: int
    total: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: pa.ListArray) -> np.ndarray:
        """``n`` times each vector less the total, as exact integers."""
        x = scaled_floors(vectors, self.scale)
        largest = max(self.n * int(np.abs(x).max(initial=0)), *map(abs, self.total))
        kind = np.int64 if largest < 2 ** 62 else object
        return self.n * x.astype(kind) - self.total.astype(kind)

    def components(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(np.float64) @ self.directions / self.deviations


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 8, scale: int = 1024) -> Whitening:
    """Fit on all rows whose vector is there and finite; components are taken as ``floor(scale * x)``.

    Directions without variance are left out, so a table of equal vectors, or none, has
    no components.
    """
    usable = vectors.select(F.col(vector_col).alias("vector")).where(finite_vector("vector"))
    n, total, products = _total_products(usable, scale)
    scatter = n * products - np.outer(total, total)
    trace = int(np.trace(scatter)) if len(scatter) else 0
    roots, vectors_ = [], np.zeros((len(scatter), 0))
    shift = max(0, PRECISION - trace.bit_length())
    if trace:
        polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
        roots = largest_roots(polynomial, components, trace + 1, shift)
        vectors_ = null_vectors((scatter / trace).astype(np.float64), [r / (trace << shift) for r in roots])
    return Whitening(scale, n, total, vectors_, np.array([sqrt(r / (n * n << shift)) for r in roots]),
                     np.array([r / (trace << shift) for r in roots]))


def identity_error(vectors: DataFrame, model: Whitening, vector_col: str = "embedding") -> float:
    """The largest difference between the covariance of all rows' components and the identity."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.deviations) + 1,) * 2)
        for batch in batches:
            w = model.components(model.centred(batch.column("vector")))
            w = np.column_stack([np.ones(len(w)), w])
            total += w.T @ w
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total.ravel()})

    usable = vectors.select(F.col(vector_col).alias("vector")).where(finite_vector("vector"))
    size = len(model.deviations)
    total = np.zeros((size + 1, size + 1))
    for i, j, value in usable.mapInArrow(products, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        total[i, j] = value
    mean = total[0, 1:] / max(1, model.n)
    return float(np.abs(total[1:, 1:] / max(1, model.n) - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row ``(id, component, deviation, whitened, explained)`` for each usable row and component.

    ``deviation`` is the squared distance from the mean times ``n`` squared, an exact
    integer.  Vectors that are null or hold null or non-finite components are left
    out; repeated rows and rows without an id are kept.
    """
    count = len(model.deviations)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = model.centred(batch.column("vector"))
            small = count and int(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2 ** 63
            squares = ((centred if small else centred.astype(object)) ** 2).sum(axis=1)
            rows = np.repeat(np.arange(len(centred)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1), len(centred)), pa.int32()),
                 pa.array(map(Decimal, squares.tolist()), pa.decimal128(38, 0)).take(pa.array(rows)),
                 pa.array(model.components(centred).ravel()), pa.array(np.tile(model.explained, len(centred)))],
                ["id", "component", "deviation", "whitened", "explained"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return rows.where(finite_vector("vector")).mapInArrow(
        project, f"id {dict(rows.dtypes)['id']}, component int, deviation decimal(38,0), whitened double, explained double"
    ).withColumnRenamed("id", id_col)
