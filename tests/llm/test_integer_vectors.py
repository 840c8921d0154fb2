"""Vector codes and whitening against plain integer arithmetic.  All vectors are made up for the tests."""

from collections import defaultdict

import numpy as np
import pytest

from encore.llm.integers import exact_product
from encore.llm.vector_codes import encode_vectors, fit_codebooks
from encore.llm.whitening import characteristic_polynomial, fit_whitening, identity_error, largest_roots, roots_above, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n long"


@pytest.fixture(scope="module")
def rows():
    """Ties, repeated rows and ids, nulls in every column, and vectors that can't be used."""
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(150, 16)) * np.linspace(0.1, 0.6, 16)).astype(np.float32)
    out = [(i, v.tolist(), None if i % 9 == 0 else i % 4, "x", 1) for i, v in enumerate(vectors)]
    out += [out[2], out[2], (5, vectors[7].tolist(), 1, None, None), (None, vectors[8].tolist(), None, "x", 1)]
    bad = [None, [], [None] + [0.5] * 15, [float("nan")] * 16, [float("inf")] + [0.0] * 15]
    return out + [(-1 - i, v, 1, "x", 1) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for size in (10, 2 ** 20, 2 ** 29):
        a, b = rng.integers(-size, size, (7, 9)), rng.integers(-size, size, (9, 5))
        assert (exact_product(a, b) == a.astype(object) @ b.astype(object)).all()
    with pytest.raises(OverflowError):
        exact_product(np.full((1, 2), 2 ** 31), np.full((2, 1), 2 ** 31))


def test_codes_equal_plain_integer_arithmetic(table, rows):
    kept = sorted(usable(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    floors = [[int(np.floor(4096 * float(x))) for x in r[1]] for r in kept]
    parts = [[f[2 * p: 2 * p + 2] for f in floors] for p in range(8)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [own[:16] for own in parts]
    nearest = lambda part, book: min(range(16), key=lambda e: (distance(part, book[e]), e))
    for _ in range(6):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for part in parts[p]:
                members[nearest(part, book)].append(part)
            books[p] = [[sum(c) // len(c) for c in zip(*members[e])] if members[e] else book[e] for e in range(16)]
    codes = [[nearest(parts[p][i], books[p]) for p in range(8)] for i in range(len(kept))]
    errors = [sum(distance(parts[p][i], books[p][code[p]]) for p in range(8)) for i, code in enumerate(codes)]
    by_label = defaultdict(int)
    for r, error in zip(kept, errors):
        by_label[r[2]] += error
    found = fit_codebooks(table)
    assert found.tolist() == books
    got = [tuple(r) for r in encode_vectors(table, found).collect()]
    wanted = [(r[0], r[2], "".join(f"{e:02x}" for e in code), error, by_label[r[2]]) for r, code, error in zip(kept, codes, errors)]
    assert sorted(got, key=str) == sorted(wanted, key=str)


def test_characteristic_polynomial_and_roots(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-1000, 1000, (9, 7)).astype(object)
    for matrix in (x.T @ x, np.diag([5, 5, 3, 0, 0]).astype(object), np.array([[7]], dtype=object)):
        polynomial = characteristic_polynomial(spark, matrix)
        plain = np.poly(matrix.astype(float))[::-1]
        assert np.allclose(np.array(polynomial, dtype=float), plain, rtol=1e-9, atol=1e-6 * abs(plain).max())
        roots = np.sort(np.linalg.eigvalsh(matrix.astype(float)))[::-1]
        found = largest_roots(polynomial, 4, int(np.trace(matrix)) + 1, 20)
        assert np.allclose([r / 2 ** 20 for r in found], [r for r in roots if r > 1e-6][:4], rtol=1e-9)
    assert roots_above([6, -5, 1], 2) == 1 and roots_above([6, -5, 1], 0) == 2


def test_whitened_components(table, rows):
    kept = usable(rows)
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in r[1]] for r in kept], dtype=object)
    n, total = len(x), x.sum(axis=0)
    model = fit_whitening(table)
    assert model.n == n and identity_error(table, model) < 1e-9
    covariance = np.cov(x.astype(float).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    assert np.allclose(model.explained, values / np.trace(covariance), rtol=1e-9)
    directions = directions * np.sign((directions * model.directions).sum(axis=0))
    assert np.allclose(model.directions, directions, atol=1e-9)
    wanted = (x - total / n).astype(float) @ directions / np.sqrt(values)
    deviations = ((n * x - total) ** 2).sum(axis=1)
    got = whiten(table, model).collect()
    assert len(got) == 8 * n
    plain = sorted((str(r[0]), c + 1, int(d), round(w[c], 6)) for r, d, w in zip(kept, deviations, wanted) for c in range(8))
    assert plain == sorted((str(r.vec_id), r.component, int(r.deviation), round(r.whitened, 6)) for r in got)


def test_equal_variances_and_tables_without_variance(spark):
    cross = [(i, [float(s * (i == j)) for j in range(8)], 1, "", 1) for i in range(8) for s in (1, -1)]
    table = spark.createDataFrame(cross, SCHEMA)
    model = fit_whitening(table)
    assert np.allclose(model.explained, 1 / 8) and identity_error(table, model) < 1e-9
    same = spark.createDataFrame(cross[:1] * 3, SCHEMA)
    assert whiten(same, fit_whitening(same)).collect() == []
    assert {r.error for r in encode_vectors(same, fit_codebooks(same)).collect()} == {0}
    empty = spark.createDataFrame([], SCHEMA)
    assert whiten(empty, fit_whitening(empty)).collect() == []
    assert encode_vectors(empty, fit_codebooks(empty)).collect() == []
