"""Whitening against numpy's eigenvectors and exact Python sums."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from clickfold.llm.whitening import characteristic_polynomial, largest_roots, polynomial_modulo, whiten

EXTRA = "id int, component string, n double, x int"


def table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "a", 0.5, 2) for i, v in rows], f"vec_id long, vector array<long>, {EXTRA}")


def vectors(seed, count, length, far=100_000):
    pick = random.Random(seed)
    return [[far + round(pick.gauss(0, 20 + 15 * d)) + (k % 7) * 9 * d for d in range(length)] for k in range(count)]


def test_polynomial_of_small_matrix(spark):
    scatter = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # eigenvalues 1, 3 and 3
    assert characteristic_polynomial(spark, scatter) == [-9, 15, -7, 1]
    assert polynomial_modulo(scatter.astype(np.int64), 1009).tolist() == [-9 % 1009, 15, -7 % 1009, 1]
    assert [round(root / 2 ** 120, 20) for root in largest_roots([-9, 15, -7, 1], 8)] == [3, 3, 1]
    assert largest_roots([0, 0, -5, 1], 2) == [5 << 120]


def test_equals_numpy(spark):
    rows = list(enumerate(vectors(1, 400, 11)))
    found = whiten(table(spark, rows)).collect()
    x = np.array([v for _, v in rows], float)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 400 * 8 and {r.n for r in found} == {400}
    for component in range(1, 9):
        own = sorted((r.vec_id, r.whitened, r.explained) for r in found if r.component == component)
        got, expected = np.array([w for _, w, _ in own]), centred @ axes[:, component - 1] / math.sqrt(values[component - 1])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
        assert own[0][2] == pytest.approx(values[component - 1] / values.sum(), rel=1e-12)
    assert max(r.identity_error for r in found) < 1e-12
    means = [Fraction(sum(v[d] for _, v in rows), 400) for d in range(11)]
    exact = {i: sum((400 * (v[d] - means[d])) ** 2 for d in range(11)) for i, v in rows}
    assert {r.vec_id: int(r.deviation) for r in found} == exact


def test_equal_variances_and_large_numbers(spark):
    """Two directions of equal variance still give components at right angles; numbers beyond 2**53 stay exact."""
    big = 10 ** 15
    rows = list(enumerate([[big, 0, 5], [-big, 0, 5], [0, big, 5], [0, -big, 5]]))
    found = whiten(table(spark, rows)).collect()
    assert {r.component for r in found} == {1, 2} and max(r.identity_error for r in found) < 1e-12
    assert {int(r.deviation) for r in found} == {16 * big ** 2}


def test_odd_rows(spark):
    rows = list(enumerate(vectors(2, 30, 3)))
    odd = [(None, rows[0][1]), (5, rows[5][1]), (90, None), (91, []), (92, [1, None, 2]), (93, [1, 2])]
    found = whiten(table(spark, rows + odd)).collect()
    assert len(found) == 32 * 3 and {r.n for r in found} == {32} and {r.vec_id for r in found} == {None, *range(30)}
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1, 2]), (2, [1, 2])])).count() == 0
    assert whiten(table(spark, [(1, [1, 2])])).columns == whiten(table(spark, rows)).columns
