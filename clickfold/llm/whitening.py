"""Whitening of integer vectors along their principal components, from exact sums.

The scatter matrix of integer vectors is itself an integer matrix. Its
characteristic polynomial is computed modulo many primes (one Spark row each)
and put together by the Chinese remainder theorem, so no rounding enters
before the eigenvalues are cut to ``ROOT_BITS`` binary places. A component is
then the null space of the matrix less its eigenvalue, by inverse iteration
in ``DIGITS`` decimal digits.

Tasks return sums whose number depends on the vectors' length only.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfold.session import ship_library

#: Binary places of the scatter matrix's eigenvalues.
ROOT_BITS = 120
#: Decimal digits used to solve for the components.
DIGITS = 80
#: Rounds of inverse iteration. One is enough for an eigenvalue of its own, equal ones need the others.
ROUNDS = 3

RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def matrix(batch: pa.RecordBatch, column: int, length: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def integer_products(rows: np.ndarray) -> np.ndarray:
    """rows' * rows as Python integers. Floats hold the sums exactly while these stay below 2**53."""
    peak = int(np.abs(rows).max(initial=1)) ** 2
    if peak > 1 << 53:
        exact = rows.astype(object)
        return exact.T @ exact
    total, step = np.zeros((rows.shape[1],) * 2, object), (1 << 53) // peak
    for at in range(0, len(rows), step):
        part = rows[at:at + step].astype(np.float64)
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def summed(source: DataFrame, products: Callable[[pa.RecordBatch], np.ndarray], size: int, value: pa.DataType, value_sql: str) -> np.ndarray:
    """The sum of one symmetric ``size`` x ``size`` matrix a batch over all batches."""
    at = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = products(batch) if total is None else total + products(batch)
        if total is not None:
            values = [Decimal(v) for v in total[at]] if pa.types.is_decimal(value) else total[at]
            yield pa.RecordBatch.from_arrays([pa.array(at[0], pa.int32()), pa.array(at[1], pa.int32()), pa.array(values, value)], names=["i", "j", "value"])

    result = np.zeros((size, size), object if pa.types.is_decimal(value) else np.float64)
    for row in source.mapInArrow(run, f"i int, j int, value {value_sql}").groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        result[row.i, row.j] = result[row.j, row.i] = int(row.value) if pa.types.is_decimal(value) else row.value
    return result


def is_prime(n: int) -> bool:
    """Miller-Rabin test, exact below 3,215,031,751."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x != 1 and all(pow(x, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def primes(bits: float) -> list[int]:
    """Primes below 2**31, largest first, whose product has more than ``bits`` bits."""
    found, candidate = [], (1 << 31) - 1
    while sum(map(math.log2, found)) <= bits + 1:
        if is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def polynomial_modulo(a: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - a) modulo the prime ``p``, constant first.

    Similarity steps clear all below the first subdiagonal. The polynomials of
    the leading blocks of such a matrix follow from one another.
    """
    size = len(a)
    for j in range(size - 2):
        below = np.flatnonzero(a[j + 1:, j])
        if not len(below):
            continue
        pivot = j + 1 + below[0]
        a[[j + 1, pivot]] = a[[pivot, j + 1]]
        a[:, [j + 1, pivot]] = a[:, [pivot, j + 1]]
        factors = a[j + 2:, j] * pow(int(a[j + 1, j]), -1, p) % p
        a[j + 2:] = (a[j + 2:] - factors[:, None] * a[j + 1] % p) % p
        a[:, j + 1] = (a[:, j + 1] + (a[:, j + 2:] * factors % p).sum(axis=1)) % p
    leading, links = np.zeros((size + 1, size + 1), np.int64), np.ones(size, np.int64)
    leading[0, 0] = 1
    for k in range(size):
        if k:
            links[:k] = links[:k] * a[k, k - 1] % p
        weights = a[:k + 1, k] * links[:k + 1] % p
        leading[k + 1] = (np.roll(leading[k], 1) - (weights[:, None] * leading[:k + 1] % p).sum(axis=0)) % p
    return leading[size]


def characteristic_polynomial(spark, scatter: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - scatter), constant first, of a positive semidefinite integer matrix.

    Their signs alternate, and by the means of the eigenvalues the k-th
    symmetric sum is at most binomial(size, k) * (trace / size) ** k.
    """
    size, trace = len(scatter), int(np.trace(scatter))
    largest = max(math.log2(math.comb(size, k)) + k * (math.log2(trace) - math.log2(size)) for k in range(size + 1))
    moduli = primes(largest + 1)
    sent = spark.sparkContext.broadcast(scatter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            found = [polynomial_modulo((sent.value % p).astype(np.int64), p).tolist() for p in own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(found, pa.list_(pa.int64()))], names=["p", "coefficients"])

    tasks = min(len(moduli), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(p,) for p in moduli], "p long").repartition(tasks).mapInArrow(run, "p long, coefficients array<long>").collect()
    product = math.prod(moduli)
    sums = [0] * (size + 1)
    for p, residues in rows:
        unit = product // p * pow(product // p, -1, p)
        for k, residue in enumerate(residues):
            sums[k] += unit * (residue if (size - k) % 2 == 0 else p - residue)
    return [value % product * (-1) ** (size - k) for k, value in enumerate(sums)]


def roots_above(coefficients: list[int], at: int) -> int:
    """How many roots exceed ``at``, by Descartes' rule, which is exact when all roots are real."""
    shifted = list(reversed(coefficients))
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += at * shifted[i - 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int) -> list[int]:
    """The largest positive roots times 2**ROOT_BITS, rounded up, equal ones repeated; all roots must be real.

    Counts of larger roots isolate each root, and the polynomial's sign then narrows it.
    """
    size = len(coefficients) - 1
    scaled = [value << ROOT_BITS * (size - k) for k, value in enumerate(coefficients)]
    top, found = -scaled[size - 1], []  # the sum of all roots
    counts = {0: roots_above(scaled, 0), top: 0}
    for order in range(1, min(count, counts[0]) + 1):
        low = max(at for at, above in counts.items() if above >= order)
        high = min(at for at, above in counts.items() if above < order)
        while high - low > 1:
            middle = (low + high) // 2
            if counts.get(low) == order and counts.get(high) == order - 1:
                value = 0
                for coefficient in reversed(scaled):
                    value = value * middle + coefficient
                counts[middle] = order if value and (value > 0) == (order % 2 == 0) else order - 1
            else:
                counts[middle] = roots_above(scaled, middle)
            low, high = (middle, high) if counts[middle] >= order else (low, middle)
        found.append(high)
    return found


def null_vectors(scatter: np.ndarray, roots: list[int]) -> np.ndarray:
    """A unit eigenvector for each root. Those of equal roots are at right angles."""
    size, found = len(scatter), []
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(v)) for v in row] for row in scatter], object)
        tiny = Decimal(int(np.trace(scatter))).scaleb(-DIGITS)
        for order, root in enumerate(roots):
            left, pivots = exact.copy(), []
            left[np.diag_indices(size)] -= Decimal(root) / (1 << ROOT_BITS)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(left[k:, k])))
                pivots.append(pivot)
                left[[k, pivot]] = left[[pivot, k]]
                left[k, k] = left[k, k] or tiny
                left[k + 1:, k] /= left[k, k]
                left[k + 1:, k + 1:] -= left[k + 1:, k, None] * left[k, k + 1:]
            vector = np.array([Decimal((i + 1) * (order + 2) * 7919 % 101 + 1) for i in range(size)], object)
            for _ in range(ROUNDS):
                for k, pivot in enumerate(pivots):
                    vector[[k, pivot]] = vector[[pivot, k]]
                for k in range(size):
                    vector[k + 1:] -= left[k + 1:, k] * vector[k]
                for k in reversed(range(size)):
                    vector[k] = (vector[k] - left[k, k + 1:] @ vector[k + 1:] if k + 1 < size else vector[k]) / left[k, k]
                vector /= np.abs(vector).max()
                for other in found:
                    vector = vector - (other @ vector) * other
                vector /= (vector @ vector).sqrt()
            found.append(vector)
    return np.array(found, object).astype(np.float64)


def whiten(vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Each vector's values along the leading principal components, scaled to unit variance.

    ``vector_column`` holds arrays of integers. One row comes back per input
    row and component, numbered from 1 by falling variance:

    * n: the number of vectors; deviation: the vector's squared distance from
      the mean times n squared, exact
    * whitened: the vector less the mean, projected and divided by the
      component's standard deviation (divisor n)
    * explained: the component's share of the whole variance
    * identity_error: how far the covariance of all whitened values is from
      the identity, at its worst entry

    Rows with a null or empty vector or a null entry take no part. Neither do
    vectors of another length than most have (of equally frequent lengths the
    shortest counts). Repeated rows count each time, null ids stay.
    Components without variance are left out, so equal vectors, a single one
    or an empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("x")).where(
        F.col("x").isNotNull() & (F.size("x") > 0) & ~F.exists("x", lambda v: v.isNull()))
    result = f"id {rows.schema['id'].dataType.simpleString()}, {RESULT}"
    lengths = rows.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("rows"), F.min("x").alias("some")).orderBy(F.desc("rows"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_column)
    length, origin = lengths.length, np.array(lengths.some, np.int64)
    rows = rows.where(F.size("x") == length)

    # Distances from some vector instead of zero keep the products small. A column of ones adds sums and count.
    with_ones = lambda batch: np.hstack([matrix(batch, 1, length) - origin, np.ones((batch.num_rows, 1), np.int64)])
    sums = summed(rows, lambda batch: integer_products(with_ones(batch)), length + 1, pa.decimal128(38, 0), "decimal(38,0)")
    n, total = int(sums[-1, -1]), sums[-1, :-1]
    scatter = n * sums[:-1, :-1] - np.outer(total, total)  # n * n times the covariance
    trace = int(np.trace(scatter))
    if not trace:
        return spark.createDataFrame([], result).withColumnRenamed("id", id_column)
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    axes = null_vectors(scatter, roots)
    share = [root / (trace << ROOT_BITS) for root in roots]
    scale = np.array([math.sqrt(root / (n * n << ROOT_BITS)) for root in roots])
    count = len(roots)

    def deviations(batch: pa.RecordBatch) -> np.ndarray:
        """n times the distance from the mean, exact."""
        x = matrix(batch, 1, length) - origin
        fits = n * int(np.abs(x).max(initial=0)) + max(abs(int(t)) for t in total) < 1 << 62
        return n * x - total.astype(np.int64) if fits else n * x.astype(object) - total

    def whitened(distance: np.ndarray) -> np.ndarray:
        return (distance / n).astype(np.float64) @ axes.T / scale

    def value_products(batch: pa.RecordBatch) -> np.ndarray:
        values = np.hstack([whitened(deviations(batch)), np.ones((batch.num_rows, 1))])
        return values.T @ values

    products = summed(rows, value_products, count + 1, pa.float64(), "double")
    means = products[-1, :-1] / n
    error = float(np.abs(products[:-1, :-1] / n - np.outer(means, means) - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance, size = deviations(batch), batch.num_rows
            if not size:
                continue
            if distance.dtype != object and int(np.abs(distance).max()) ** 2 * length >= 1 << 63:
                distance = distance.astype(object)
            squares = (distance * distance).sum(axis=1)
            exact = pa.array([Decimal(v) for v in squares.tolist()], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(size), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)), pa.array(np.full(size * count, n)),
                exact.take(each), pa.array(whitened(distance).ravel()), pa.array(np.tile(share, size)), pa.array(np.full(size * count, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, result).withColumnRenamed("id", id_column)
