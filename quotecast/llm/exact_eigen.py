"""Largest eigenvalues and eigenvectors of a symmetric integer matrix, exact up to
the last step.

The characteristic polynomial is worked out modulo many primes, each by reducing the
matrix to Hessenberg form, and put together by the Chinese remainder theorem.  As all
its roots are real, the sign changes of the polynomial moved by ``a`` tell exactly how
many roots lie above ``a``; halving intervals separates the roots and refines them to
any precision.  Eigenvectors come from inverse iteration in long decimals.  Work for
different primes and roots runs in different Spark tasks.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from fractions import Fraction
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Roots are exact to this many bits below the sum of all roots.
ROOT_BITS = 160
DIGITS = 80


def primes_below_2_31() -> Iterator[int]:
    """Primes from the largest of 31 bits downwards."""
    for number in range((1 << 31) - 1, 1 << 30, -2):
        odd = number - 1
        twos = (odd & -odd).bit_length() - 1
        # These three bases tell all numbers of this size.
        for base in (2, 7, 61):
            power = pow(base, odd >> twos, number)
            if power != 1 and all(pow(power, 1 << step, number) != odd for step in range(twos)):
                break
        else:
            yield number


def characteristic_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo each prime, lowest power first."""
    size, by = len(matrix), primes[:, None]
    cube = primes[:, None, None]
    h = np.stack([(matrix % int(prime)).astype(np.int64) for prime in primes])
    each = np.arange(len(primes))
    for at in range(1, size - 1):
        # Bring a row with something left of the diagonal here, and clear those below it.
        pivot = at + (h[:, at:, at - 1] != 0).argmax(axis=1)
        h[each, pivot], h[:, at] = h[:, at].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, at] = h[:, :, at].copy(), h[each, :, pivot]
        factors = h[:, at + 1:, at - 1] * _inverse(h[:, at, at - 1], primes)[:, None] % by
        h[:, at + 1:] = (h[:, at + 1:] - factors[:, :, None] * h[:, None, at] % cube) % cube
        h[:, :, at] = (h[:, :, at] + (h[:, :, at + 1:] * factors[:, None] % cube).sum(axis=2)) % by
    # Polynomials of the leading blocks, each from those before it.
    blocks = np.zeros((len(primes), size + 1, size + 1), np.int64)
    blocks[:, 0, 0] = 1
    below = np.ones((len(primes), size), np.int64)
    for at in range(size):
        if at:
            below[:, :at] = below[:, :at] * h[:, at, at - 1, None] % by
        weights = h[:, :at + 1, at] * below[:, :at + 1] % by
        less = (weights[:, :, None] * blocks[:, :at + 1] % cube).sum(axis=1)
        blocks[:, at + 1, 1:] = blocks[:, at, :-1]
        blocks[:, at + 1] = (blocks[:, at + 1] - less) % by
    return blocks[:, size]


def _inverse(numbers: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverses modulo primes; that of 0 is 0."""
    return np.array([pow(number, prime - 2, prime) for number, prime in zip(numbers.tolist(), primes.tolist())])


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(xI - matrix), lowest power first, for a matrix of
    Python integers without negative eigenvalues."""
    size, mean = len(matrix), int(np.trace(matrix)) // len(matrix) + 1
    # Sums of products of roots are largest when all roots are equal.
    bound = 2 * max(math.comb(size, many) * mean ** many for many in range(size + 1)) + 1
    primes, product = [], 1
    for prime in primes_below_2_31():
        if product > bound:
            break
        primes.append(prime)
        product *= prime

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_pylist()
            # A few primes at a time keep the copies of the matrix small.
            for start in range(0, len(numbers), 16):
                chosen = [primes[number] for number in numbers[start:start + 16]]
                found = characteristic_residues(matrix, np.array(chosen)).tolist()
                yield pa.RecordBatch.from_arrays([pa.array(chosen), pa.array(found, pa.list_(pa.int64()))],
                                                 names=["prime", "coefficients"])

    coefficients = [0] * (size + 1)
    for row in spark.range(len(primes)).mapInArrow(residues, "prime long, coefficients array<long>").collect():
        others = product // row.prime
        share = others * pow(others, -1, row.prime)
        coefficients = [total + share * value for total, value in zip(coefficients, row.coefficients)]
    return [(total + product // 2) % product - product // 2 for total in coefficients]


def largest_roots(polynomial: list[int], many: int) -> list[Fraction]:
    """The largest roots, repeated ones repeatedly, of a polynomial that has only real
    roots and no negative ones.  Zero is exact."""
    degree, total = len(polynomial) - 1, -polynomial[-2]
    # In units of 2**-shift whole numbers are precise enough.
    shift = max(0, ROOT_BITS - total.bit_length())
    scaled = [value << shift * (degree - power) for power, value in enumerate(polynomial)][::-1]

    @cache
    def above(point: int) -> int:
        """Roots above a point: sign changes of the polynomial moved there."""
        left, moved = scaled, []
        while left:
            *left, rest = accumulate(left, lambda value, more: value * point + more)
            moved.append(rest)
        signs = [value > 0 for value in moved if value]
        return sum(one != other for one, other in pairwise(signs))

    def sign(point: int) -> int:
        value = 0
        for more in scaled:
            value = value * point + more
        return (value > 0) - (value < 0)

    roots = []
    for number in range(min(many, degree)):
        low, high = 0, (total << shift) + 1
        if above(low) <= number:
            roots.append(Fraction(0))
            continue
        while high - low > 1 and above(low) - above(high) > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > number else (low, middle)
        # A root alone in its interval shows by the sign on either side.
        at_high = sign(high)
        while high - low > 1 and at_high:
            middle = (low + high) // 2
            found = sign(middle)
            if found in (0, at_high):
                high, at_high = middle, found
            else:
                low = middle
        roots.append(Fraction(high, 1 << shift))
    return roots


def null_vector(matrix: np.ndarray, root: Fraction, seed: int) -> np.ndarray:
    """A unit vector that ``matrix - root * I`` maps to almost nothing."""
    with decimal.localcontext(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN):
        exact = np.frompyfunc(lambda value: decimal.Decimal(int(value)), 1, 1)
        left = exact(matrix)
        size = len(left)
        left[np.diag_indices(size)] -= decimal.Decimal(root.numerator) / root.denominator
        least = max(abs(left).max(), decimal.Decimal(1)).scaleb(-DIGITS)
        order = np.arange(size)
        for at in range(size):
            pivot = at + int(abs(left[at:, at]).argmax())
            left[[at, pivot]], order[[at, pivot]] = left[[pivot, at]], order[[pivot, at]]
            if abs(left[at, at]) < least:
                left[at, at] = least
            left[at + 1:, at] /= left[at, at]
            left[at + 1:, at + 1:] -= np.multiply.outer(left[at + 1:, at], left[at, at + 1:])
        vector = exact(np.random.default_rng(seed).integers(1, 1 << 30, size))
        for _ in range(4):
            vector = vector[order]
            for at in range(size):
                vector[at] -= (left[at, :at] * vector[:at]).sum()
            for at in reversed(range(size)):
                vector[at] = (vector[at] - (left[at, at + 1:] * vector[at + 1:]).sum()) / left[at, at]
            vector = vector / (vector * vector).sum().sqrt()
        return vector.astype(np.float64)


def largest_eigenpairs(spark: SparkSession, matrix: np.ndarray, many: int) -> tuple[list[Fraction], np.ndarray]:
    """The largest eigenvalues of a matrix of Python integers without negative ones, in
    falling order, and unit eigenvectors, one a row and at right angles to each other."""
    roots = largest_roots(characteristic_polynomial(spark, matrix), many)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_pylist()
            found = [null_vector(matrix, roots[number], number).tolist() for number in numbers]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                                             names=["number", "vector"])

    found = spark.range(len(roots)).mapInArrow(vectors, "number long, vector array<double>").collect()
    basis = np.array([row.vector for row in sorted(found)]).reshape(len(roots), len(matrix))
    # Vectors of one repeated root share a plane, not yet at right angles.
    for at in range(len(basis)):
        for _ in range(2):
            basis[at] -= basis[:at].T @ (basis[:at] @ basis[at])
            basis[at] /= np.linalg.norm(basis[at])
    return roots, basis
