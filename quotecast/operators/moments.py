"""Moments of rows that can be added to and taken from each other.

Moments are a struct of the number of rows, their means and, for every two values,
the sum of products of their distances from the means.  Both operations work around
the means, so values far from zero lose no digits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

TYPE = "struct<n:double,means:array<double>,spreads:array<double>>"


def _moments(n: Column, means: Column, spreads: Column) -> Column:
    return F.struct(n.alias("n"), means.alias("means"), spreads.alias("spreads"))


def _products(values: Column) -> Column:
    return F.flatten(F.transform(values, lambda one: F.transform(values, lambda other: one * other)))


def no_moments(width: int) -> Column:
    """Moments of no rows of ``width`` values."""
    return _moments(F.lit(0.0), F.array_repeat(F.lit(0.0), width), F.array_repeat(F.lit(0.0), width * width))


def merge(one: Column, other: Column) -> Column:
    """Moments of the rows of both."""
    n = one["n"] + other["n"]
    apart = F.zip_with(other["means"], one["means"], lambda theirs, ours: theirs - ours)
    part = F.coalesce(F.try_divide(other["n"], n), F.lit(0.0))
    return _moments(
        n, F.zip_with(one["means"], apart, lambda mean, more: mean + more * part),
        reduce(lambda left, right: F.zip_with(left, right, lambda a, b: a + b), [
            one["spreads"], other["spreads"], F.transform(_products(apart), lambda more: more * part * one["n"])]))


def subtract(whole: Column, part: Column) -> Column:
    """Moments of the rows of ``whole`` that aren't among those of ``part``."""
    n = whole["n"] - part["n"]
    ratio = F.coalesce(F.try_divide(part["n"], n), F.lit(0.0))
    means = F.zip_with(whole["means"], part["means"], lambda mean, gone: mean + (mean - gone) * ratio)
    # Distance of the two parts' means, from that of one part to the whole.
    apart = F.zip_with(whole["means"], part["means"], lambda mean, gone: (mean - gone) * (1 + ratio))
    lost = F.transform(_products(apart), lambda more: more * n * F.try_divide(part["n"], whole["n"]))
    left = reduce(lambda one, other: F.zip_with(one, other, lambda a, b: a - b), [whole["spreads"], part["spreads"], lost])
    return F.when(part["n"] == 0, whole).otherwise(_moments(n, means, left))


def moments_of(rows: Column, width: int) -> Column:
    """Moments of an array of rows, each an array of ``width`` values."""
    spreads = F.array_repeat(F.lit(0.0), width * width)
    return F.aggregate(rows, no_moments(width).cast(TYPE),
                       lambda total, row: merge(total, _moments(F.lit(1.0), row, spreads)).cast(TYPE))
