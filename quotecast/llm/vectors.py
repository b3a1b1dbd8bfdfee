"""Embedding tables as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and holds neither nulls nor NaN nor infinities."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", finite))


def equally_long(vectors: DataFrame, parts: int = 1) -> tuple[DataFrame, int]:
    """Finite vectors as long as the one with the smallest id, among those that
    ``parts`` divides, and their length; it is 0 if there are none."""
    usable = finite_vectors(vectors).where((F.size("embedding") > 0) & (F.size("embedding") % parts == 0))
    first = usable.select("vec_id", F.size("embedding").alias("length")).orderBy(
        F.col("vec_id").asc_nulls_last(), "length").first()
    length = first.length if first else 0
    return usable.where(F.size("embedding") == length), length


def scaled_matrix(column: pa.ListArray, scale: int, bits: int = 26) -> np.ndarray:
    """``floor(scale * component)`` of a column of equally long vectors, one row each.

    Values of more than ``bits`` bits, which no embedding has, are refused, as sums of
    their products would not fit 64 bits.
    """
    flat = np.asarray(column.flatten(), dtype=np.float64)
    scaled = np.floor(flat * scale)
    if scaled.size and np.abs(scaled).max() >= 1 << bits:
        raise OverflowError(f"components have to be below {(1 << bits) // scale}")
    return scaled.astype(np.int64).reshape(len(column), -1)
