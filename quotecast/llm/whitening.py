"""Embeddings turned into uncorrelated components of variance one.

Components are scaled to whole numbers, so sums of their products over the whole
table are exact, whatever the table's size and wherever its values lie.  The
eigenvalues of that scatter matrix and its eigenvectors are then found without
rounding errors that would grow with the spread of the values.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from quotecast.llm.corpus import corpus_table
from quotecast.llm.exact_eigen import largest_eigenpairs
from quotecast.llm.vectors import equally_long, finite_vectors, scaled_matrix

COMPONENTS, SCALE = 8, 1024
# Products of this many bits add up to 64 bits over a batch of any usual size.
VALUE_BITS = 20


class Whitening(NamedTuple):
    """What a table of ``n`` vectors taught: sums of their scaled components, variances
    along the components found, the variance in all directions, and unit directions."""

    n: int
    sums: list[int]
    variances: list[float]
    total_variance: float
    directions: np.ndarray
    scale: int


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Learn from all finite vectors of a table (``vec_id``, ``embedding``) that are as
    long as the first by id.  Without any, or without spread, variances are 0."""
    usable, length = equally_long(vectors)
    if not length:
        return Whitening(0, [], [], 0.0, np.zeros((0, 0)), scale)
    products = np.zeros((length + 1, length + 1), object)
    for row in _product_sums(usable, scale).collect():
        products[row.one, row.other] = products[row.other, row.one] = int(row.total)
    n, sums = products[length, length], products[length, :length]
    # n * n times the covariance, centred without dividing.
    scatter = n * products[:length, :length] - np.multiply.outer(sums, sums)
    total = sum(scatter.diagonal().tolist())
    if not total:
        return Whitening(n, sums.tolist(), [0.0] * min(components, length), 0.0,
                         np.eye(min(components, length), length), scale)
    roots, directions = largest_eigenpairs(vectors.sparkSession, scatter, components)
    return Whitening(n, sums.tolist(), [float(root / n ** 2) for root in roots], total / n ** 2, directions, scale)


def _product_sums(vectors: DataFrame, scale: int) -> DataFrame:
    """Sums of products of every two scaled components; one more component that is
    always 1 makes sums and the count part of them.  Each task sends one table."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = 0
        for batch in batches:
            if batch.num_rows:
                points = scaled_matrix(batch.column(0), scale, VALUE_BITS)
                points = np.hstack([points, np.ones((len(points), 1), np.int64)])
                totals = totals + (points.T @ points).astype(object)
        if isinstance(totals, np.ndarray):
            one, other = np.triu_indices(len(totals))
            yield pa.RecordBatch.from_arrays(
                [pa.array(one.astype(np.int32)), pa.array(other.astype(np.int32)),
                 pa.array([Decimal(total) for total in totals[one, other]], pa.decimal128(38, 0))],
                names=["one", "other", "total"])

    return (vectors.select("embedding").mapInArrow(add_up, "one int, other int, total decimal(38,0)")
            .groupBy("one", "other").agg(F.sum("total").alias("total")))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Add to all finite vectors their ``whitened`` components and their ``deviation``:
    the squared distance from the mean, times n * n, in scaled units.

    Both are null for vectors of another length; a component without variance is null,
    and so is a deviation that 64 bits don't hold.
    """
    n, length = fitted.n, len(fitted.sums)
    kept = [name for name in vectors.columns if name not in ("embedding", "whitened", "deviation")]
    middle = np.array([total // n for total in fitted.sums], np.int64)
    rest = np.array([total % n for total in fitted.sums], np.int64)
    rest_squared = sum(value ** 2 for value in rest.tolist())
    spread = np.sqrt(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            fits = np.asarray(column.is_valid())
            deviations, whitened = np.full((2, len(fits)), None, object)
            if fits.any():
                # Whole steps from the mean, rounded down; what is missing to it is rest / n.
                steps = scaled_matrix(column.drop_null(), fitted.scale, VALUE_BITS) - middle
                squares, mixed = (steps ** 2).sum(axis=1).astype(object), (steps @ rest).astype(object)
                exact = n * n * squares - 2 * n * mixed + rest_squared
                deviations[fits] = [value if value < 1 << 63 else None for value in exact]
                along = (steps - rest / n) @ fitted.directions.T
                whitened[fits] = _lists([[value / by if by else None for value, by in zip(row, spread.tolist())]
                                         for row in along.tolist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(whitened, pa.list_(pa.float64())), pa.array(deviations, pa.int64())],
                names=[*kept, "whitened", "deviation"])

    schema = StructType(vectors.select(*kept).schema.fields).add("whitened", ArrayType(DoubleType())).add(
        "deviation", "long")
    fitting = F.when(F.size("embedding") == length, F.col("embedding"))
    return finite_vectors(vectors).select(*kept, fitting.alias("embedding")).mapInArrow(run, schema)


def _lists(rows: list[list]) -> np.ndarray:
    """Lists as single values of an array."""
    made = np.empty(len(rows), object)
    made[:] = rows
    return made


def identity_error(whitened: DataFrame, fitted: Whitening) -> float | None:
    """How far the covariance of whitened components is from the identity: the largest
    difference of any entry.  Components without variance don't count."""
    used = [at for at, variance in enumerate(fitted.variances) if variance]
    pairs = [(one, other) for one in used for other in used if one <= other]
    if not pairs:
        return None
    component = lambda at: F.get("whitened", F.lit(at))
    found = whitened.agg(*[F.covar_pop(component(one), component(other)) for one, other in pairs]).first()
    return max(abs(value - (one == other)) for value, (one, other) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The leading whitened components of all embeddings, one row each."""
    vectors = corpus_table(spark, tables, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    if not fitted.n:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    whitened = whiten(vectors, fitted)
    shares = [variance / fitted.total_variance if fitted.total_variance else None for variance in fitted.variances]
    components = F.array(*[F.struct(
        F.lit(at + 1).alias("component"), F.get("whitened", F.lit(at)).alias("whitened"),
        F.lit(share).cast("double").alias("explained")) for at, share in enumerate(shares)])
    return (whitened.select("vec_id", "deviation", F.explode(components).alias("found"))
            .select("vec_id", "found.component", F.lit(fitted.n).cast("long").alias("n"), "deviation", "found.whitened",
                    "found.explained", F.lit(identity_error(whitened, fitted)).cast("double").alias("identity_error")))
