"""Embeddings as short codes: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Space around a codebook is divided into a coarse grid.  Of all entries, only those
can be nearest to some point of a cell whose least distance from the cell isn't
above the greatest distance of another entry.  Each cell's list is worked out when
the first point falls into it, and kept; points are then measured exactly against
the few entries listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotecast.llm.corpus import corpus_table
from quotecast.llm.vectors import equally_long, finite_vectors, scaled_matrix

PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
CELL_BITS = 4
# Cells remembered at once; beyond them a search starts its memory anew.
MOST_CELLS = 1 << 16


class CellSearch:
    """Nearest entries of one codebook, an integer matrix with one row each."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        size = entries.shape[1]
        # Cell numbers of all dimensions share 62 bits; the last dimensions of very long parts get none.
        self.bits = np.array([max(0, min(CELL_BITS, 62 // size or int(at < 62))) for at in range(size)])
        low, high = entries.min(axis=0), entries.max(axis=0)
        margin = (high - low) // 4 + 1
        self.low = low - margin
        self.width = -(-(high - low + 2 * margin + 1) // (1 << self.bits))
        self._forget()

    def _forget(self) -> None:
        # Row 0 lists all entries, for points outside the grid.
        self.known = {-1: 0}
        self.listed = [np.arange(len(self.entries))]

    def _cells(self, points: np.ndarray) -> np.ndarray:
        """One number for each point's cell, -1 outside the grid."""
        at = (points - self.low) // self.width
        inside = ((at >= 0) & (at < 1 << self.bits)).all(axis=1)
        return np.where(inside, (at << (np.cumsum(self.bits) - self.bits)).sum(axis=1), -1)

    def _learn(self, cells: np.ndarray) -> None:
        """List for each cell the entries that are nearest to some point of it, or as
        near as another."""
        at = (cells[:, None] >> (np.cumsum(self.bits) - self.bits)) & ((1 << self.bits) - 1)
        first = (self.low + at * self.width)[:, None]
        last = first + self.width - 1
        outside = np.maximum(np.maximum(first - self.entries, self.entries - last), 0)
        across = np.maximum(np.abs(self.entries - first), np.abs(self.entries - last))
        near = (outside ** 2).sum(axis=2) <= (across ** 2).sum(axis=2).min(axis=1, keepdims=True)
        for cell, row in zip(cells.tolist(), near):
            self.known[cell] = len(self.listed)
            self.listed.append(np.flatnonzero(row))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each point's nearest entry, the lowest of equally near ones,
        and the squared distance."""
        if len(self.known) > MOST_CELLS:
            self._forget()
        cells, place = np.unique(self._cells(points), return_inverse=True)
        new = np.array([cell for cell in cells.tolist() if cell not in self.known], np.int64)
        for start in range(0, len(new), 1024):
            self._learn(new[start:start + 1024])
        lists = [self.listed[self.known[cell]] for cell in cells.tolist()]
        sizes = np.array([len(found) for found in lists])
        begins = np.cumsum(sizes) - sizes
        # All pairs of a point and an entry listed for its cell, point by point.
        counts = sizes[place]
        starts = np.cumsum(counts) - counts
        point = np.repeat(np.arange(len(points)), counts)
        entry = np.concatenate(lists)[np.arange(len(point)) + np.repeat(begins[place] - starts, counts)]
        distance = ((points[point] - self.entries[entry]) ** 2).sum(axis=1)
        least = np.minimum.reduceat(distance, starts)
        nearest = np.flatnonzero(distance == least[point])
        return entry[nearest[np.searchsorted(nearest, starts)]], least


def encode_matrix(searches: list[CellSearch], points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of integer vectors, one column a part, and their squared errors."""
    found = [search.nearest(part) for search, part in zip(searches, np.split(points, len(searches), axis=1))]
    return np.stack([codes for codes, _ in found], axis=1), sum(error for _, error in found)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                  scale: int = SCALE) -> np.ndarray:
    """Codebooks of a table (``vec_id``, ``embedding``) as integers by part, entry and
    position.

    They start as the vectors with the smallest ids.  Each round moves every entry to
    the mean of the parts nearest to it, over the whole table; entries without any
    stay.  The first vector whose length the parts divide sets the length; vectors
    that are null, of another length or not finite don't count.  There are fewer
    entries if there are fewer vectors, and none without any.
    """
    usable, length = equally_long(vectors.select("vec_id", "embedding"), parts)
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = pa.array([row.embedding for row in usable.orderBy(*order).limit(entries).collect()])
    books = np.stack(np.split(scaled_matrix(first, scale), parts, axis=1))
    for _ in range(rounds):
        for row in _assigned_sums(usable, books, scale).collect():
            books[row.part, row.entry, row.at] = row.total // row.n
    return books


def _assigned_sums(vectors: DataFrame, books: np.ndarray, scale: int) -> DataFrame:
    """Per position of each codebook entry the sum over the ``n`` parts nearest to it.
    Every task adds up its own vectors first, so rows shuffled don't grow with them."""
    schema = "part int, entry int, at int, total long, n long"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books]
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            if batch.num_rows:
                points = scaled_matrix(batch.column(0), scale)
                codes, _ = encode_matrix(searches, points)
                for part, values in enumerate(np.split(points, len(books), axis=1)):
                    np.add.at(totals[part], codes[:, part], values)
                    counts[part] += np.bincount(codes[:, part], minlength=counts.shape[1])
        part, entry, at = (found.astype(np.int32) for found in np.nonzero(
            np.broadcast_to(counts[:, :, None], totals.shape)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in (part, entry, at, totals[part, entry, at], counts[part, entry])],
            names=["part", "entry", "at", "total", "n"])

    return (vectors.select("embedding").mapInArrow(add_up, schema).groupBy("part", "entry", "at")
            .agg(F.sum("total").alias("total"), F.sum("n").alias("n")))


def encode_vectors(vectors: DataFrame, books: np.ndarray, scale: int = SCALE) -> DataFrame:
    """Add to all finite vectors their ``code``, two hex digits a part, and its squared
    ``error`` in scaled units.  Both are null where the codebooks don't fit the length.
    """
    length = books.shape[0] * books.shape[2]
    kept = [name for name in vectors.columns if name not in ("embedding", "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [CellSearch(book) for book in books]
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            fits = np.asarray(column.is_valid())
            texts, errors = np.full(len(fits), None, object), np.zeros(len(fits), np.int64)
            if fits.any():
                codes, errors[fits] = encode_matrix(searches, scaled_matrix(column.drop_null(), scale))
                texts[fits] = [row.tobytes().hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(errors, mask=~fits)],
                names=[*kept, "code", "error"])

    fitting = F.when(F.size("embedding") == F.lit(length), F.col("embedding")) if length else F.lit(None).cast(
        vectors.schema["embedding"].dataType)
    schema = StructType(vectors.select(*kept).schema.fields).add("code", "string").add("error", "long")
    return finite_vectors(vectors).select(*kept, fitting.alias("embedding")).mapInArrow(encode, schema)


def decode_vector(code: str, books: np.ndarray, scale: int = SCALE) -> list[float]:
    """The vector that a code stands for: the middle of its entries' steps."""
    entries = [book[number] for book, number in zip(books, bytes.fromhex(code))]
    return ((np.concatenate(entries) + 0.5) / scale).tolist()


def compressed_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings, their errors and those of their labels, and a digest
    of the codebooks."""
    vectors = corpus_table(spark, tables, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
