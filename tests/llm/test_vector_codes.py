"""Vector codes against codebooks and distances worked out one by one."""

from __future__ import annotations

import hashlib
import math
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotecast.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code int"


def distance(one, other) -> int:
    return sum((a - b) ** 2 for a, b in zip(one, other))


def plain_codes(rows, parts=16, entries=64):
    """(id, code, error, label) of all usable rows, and the codebooks."""
    vectors = sorted((i, [math.floor(256 * x) for x in vector], label) for i, vector, label in rows
                     if vector is not None and all(x is not None and math.isfinite(x) for x in vector))
    step = len(vectors[0][1]) // parts
    cut = [[vector[at * step:(at + 1) * step] for at in range(parts)] for _, vector, _ in vectors]
    books = [[row[at] for row in cut[:entries]] for at in range(parts)]
    nearest = lambda part, book: min(range(len(book)), key=lambda entry: (distance(part, book[entry]), entry))
    for _ in range(2):
        for at, book in enumerate(books):
            members = {}
            for row in cut:
                members.setdefault(nearest(row[at], book), []).append(row[at])
            for entry, found in members.items():
                book[entry] = [sum(column) // len(found) for column in zip(*found)]
    made = []
    for (i, _, label), row in zip(vectors, cut):
        numbers = [nearest(part, book) for part, book in zip(row, books)]
        error = sum(distance(part, book[n]) for part, book, n in zip(row, books, numbers))
        made.append((i, "".join(f"{n:02x}" for n in numbers), error, label))
    return made, books


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_equals_a_plain_search(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [tuple(row) for row in spark.read.parquet(os.path.join(tables, "embeddings.parquet"))
            .select("vec_id", "embedding", "label").collect()]
    made, books = plain_codes(rows)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    totals = Counter()
    for _, _, error, label in made:
        totals[label] += error
    found = vector_codes.compressed_embeddings(spark, tables).collect()
    assert sorted(map(tuple, found)) == [(i, code, error, totals[label], digest) for i, code, error, label in made]


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 70), st.integers(1, 40), st.integers(1, 300), st.integers(0, 2**32))
def test_cells_lose_no_nearest_entry(size, entries, spread, seed):
    draw = np.random.default_rng(seed)
    book = draw.integers(-spread, spread + 1, (entries, size))
    points = draw.integers(-2 * spread, 2 * spread + 1, (50, size))
    codes, errors = vector_codes.CellSearch(book).nearest(points)
    apart = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (codes == apart.argmin(axis=1)).all() and (errors == apart.min(axis=1)).all()


def test_odd_vectors(spark):
    """Unusable vectors go, vectors of another length stay without a code, ids may repeat."""
    rows = [(3, [0.5] * 32, 1, 0), (3, [0.5] * 32, None, 0), (1, None, 1, 0), (2, [None] + [0.0] * 31, 1, 0),
            (4, [float("nan")] * 32, 1, 0), (5, [float("-inf")] * 32, 1, 0), (6, [1.0] * 16, 1, 0), (7, [], 1, 0),
            (None, [-0.001] * 32, 1, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    books = vector_codes.fit_codebooks(vectors)
    coded = {(row.vec_id, row.label): (row.code, row.error) for row in vector_codes.encode_vectors(vectors, books).collect()}
    assert coded == {(3, 1): ("00" * 16, 0), (3, None): ("00" * 16, 0), (6, 1): (None, None), (7, 1): (None, None),
                     (None, 1): ("02" * 16, 0)}
    assert vector_codes.decode_vector("02" * 16, books) == [-0.5 / 256] * 32
    empty = vectors.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty)).count() == 0
