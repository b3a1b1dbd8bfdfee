"""Reading corpus tables and feeding their texts to Arrow functions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def corpus_table(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    """One corpus table below a table root, with whatever columns it has."""
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def map_texts(docs: DataFrame, rows: Callable[[int | None, str | None], tuple | None],
              schema: str) -> DataFrame:
    """Apply ``rows(doc_id, text)`` to every document and return its tuples.

    Only the two columns reach Python, whatever else ``docs`` has; texts are
    decoded one at a time, so a batch is held once.  ``None`` yields no row.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [row for doc_id, text in zip(batch.column(0), batch.column(1))
                    if (row := rows(doc_id.as_py(), text.as_py())) is not None]
            yield to_batch(made, target)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Row tuples as one Arrow batch of the given schema."""
    columns = list(zip(*rows)) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, type=field.type) for column, field in zip(columns, schema)], schema=schema)


# What an edit returns for a document that goes.
DROPPED = ...
# Documents whose old and new texts a worker holds at the same time.
EDITED_DOCUMENTS = 1_000


def edit_texts(docs: DataFrame, edit: Callable[[str | None], object]) -> DataFrame:
    """Replace every text by ``edit(text)``, or drop the row where that is
    ``DROPPED``.  All other columns stay; a column ``n_chars``, where there is
    one, follows the new text.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (batch.slice(start, EDITED_DOCUMENTS) for batch in batches
                  for start in range(0, len(batch), EDITED_DOCUMENTS))
        for batch in slices:
            at = names.index("text")
            made = [edit(text.as_py()) for text in batch.column(at)]
            kept = [text is not DROPPED for text in made]
            made = [text for text, keep in zip(made, kept) if keep]
            batch = batch.filter(pa.array(kept, pa.bool_()))
            columns = batch.columns
            columns[at] = pa.array(made, batch.schema.field(at).type)
            if "n_chars" in names:
                count = names.index("n_chars")
                columns[count] = pa.array([None if t is None else len(t) for t in made],
                                          batch.schema.field(count).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(run, docs.schema)
