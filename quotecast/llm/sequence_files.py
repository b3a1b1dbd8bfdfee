"""Token ids of a corpus as Arrow files of equal-length sequences.

Each file is an ordinary Arrow IPC file.  Its record batches hold fixed-size
lists, so a reader that maps a file reaches any sequence, and the mask that
tells its tokens from padding, without copying or decoding.  Documents follow
each other in ascending id order and run on across sequences; only the last
sequence of a file is padded.  For each sequence the file also lists the
documents that begin in it.

Spark's own text writer commits the files, so a lost executor's tasks are
written again and half-written files never show.  It ends a row with a line
separator; here a row is a file and the separator is the format's closing
mark.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table, to_batch
from quotecast.llm.word_bpe import default_vocabulary, word_table
from quotecast.session import output_root

CLOSING_MARK = "ARROW1"
SEQUENCE_TOKENS = 2048
# A file closes after the document that brings it to so many tokens.
FILE_TOKENS = 2_000_000
# Sequences in one record batch.
BATCH_SEQUENCES = 256

_TOKENS = pa.schema([("doc_id", pa.int64()), ("file", pa.int64()), ("start_in_file", pa.int64()),
                     ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_sequences(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None,
                    length: int = SEQUENCE_TOKENS, file_tokens: int = FILE_TOKENS) -> str:
    """Encode every whole text, append ``end_id`` and write the ids to ``path``.

    Documents without an id come first; a null text is an empty one; repeated
    rows are written as often as they occur.
    """
    vocabulary = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, held, size = word_table(vocabulary), TaskContext.get().partitionId(), [], 0
        end = table.pack([end_id])
        number = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(table.token_ids(text.as_py()) + end, table.dtype)
                held.append((doc_id.as_py(), ids))
                size += len(ids)
                if size >= file_tokens:
                    yield _file_row(held, length, part, number)
                    held, size, number = [], 0, number + 1
        if held:
            yield _file_row(held, length, part, number)

    ordered = (docs.select("doc_id", "text")
               .repartitionByRange(_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, "value string").write
     .option("lineSep", CLOSING_MARK).option("maxRecordsPerFile", 1).text(path))
    return path


def read_sequences(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: its place, token count and a checksum of its
    ids as little-endian 32-bit integers.

    ``start`` counts the tokens of all documents before it.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield to_batch(list(_documents(content.as_buffer())), _TOKENS)

    rows = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content")
            .mapInArrow(read, "doc_id long, file long, start_in_file long, n_tokens long, "
                              "ids_crc32 long")
            .checkpoint())
    # One row a file: the running total over them is small at any size.
    before = F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = (rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
             .select("file", F.coalesce(before, F.lit(0)).alias("before")))
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def token_sequence_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the whole corpus as sequence files, read them back and say where
    each document's tokens lie."""
    path = os.path.join(output_root(spark, tables), "token-sequences", uuid.uuid4().hex)
    write_sequences(corpus_table(spark, tables), path, end_id=1)
    return read_sequences(spark, path)


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _file_row(held: list[tuple[int | None, np.ndarray]], length: int, part: int,
              number: int) -> pa.RecordBatch:
    """One Arrow file, but for its closing mark, as a row of raw text."""
    ids = np.concatenate([ids for _, ids in held])
    starts = np.cumsum([0] + [len(ids) for _, ids in held])
    rows = -(-len(ids) // length)
    padded = np.zeros(rows * length, ids.dtype)
    padded[:len(ids)] = ids
    sequences = pa.FixedSizeListArray.from_arrays(pa.array(padded), length)
    mask = pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), length)
    # Documents by the sequence they begin in.
    firsts = pa.array(np.searchsorted(starts[:-1], np.arange(rows + 1) * length), pa.int32())
    table = pa.table({
        "ids": sequences, "mask": mask,
        "doc_ids": pa.ListArray.from_arrays(firsts, pa.array([d for d, _ in held], pa.int64())),
        "doc_starts": pa.ListArray.from_arrays(firsts, pa.array(starts[:-1], pa.int64())),
    }).replace_schema_metadata({"file": str((part << 32) + number), "tokens": str(len(ids))})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table, max_chunksize=BATCH_SEQUENCES)
    body = sink.getvalue()[:-len(CLOSING_MARK)]
    offsets = pa.py_buffer(np.array([0, len(body)], np.int32))
    return pa.RecordBatch.from_arrays([pa.StringArray.from_buffers(1, offsets, body)], ["value"])


def _documents(file: pa.Buffer) -> Iterator[tuple]:
    """(doc_id, file, start, tokens, checksum) of each document in a file."""
    table = pa.ipc.open_file(file).read_all()
    number, tokens = (int(table.schema.metadata[key]) for key in (b"file", b"tokens"))
    ids = np.concatenate([chunk.flatten().to_numpy() for chunk in table["ids"].chunks])[:tokens]
    doc_ids = table["doc_ids"].combine_chunks().flatten().to_pylist()
    starts = [*table["doc_starts"].combine_chunks().flatten().to_pylist(), tokens]
    for doc_id, start, end in zip(doc_ids, starts, starts[1:]):
        yield doc_id, number, start, end - start, zlib.crc32(ids[start:end].astype("<u4").tobytes())
