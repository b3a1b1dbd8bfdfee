"""Benchmark passages in training documents: find them, cut or drop them.

Every run of ten consecutive words of a benchmark item is a window.  The
windows go to all workers as a table from word numbers to items, and each
document is scanned once.  Words are numbered by the benchmark's own
vocabulary, so a document position can only begin a window where ten known
words follow each other; those few positions are looked up, and equal numbers
mean equal words, so a hit needs no further check.

Benchmarks don't grow with the corpus, but nothing limits their size either:
windows are sent in blocks of bounded text size, one scan for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import DROPPED, corpus_table, edit_texts, to_batch

WINDOW_WORDS = 10
# Benchmark text in one block of windows; a worker holds about 30 times as much.
BLOCK_BYTES = 4 << 20

# Words are runs of digits, Latin letters and all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_WORD_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
                    for byte in bytes(range(256)).lower())
_FOUND = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
                    ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class Windows:
    """The windows of some benchmark items, by length."""

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = {}
        for item_id, text in items:
            found = [self.numbers.setdefault(word, len(self.numbers)) for word in words(text)]
            ids, size = np.array(found, np.int32), min(window, len(found))
            for start in range(len(ids) - size + 1 if size else 0):
                owners = self.items.setdefault(size, {}).setdefault(
                    ids[start:start + size].tobytes(), set())
                if item_id is not None:
                    owners.add(str(item_id))

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of a text, merged ranges of hit words, items that occur."""
        found = words(text)
        ids = np.fromiter(map(self.numbers.get, found, repeat(-1)), np.int32, len(found))
        unknown = np.concatenate([[0], np.cumsum(ids < 0)])
        ranges, items = [], set()
        for size, windows in self.items.items():
            for start in np.flatnonzero(unknown[size:] == unknown[:-size]).tolist():
                owners = windows.get(ids[start:start + size].tobytes())
                if owners is not None:
                    ranges.append((start, start + size))
                    items |= owners
        return len(found), merge_ranges(ranges), items


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def window_blocks(benchmark: DataFrame, window: int) -> Iterator[Windows]:
    """Windows of the whole benchmark, a bounded block of items at a time."""
    held, size = [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        held.append((item_id, text))
        size += len((text or "").encode())
        if size >= BLOCK_BYTES:
            yield Windows(held, window)
            held, size = [], 0
    yield Windows(held, window)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document: ``n_words``, ``hits`` (start and end word of each hit run,
    one after the other) and ``items`` (ids, as text, in order).

    An item of fewer words than a window is one window; a null or wordless
    text hits nothing.  Items without an id hit, but can't be named.  Repeated
    documents each give a row.
    """
    sc = docs.sparkSession.sparkContext
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                        F.lit(None).cast("array<bigint>").alias("hits"),
                        F.lit(None).cast("array<string>").alias("items"))
    for number, block in enumerate(window_blocks(benchmark, window)):
        sent = sc.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = []
                for doc_id, text, _, hits, items in zip(*batch.columns):
                    n_words, ranges, owners = sent.value.scan(text.as_py())
                    if hits.is_valid:
                        flat = hits.as_py()
                        ranges = merge_ranges([*ranges, *zip(flat[::2], flat[1::2])])
                        owners |= set(items.as_py())
                    rows.append((doc_id.as_py(), text.as_py(), n_words,
                                 [place for pair in ranges for place in pair], sorted(owners)))
                yield to_batch(rows, _FOUND)

        # A later block starts from written rows, so one block is held at a time.
        found = (found.checkpoint() if number else found).mapInArrow(
            scan, "doc_id long, text string, n_words long, hits array<long>, items array<string>")
    return found.drop("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  cut_passages: bool = False) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or, with
    ``cut_passages``, with just the hit words and what lies between them cut.

    Null and wordless texts hold none and stay as they are.
    """
    if cut_passages:
        return _without_passages(docs, benchmark, window)
    sc = docs.sparkSession.sparkContext
    for number, block in enumerate(window_blocks(benchmark, window)):
        sent = sc.broadcast(block)

        def edit(text: str | None, sent=sent) -> object:
            return DROPPED if sent.value.scan(text)[1] else text

        docs = edit_texts(docs.checkpoint() if number else docs, edit)
    return docs


def _without_passages(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Cut the passages of all items at once: what one block of windows hits must not
    hide from the next."""
    sc, names = docs.sparkSession.sparkContext, docs.columns
    at = names.index("text")
    marked = docs.select("*", F.array().cast("array<bigint>").alias("__hits"))
    hit_ranges = lambda hits: list(zip(hits[::2], hits[1::2]))
    for number, block in enumerate(window_blocks(benchmark, window)):
        sent = sc.broadcast(block)

        def mark(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [merge_ranges(sent.value.scan(text.as_py())[1] + hit_ranges(hits.as_py()))
                         for text, hits in zip(batch.column(at), batch.column(len(names)))]
                places = [[place for pair in ranges for place in pair] for ranges in found]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(places, batch.schema.field(len(names)).type)], schema=batch.schema)

        marked = (marked.checkpoint() if number else marked).mapInArrow(mark, marked.schema)

    def cut_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch.columns))
            texts = [cut(text.as_py(), hit_ranges(hits.as_py())) if len(hits) else text.as_py()
                     for text, hits in zip(columns["text"], batch.column(len(names)))]
            columns["text"] = pa.array(texts, batch.schema.field("text").type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if text is None else len(text) for text in texts],
                                              batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_pydict(columns)

    return marked.mapInArrow(cut_hits, docs.schema)


def cut(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text without the given ranges of words."""
    places = [match.span() for match in WORD.finditer(text)]
    kept, at = [], 0
    for start, end in ranges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents of the corpus hold passages of the benchmark, and of which items."""
    found = find_passages(corpus_table(spark, tables), corpus_table(spark, tables, "benchmark"))
    n_hit = F.aggregate(F.transform("hits", lambda place, i: F.when(i % 2 == 1, place).otherwise(-place)),
                        F.lit(0).cast("long"), lambda total, place: total + place)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("hits") > 0).alias("contaminated"))
