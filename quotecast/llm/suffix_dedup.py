"""Remove text that repeats text from earlier in the corpus, byte by byte.

A byte goes when it lies in a string of 100 bytes that also starts earlier: in
a document of smaller id, or before in the same one.

Sorting all suffixes of a corpus would move every byte many times over, though
few strings repeat.  So strings first meet by an anchor, the smallest hash
among their 40-byte parts, which equal strings share wherever they stand.
Neighbouring strings around the same anchor form a stretch.

1. Anchors alone are shuffled, to find those that occur more than once.
2. Only stretches with such an anchor are shuffled, text and all.  Of equal
   stretches the earliest stands for the others, which go as a whole.
3. Different stretches of one anchor are suffix-sorted by difference cover, and
   neighbours that agree in 100 bytes are strings that repeat.
4. Each document gets its removed ranges back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table, to_batch
from quotecast.llm.suffix_array import suffix_array

STRING_BYTES = 100
PART_BYTES = 40
# Text hashed at once; a longer document is hashed alone.
SLICE_BYTES = 1 << 19
# Text suffix-sorted at once, if no single anchor has more.
SORT_BYTES = 1 << 20

_WORD = (1 << 64) - 1
_UPPER = np.uint64(_WORD ^ (1 << 32) - 1)
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)

_ROUTED = "part int, anchors binary, doc_ids binary, starts binary, sizes binary, text binary"
_ROUTED_ARROW = pa.schema([("part", pa.int32())] + [(name, pa.binary()) for name in
                                                    ("anchors", "doc_ids", "starts", "sizes", "text")])


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_BASE, exponent, _WORD + 1))


def part_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``PART_BYTES`` bytes from every position on."""
    size, hashed, kept = 1, _BYTES[data], None
    while size < 32:
        hashed = hashed[:-size] * _power(size) + hashed[size:]
        size *= 2
        kept = hashed if size == 8 else kept
    hashed = hashed[:-8] * _power(8) + kept[32:32 + len(hashed) - 8]
    hashed ^= hashed >> np.uint64(31)
    hashed *= np.uint64(0xD6E8FEB86659FD93)
    return hashed ^ hashed >> np.uint64(29)


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Runs of strings around the same anchor: its hash, text number, first byte in
    the text, bytes.  Also the texts as one."""
    joined = b"".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    count = len(joined) - STRING_BYTES + 1
    if count <= 0:
        return *(np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64)), joined
    hashed = part_hashes(np.frombuffer(joined, np.uint8))
    # The leftmost part with the smallest upper half of a hash is the anchor.
    best, size, span = hashed & _UPPER | np.arange(len(hashed), dtype=np.uint64), 1, STRING_BYTES - PART_BYTES + 1
    while size * 2 <= span:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    places = (np.minimum(best[:count], best[span - size:span - size + count]) & ~_UPPER).astype(np.int64)
    inside = np.ones(count, bool)
    for end in ends.tolist():
        inside[max(0, end - STRING_BYTES + 1):end] = False
    same = np.concatenate([[False], (places[1:] == places[:-1]) & inside[1:] & inside[:-1], [False]])
    first = np.flatnonzero(inside & ~same[:-1])
    last = np.flatnonzero(inside & ~same[1:])
    owner = np.searchsorted(ends, first, "right")
    offsets = np.concatenate([[0], ends[:-1]])[owner]
    return hashed[places[first]], owner, first - offsets, last - first + STRING_BYTES, joined


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[bytes], int, int]]:
    """Ids, texts, first and last row of consecutive parts of a batch."""
    ids, texts, size, first = [], [], 0, 0
    for row, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1))):
        if texts and size + len(text.as_buffer() or b"") > SLICE_BYTES:
            yield np.array(ids, np.int64), texts, first, row
            ids, texts, size, first = [], [], 0, row
        ids.append(doc_id.as_py())
        texts.append((text.as_py() or "").encode())
        size += len(texts[-1])
    if texts:
        yield np.array(ids, np.int64), texts, first, len(batch)


def _routed(parts: np.ndarray, columns: list[np.ndarray], text: list[bytes] | None = None) -> pa.RecordBatch:
    """Rows packed into one binary row for each partition they go to."""
    order = np.argsort(parts, kind="stable")
    cuts = np.flatnonzero(np.diff(parts[order], prepend=-1))
    rows = []
    for start, end in zip(cuts, [*cuts[1:], len(parts)]):
        own = order[start:end]
        packed = [column[own].tobytes() for column in columns]
        rows.append((int(parts[own[0]]), *packed, *[b""] * (4 - len(packed)),
                     b"".join([text[i] for i in own]) if text else b""))
    return to_batch(rows, _ROUTED_ARROW)


def repeated_anchors(docs: DataFrame, parts: int) -> DataFrame:
    """(doc_id, anchor) of every anchor that occurs more than once."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, texts, *_ in _slices(batch):
                anchors, owner, *_ = stretches(texts)
                if not len(anchors):
                    continue
                order = np.lexsort((owner, anchors))
                anchors, doc_ids = anchors[order], ids[owner[order]]
                again = np.concatenate([[False], anchors[1:] == anchors[:-1]])
                known = again | np.concatenate([again[1:], [False]])
                # Repeats within the slice are known already and go anywhere; the
                # first of each anchor still has to tell the other slices.
                own = anchors % np.uint64(parts)
                spread = (anchors ^ doc_ids.view(np.uint64)) % np.uint64(parts)
                yield _routed(np.where(again, spread, own).astype(np.int64),
                              [anchors, doc_ids, (known + again.astype(np.int8)).astype(np.int8)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], [], []]
        for batch in batches:
            for number, kind in enumerate((np.uint64, np.int64, np.int8)):
                held[number] += [np.frombuffer(cell.as_buffer(), kind) for cell in batch.column(number + 1)]
        if not held[0]:
            return
        anchors, doc_ids, known = map(np.concatenate, held)
        first = known < 2
        _, place, counts = np.unique(anchors[first], return_inverse=True, return_counts=True)
        repeated = known > 0
        repeated[first] |= counts[place] > 1
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids[repeated]), pa.array(anchors[repeated].view(np.int64))],
                                         ["doc_id", "anchor"])

    return (docs.mapInArrow(send, _ROUTED).repartitionById(parts, "part")
            .mapInArrow(find, "doc_id long, anchor long"))


def repeated_ranges(docs: DataFrame, parts: int) -> DataFrame:
    """(doc_id, start, end) of stretches of repeated strings, for ``docs`` with
    the repeated ``anchors`` of each, null where it has none."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            for ids, texts, first, last in _slices(batch):
                wanted = batch.column(2).slice(first, last - first)
                wanted = wanted.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                anchors, owner, starts, sizes, joined = stretches(texts)
                kept = np.flatnonzero(np.isin(anchors, wanted))
                if not len(kept):
                    continue
                offsets = np.cumsum([0] + [len(text) for text in texts])[owner] + starts
                yield _routed((anchors[kept] % np.uint64(parts)).astype(np.int64),
                              [anchors[kept], ids[owner[kept]], starts[kept], sizes[kept]],
                              _Stretch(joined, offsets, sizes, kept))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: dict[int, dict[bytes, tuple[int, int]]] = {}
        made: list[tuple[int, int, int]] = []
        for batch in batches:
            for row in zip(*batch.columns[1:]):
                anchors, doc_ids, starts, sizes = (np.frombuffer(cell.as_buffer(), np.int64).tolist()
                                                   for cell in row[:4])
                text, at = row[4].as_py(), 0
                for anchor, doc_id, start, size in zip(anchors, doc_ids, starts, sizes):
                    own, here = text[at:at + size], (doc_id, start)
                    at += size
                    known = firsts.setdefault(anchor, {})
                    first = known.setdefault(own, here)
                    if first != here:
                        known[own] = min(first, here)
                        later = max(first, here)
                        made.append((*later, later[1] + size))
        yield _ranges(made)
        held, size = [], 0
        for known in firsts.values():
            # No string repeats within a stretch: its anchor is one place in the text.
            if len(known) > 1:
                held += known.items()
                size += sum(map(len, known))
            if size >= SORT_BYTES:
                yield _ranges(repeats(held))
                held, size = [], 0
        yield _ranges(repeats(held))

    return (docs.mapInArrow(send, _ROUTED).repartitionById(parts, "part")
            .mapInArrow(find, "doc_id long, start long, end long"))


class _Stretch:
    """Stretch texts by their place among those kept."""

    def __init__(self, joined: bytes, offsets: np.ndarray, sizes: np.ndarray, kept: np.ndarray):
        self.joined, self.offsets, self.sizes = joined, offsets[kept].tolist(), sizes[kept].tolist()

    def __getitem__(self, place: int) -> bytes:
        return self.joined[self.offsets[place]:self.offsets[place] + self.sizes[place]]


def _ranges(rows: list[tuple[int, int, int]] | np.ndarray) -> pa.RecordBatch:
    columns = np.array(rows, np.int64).reshape(-1, 3)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(columns[:, i])) for i in range(3)],
                                      ["doc_id", "start", "end"])


def repeats(found: list[tuple[bytes, tuple[int, int]]]) -> np.ndarray:
    """(doc_id, start, end) of all strings, within texts that start at the given
    places, that also start earlier in these texts; neighbours are joined."""
    if not found:
        return np.zeros((0, 3), np.int64)
    sizes = np.array([len(text) for text, _ in found])
    places = np.array([place for _, place in found], np.int64)
    data = np.frombuffer(b"".join([text for text, _ in found]), np.uint8)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(found)), sizes)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + STRING_BYTES <= ends[owner[order]]]
    equal = np.ones(len(order) - 1, bool)
    for offset in range(STRING_BYTES):
        left = np.flatnonzero(equal) if offset % 8 == 0 else left
        equal[left] &= data[order[left] + offset] == data[order[left + 1] + offset]
    group = np.concatenate([[0], np.cumsum(~equal)])
    doc_ids = places[owner[order], 0]
    starts = places[owner[order], 1] + order - (ends - sizes)[owner[order]]
    by_place = np.lexsort((starts, doc_ids, group))
    group, doc_ids, starts = group[by_place], doc_ids[by_place], starts[by_place]
    # The first place of each string stays, however often it is listed.
    first = np.concatenate([[True], group[1:] != group[:-1]])
    head = np.flatnonzero(first)[np.cumsum(first) - 1]
    later = (doc_ids != doc_ids[head]) | (starts != starts[head])
    doc_ids, starts = doc_ids[later], starts[later]
    by_place = np.lexsort((starts, doc_ids))
    doc_ids, starts = doc_ids[by_place], starts[by_place]
    cut = (np.diff(doc_ids, prepend=-1) != 0) | (np.diff(starts, prepend=-2) > 1)
    first = np.flatnonzero(cut)
    last = np.append(first[1:], len(starts)) - 1 if len(starts) else first
    return np.stack([doc_ids[first], starts[first], starts[last] + STRING_BYTES], axis=1)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per document its text as bytes without repeats (``kept``), its length
    before (``n_bytes``), and how much went (``n_removed``) in how many pieces
    (``n_spans``).

    A null text counts as empty.  Ids order the corpus: rows without one are
    left whole and nobody's original, and rows that share one are expected to
    be copies of one document, which is no repeat of itself.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both joins below shuffle the texts in the same way, so Spark does it once.
    texts = docs.select("doc_id", "text")
    anchors = (repeated_anchors(texts.where("doc_id is not null"), parts)
               .groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")))
    marked = texts.join(anchors, "doc_id", "left")
    ranges = (repeated_ranges(marked, parts).groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")))
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                        ("n_removed", pa.int64()), ("n_spans", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own in zip(*batch.columns):
                data, kept, at, spans = (text.as_py() or "").encode(), [], 0, 0
                for found in own.as_py() or []:
                    if found["start"] > at or not spans:
                        kept.append(data[at:found["start"]])
                        spans += 1
                    at = max(at, found["end"])
                whole = b"".join([*kept, data[at:]])
                rows.append((doc_id.as_py(), whole, len(data), len(data) - len(whole), spans))
            yield to_batch(rows, schema)

    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_text_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What repeats in the corpus, and a checksum of what is left of each document."""
    found = remove_repeats(corpus_table(spark, tables))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
