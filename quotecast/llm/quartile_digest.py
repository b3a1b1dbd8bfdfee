"""Document fingerprints that stay close when a text is edited.

The digest counts hashed byte triplets in buckets and keeps, for each bucket,
only the quartile of the counts it falls in, and the text's length on a
logarithmic scale.  Changing part of a text moves few buckets to another
quartile, so the number of quartiles by which two digests differ tells how
much of the texts is the same.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table, map_texts, to_batch

BUCKETS = 512
# Mean difference of two independent quartiles: unrelated digests differ by it.
UNRELATED = 1.25
# Difference for each doubling of the length, and at most.
LENGTH_STEP, LENGTH_MOST = 0.02, 0.1
# Odd numbers that spread the three bytes over all bits of the hash.
SPREAD = 2654435761, 2246822519, 3266489917

_PAIRS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def digest(text: str | None) -> str:
    """Length (two hexadecimal digits), then four bucket quartiles a byte.

    A null text counts as empty; texts of under three bytes differ by their
    length only.
    """
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(data) - 2, 1 << 20):
        part = data[start:start + (1 << 20) + 2].astype(np.uint32)
        hashed = (part[:-2] * np.uint32(SPREAD[0]) + part[1:-1] * np.uint32(SPREAD[1])
                  + part[2:] * np.uint32(SPREAD[2]))
        hashed ^= hashed >> np.uint32(15)
        hashed *= np.uint32(SPREAD[1])
        counts += np.bincount(hashed >> np.uint32(32 - int(math.log2(BUCKETS))), minlength=BUCKETS)
    edges = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    quartiles = np.searchsorted(edges, counts).astype(np.uint8).reshape(-1, 4)
    packed = quartiles @ np.array([64, 16, 4, 1], np.uint8)
    return f"{min(255, round(8 * math.log2(len(data) + 1))):02x}{packed.astype(np.uint8).tobytes().hex()}"


def likeness(one: str, other: str) -> float:
    """1 for equal digests, about 0 for those of unrelated texts."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(value), np.uint8) for value in (one, other))
    quartiles = [(x[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3).astype(np.int8) for x in (a, b)]
    difference = float(np.abs(quartiles[0] - quartiles[1]).mean())
    difference += min(LENGTH_MOST, LENGTH_STEP * abs(int(a[0]) - int(b[0])) / 8)
    return max(0.0, 1 - difference / UNRELATED)


def digests(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every document."""
    return map_texts(docs, lambda doc_id, text: (doc_id, digest(text)), "doc_id long, fingerprint string")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Documents by descending id in partitions, each closed by a copy of the
    document that follows it (``is_copy``); after the last comes the first.

    Documents without an id come last; equal ids are ordered by text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # These ids exist, so each is the first document of its partition.
    cuts, first = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5]),
                           F.max("doc_id")).first()
    cuts = sorted(set(cuts or []), reverse=True)
    doc_id = F.col("doc_id")
    own = (F.size(F.filter(F.lit(cuts), lambda cut: doc_id <= cut)) if cuts else F.lit(0))
    own = F.when(doc_id.isNull(), len(cuts)).otherwise(own)
    copies = F.array_compact(F.array(F.when(doc_id.isin(cuts), own - 1),
                                     F.when(doc_id == F.lit(first), F.lit(len(cuts)))))
    place = lambda part, is_copy: F.struct(part.cast("int").alias("part"), F.lit(is_copy).alias("is_copy"))
    places = F.explode(F.concat(F.array(place(own, False)), F.transform(copies, lambda part: place(part, True))))
    return (docs.select("doc_id", "text", places.alias("place"))
            .select("doc_id", "text", "place.*")
            .repartitionById(len(cuts) + 1, "part")
            .sortWithinPartitions("is_copy", F.desc_nulls_last("doc_id"), "text")
            .select("doc_id", "text", "is_copy"))


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Digest of every document, of the document half overwritten by the next
    one's start, and their likeness to each other and to the next document.

    A table without any id has no first document: its last row in each
    partition is followed by an empty text.
    """
    def row(doc_id, text, own, following, its):
        edited = edited_text(text, following)
        other = digest(edited)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, other,
                likeness(own, other), likeness(own, its))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for doc_id, text, is_copy in zip(*batch.columns):
                text = text.as_py() or ""
                own = digest(text)
                if last:
                    rows.append(row(*last, text, own))
                last = None if is_copy.as_py() else (doc_id.as_py(), text, own)
                if not last:
                    break
            yield to_batch(rows, _PAIRS)
            if rows and not last:
                return
        if last:
            yield to_batch([row(*last, "", digest(""))], _PAIRS)

    return with_next_text(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                 "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of the corpus and how they react to a heavy edit."""
    return compare_with_edits(corpus_table(spark, tables))
