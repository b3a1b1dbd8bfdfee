"""Near-duplicate documents by SimHash, compared at covering-code anchors.

A fingerprint has 64 bits; two documents are linked when at most a few bits
differ.  The bits are cut into blocks so that linked fingerprints differ by at
most one bit in some block.  Within a block, the codewords of a Hamming code
over its first 15 bits, free in the others, are the anchors: every value lies
within one bit of exactly one anchor, its home.  A fingerprint goes to every
anchor within two bits, so the home of one of two linked fingerprints always
sees the other.

Equal fingerprints are one node.  An anchor passes on only as many links as
its groups need to hang together, and an anchor with very many fingerprints is
dealt out in tiles that compare part against part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.components import connected_components
from quotecast.llm.corpus import corpus_table, map_texts

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CODE_BITS = 15
# Fingerprints that meet in one tile of an anchor, at most about this many.
TILE_ROWS = 20_000


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = list(accumulate(len(word) + 1 for word in found))
    starts = [0, *ends[:-1]]
    digest, size = xxhash.xxh64_intdigest, min(shingle, len(found))
    hashes = np.array([digest(joined[start:end - 1], SEED)
                       for start, end in zip(starts, ends[size - 1:])], "<u8")
    set_bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 14):
        rows = hashes[part:part + (1 << 14)].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(rows, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(set_bits * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash) of every document."""
    return map_texts(docs, lambda doc_id, text: (doc_id, fingerprint(text, shingle)),
                     "doc_id long, simhash long")


class Anchors:
    """Anchors of one block of ``width`` bits from bit ``low`` on."""

    def __init__(self, number: int, low: int, width: int, max_bits: int):
        self.number, self.low, self.width = number, np.uint64(low), width
        # By syndrome: the bits to flip to reach each anchor in reach, home first.
        reach = [flips for size in range(max_bits + 2) for flips in combinations(range(width), size)]
        self.flips: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
        for flips in reach:
            syndrome = 0
            for bit in flips:
                syndrome ^= bit + 1 if bit < CODE_BITS else 0
            self.flips[syndrome].append(sum(1 << bit for bit in flips))

    def of(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all anchors in reach, the index of the print each belongs
        to, and each print's home key."""
        values = (prints >> self.low) & np.uint64((1 << self.width) - 1)
        syndromes = np.zeros(len(prints), np.int64)
        for bit in range(CODE_BITS):
            syndromes ^= np.where(values >> np.uint64(bit) & np.uint64(1), bit + 1, 0)
        keys, owners, homes = [], [], np.zeros(len(prints), np.int64)
        for syndrome, flips in enumerate(self.flips):
            own = np.flatnonzero(syndromes == syndrome)
            found = (values[own, None] ^ np.array(flips, np.uint64)).astype(np.int64)
            found |= self.number << 40
            keys.append(found.ravel())
            owners.append(np.repeat(own, len(flips)))
            homes[own] = found[:, 0]
        return np.concatenate(keys), np.concatenate(owners), homes


def anchor_blocks(max_bits: int) -> list[Anchors]:
    """Blocks such that fingerprints ``max_bits`` apart differ by one bit at most in one."""
    count = max_bits // 2 + 1
    if 64 // count < CODE_BITS:
        raise ValueError(f"at most {2 * (64 // CODE_BITS) - 1} differing bits can be searched")
    edges = [64 * i // count for i in range(count + 1)]
    return [Anchors(i, low, high - low, 1) for i, (low, high) in enumerate(zip(edges, edges[1:]))]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``max_bits`` or fewer apart:
    enough of them to connect all that are linked.  ``prints``: distinct simhash."""
    blocks = anchor_blocks(max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for block in blocks:
                keys, owners, _ = block.of(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(found[owners].view(np.int64))], ["anchor", "simhash"])

    dealt = prints.mapInArrow(deal, "anchor long, simhash long")
    # Anchors with too many rows for one task, at most one for TILE_ROWS rows.
    crowded = (dealt.groupBy("anchor").count().where(F.col("count") > TILE_ROWS)
               .select("anchor", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    each = F.sequence(F.lit(0), F.col("parts") - 1)
    tiles = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(F.array_distinct(F.concat(
        F.transform(each, lambda i: i * F.col("parts") + part),
        F.transform(each, lambda i: part * F.col("parts") + i))))
    tiled = (dealt.join(crowded, "anchor", "left")
             .select("anchor", F.explode(tiles).alias("tile"), "simhash"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            rows = np.concatenate([*held, rows], axis=1)
            ends = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            whole = ends[-1] if len(ends) else 0
            yield _found(blocks, rows[:, :whole], ends, max_bits)
            held = [rows[:, whole:]]
        if held:
            yield _found(blocks, held[0], np.array([held[0].shape[1]]), max_bits)

    return (tiled.repartition("anchor", "tile").sortWithinPartitions("anchor", "tile")
            .mapInArrow(compare, "a long, b long").distinct())


def _found(blocks: list[Anchors], rows: np.ndarray, ends: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of rows of the same tile."""
    made: list[tuple[int, int]] = []
    prints = rows[2].view(np.uint64)
    home = np.zeros(rows.shape[1], bool)
    for block in blocks:
        own = np.flatnonzero(rows[0] >> 40 == block.number)
        home[own] = block.of(prints[own])[2] == rows[0, own]
    for start, end in zip([0, *ends.tolist()], ends.tolist()):
        made += _connect(prints[start:end], np.flatnonzero(home[start:end]), max_bits)
    columns = np.array(made, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(columns[:, 0]), pa.array(columns[:, 1])], ["a", "b"])


def _connect(prints: np.ndarray, homes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the same groups as all links of the homes do."""
    made, group = [], None
    step = max(1, (1 << 20) // len(prints))
    for part in range(0, len(homes), step):
        some = homes[part:part + step]
        near = np.bitwise_count(prints[some, None] ^ prints) <= max_bits
        for row in np.flatnonzero(near.sum(1) > 1).tolist():
            group = np.arange(len(prints)) if group is None else group
            others = np.flatnonzero(near[row])
            own = group[some[row]]
            labels, first = np.unique(group[others], return_index=True)
            for label, other in zip(labels.tolist(), others[first].tolist()):
                if label != own:
                    made.append((int(prints[some[row]]), int(prints[other])))
                    group[group == label] = own
    return made


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its ``simhash`` and ``component_id``, the smallest id that
    links lead to.

    Texts without words share fingerprint 0 and are linked like any other.
    Documents without an id get a component, but never name one: it is null
    where all its documents have none.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = connected_components(links(nodes.select("simhash"), max_bits))
    named = (nodes.join(groups, nodes.simhash == groups.node, "left")
             .select("simhash", "first_id", F.coalesce("component", "simhash").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(named.join(smallest, "component").select("simhash", "component_id"), "simhash")
            .select("doc_id", "simhash", "component_id"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the corpus."""
    found = group_near_duplicates(corpus_table(spark, tables))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")


def keep_first_of_groups(docs: DataFrame, shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each group
    of near duplicates.  Documents without an id all stay; of rows that repeat
    the same id, all stay or go."""
    groups = group_near_duplicates(docs, shingle, max_bits)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
