"""SentencePiece ids of documents, and their texts from the ids.

Pieces never cross from one word into the next, so a text's ids are those of
its marked words in order, and each worker keeps a bounded table of them.  New
words of a batch are sorted, which walks the trie of their prefixes depth
first: a forward pass over a word starts where it leaves the word before it.

The forward pass is a Viterbi search over the piece that ends at each
position.  In a byte-pair model there is no sum of scores to compare.
Instead, exactly one of the pieces ending at a position can follow the best
path before it: the one that merging the two pieces' characters, best score
first, leaves apart.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2

from quotecast.llm.corpus import corpus_table
from quotecast.llm.word_bpe import pieces as text_parts

MARK = "▁"
# Words that a worker remembers before it forgets all but those of its latest texts.
TABLE_WORDS = 200_000
# Pairs of pieces that it remembers before it starts anew.
TABLE_PAIRS = 1_000_000
# Documents encoded together.
BATCH_DOCUMENTS = 1_000


def default_model() -> str:
    """The SentencePiece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        normal = [(i, p) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL]
        if (model.trainer_spec.model_type != model.trainer_spec.BPE or model.normalizer_spec.name != "identity"
                or any(MARK in p.piece.lstrip(MARK) or p.type == kinds.USER_DEFINED for p in model.pieces)):
            raise ValueError("only byte-pair models of whole words without normalisation can be used")
        self.packed = {p.piece: np.int32(i).tobytes() for i, p in normal}
        self.scores = {p.piece: p.score for _, p in normal}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        self.texts = ({i: p.piece.encode() for i, p in normal}
                      | {i: bytes([byte]) for byte, i in self.bytes.items()})
        # Lengths, longest first, of the pieces that end in the same two characters.
        lengths: dict[str, set[int]] = {}
        for piece in self.packed:
            lengths.setdefault(piece[-2:], {1}).add(len(piece))
        self.lengths = {ending: sorted(found, reverse=True) for ending, found in lengths.items()}
        # A line end is in no piece, so it stands alone and also ends a word.
        ends = "" if any("\n" in piece for piece in self.packed) else "\n"
        self.words = re.compile(f"{MARK}*[^{MARK}{ends}]+|{MARK}+|\n").findall
        self.pairs: dict[tuple[str, str], bool] = {}
        self.table: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Merge characters into pieces, the best-scored pair first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            found = [(-self.scores[pair], i) for i in range(len(parts) - 1)
                     if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not found:
                break
            at = min(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether the piece can stand after another; the first stands after ''."""
        pair = before, piece
        known = self.pairs.get(pair)
        if known is None:
            if len(self.pairs) >= TABLE_PAIRS:
                self.pairs.clear()
            # Pieces recur in many pairs, which share one string of each.
            pair = sys.intern(before), sys.intern(piece)
            known = self.pairs[pair] = self.merge(before + piece) == [part for part in pair if part]
        return known

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """(word, packed ids) of distinct words, in sorted order."""
        packed, lengths, pairs, follows = self.packed, self.lengths, self.pairs, self.follows
        last, before = [""], ""  # last[i]: the piece that ends the best path to position i
        for word in sorted(words):
            shared = 0
            for one, other in zip(word, before):
                if one != other:
                    break
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 2 if end > 1 else 0:end], (1,)):
                    if size > end:
                        continue
                    piece = word[end - size:end]
                    if size > 1 and piece not in packed:
                        continue
                    pair = last[end - size], piece
                    known = pairs.get(pair)
                    if follows(*pair) if known is None else known:
                        last.append(piece)
                        break
            path, at = [], len(word)
            while at:
                path.append(last[at])
                at -= len(last[at])
            before = word
            path.reverse()
            yield word, b"".join([packed.get(piece) or self._bytes(piece) for piece in path])

    def _bytes(self, char: str) -> bytes:
        """Packed ids of a character that is no piece: one for each of its bytes."""
        return np.array([self.bytes[byte] for byte in char.encode()], "<i4").tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of every text, without begin and end; a null text has none.

        Most words of a corpus are rare and only fill the table.  When it is full, it
        keeps those of the latest texts, which hold the common ones.
        """
        split = [[word for i, part in enumerate(text_parts(text))
                  for word in self.words(MARK * (not i) + part.replace(" ", MARK))] if text else []
                 for text in texts]
        found = set().union(*split)
        new = found.difference(self.table)
        if len(self.table) + len(new) > TABLE_WORDS:
            self.table = {word: self.table[word] for word in found.difference(new)}
        self.table.update(self.encode_words(new))
        return [np.frombuffer(b"".join(map(self.table.__getitem__, words)), "<i4") for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids; bytes that are no character become U+FFFD."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace")
        return text.replace(MARK, " ").removeprefix(" ")


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's copy of a model."""
    return PieceModel(path)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Per document its ``ids``, their number, and whether decoding them gives
    the text back (``restored``).

    Null and empty texts have no ids and count as restored.  Only texts that
    hold the word mark itself are not: it reads as a space.
    """
    model = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = piece_model(model)
        for whole in batches:
            for start in range(0, len(whole), BATCH_DOCUMENTS):
                batch = whole.slice(start, BATCH_DOCUMENTS)
                texts = batch.column(1).to_pylist()
                ids = own.encode(texts)
                sizes = np.array([len(found) for found in ids], np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                restored = [own.decode(found.tolist()) == (text or "") for found, text in zip(ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(offsets, np.concatenate(ids)),
                     pa.array(sizes), pa.array(restored, pa.bool_())],
                    ["doc_id", "ids", "n_tokens", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, n_tokens long, restored boolean")


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document of the corpus."""
    return encode_documents(corpus_table(spark, tables))
