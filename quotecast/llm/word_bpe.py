"""Exact tokens of a word-level BPE vocabulary, one cached word at a time.

White space separates tokens in such vocabularies, so a text's tokens are the
tokens of its words in order.  Most words of a corpus repeat: each worker
keeps a bounded table from word to token ids.  The table starts with every
vocabulary string that was proved, once per worker, to encode alone as a
single token; other words are split into pre-tokens, and only pre-tokens that
are not such strings go through the merges.

The tables match the ``tokenizers`` library: characters whose normalisation
and splitting are not known to agree with it send the word, or the whole text
where its special strings occur, through the library itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# Words kept per table and worker (about 150 bytes each) before it starts anew.
TABLE_WORDS = 700_000
# Longer texts are handled in pieces of about this many characters.
PIECE_CHARS = 1 << 20
CUT = re.compile("(?<! ) |\n")
# Characters tested, one by one, for the quick path: Latin letters, digits, signs.
TESTED_CHARS = range(0x250)


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTable(dict):
    """Word (lower case, no white space) -> its token ids as packed integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        steps = parts["pre_tokenizer"].get("pretokenizers", [])
        if not steps or steps[0]["type"] != "Split":
            raise ValueError("the vocabulary doesn't split texts into words")
        self.split = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in parts["added_tokens"]]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.byte_chars = _byte_chars()
        self.plain = re.compile(f"[{re.escape(''.join(self._agreeing()))}]*").fullmatch
        self.whole = self._whole_tokens(parts["model"]["vocab"],
                                        parts["model"].get("end_of_word_suffix") or "")
        super().__init__(self.whole)

    def _agreeing(self) -> Iterator[str]:
        """Characters that Python lower-cases and splits as the library does."""
        for char in map(chr, TESTED_CHARS):
            sample = f"a{char}1"
            ours = [piece for word in sample.lower().split() for piece in self.split(word)]
            normal = self.tokenizer.normalizer.normalize_str(sample)
            pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            if [self._spell(piece) for piece in ours] == [piece for piece, _ in pieces]:
                yield char

    def _spell(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(self.byte_chars)

    def _whole_tokens(self, vocabulary: dict[str, int], suffix: str) -> dict[str, bytes]:
        """Vocabulary strings that encode alone, as a text, to their one token."""
        back = {char: byte for byte, char in self.byte_chars.items()}
        found = {}
        for token, number in vocabulary.items():
            if suffix and not token.endswith(suffix):
                continue
            try:
                word = bytes(back[char] for char in token.removesuffix(suffix)).decode()
            except UnicodeDecodeError:
                continue
            if (self.plain(word) and self.split(word) == [word] and word == word.lower()
                    and [t.id for t in self.tokenizer.model.tokenize(self._spell(word))] == [number]):
                found[word] = self.pack([number])
        return found

    def pack(self, ids: list[int]) -> bytes:
        return np.array(ids, self.dtype).tobytes()

    def __missing__(self, word: str) -> bytes:
        whole, merge = self.whole, self.tokenizer.model.tokenize
        ids = b"".join([whole.get(piece) or self.pack([t.id for t in merge(self._spell(piece))])
                        for piece in self.split(word)])
        if len(self) >= TABLE_WORDS:
            self.clear()
            self.update(whole)
        self[word] = ids
        return ids

    def token_ids(self, text: str | None) -> bytes:
        """The packed ids of a text, without begin, end or padding tokens."""
        return b"".join(self._parts(text or ""))

    def count(self, text: str | None) -> int:
        return sum(map(len, self._parts(text or ""))) // self.dtype.itemsize

    def _parts(self, text: str) -> Iterator[bytes]:
        if any(special in text for special in self.special):
            yield self.pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
            return
        for piece in pieces(text):
            if self.plain(piece):
                yield from map(self.__getitem__, piece.lower().split())
            else:
                yield self.pack(self.tokenizer.encode(piece, add_special_tokens=False).ids)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text cut before runs of spaces or line ends into parts of at least ``size``."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _byte_chars() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level
    vocabularies: itself where it prints, else the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a vocabulary file."""
    return WordTable(path)
