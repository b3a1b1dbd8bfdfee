"""Credentials in documents: fixed forms, and strings that look random.

Assignments to names such as ``token``, access key ids and long hexadecimal
runs are found by their form.  Other secrets have none; what they share is
that nobody would write them.  Two character Markov models, one of random
strings and one of ordinary identifiers, judge every longer word that holds a
digit: it is a secret when the first explains it better by a clear margin of
log-likelihood per character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table, edit_texts, map_texts

# name, pattern, group whose length counts, least length.
FORMS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
RANDOM = "random"
# Words that the models judge: long enough for a verdict, with a digit inside.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")
ORDINARY = re.compile(r"[A-Za-z0-9_-]{6,}")
ALPHABET = "".join(map(chr, range(0x20, 0x7F)))
# Log-likelihood per character by which a string must look random.
MARGIN = 0.5
# Weight, in observed characters, of what follows a kind of character in general.
FALLBACK_COUNT = 10
# Documents, those with the smallest hashes of their ids, that the models learn from.
SAMPLE_DOCUMENTS = 500
# and how long they may be, so that the sample has a bounded size.
SAMPLE_CHARS = 20_000
REDACTED = "[secret]"


@dataclass
class MarkovPair:
    """Log-likelihood ratio, random to ordinary, of each pair of characters."""

    ratio: np.ndarray

    def score(self, text: str) -> float:
        """Mean log-likelihood ratio per character."""
        codes = _codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean())


def _codes(text: str) -> np.ndarray:
    """Character numbers after a start mark; what isn't in the alphabet shares it."""
    codes = np.frombuffer(f" {text}".encode("ascii", "replace"), np.uint8).astype(np.int64) - 0x20
    return np.where((codes >= 0) & (codes < len(ALPHABET)), codes, 0)


def train(samples: list[tuple[str, bool]]) -> MarkovPair:
    """Fit both models on labelled strings (text, looks random).

    Pairs that the samples lack fall back on how often one kind of character
    (small letter, capital, digit, sign) follows another.
    """
    kinds = np.array([char.islower() + 2 * char.isupper() + 3 * char.isdigit() for char in ALPHABET])
    sizes = np.bincount(kinds)
    logs = []
    for label in (True, False):
        codes = _codes(" ".join(text for text, is_random in samples if is_random is label))
        counts, by_kind = np.zeros((len(ALPHABET),) * 2), np.ones((4, 4))
        np.add.at(counts, (codes[:-1], codes[1:]), 1)
        np.add.at(by_kind, (kinds[codes[:-1]], kinds[codes[1:]]), 1)
        by_kind /= by_kind.sum(1, keepdims=True) * sizes
        counts += FALLBACK_COUNT * by_kind[kinds[:, None], kinds]
        logs.append(np.log(counts / counts.sum(1, keepdims=True)))
    return MarkovPair(logs[0] - logs[1])


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> list[tuple[str, bool]]:
    """A bounded sample of labelled strings.

    Ordinary identifiers are the words of some documents outside all spans
    found by form.  Random strings are digests in the alphabets that keys are
    written in, as many characters again and the same in every run.
    """
    usable = docs.where(F.length("text") <= SAMPLE_CHARS).select("doc_id").distinct()
    ids = [row.doc_id for row in usable.orderBy(F.xxhash64("doc_id")).limit(documents).collect()]
    chosen = docs.where(F.col("doc_id").isin(ids) & (F.length("text") <= SAMPLE_CHARS))
    ordinary = []
    for (text,) in chosen.select("text").dropDuplicates().collect():
        for _, start, end in reversed(spans_by_form(text)):
            text = f"{text[:start]} {text[end:]}"
        ordinary += ORDINARY.findall(text)
    return [(text, False) for text in ordinary] + [(text, True) for text in _random_strings(20_000)]


def _random_strings(count: int) -> Iterator[str]:
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    for number in range(count):
        digest = hashlib.sha256(str(number).encode()).digest()
        size = (16, 36, 64, 62)[number % 4]
        low = 52 if size == 16 else 0  # hexadecimal digits
        text = "".join(letters[byte % size] for byte in digest)
        yield digest.hex()[:40] if low else text


def spans_by_form(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret found by its form, by start, then kind."""
    found = [(match.start(), order, kind, match.end())
             for order, (kind, pattern, group, least) in enumerate(FORMS)
             for match in pattern.finditer(text) if match.end(group) - match.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(text: str | None, models: MarkovPair) -> tuple[list, list]:
    """Secrets found by form, and all: with random-looking words outside them."""
    text = text or ""
    known = spans_by_form(text)
    more = [(RANDOM, *match.span()) for match in CANDIDATE.finditer(text)
            if not any(start < match.end() and match.start() < end for _, start, end in known)
            and models.score(match[0]) > MARGIN]
    order = [kind for kind, *_ in FORMS] + [RANDOM]
    return known, sorted(known + more, key=lambda span: (span[1], order.index(span[0])))


def find_secrets(docs: DataFrame, models: MarkovPair | None = None) -> DataFrame:
    """Per document the secrets found by form (``known``) and all (``spans``),
    as ``kind:start:end`` in code points, comma-joined.  A null text has none."""
    models = models or train(labelled_strings(docs))
    joined = lambda found: ",".join(f"{kind}:{start}:{end}" for kind, start, end in found)

    def row(doc_id, text):
        return doc_id, *map(joined, spans(text, models))

    return map_texts(docs, row, "doc_id long, known string, spans string")


def redact_secrets(docs: DataFrame, models: MarkovPair | None = None) -> DataFrame:
    """``docs`` with every secret in a text replaced by a mark."""
    models = models or train(labelled_strings(docs))

    def edit(text):
        found = spans(text, models)[1]
        if not found:
            return text
        kept, at = [], 0
        for _, start, end in found:
            if start >= at:
                kept += [text[at:start], REDACTED]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    return edit_texts(docs, edit)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document of the corpus: counts by form, and all spans."""
    found = find_secrets(corpus_table(spark, tables))
    count = lambda kind: F.regexp_count("known", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in FORMS],
                        F.sha2("known", 256).alias("base_sha256"), "spans")
