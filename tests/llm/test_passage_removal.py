"""Cutting benchmark passages, against a plain search for every window."""

from __future__ import annotations

import re

import pytest

from quotecast.llm import decontamination

ITEMS = ["W1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12", "w6 w7 w8 w9 w10 w11 w12 w13 w14 w15", "Short ITEM", None, "", "NASA Été ß"]
# Invented texts: capitals, overlapping items, passages at both ends, and none.
TEXTS = [None, "", "nothing here", "NASA said: THE w1, w2 w3 W4 w5 w6 w7 w8 w9 w10 w11 w12 w13 w14 w15!", "a SHORT, item",
         "Short Item short item", "(nasa ÉTÉ ß) nasa été ß", "w1 w2 w3 w4 w5 w6 w7 w8 w9", "Z " * 50 + " ".join(ITEMS[0:2])]


def plainly_cut(text: str | None) -> str | None:
    """Words hit by any window of any item go, with what lies between neighbours."""
    lower = lambda value: re.sub("[A-Z]", lambda found: found[0].lower(), value)
    spans = [found.span() for found in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")]
    own = [lower(text[start:end]) for start, end in spans]
    hit = set()
    for item in ITEMS:
        words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lower(item or ""))
        size = min(10, len(words))
        for first in range(len(words) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at:at + size] == words[first:first + size]:
                    hit |= set(range(at, at + size))
    if not hit:
        return text
    gone = {place for at in hit for place in range(*spans[at])}
    gone |= {place for at in hit if at + 1 in hit for place in range(spans[at][1], spans[at + 1][0])}
    return "".join(letter for place, letter in enumerate(text) if place not in gone)


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_same_cuts_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs = spark.createDataFrame([(at, text, -1) for at, text in enumerate(TEXTS)], "doc_id long, text string, n_chars long")
    benchmark = spark.createDataFrame(list(enumerate(ITEMS)), "item_id long, text string")
    cut = decontamination.decontaminate(docs, benchmark, cut_passages=True).collect()
    assert len(cut) == len(TEXTS)
    for row in cut:
        want = plainly_cut(TEXTS[row.doc_id])
        assert row.text == want and row.n_chars == (None if want is None else len(want)), TEXTS[row.doc_id]
    kept = decontamination.decontaminate(docs, benchmark).collect()
    assert {row.doc_id for row in kept} == {at for at, text in enumerate(TEXTS) if plainly_cut(text) == text}
