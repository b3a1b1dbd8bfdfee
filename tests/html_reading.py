"""Brute-force reading of quote pages with Python's html.parser, used to
check the expressions that jobs read them with."""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)")


class _Elements(HTMLParser):
    """Every element's class tokens and full text content, in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements: list[tuple[str, list[str], list[str]]] = []
        self.open: list[tuple[str, list[str], list[str]]] = []

    def handle_starttag(self, tag, attrs):
        element = (tag, (dict(attrs).get("class") or "").split(), [])
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_endtag(self, tag):
        # Close up to the matching open element (unclosed ones end with it).
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data):
        for _, _, text in self.open:
            text.append(data)


def class_texts(markup: str, token: str) -> list[str]:
    """Texts of the elements whose class holds ``token``, in page order."""
    parser = _Elements()
    parser.feed(markup)
    parser.close()
    return ["".join(text) for _, classes, text in parser.elements if token in classes]


def number(text: str | None) -> float | None:
    """Commas removed, then a plain decimal; anything else is None."""
    if text is None:
        return None
    t = text.strip().replace(",", "")
    return float(t) if _DECIMAL.fullmatch(t) else None


def quote_fields(markup: str) -> tuple:
    """(close, prev_close, day_low, day_high, open, change_percent_text)."""
    last, stat = class_texts(markup, "px-last"), class_texts(markup, "px-stat")
    kv, pct = class_texts(markup, "px-kv"), class_texts(markup, "px-pct")
    low = high = None
    if len(stat) > 1 and " - " in stat[1].strip():
        a, b = stat[1].strip().split(" - ", 1)
        low, high = number(a), number(b)
    return (number(last[0]) if last else None, number(stat[0]) if stat else None, low, high,
            number(kv[2]) if len(kv) > 2 else None, pct[0].strip() if pct else None)
