"""Reading quote fields out of landed HTML pages.

An element matches a class when its ``class`` attribute holds the whole
token: ``px-last`` matches ``class="px-last big"`` but not ``px-last-x``.  Its
text is its full text content.  A regular expression cuts a page into tags, each
with the text behind it; how many elements are open at each tag then tells where an
element ends, also where end tags are missing.  All of it is built-in expressions.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotecast.functions.numeric import col_
from quotecast.functions.text import parse_grouped_number, trim_unicode

# The texts that quotes are read from: class token and how many come before it.
QUOTE_TEXTS = [("px-last", 0), ("px-stat", 0), ("px-stat", 1), ("px-kv", 2), ("px-pct", 0)]
CLASSES = list(dict.fromkeys(token for token, _ in QUOTE_TEXTS))

# Elements that have neither content nor an end tag.
VOID_ELEMENTS = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
                 "track", "wbr"]

_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/=>]*+(?:{_VALUE})?+"
_COMMENT = r"<!--.*?(?:-->|\z)|<(?:[!?]|/(?![a-z]))[^>]*+>"
# Group 1 is set, but empty, at elements whose content is no markup; 2 is the tag's name, 3 its
# attributes, 4 the text up to the next tag.
_TAG = (rf"(?is)(?:{_COMMENT}|<(?:(?=(?:script|style)[\s/>])()|)(/?[a-z][^\s/>]*+)((?:{_ATTRIBUTE})*+[\s/]*+)>)"
        r"(\1(?:(?!</\2[\s/>]).)*+|(?:[^<]++|<(?![a-z/!?]))*+)")
_NAME = r"^<(/?[A-Za-z][^\s/>]*+)"


def _class_pattern(token: str) -> str:
    """A tag whose first attribute named ``class`` holds ``token``."""
    token = re.escape(token)
    other = rf"[\s/]*+(?!class[\s=/])[^\s/>][^\s/=>]*+(?:{_VALUE})?+"
    return (rf"(?is)^<[a-z][^\s/>]*+(?:{other})*+[\s/]*+class\s*+=\s*+(?:\"(?:[^\"]*\s)?{token}[\s\"]|'(?:[^']*\s)?{token}[\s']"
            rf"|{token}[\s>])")


def _decoded(text: Column) -> Column:
    """Text with its character references read, also those without a semicolon."""
    whole = F.regexp_replace(text, r"(?i)&(#\d++|#x[0-9a-f]++|(?:nbsp|amp|lt|gt|quot)(?![a-z0-9]*;))(?!;)", r"&$1;")
    return F.when(text.contains("&"), F.java_method(
        F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"),
        F.replace(whole, F.lit("&apos;"), F.lit("'")))).otherwise(text)


def _dealt_out(pages: DataFrame) -> DataFrame:
    """Give every core pages to read where they landed in fewer pieces than that."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages if pages.isStreaming or pages.rdd.getNumPartitions() >= cores else pages.repartition(cores)


def read_quote_texts(pages: DataFrame) -> DataFrame:
    """Replace the column ``html`` by ``quote_texts``: the texts of ``QUOTE_TEXTS``,
    null where a page has no such element."""
    names = [name for name in pages.columns if name != "html"]
    part = lambda tag, group: F.regexp_extract(tag, _TAG, group)
    likely = F.array_compact(F.transform("tags", lambda tag, at: F.when(
        reduce(or_, [tag.contains(token) for token in CLASSES]), F.struct(tag.alias("tag"), at.alias("at")))))
    holders = {token: F.filter("likely", lambda found: found["tag"].rlike(_class_pattern(token))) for token in CLASSES}
    starts = F.array(*[F.get(F.col(f"{token}.at"), F.lit(number)) for token, number in QUOTE_TEXTS])

    def step(tag: Column, at: Column) -> Column:
        """A tag and its name, empty if nothing opens; where a text starts, its number is ahead."""
        attributes = part(tag, 3)
        closed = tag.contains("/>") & attributes.endswith("/") & ~attributes.rlike(r"=\s*[^\s\"']*/$")
        name, number = F.get("opened", at), F.array_position("starts", at)
        return F.struct(tag.alias("tag"), F.when(name.isin(VOID_ELEMENTS) | closed, "")
                        .when(number > 0, F.concat(F.lit("#"), number, F.lit(" "), name)).otherwise(name).alias("name"))

    def inside(state: Column) -> Column:
        """Tags whose text is part of one wanted, with all that is open there."""
        return F.when(state.open.contains("#"), F.array_append(state.inside, F.struct(
            state.open.alias("open"), state.last.alias("tag")))).otherwise(state.inside)

    def walk(state: Column, step: Column) -> Column:
        """Keep the names of open elements, innermost first.  An end tag closes all
        elements up to its own; numbers go with the element behind them."""
        name = step["name"]
        place = F.instr(state.open, F.concat(F.lit(" "), F.substr(name, F.lit(2)), F.lit(" ")))
        return F.struct(
            F.when(name == "", state.open).when(~name.startswith("/"), F.concat(F.lit(" "), name, state.open))
            .when(place > 0, F.substr(state.open, place + F.length(name))).otherwise(state.open).alias("open"),
            step["tag"].alias("last"), inside(state).alias("inside"))

    nothing = F.struct(F.lit(" ").alias("open"), F.lit("").alias("last"),
                       F.array().cast("array<struct<open:string,tag:string>>").alias("inside"))

    def text(number: int) -> Column:
        # One element may hold several of the classes; its first number counts.
        start = F.get("starts", F.lit(number))
        mark = F.concat(F.lit(" #"), F.array_position("starts", start), F.lit(" "))
        own = F.filter("inside", lambda found: found.open.contains(mark))
        joined = F.array_join(F.transform(own, lambda found: part(found["tag"], 4)), "")
        return F.when(start.isNotNull(), _decoded(joined))

    return (_dealt_out(pages).select(*names, F.regexp_extract_all("html", F.lit(_TAG), F.lit(0)).alias("tags"))
            .select("*", likely.alias("likely"))
            .select("*", *[found.alias(token) for token, found in holders.items()])
            .select(*names, "tags", starts.alias("starts"), F.transform("tags", lambda tag: F.lower(
                F.regexp_extract(tag, _NAME, 1))).alias("opened"))
            .select(*names, "starts", F.when(F.size(F.array_compact("starts")) > 0, F.aggregate(
                F.transform("tags", step), nothing, walk, inside)).alias("inside"))
            # Exploding one row into one keeps filters on the texts from repeating all of this below them.
            .select(*names, F.explode(F.array(F.array(*[text(number) for number in range(len(QUOTE_TEXTS))])))
                    .alias("quote_texts")))


def quote_text(token: str, n: int) -> Column:
    """Trimmed text of the n-th (0-based) element holding ``token``, one of
    ``QUOTE_TEXTS``, of pages read by ``read_quote_texts``; null if absent."""
    return trim_unicode(F.get("quote_texts", F.lit(QUOTE_TEXTS.index((token, n)))))


def split_range(text: str | Column, separator: str = " - ") -> tuple[Column, Column]:
    """Split 'low - high' text on the separator; no separator gives nulls.

    The first part is the low, the second the high, each trimmed.
    """
    t = col_(text)
    parts = F.split(t, re.escape(separator), 2)
    has_sep = F.instr(t, separator) > 0
    low = F.when(has_sep, trim_unicode(F.get(parts, 0)))
    high = F.when(has_sep, trim_unicode(F.get(parts, 1)))
    return low, high


def quote_fields() -> dict[str, Column]:
    """The quote fields of pages read by ``read_quote_texts`` as typed columns.

    close = first ``px-last``; prev_close = first ``px-stat``; the second
    ``px-stat`` holds the day range 'low - high'; open = third ``px-kv``;
    change_percent_text = first ``px-pct`` kept as text.
    """
    low_text, high_text = split_range(quote_text("px-stat", 1))
    return {
        "close": parse_grouped_number(quote_text("px-last", 0)),
        "prev_close": parse_grouped_number(quote_text("px-stat", 0)),
        "day_low": parse_grouped_number(low_text),
        "day_high": parse_grouped_number(high_text),
        "open": parse_grouped_number(quote_text("px-kv", 2)),
        "change_percent_text": quote_text("px-pct", 0),
    }
