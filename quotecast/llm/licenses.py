"""Licence notices in documents, by likeness to known notices.

A notice is a sentence, a file header or a whole licence text.  It is looked for
in windows of its own length, wherever a telling word pair of it occurs and
across line and paragraph ends, and in whole lines and paragraphs, which may
hold more words than the notice.  A passage carries the licence whose notice
shares the most word pairs with it, measured by the Dice coefficient.  Documents
without a telling pair, nearly all, aren't looked at any further.  All of it is
built-in column functions on the row that holds the text.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table

# Whole texts of licences by identifier.
TEXTS = {path.stem: path.read_text("utf-8")
         for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
# Licence identifiers and the notices by which documents declare them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                   "file except in compliance with the License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in "
                     "the LICENSE file."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms "
                "of the GNU General Public License as published by the Free Software Foundation, either "
                "version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
                     "International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
                   "agreements. See the NOTICE file distributed with this work for additional information regarding "
                   "copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *[(license, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the "
                f"GNU {kind} Public License as published by the Free Software Foundation, either version {version} "
                "of the License, or (at your option) any later version.")
      for license, work, kind, version in [
          ("GPL-2.0", "program", "General", "2"), ("LGPL-2.1", "library", "Lesser General", "2.1"),
          ("LGPL-3.0", "program", "Lesser General", "3"),
          ("AGPL-3.0", "program", "Affero General", "3")]],
    # Tags at the head of source files.
    *[(license, f"SPDX-License-Identifier: {license}") for license in TEXTS],
    # Whole licence texts.
    *TEXTS.items(),
]
LEAST_DICE = 0.8


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters and digits
    one space; line ends stay."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(plain, " ?\n ?", "\n")


def numbered_pairs(words: Column) -> Column:
    """Pairs of neighbouring words, in order, as 64-bit numbers."""
    return F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                      lambda one, other: F.xxhash64(one, other))


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None,
                  least: float = LEAST_DICE) -> DataFrame:
    """Per document its distinct ``licenses`` and the ``notices`` found: the
    licence, its Dice coefficient and the normalised passage, in text order.

    Of passages that overlap the likest counts; equally good licences resolve to
    the first by name.  Null, empty and notice-free texts have empty lists;
    repeated rows each give a row.
    """
    known, telling = _known_notices(docs.sparkSession, notices or NOTICES, least)
    plain = F.trim(F.coalesce(normalised(F.col("text")), F.lit("")), F.lit(" \n"))

    # Notices of which the document has enough pairs, in whatever places.
    hits = F.filter("pairs", lambda pair: pair.isin(telling))
    likely = F.filter(known, lambda notice: F.arrays_overlap("hits", notice.telling) & (
        F.size(F.array_intersect("pairs", notice.pairs)) >= notice.enough))

    # First words of lines and paragraphs keep a mark.
    marked = F.split(F.regexp_replace(F.regexp_replace("plain", "\n\n+", " \u0002"), "\n", " \u0001"), " ")
    places = F.filter(F.transform("pairs", lambda pair, at: F.struct(pair.alias("pair"), at.alias("at"))),
                      lambda place: F.array_contains("hits", place.pair))

    def starts(pattern: str) -> Column:
        at = F.transform(marked, lambda word, at: F.when((at == 0) | word.rlike(pattern), at + 1))
        return F.concat(F.array_compact(at), F.array(F.size("words") + 1))

    def stretches(bounds: str) -> Column:
        return F.zip_with(F.slice(bounds, 1, F.size(bounds) - 1), F.slice(bounds, 2, F.size(bounds)),
                          lambda start, end: F.struct(start.alias("start"), (end - start - 1).alias("size")))

    def candidates(notice: Column) -> Column:
        """Windows for one notice, and the lines and paragraphs of a fitting size."""
        offsets = F.transform("places", lambda place: F.struct(
            place["at"].alias("at"), F.array_position(notice.telling, place.pair).cast("int").alias("number")))
        windows = F.array_distinct(F.transform(
            F.filter(offsets, lambda found: found.number > 0), lambda found: F.struct(
                F.greatest(found["at"] - F.element_at(notice.offsets, found.number) + 1, F.lit(1)).alias("start"),
                notice.length.alias("size"))))
        # Pairs may repeat in a passage, but no notice does so often enough to double its words.
        fitting = F.filter("stretches", lambda found: found.size.between(
            notice.enough, 2 * F.size(notice.pairs) * (2 - least) / least))
        return F.transform(F.concat(windows, fitting), lambda found: F.struct(
            notice.license.alias("license"), notice.pairs.alias("known"), notice.enough.alias("enough"),
            found.start.alias("start"), F.slice("pairs", found.start, found.size).alias("own")))

    # Each step names what the next one uses more than once.
    shared = F.transform(F.flatten(F.transform("likely", candidates)), lambda found: F.struct(
        found.license.alias("license"), F.size(found.known).alias("size"), found.enough.alias("enough"),
        found.start.alias("start"), found.own.alias("own"),
        F.array_intersect(found.own, found.known).alias("ahead"),
        F.get(F.array_intersect(F.reverse(found.own), found.known), F.lit(0)).alias("last")))
    # What counts as the place of a notice is from the first pair shared with it to the last.
    cut = F.transform(F.filter(shared, lambda found: F.size(found.ahead) >= found.enough), lambda found: F.struct(
        found.license.alias("license"), found["size"].alias("size"), found.start.alias("start"),
        F.size(found.ahead).alias("shared"),
        (2 * F.size(found.ahead) / (found["size"] + F.size(F.array_distinct(found.own)))).alias("dice"),
        F.array_position(found.own, F.get(found.ahead, F.lit(0))).cast("int").alias("from"),
        (F.size(found.own) + 1 - F.array_position(F.reverse(found.own), found["last"])).cast("int").alias("to")))
    reached = F.array_sort(F.transform(F.filter(cut, lambda found: found.dice >= least), lambda found: F.struct(
        (found.start + found["from"] - 1).alias("start"), (found.start + found["to"]).alias("end"),
        F.struct(-found.dice, -found.shared, found.license).alias("order"),
        found.license.alias("license"), found.dice.alias("dice"))))

    def resolve(kept: Column, found: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (last.end < found.start), F.concat(kept, F.array(found)))
                .when(found.order < last.order, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(found)))
                .otherwise(kept))

    best = F.aggregate("reached", F.slice("reached", 1, 0), resolve)
    passage = lambda found: F.array_join(F.slice("words", found.start, found.end - found.start + 1), " ")
    only_likely = lambda column: F.when(F.size("likely") > 0, column)
    return (docs.select("doc_id", plain.alias("plain"))
            .select("doc_id", "plain", F.split("plain", "[ \n]+").alias("words"))
            .select("*", numbered_pairs(F.col("words")).alias("pairs"))
            .select("*", F.array_distinct(hits).alias("hits"))
            .select("*", F.when(F.size("hits") > 0, likely).otherwise(F.slice(known, 1, 0)).alias("likely"))
            .select("*", only_likely(places).alias("places"), only_likely(starts("^[\u0001\u0002]")).alias("lines"),
                    only_likely(starts("^\u0002")).alias("paragraphs"))
            .select("*", F.array_distinct(F.concat(stretches("lines"), stretches("paragraphs"))).alias("stretches"))
            .select("doc_id", "words", only_likely(reached).alias("reached"))
            .select("doc_id", F.coalesce(F.transform(best, lambda found: F.struct(
                found.license.alias("license"), found.dice.alias("dice"), passage(found).alias("passage"))),
                F.array().cast("array<struct<license:string,dice:double,passage:string>>")).alias("notices"))
            .select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices"))


def _known_notices(spark: SparkSession, notices: list[tuple[str, str]], least: float) -> tuple[Column, list[int]]:
    """A constant array of the notices with their pairs, and all telling pairs."""
    words = F.split(F.trim(normalised(F.col("notice")), F.lit(" \n")), "[ \n]+")
    rows = (spark.createDataFrame(notices, "license string, notice string").select("license", words.alias("words"))
            .select("*", numbered_pairs(F.col("words")).alias("pairs")).collect())
    numbers = lambda values, kind: F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")
    known, all_telling = [], set()
    for row in rows:
        if not row.pairs:
            continue
        distinct = list(dict.fromkeys(row.pairs))
        # Three pairs or fewer say too little unless all of them are there.
        enough = len(distinct) if len(distinct) < 4 else math.ceil(len(distinct) * least / (2 - least) - 1e-9)
        telling = telling_pairs(row.words, row.pairs, enough)
        all_telling |= telling.keys()
        known.append(F.struct(
            F.lit(row.license).alias("license"), numbers(distinct, "bigint").alias("pairs"),
            F.lit(len(row.pairs)).alias("length"), F.lit(enough).alias("enough"),
            numbers(telling, "bigint").alias("telling"), numbers(telling.values(), "int").alias("offsets")))
    return F.array(*known), sorted(all_telling)


def telling_pairs(words: list[str], pairs: list[int], enough: int) -> dict[int, int]:
    """Pairs of a notice of which every passage that reaches the threshold has
    one, with their first places.

    Such a passage shares ``enough`` of the notice's distinct pairs or more, so it
    can't lack all of any larger rest.  Pairs that occur once in the notice tell
    where it starts, and long ones are rare in other text.
    """
    counts, first = Counter(pairs), {}
    for at, pair in enumerate(pairs):
        first.setdefault(pair, at)
    order = sorted(first, key=lambda pair: (counts[pair], -len(words[first[pair]] + words[first[pair] + 1]), pair))
    return {pair: first[pair] for pair in order[:len(first) - enough + 1]}


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that the documents of the corpus declare."""
    return find_licenses(corpus_table(spark, tables))
