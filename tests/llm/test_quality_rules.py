"""Quality rules against a plain reading of each text, and against labels."""

from __future__ import annotations

import os
import re
from collections import Counter

from quotecast.llm import quality_rules
from quotecast.llm.quality_rules import Rule

WORD = r"[^\x20\x09-\x0D]"
# Invented texts with odd spaces, repeats that overlap and touch, and none at all.
TEXTS = [
    None, "", " \t\n\x0b\f\r ", "one", "a b c d e a b c d e", "a a a a a a a", "a b c d e f a b c d e g b c d e f",
    "x\n\nx\n x\nx\n", "no break stays one word so does this", "# * $ % & | < > \\ / #tag 50%",
    "ünïcode 字 😀 words, ¡oh! the end…\n- point\n• point", "p q r s t " * 300, " ".join(map(str, range(3000))) + " 0 1 2 3 4",
]


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"{WORD}+", text)
    stretches = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
    often = Counter(stretches)
    repeated = {at + more for at, found in enumerate(stretches) if often[found] > 1 for more in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_counts_equal_a_plain_reading(spark, sf001):
    read = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").limit(300).collect()
    texts = TEXTS + [row.text for row in read]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_rules.judge_quality(docs).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == counted(texts[row.doc_id]), texts[row.doc_id]


def test_rules_name_what_they_catch(spark):
    plain = " ".join(f"the word{at} of" for at in range(30))
    texts = {"symbols": plain.replace(" ", "# "), "capitals": plain.upper(), "exclamation marks": plain.replace(" ", "!! "),
             "words said twice": " ".join(f"the the word{at} word{at} of of" for at in range(30)),
             "stop words": " ".join(f"word{at}" for at in range(60)), "too few words": "the end",
             "repeated passages": plain + " " + plain, "repeated lines": plain + "\nagain" * 9,
             "bullet lines": "\n".join(f"- the word{at} of" for at in range(30)),
             "lines cut short": "\n".join(f"the word{at} of..." for at in range(30)), "": plain}
    docs = spark.createDataFrame([(at, text) for at, text in enumerate(texts.values())], "doc_id long, text string")
    for row in quality_rules.judge_quality(docs).collect():
        name = list(texts)[row.doc_id]
        assert name in row.broken_rules or not name and row.kept, (name, row.broken_rules)
        assert row.kept == (not row.broken_rules)


def test_filter_on_the_verdict_reads_texts_once(spark):
    docs = spark.createDataFrame([(1, " ".join(f"the word{at} of" for at in range(20_000)))], "doc_id long, text string")
    judged = quality_rules.judge_quality(docs).where("kept and n_repeat_words = 0")
    assert judged.count() == 1
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("xxhash64") == 1


def test_own_table_of_rules(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one")], "doc_id long, text string")
    judged = quality_rules.judge_quality(docs, [Rule("longer", "n_words", least=2)], base_rules=[])
    assert {row.doc_id: row.broken_rules for row in judged.collect()} == {1: [], 2: ["longer"]}


def test_labelled_documents(spark, sf001):
    """Nearly all texts labelled good are kept, nearly all labelled bad go."""
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).select("doc_id", "quality")
    found = Counter((row.quality, row.kept) for row in
                    quality_rules.document_quality(spark, sf001).where("n_words >= 10").join(labels, "doc_id").collect())
    assert found[1, True] >= 0.97 * (found[1, True] + found[1, False])
    assert found[0, False] >= 0.95 * (found[0, True] + found[0, False])


def test_stays_in_built_in_functions(spark, sf001):
    plan = quality_rules.document_quality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
