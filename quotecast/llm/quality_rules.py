"""Quality of texts by a table of rules.

Each rule bounds one measure of a text: its length, its symbols, how many of its
words are stop words, or what share of its lines repeat or end in the middle.  The
table is compiled into a projection of built-in column functions on the row that
holds the text, so nothing is shuffled and no text leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import corpus_table

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on with as by be this are at from or an not have he you "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an er "
    "de la le et les des en un du une que pour est dans qui par sur pas au avec il ne se ce plus "
    "el y los se las del por con no una su para al lo como más pero sus"
).split()
SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


class Rule(NamedTuple):
    """A text passes if ``count``, divided by the count ``per`` where there is one,
    lies between the bounds.  Shares of less than ``since`` say too little and pass.
    The names are columns of ``text_counts``."""

    name: str
    count: str
    per: str | None = None
    least: float = float("-inf")
    most: float = float("inf")
    since: int = 1


# What no text for training may fail.
BASE_RULES = [
    Rule("too few words", "n_words", least=10),
    Rule("repeated passages", "n_repeat_words", "n_words", most=0.2),
]
RULES = [
    Rule("word length", "word_chars", "n_words", least=3, most=10, since=50),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("exclamation marks", "n_exclamations", "n_words", most=0.2),
    Rule("capitals", "n_capitals", "n_letters", most=0.5),
    Rule("letters", "n_letters", "word_chars", least=0.6, since=200),
    Rule("stop words", "n_stop_words", "n_words", least=0.06, since=50),
    Rule("words said twice", "n_echoes", "n_words", most=0.2),
    Rule("repeated lines", "n_dup_lines", "n_lines", most=0.3, since=5),
    Rule("bullet lines", "n_bullet_lines", "n_lines", most=0.9, since=5),
    Rule("lines cut short", "n_cut_lines", "n_lines", most=0.3, since=5),
]


def text_counts(docs: DataFrame) -> DataFrame:
    """Per document the counts that rules are made of, all long.

    Words are runs of other characters than ASCII white space, lines are those
    with a word.  ``n_repeat_words`` counts words inside any stretch of five words
    that occurs twice or more in the text, its first occurrence included.  Null
    texts count as empty; repeated rows each give a row.
    """
    text, words = F.col("text"), F.col("words")
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    # Punctuation around a word doesn't count.
    bare = F.regexp_replace(F.lower(text), rf"[^\p{{L}}{SPACE}]+", "")
    stops = F.filter(F.split(bare, f"[{SPACE}]+"), lambda word: word.isin(STOP_WORDS))
    echoes = F.filter(words, lambda word, at: F.get(words, at + 1) == word)
    matching = lambda pattern: F.size(F.filter("lines", lambda line: line.rlike(pattern)))
    counts = {
        "n_words": F.size(words),
        "word_chars": "word_chars",
        "n_symbols": "n_symbols",
        "n_exclamations": "n_exclamations",
        "n_letters": "n_letters",
        "n_capitals": "n_capitals",
        "n_stop_words": "n_stop_words",
        "n_echoes": F.size(echoes),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": matching(rf"^[{SPACE}]*[-*•‣·]"),
        "n_cut_lines": matching(rf"(\.\.\.|…)[{SPACE}]*$"),
        "n_repeat_words": "n_repeat_words",
    }
    return (_repeated_words(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", F.array_remove(F.split(text, f"[{SPACE}]+"), "").alias("words"), lines.alias("lines"),
                left(f"[{SPACE}]+").alias("word_chars"), left(f"[^{SYMBOLS}]+").alias("n_symbols"),
                left("[^!¡]+").alias("n_exclamations"), left(r"\P{L}+").alias("n_letters"),
                left(r"\P{Lu}+").alias("n_capitals"), F.size(stops).alias("n_stop_words")))
        # Exploding one row into one keeps filters on the counts from repeating all of this below them.
        .select("doc_id", F.inline(F.array(F.struct(*[
            (F.col(made) if isinstance(made, str) else made).cast("long").alias(name) for name, made in counts.items()])))))


def _repeated_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``.

    Most texts have as many distinct hashes as stretches, so none repeats.  In the
    others stretches are sorted by hashes of 96 bits, which brings equal ones
    together in time that barely grows faster than the text.
    """
    parts = lambda at: [F.get("words", at + offset) for offset in range(WINDOW)]
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(0)))
    stretches = F.transform("hashes", lambda found, at: F.struct(
        found.alias("long"), F.hash(*parts(at)).alias("short"), at.alias("at")))

    def repeated(found: Column, at: Column) -> Column:
        same = lambda other: F.coalesce((other["long"] == found["long"]) & (other["short"] == found["short"]),
                                        F.lit(False))
        return F.when(same(F.get("stretches", at - 1)) | same(F.get("stretches", at + 1)), found["at"])

    # A stretch adds the words up to the next one that repeats, and all of its own at most.
    added = F.transform("repeats", lambda start, at: F.least(
        F.coalesce(F.get("repeats", at + 1) - start, F.lit(WINDOW)), F.lit(WINDOW)))
    names = texts.columns
    return (texts.select("*", F.transform(starts, lambda _, at: F.xxhash64(*parts(at))).alias("hashes"))
            .select(*names, F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"),
                                   F.sort_array(stretches)).alias("stretches"))
            .select(*names, F.sort_array(F.array_compact(F.transform("stretches", repeated))).alias("repeats"))
            .select(*names, F.coalesce(F.aggregate(added, F.lit(0), lambda total, more: total + more), F.lit(0))
                    .alias("n_repeat_words")))


def broken(rules: list[Rule]) -> Column:
    """Names of the rules that a row of counts breaks, in the table's order; a share
    of nothing breaks none."""
    def broken_name(rule: Rule) -> Column:
        value = F.try_divide(rule.count, rule.per) if rule.per else F.col(rule.count)
        says = F.col(rule.per) >= rule.since if rule.per else F.lit(True)
        return F.when(says & ~value.between(rule.least, rule.most), rule.name)

    return F.array_compact(F.array(*map(broken_name, rules)))


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None,
                  base_rules: list[Rule] | None = None) -> DataFrame:
    """Counts of every document, the rules it breaks and whether it is ``kept``.

    A text that breaks a base rule has ``base_failed``; one that breaks any rule
    isn't kept.  Null and empty texts have too few words.
    """
    return (text_counts(docs)
            .select("*", broken(BASE_RULES if base_rules is None else base_rules).alias("base_broken"),
                    broken(RULES if rules is None else rules).alias("more_broken"))
            .select("*", (F.size("base_broken") > 0).alias("base_failed"),
                    (F.size("base_broken") + F.size("more_broken") == 0).alias("kept"),
                    F.concat("base_broken", "more_broken").alias("broken_rules"))
            .drop("base_broken", "more_broken"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of the documents of the corpus by all rules."""
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    judged = judge_quality(corpus_table(spark, tables))
    return judged.select(*first, *[name for name in judged.columns if name not in first])
