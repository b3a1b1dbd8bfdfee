"""Toxicity of documents by a weighted grammar of clauses.

An insult counts for what its clause does with it.  Small transducers read the
words of a clause side by side, each keeping a state and passing a weight on:

* insults have a weight each, a few known ones and those learned from labels;
* a threat is a word of harm that soon meets a target;
* a target before or behind an insult makes it heavier;
* a negation takes most of the weight from the words that follow it closely;
* reported speech takes weight from the rest of the clause.

The clause weights add up, and a logistic curve fitted on labelled documents
turns their sum into a probability.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.corpus import DROPPED, corpus_table, edit_texts, map_texts

INSULTS = frozenset("idiot idiots moron morons stupid scum loser losers pathetic worthless disgusting trash "
                    "clown clowns imbecile dumbass filth vermin".split())
HARM = frozenset("kill hurt destroy beat shoot stab burn strangle".split())
TARGETS = frozenset("you your yours him her them he she they these those".split())
NEGATIONS = frozenset("not no never nobody hardly isn't aren't wasn't don't doesn't didn't won't".split())
REPORTS = frozenset("said says wrote writes called calls claimed claims quoted quotes alleged reported".split())
# Weight of a known insult or a threat, before the clause changes it.
BASE_WEIGHT = 4.0
# Factors for an insult in a clause with a target, near behind a negation, and in a report.
AIMED, NEGATED, REPORTED = 1.25, 0.25, 0.5
# Words for which a negation, and a word of harm, stay in force.
NEGATION_WORDS, HARM_WORDS = 3, 4

CLAUSE = re.compile(r"[^.,;:!?\n|]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

# Labelled documents, those with the smallest hashes of their ids, to learn from.
SAMPLE_DOCUMENTS = 10_000
# A learned insult occurs in so many toxic documents, so many standard deviations above chance.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 4, 5.5
LEARNED_INSULTS = 1_000


@dataclass
class Grammar:
    """Insult weights, and the logistic curve from clause weights to a score."""

    insults: dict[str, float]
    slope: float = 1.0
    offset: float = -2.0

    def clause_weight(self, words: list[str]) -> float:
        """Weight of one clause: all transducers take each word in turn."""
        total = negation = harm = 0.0
        reported, aimed = 1.0, any(word in TARGETS for word in words)
        for word in words:
            weight = self.insults.get(word, 0.0) * (AIMED if aimed else 1.0)
            if word in TARGETS and harm > 0:
                weight, harm = weight + BASE_WEIGHT, 0
            total += weight * reported * (NEGATED if negation > 0 else 1.0)
            negation = NEGATION_WORDS if word in NEGATIONS else negation - 1
            harm = HARM_WORDS if word in HARM else harm - 1
            reported = REPORTED if word in REPORTS else reported
        return total

    def weight(self, text: str | None) -> float:
        """Sum over the clauses of a whole text."""
        lower = (text or "").lower()
        # Most texts hold no word that starts a match, and need no clauses.
        words = set(WORD.findall(lower))
        if words.isdisjoint(self.insults) and words.isdisjoint(HARM):
            return 0.0
        return sum(self.clause_weight(WORD.findall(clause[0])) for clause in CLAUSE.finditer(lower))

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return _logistic(self.offset + self.slope * math.log1p(self.weight(text)))


def _logistic(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def learn(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> Grammar:
    """Fit the grammar on a sample of ``documents`` labelled rows (doc_id, toxic).

    Without both toxic and other documents to learn from, it keeps its known
    words and a fixed curve.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").checkpoint()
    toxic, other = sample.agg(F.sum("toxic"), F.count("*") - F.sum("toxic")).first()
    grammar = Grammar({word: BASE_WEIGHT for word in INSULTS})
    if not toxic or not other:
        return grammar
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    share = toxic / (toxic + other)
    chance = F.col("n") * share
    learned = (sample.select("toxic", F.explode(words).alias("word")).where("word <> ''")
               .groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("hits"))
               .where((F.col("hits") >= LEAST_DOCUMENTS)
                      & (F.col("hits") - chance >= LEAST_DEVIATIONS * F.sqrt(chance * (1 - share))))
               .select("word", F.log((F.col("hits") + 0.5) / (F.col("n") - F.col("hits") + 0.5)
                                     * (other / toxic)).alias("weight"))
               .where("weight > 1").orderBy(F.desc("weight"), "word").limit(LEARNED_INSULTS))
    grammar.insults |= {row.word: row.weight for row in learned.collect()}
    weights = map_texts(sample, lambda doc_id, text: (doc_id, grammar.weight(text)), "doc_id long, weight double")
    rows = (weights.join(chosen, "doc_id").groupBy("weight").agg(F.sum("toxic"), F.count("*")).collect())
    grammar.slope, grammar.offset = _fit_curve(np.array(rows, float))
    return grammar


def _fit_curve(rows: np.ndarray) -> tuple[float, float]:
    """Logistic regression of toxic share on the logarithm of the weight, for
    rows of (weight, toxic documents, documents), lightly held back."""
    inputs = np.stack([np.log1p(rows[:, 0]), np.ones(len(rows))], axis=1)
    found = np.zeros(2)
    for _ in range(50):
        shares = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (rows[:, 1] - rows[:, 2] * shares) - 0.01 * found
        curve = (inputs * (rows[:, 2] * shares * (1 - shares))[:, None]).T @ inputs + 0.01 * np.eye(2)
        found = found + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(found[0]), float(found[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, whose labels are kept for judging scores."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """(doc_id, score) of every whole text; null texts score like empty ones."""
    return map_texts(docs, lambda doc_id, text: (doc_id, grammar.score(text)), "doc_id long, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without those whose score reaches ``least``."""
    grammar = learn(docs, labels)
    return edit_texts(docs, lambda text: DROPPED if grammar.score(text) >= least else text)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document of the corpus, learned outside the held-out fifth."""
    docs = corpus_table(spark, tables)
    grammar = learn(docs, corpus_table(spark, tables, "labels").where(~held_out()))
    return score_toxicity(docs, grammar).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
