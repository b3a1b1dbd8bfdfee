"""Exact token counts of whole documents, to budget a training run.

Words that a vocabulary holds as one token are counted without running any
merge; see ``word_bpe`` for how that is proved and what happens to the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotecast.llm.corpus import corpus_table, map_texts
from quotecast.llm.word_bpe import default_vocabulary, word_table

CONTEXT_TOKENS = 2048


def count_tokens(docs: DataFrame, vocabulary: str | None = None,
                 context: int = CONTEXT_TOKENS) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it exceeds the context.

    Begin, end and padding tokens don't count.  A null text counts as empty;
    repeated rows each give a row.
    """
    vocabulary = vocabulary or default_vocabulary()

    def row(doc_id, text):
        n_tokens = word_table(vocabulary).count(text)
        return doc_id, len((text or "").encode()), n_tokens, n_tokens > context

    return map_texts(docs, row, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document of the corpus."""
    return count_tokens(corpus_table(spark, tables))
