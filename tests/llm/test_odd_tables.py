"""Every operator takes null ids and texts, repeated rows, very long texts,
extra columns with the names it uses itself, and tables without rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from quotecast.llm import (
    decontamination, licenses, quality_rules, quartile_digest, secrets, sentence_pieces, sequence_files, simhash,
    suffix_dedup, token_counts, toxicity,
)

COLUMNS = "doc_id long, text string, simhash long, ranges int, toxic int, file string, items int, n_chars long"
ITEMS = [(1, "one two three four five six seven eight nine ten eleven"), (None, None), (2, "")]


def _benchmark(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


def _labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def _sequences(docs, out_root):
    path = sequence_files.write_sequences(docs, os.path.join(out_root, "sequences"), end_id=1)
    return sequence_files.read_sequences(docs.sparkSession, path)


OPERATORS = {
    "repeats": lambda docs, _: suffix_dedup.remove_repeats(docs),
    "toxicity": lambda docs, _: toxicity.score_toxicity(docs, toxicity.learn(docs, _labels(docs.sparkSession))),
    "tokens": lambda docs, _: token_counts.count_tokens(docs),
    "sequences": _sequences,
    "digests": lambda docs, _: quartile_digest.compare_with_edits(docs),
    "pieces": lambda docs, _: sentence_pieces.encode_documents(docs),
    "licenses": lambda docs, _: licenses.find_licenses(docs),
    "secrets": lambda docs, _: secrets.find_secrets(docs),
    "passages": lambda docs, _: decontamination.find_passages(docs, _benchmark(docs.sparkSession)),
    "quality": lambda docs, _: quality_rules.judge_quality(docs),
    "near copies": lambda docs, _: simhash.group_near_duplicates(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_document(spark, out_root, name):
    rows = [(None, None), (None, "no id"), (1, None), (2, ""), (3, "twice"), (3, "twice"), (4, "long words " * 40_000)]
    docs = spark.createDataFrame([(i, t, 1, 2, None, "f", 3, 0) for i, t in rows], COLUMNS)
    found = OPERATORS[name](docs, out_root).collect()
    assert sorted((r.doc_id for r in found), key=str) == sorted((i for i, _ in rows), key=str)
    empty = OPERATORS[name](docs.limit(0), os.path.join(out_root, "empty"))
    assert empty.count() == 0


def test_stages_keep_columns_and_clean_rows(spark, out_root):
    tables = out_root
    _benchmark(spark).write.parquet(os.path.join(tables, "benchmark.parquet"))
    _labels(spark).write.parquet(os.path.join(tables, "labels.parquet"))
    # Made-up texts; the credential is invented.
    clean = [(None, None), (1, ""), (2, "A quiet text about nothing in particular, first of its kind."),
             (3, "token = 0123456789abcdef0123 stands in another text altogether")]
    gone = [(4, clean[2][1]), (5, "You stupid idiot, you worthless scum"), (6, f"before {ITEMS[0][1]} after")]
    docs = spark.createDataFrame([(i, t, 1, 2, None, "f", 3, 0) for i, t in clean + gone], COLUMNS)
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(out_root, f"stage-{number}")
        made = stage(spark, docs, tables)
        if number < len(corpus_pipeline.STAGES) - 1:
            assert made.columns == docs.columns
        made.write.parquet(path)
        if number == 3:
            masked = {r.doc_id: r.text for r in spark.read.parquet(path).collect()}
            assert masked[3] == "[secret] stands in another text altogether" and masked[2] == clean[2][1]
        docs = spark.read.parquet(path)
    # Empty and null texts share a fingerprint, but a row without an id stays.
    assert sorted((r.doc_id for r in docs.collect()), key=str) == [1, 2, 3, None]
