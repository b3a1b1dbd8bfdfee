"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark passages go, secrets are masked, and what remains is
encoded.  Each stage works on all its predecessor kept, written as Parquet and
read again, so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotecast.llm import decontamination, secrets, sentence_pieces, simhash, toxicity
from quotecast.llm.corpus import corpus_table
from quotecast.session import output_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the clause grammar, learned from the labels, doesn't reject."""
    return toxicity.drop_toxic(docs, corpus_table(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    return simhash.keep_first_of_groups(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.decontaminate(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with every secret in their texts masked."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that remain."""
    return sentence_pieces.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the corpus below a table root."""
    root = os.path.join(output_root(spark, sf_dir), "corpus-pipeline", uuid.uuid4().hex)
    docs = corpus_table(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
