"""Prepare a corpus for training: filter, de-duplicate, redact, mix and pack documents.

Each stage takes (spark, docs, folder) and works on all that the stage before
kept; `folder` holds the tables that models learn from. All stages but the
last return the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ordersight.llm import line_quality, mixing, packing, secret_tags, simhash
from ordersight.llm.common import stored, table

#: Share of tokens for each language.
LANGUAGE_MIXTURE = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the line model, learned from quality labels, finds good."""
    return line_quality.keep_good(docs, line_quality.train(table(spark, folder, "documents"), table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in at most 3 bits."""
    return simhash.one_of_each_group(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts; every document stays."""
    return secret_tags.redact_documents(docs, secret_tags.train(docs))


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share of tokens; every document stays."""
    labelled = docs.selectExpr("doc_id", "lang as domain")
    return mixing.use_rates(docs, mixing.document_rates(docs, labelled, LANGUAGE_MIXTURE, least=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of at most 1,024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_languages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each written out before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
