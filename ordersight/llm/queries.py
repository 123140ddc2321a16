"""Queries that apply the training-data operators to whole tables.

Each takes a session and the folder that holds the tables.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersight.llm import (
    boosted_rules,
    chat,
    contiguous_shards,
    line_quality,
    merkle_manifest,
    mixing,
    packing,
    periodic_runs,
    pitman_yor,
    pseudonyms,
    rotation_codes,
    secret_tags,
    simhash,
)
from ordersight.llm.common import id_remainder, table

#: Share of training tokens for each language and quality.
MIXTURE = {
    "en good": 0.45,
    "de good": 0.17,
    "fr good": 0.17,
    "es good": 0.17,
    "en poor": 0.01,
    "de poor": 0.01,
    "fr poor": 0.01,
    "es poor": 0.01,
}
#: The environment variable that holds the key of pseudonyms.
PSEUDONYM_KEY = "PSEUDONYM_KEY"
TEST_SPLIT, TEST_REMAINDER = 3, 1


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a Pitman-Yor model of the documents not held out."""
    return pitman_yor.score_texts(table(spark, folder, "documents"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: a count for each pattern, their digest, and all spans as text."""
    docs = table(spark, folder, "documents")
    found = secret_tags.secret_spans(docs, secret_tags.train(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    base = F.filter("spans", lambda s: s.kind != "tagged")
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in secret_tags.KINDS),
        F.sha2(as_text(base).cast("binary"), 256).alias("base_sha256"),
        as_text("spans").alias("spans"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What is read back from conversations formatted for training."""
    return chat.read_back(chat.format_conversations(turns))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with equal labels and a cosine of at least 0.98."""
    return rotation_codes.near_duplicate_vectors(table(spark, folder, "embeddings"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, whether fixed rules reject it, and whether boosted trees keep it."""
    docs = table(spark, folder, "documents")
    return boosted_rules.judge(docs, boosted_rules.train(docs, table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 1,024 tokens."""
    return packing.pack(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by 64-bit fingerprints at most 3 bits apart."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms of their format.

    The key comes from the environment. Without one, each run draws its own:
    equal values are then linked within the run only, and nobody can turn them
    back.
    """
    key = os.environ.get(PSEUDONYM_KEY) or secrets.token_hex(32)
    return pseudonyms.pseudonymize_documents(table(spark, folder, "documents"), key)


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document so that languages and qualities reach their target shares."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    quality = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    labelled = docs.select("doc_id", "lang").join(labels.select("doc_id", "quality"), "doc_id")
    return mixing.document_rates(docs, labelled.select("doc_id", F.concat_ws(" ", "lang", quality).alias("domain")), MIXTURE)


def line_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels and tested on the rest."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(id_remainder("doc_id", TEST_SPLIT) == TEST_REMAINDER, F.lit(False))
    scored = line_quality.score_documents(docs, line_quality.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its slot there, shards being nearly equal in bytes."""
    placed = contiguous_shards.assign_shards(table(spark, folder, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs of repeated words every document has, its longest one, and digests of all and of the text without them."""
    found = periodic_runs.repeated_runs(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    found = found.withColumn("longest", longest)
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    length = -F.col("longest.less")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def received_rows_report(docs: DataFrame, received: Column) -> DataFrame:
    """Prove every document's place in the manifest, and check its digest as received against the root."""
    manifest = merkle_manifest.build_manifest(docs.withColumn("received", received), ["received"])
    proven = merkle_manifest.add_proofs(manifest, manifest.leaves)
    root, folded = F.lit(manifest.root).cast("string"), merkle_manifest.fold("received")
    beside = F.array_join(F.transform("siblings", lambda s: F.concat(s.left, s.right)), "")
    proven = proven.select("doc_id", "leaf", "subroot", root.alias("root"), merkle_manifest.digest(beside).alias("proof_sha256"), folded.alias("folded_root"))
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
