"""Corpus jobs over the tables of a folder: ``job(spark, root) -> DataFrame``.

Each job applies one operator of this package to its whole table and returns
the operator's result, in most cases as digests and counts per document.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.llm import (decontamination, factor_dedup, language_id, packing, pseudonyms, quality_votes, ranked_search,
                            secret_scan, suffix_dedup, toxicity, vector_groups, whitening)
from commispark.llm import near_duplicates as near_duplicate_groups

PSEUDONYM_KEY_OPTION = "commispark.pseudonyms.key"
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents, from which no model learns."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of ``commispark.pseudonyms.key``; unset, a public one that is only good for trials."""
    return spark.conf.get(PSEUDONYM_KEY_OPTION, "trial")


def vocabulary_path() -> str:
    """The packing vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced."""
    return pseudonyms.pseudonymize(_table(spark, root, "documents"), pseudonym_key(spark))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, root, "documents")
    models = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, models).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted", "bits")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return quality_votes.judge(_table(spark, root, "documents")).drop("votes")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = _table(spark, root, "labels").where(~held_out())
    return toxicity.score(_table(spark, root, "documents"), labels).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 ids."""
    return packing.pack(_table(spark, root, "documents"), vocabulary_path())


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document."""
    return secret_scan.secret_report(_table(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document."""
    return near_duplicate_groups.group(_table(spark, root, "documents"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return decontamination.find_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def _removed(unit: str) -> Column:
    return F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"]).alias(unit)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 50-byte strings of earlier ones."""
    return suffix_dedup.remove_repeated_bytes(_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", _removed("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without the 35-word passages that occur twice."""
    return factor_dedup.remove_repeated_passages(_table(spark, root, "documents")).select(
        "doc_id", "n_words", _removed("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All vectors along their four leading directions, each with unit variance."""
    found = whitening.whiten(_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding vector among those of its label."""
    return vector_groups.group(_table(spark, root, "embeddings"))
