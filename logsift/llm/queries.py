"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm import (
    language,
    mixing,
    packing,
    page_text,
    passages,
    phrases,
    quality,
    secrets,
    simhash,
    token_counts,
    token_files,
    vector_search,
    whitening,
)
from logsift.session import work_dir


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_documents(spark, base))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document, by a model trained on the documents not held out."""
    return language.identify_languages(_documents(spark, base))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.top_products(spark.read.parquet(f"{base}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Passages of each document that other documents hold as well."""
    return passages.shared_passages(_documents(spark, base))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of secrets in each document, with a checksum of the places."""
    found = secrets.list_secrets(_documents(spark, base))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans")


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(_documents(spark, base))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mixture with weighted sources takes of each document."""
    return mixing.mix_amounts(_documents(spark, base))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of each document and the smallest id in its group of near duplicates."""
    return simhash.near_duplicates(_documents(spark, base)).select("doc_id", "fingerprint", "component_id")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality measures of each document and whether the rules keep it."""
    return quality.rate_documents(_documents(spark, base))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_text(spark.read.parquet(f"{base}/pages.parquet"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding by its 32 leading principal components, each with variance one.

    The deviation is null where it exceeds 64 bits.
    """
    whitened = whitening.whiten(spark.read.parquet(f"{base}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to searchable files; where each document lies in them, with a checksum."""
    path = work_dir(spark, "tokens")
    token_files.write_tokens(_documents(spark, base), path)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words stand together most above chance."""
    return phrases.collocations(_documents(spark, base))
