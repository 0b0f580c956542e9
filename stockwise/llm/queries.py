"""The corpus jobs as functions of (spark, folder of tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.llm import (copies, language, license_scan, near_copies,
                           nearest, packing, secret_scan, sharding, tokens, toxicity, whitening)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards, each with the corpus's mixture of sources."""
    return sharding.mixture_shards(table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets."""
    return secret_scan.secret_digests(table(spark, folder, "documents"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies."""
    return near_copies.near_copy_classes(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions."""
    return license_scan.license_digests(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    return nearest.nearest_vectors(table(spark, folder, "embeddings"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    return copies.copy_groups(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of what they decode to."""
    return tokens.token_digests(table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by compression."""
    return language.predicted_languages(table(spark, folder, "documents"))


def toxicities(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity by compression."""
    return toxicity.predicted_toxicity(table(spark, folder, "documents"),
                                       table(spark, folder, "labels"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place along the four leading components, in standard deviations."""
    return whitening.whitened_components(table(spark, folder, "embeddings"))
