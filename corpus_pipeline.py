"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all that the stage before it
kept. All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockwise.llm.common import stored
from stockwise.llm.copies import drop_copies
from stockwise.llm.language import in_known_languages
from stockwise.llm.near_copies import drop_near_copies
from stockwise.llm.packing import pack_texts
from stockwise.llm.secret_scan import redact_secrets


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; others go."""
    return in_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with keys, tokens and passwords replaced by a mark."""
    return redact_secrets(docs)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their place in sequences of 4,096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("known languages", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each result stored before the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
