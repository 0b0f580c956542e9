"""Current versions of records that arrive more than once.

A record's current version is the one with the greatest arrival time. Versions
that share the key and arrival time are identical, so ties cannot disagree.
Merging is associative, commutative and idempotent: merging batches in any
grouping or order, or merging a batch twice, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str, arrived: str) -> DataFrame:
    """One row per non-NULL key: the version with the greatest arrival time.

    ``max_by`` aggregates partially on the map side, so a key with many versions
    never gathers them in one place.
    """
    others = [c for c in df.columns if c != key]
    best = (df.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*others), F.struct(F.col(arrived), *[
                F.col(c) for c in others if c != arrived])).alias("__v")))
    return best.select(key, *[F.col(f"__v.{c}").alias(c) for c in others])


def merge_versions(current: DataFrame, batch: DataFrame, key: str, arrived: str) -> DataFrame:
    """The current table after merging a batch of versions into it."""
    return latest_versions(current.unionByName(batch), key, arrived)


def newer_versions(current: DataFrame, batch: DataFrame, key: str, arrived: str) -> DataFrame:
    """The latest versions in a batch that the current table lacks or holds an older one of."""
    held = current.select(F.col(key).alias("_key"), F.col(arrived).alias("_arrived"))
    found = latest_versions(batch, key, arrived)
    return (found.join(held, found[key] == held["_key"], "left")
            .where(F.col("_arrived").isNull() | (F.col(arrived) > F.col("_arrived")))
            .select(found["*"]))
