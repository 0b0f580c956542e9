"""Repeatable train/test splits with exact sizes.

Rows are ranked by a seeded hash of their key (ties by the key), using the
distributed dense ranking of ``keys``, so the split does not depend on row order
or partitioning and holds out exactly the requested number of rows. The ranked rows are stored,
so a split can be read again and again without being made anew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.keys import assign_dense_keys

TEST_FLAG = "is_test"


def _hash(id_col: str, seed: int):
    return F.xxhash64(F.lit(seed), F.col(id_col))


def random_split(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """Flag ceil(test * n) pseudo-random rows as test rows (``is_test``)."""
    ranked = assign_dense_keys(df.withColumn("__h", _hash(id_col, seed)), "__rank",
                               ["__h", id_col])
    n_test = math.ceil(test * ranked.rows)
    return ranked.df.withColumn(TEST_FLAG, F.col("__rank") <= n_test).drop("__h", "__rank")


def stratified_split(df: DataFrame, id_col: str, label: str, test: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Flag ceil(test * n_c) pseudo-random rows of every class c as test rows."""
    ranked = assign_dense_keys(df.withColumn("__h", _hash(id_col, seed)), "__rank",
                               [label, "__h", id_col])
    sizes = ranked.df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"),
                                         F.min("__rank").alias("__first"))
    quota = F.ceil(F.lit(test) * F.col("__n"))
    return (ranked.df.join(F.broadcast(sizes), label)
            .withColumn(TEST_FLAG, F.col("__rank") - F.col("__first") < quota)
            .drop("__h", "__rank", "__n", "__first"))


def ordered_split(df: DataFrame, order_by: list, train: float = 0.8) -> DataFrame:
    """The first floor(train * n) rows in ``order_by`` train, the rest test."""
    ranked = assign_dense_keys(df, "__rank", order_by)
    n_train = math.floor(train * ranked.rows)
    return ranked.df.withColumn(TEST_FLAG, F.col("__rank") > n_train).drop("__rank")
