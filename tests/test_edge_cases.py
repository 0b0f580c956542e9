"""Hand-worked edge cases of the tests, roundings and fits."""

import numpy as np
from pyspark.sql import functions as F

from stockwise.functions.numeric import round_decimal, truncated_mean
from stockwise.operators.models import spread
from stockwise.operators.stats import mann_whitney_test


def test_rank_test_of_one_row_has_no_result(spark):
    row = mann_whitney_test(spark.createDataFrame([(1.5, "high")], "v double, g string"),
                            "v", "g", "high").first()
    assert (row.n_high, row.n_low, row.u, row.p) == (1, 0, None, None)


def test_rounding_and_integer_means(spark):
    row = spark.range(1).select(
        round_decimal(F.lit(0.575), 2).alias("a"), round_decimal(F.lit(0.565), 2).alias("b"),
        truncated_mean(F.lit(2**53 + 1), F.lit(1)).alias("c"),
        truncated_mean(F.lit(-7), F.lit(2)).alias("d")).first()
    assert tuple(row) == (0.58, 0.56, 2**53 + 1, -3)


def test_training_partitions_depend_on_the_rows_alone(spark):
    values = np.random.default_rng(1).normal(size=(25_000, 2)).round(3).tolist()
    df = spark.createDataFrame(values, "a double, b double")
    parts = [spread(df.repartition(n)).withColumn("p", F.spark_partition_id()).collect()
             for n in (4, 8)]
    assert parts[0] == parts[1] and len({r.p for r in parts[0]}) == 3
