"""Hand-worked cases for the statistical operators."""

import pytest
from stockwise.operators import stats


def test_mann_whitney_with_ties(spark):
    rows = [("H", 3.0), ("H", 5.0), ("H", 5.0), ("L", 1.0), ("L", 5.0), ("L", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = stats.mann_whitney_test(df, "v", "g", "H").first()
    # ranks: 1->1, 2->2, 3->3, three 5s share rank 5; high ranks 3 + 5 + 5 = 13
    assert r.u == pytest.approx(13 - 6)
    assert (r.n_high, r.n_low) == (3, 3)
    assert 0 < r.p < 1


def test_mann_whitney_empty_group(spark):
    df = spark.createDataFrame([("L", 1.0), ("L", 2.0)], "g string, v double")
    r = stats.mann_whitney_test(df, "v", "g", "H").first()
    assert r.u is None and r.p is None and r.n_high == 0


def test_iqr_fences_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    s = stats.outlier_summary(df, "v").first()
    assert (s.q1, s.q3) == (1.75, 4.75)
    assert (s.lower_fence, s.upper_fence) == (-2.75, 9.25)
    assert (s.outliers, s.rows) == (1, 5)
    assert [r.v for r in stats.iqr_outliers(df, "v").collect()] == [10.0]


def test_pearson_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x double, y double")
    r = stats.pearson_test(df, "x", "y").first()
    assert r.r is None and r.p is None and r.significant is None


def test_trend_line_recovers_exact_line(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x + 1.0) for x in range(5)], "x double, y double")
    r = stats.trend_line(df, "x", "y").first()
    assert r.slope == pytest.approx(2.0) and r.intercept == pytest.approx(1.0)
