"""Splits, evaluation tables and model fits."""

import math

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from stockwise.operators import models as ml
from stockwise.operators import splits
from stockwise.plans import predictive
from stockwise.plans.star import StarSchema


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return StarSchema(spark, small_dir)


def test_random_split_exact_size_and_partition_independent(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "k")
    a = splits.random_split(df, "k", 0.2, 42)
    b = splits.random_split(df.repartition(7), "k", 0.2, 42)
    test_a = {r.k for r in a.filter("is_test").collect()}
    test_b = {r.k for r in b.filter("is_test").collect()}
    assert len(test_a) == 200 and test_a == test_b
    assert a.count() == 1000


def test_stratified_split_holds_out_each_class(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k"), (F.col("id") % 4 == 0).cast("int")
                                    .alias("y"))
    s = splits.stratified_split(df, "k", "y", 0.2, 42)
    counts = {(r.y, r.is_test): r["count"] for r in s.groupBy("y", "is_test").count().collect()}
    n1, n0 = 26, 77
    assert counts[(1, True)] == math.ceil(0.2 * n1)
    assert counts[(0, True)] == math.ceil(0.2 * n0)


def test_ordered_split_takes_first_rows(spark):
    df = spark.range(0, 10).withColumnRenamed("id", "k")
    s = splits.ordered_split(df, ["k"], 0.8)
    assert sorted(r.k for r in s.filter(~F.col("is_test")).collect()) == list(range(8))


def test_confusion_and_report_hand_case(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0)]
    scored = spark.createDataFrame(rows, "y int, p int")
    names = {0: "Safe", 1: "At Risk"}
    cm = {(r.actual, r.predicted): r.rows
          for r in ml.confusion_matrix(scored, "y", "p", names).collect()}
    assert cm == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 1}
    rep = {r.class_label: r for r in ml.classification_report(
        ml.confusion_matrix(scored, "y", "p", names), names).collect()}
    assert rep["macro avg"].f1 == pytest.approx(0.583333, abs=1e-6)
    assert rep["macro avg"].support == 5


def test_empty_confusion_cells_are_listed(spark):
    scored = spark.createDataFrame([(0, 0), (0, 0)], "y int, p int")
    cm = ml.confusion_matrix(scored, "y", "p", {0: "a", 1: "b"}).collect()
    assert len(cm) == 4 and sum(r.rows for r in cm) == 2
    rep = {r.class_label: r for r in ml.classification_report(
        ml.confusion_matrix(scored, "y", "p", {0: "a", 1: "b"}), {0: "a", 1: "b"}).collect()}
    assert rep["b"].precision == 0.0 and rep["b"].f1 == 0.0


def test_risk_tiers_round_first(spark):
    df = spark.createDataFrame([(0.39994,), (0.39996,), (0.7,)], "p1 double")
    out = predictive._tiered(df, "prob").orderBy("p1").collect()
    assert [r.risk_label for r in out] == ["Low Risk", "Medium Risk", "High Risk"]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,), (0,), (0,), (1,)], "y int")
    w = {r.y: r.class_weight for r in ml.balanced_weights(df, "y").distinct().collect()}
    assert w[0] == pytest.approx(2 / 3) and w[1] == pytest.approx(2.0)


def test_cost_regression_is_exact_least_squares(star):
    model = predictive.CostModel(star)
    train = model.design.filter(~F.col("is_test")).toPandas()
    cols = ["transit_delay_days", "quantity"] + [
        f"__mode{i}" for i in range(len(model.modes) - 1)]
    x = np.column_stack([np.ones(len(train)), train[cols].to_numpy(dtype=float)])
    beta = np.linalg.pinv(x) @ train["shipment_cost"].to_numpy(dtype=float)
    got = [r.coefficient for r in model.coefficients().collect()]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-4)
    m = model.metrics().first()
    n = model.design.count()
    assert m.test_rows == math.ceil(0.2 * n) and m.train_rows == n - m.test_rows
    assert m.r2 <= 1 and m.rmse >= 0


def test_demand_forest_beats_linear_within_tolerance(star):
    rows = {r.model: r for r in predictive.DemandModels(star, trees=40).metrics().collect()}
    assert rows["random_forest"].r2 >= rows["linear"].r2 - 0.05
    assert rows["random_forest"].test_rows == rows["linear"].test_rows


def test_stockout_scores_every_row_with_probabilities(star):
    clf = predictive.stockout_classifier(star)
    clf.trees = 20
    scored = clf.score(clf.forest, clf.rows)
    assert scored.count() == clf.rows.count()
    assert scored.filter((F.col("p1") < 0) | (F.col("p1") > 1)).count() == 0


def test_actual_vs_predicted_range(spark):
    df = spark.createDataFrame([(1.0, 1.5), (4.0, 3.0)], "y double, prediction double")
    rows = ml.actual_vs_predicted(df, "y").collect()
    assert {(r.actual_min, r.actual_max) for r in rows} == {(1.0, 4.0)}


def test_time_split_holds_out_latest_months(star):
    models = predictive.DemandModels(star, trees=10, split_order=predictive.DATE_FIRST_ORDER)
    split = models.split
    last_train = split.filter(~F.col("is_test")).agg(F.max("date")).first()[0]
    first_test = split.filter(F.col("is_test")).agg(F.min("date")).first()[0]
    assert last_train <= first_test


def test_stockout_without_ratio_lists_all_cells(spark, small_dir):
    rows = predictive.stockout_confusion_without_ratio(spark, small_dir).collect()
    assert len(rows) == 4 and len({r.accuracy for r in rows}) == 1


def test_published_model_tables_have_their_columns_and_rows(spark, star):
    delay = predictive.supplier_delay_risk.on_star(star)
    assert delay.columns == [
        "product_key", "supplier_key", "quantity", "actual_delay_flag", "predicted_delay_flag",
        "delay_probability", "risk_label", "predicted_status", "actual_status", "supplier_id",
        "supplier_name", "rating"]
    assert delay.count() == predictive.delay_classifier(star).test().count()
    stock = predictive.stockout_risk.on_star(star)
    assert stock.count() == predictive.stockout_classifier(star).rows.count()
    assert stock.filter("stockout_probability < 0 OR stockout_probability > 1").count() == 0


def test_future_forecast_three_months_per_product(spark, star):
    future = predictive.demand_forecast_future.on_star(star)
    assert future.columns == ["product_key", "date", "year", "month", "forecast_demand"]
    per = {r.product_key: r["count"] for r in future.groupBy("product_key").count().collect()}
    assert per and set(per.values()) == {3}
    assert future.filter(F.dayofmonth("date") != 1).count() == 0
    evaluation = predictive.demand_forecast_eval.on_star(star)
    assert evaluation.columns == ["product_key", "date", "year", "month", "quarter",
                                  "historical_demand", "predicted_demand"]


def test_logistic_solution_has_zero_gradient(star):
    """Balanced, L2 (C = 1) logistic loss: the gradient vanishes at the fit."""
    clf = predictive.delay_classifier(star)
    lr = clf.logistic.stages[-1]
    tr = ml.balanced_weights(clf.train(), "delay_flag").toPandas()
    x = tr[clf.features].to_numpy(dtype=float)
    y = tr["delay_flag"].to_numpy(dtype=float)
    w = tr["class_weight"].to_numpy(dtype=float)
    beta = np.array(lr.coefficients)
    p = 1 / (1 + np.exp(-(x @ beta + lr.intercept)))
    grad = (w * (p - y)) @ x / w.sum() + beta / w.sum()
    assert np.all(np.abs(grad * x.std(axis=0)) < 1e-4)
    assert abs((w * (p - y)).sum() / w.sum()) < 1e-4


def test_chosen_forest_depth_is_best_on_held_out_rows(spark):
    # Made-up labels: class 1 where two of three coarse features agree, which takes depth.
    rows = [(i, i % 7, i // 7 % 5, i // 35 % 6, int((i % 7 + i // 7 % 5 + i // 35 % 6) % 3 == 0))
            for i in range(3000)]
    train = spark.createDataFrame(rows, "id long, a int, b int, c int, y int").cache()
    chosen = ml.forest_depth(train, "id", ["a", "b", "c"], "y", trees=10)
    fresh = train.where("id % 4 = 0")
    losses = {depth: ml.log_loss(ml.positive_probability(ml.fit_forest_classifier(
        train.where("id % 4 != 0"), ["a", "b", "c"], "y", 10, depth).transform(fresh)), "y")
        for depth in (4, chosen)}
    assert chosen > 4 and losses[chosen] <= losses[4]


def test_forest_stays_shallow_without_a_signal(spark):
    rows = [(i, hash((i, 1)) % 100, hash((i, 2)) % 2) for i in range(1500)]
    train = spark.createDataFrame(rows, "id long, a int, y int").cache()
    assert ml.forest_depth(train, "id", ["a"], "y", trees=10) <= 6


def test_risk_distribution_counts_every_scored_row(star):
    found = predictive.risk_distribution.on_star(star).collect()
    rows = {source: sum(r.rows for r in found if r.source == source)
            for source in ("supplier_delay", "stockout")}
    assert rows == {"supplier_delay": predictive.delay_classifier(star).test().count(),
                    "stockout": predictive.stockout_classifier(star).rows.count()}


@pytest.mark.parametrize("fit", [
    lambda train: ml.fit_forest_classifier(train, ["a"], "y", 3, 2),
    lambda train: ml.fit_logistic(train, ["a"], "y")], ids=["forest", "logistic"])
def test_classifiers_score_in_a_session_that_observed_rows(spark, fit):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).count()
    assert seen.get == {"rows": 5}
    train = spark.createDataFrame([(i % 10, int(i % 10 > 4)) for i in range(100)], "a int, y int")
    scored = ml.positive_probability(fit(train).transform(train))
    assert scored.where("predicted = y").count() == 100


def test_splits_are_stored_once(spark, star):
    clf = predictive.delay_classifier(star)
    plan = clf.train().select(*clf.features)._jdf.queryExecution().executedPlan().toString()
    # Read from the ranked rows' Parquet files, and only the columns in use.
    assert "parquet" in plan.lower() and "supplier_name" not in plan


@pytest.mark.parametrize("fit, result", [(ml.fit_forest_classifier, "probability"),
                                         (ml.fit_forest_regressor, "prediction")])
def test_forest_learns_the_same_from_merged_rows(spark, monkeypatch, fit, result):
    rows = spark.range(12_000).select(
        (F.col("id") % 7).alias("a"), (F.xxhash64("id") % 50 / 10).alias("b"), "id").select(
        "*", ((F.pmod(F.xxhash64("id", "a"), F.lit(10)) < F.col("a")) | (F.col("b") > 3))
        .cast("int").alias("y")).localCheckpoint()
    fitted_rows, spread = [], ml.spread
    monkeypatch.setattr(ml, "spread", lambda df: fitted_rows.append(df.count()) or spread(df))
    found = []
    for merged_from in (1_000_000, 1_000):
        scored = fit(rows, ["a", "b"], "y", 30, 4, merged_from=merged_from).transform(rows)
        value = ml.vector_to_array(result)[1] if result == "probability" else F.col(result)
        found.append(np.array([r[0] for r in scored.orderBy("id").select(value).collect()]))
    assert fitted_rows[0] == 12_000 and fitted_rows[1] <= 7 * 32 * 2 * ml.BLOCKS
    assert np.abs(found[0] - found[1]).mean() < 0.03


def test_rare_values_keep_a_bin_of_their_own(spark):
    rows = spark.range(5_000).select(F.when(F.col("id") < 3, F.col("id")).otherwise(9).alias("a"),
                                     F.lit(4).alias("same"), (F.col("id") * 1.5).alias("b"))
    one, same, many = ml.feature_bins(rows, ["a", "same", "b"], 32).getSplitsArray()
    assert one[1:-1] == [1, 2, 9] and same[1:-1] == [4] and len(many) == 33
