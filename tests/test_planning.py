"""Planning and model jobs against hand-worked rows and against each other."""

import math

from pyspark.sql import functions as F

from stockwise.operators.stats import exact_quantiles
from stockwise.plans import kpi, planning, predictive
from stockwise.plans.star import StarSchema


def test_stock_projection_by_hand(spark):
    forecast = spark.sql("""SELECT * FROM VALUES (1L, DATE'2024-01-01', 4), (1L, DATE'2024-02-01', 5),
        (1L, DATE'2024-03-01', 3), (2L, DATE'2024-01-01', 0) AS t(product_key, date, forecast_demand)""")
    stock = spark.createDataFrame([(1, 6), (1, 3)], "product_key long, current_stock long")
    rows = planning.stock_projection(forecast, stock).orderBy("product_key", "month").collect()
    assert [(r["opening_stock"], r["projected_stock"], r["runs_out"]) for r in rows] == [
        (9, 5, False), (9, 0, False), (9, -3, True), (0, 0, False)]


def test_every_product_is_projected_for_three_months(spark, small_dir):
    rows = planning.projected_stock_outs(spark, small_dir)
    per = rows.groupBy("sku").agg(F.count("*").alias("n"),
                                  F.count_distinct("opening_stock").alias("openings"))
    assert per.count() > 0 and per.filter("n <> 3 OR openings <> 1").count() == 0


def test_cost_predictions_give_the_reported_errors(spark, small_dir):
    star = StarSchema(spark, small_dir)
    reported = predictive.shipment_cost_metrics.on_star(star).first()
    found = predictive.shipment_cost_predictions.on_star(star).agg(
        F.count("*").alias("n"),
        F.sqrt(F.avg(F.pow(F.col("shipment_cost") - F.col("predicted_cost"), 2))).alias("rmse")).first()
    assert found["n"] == reported["test_rows"]
    assert math.isclose(found["rmse"], reported["rmse"], rel_tol=1e-6)


def test_logistic_coefficients(spark, small_dir):
    rows = {r["term"]: r for r in predictive.delay_logistic_coefficients(spark, small_dir).collect()}
    assert set(rows) == {"intercept", "product_key", "supplier_key", "quantity"}
    assert rows["intercept"]["effect_per_sd"] is None
    assert all(math.isclose(r["odds_ratio"], math.exp(r["coefficient"])) for r in rows.values())


def test_every_open_order_is_listed_once(spark, small_dir):
    star = StarSchema(spark, small_dir)
    found = predictive.open_order_delay_risk.on_star(star).cache()
    orders = star.feed("purchase_orders").filter("purchase_order_id IS NOT NULL").groupBy(
        "purchase_order_id").agg(F.max_by(F.struct("actual_delivery_date"), "received_at").alias("l"))
    waiting = orders.filter("l.actual_delivery_date IS NULL").count()
    assert waiting == found.count() == found.select("purchase_order_id").distinct().count()
    known = star.dim_supplier.select("supplier_id").distinct().withColumn("known", F.lit(True))
    odd = found.join(known, "supplier_id", "left").filter(
        F.col("delay_probability").isNull()
        != (F.col("sku").isNull() | F.col("quantity").isNull() | F.col("known").isNull()))
    assert odd.count() == 0
    assert found.filter("delay_probability NOT BETWEEN 0 AND 1").count() == 0


def test_quantiles_of_groups(spark):
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 7.0), (None, 3.0),
                                  ("b", None)], "g string, x double")
    found = {r["grp"]: (r["n"], r["m"], r["q"]) for r in exact_quantiles(
        rows, "x", [0.5, 0.75], ["m", "q"], by="g").collect()}
    assert found == {"a": (4, 2.0, 3.25), None: (1, 3.0, 3.0)}


def test_delivery_share_needs_no_purchase_keys(spark, small_dir):
    star = StarSchema(spark, small_dir)
    assert kpi.supplier_on_time_pct.on_star(star).count() == 1
    assert "k_fact_purchase" not in vars(star)
