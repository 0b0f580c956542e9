"""Enrichment and feature frames for the statistical study and the models.

Window features are partitioned by product. A product's monthly series is
bounded by the calendar (one row per month, plus repeats), so no window
partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import pct, safe_ratio
from stockwise.operators.joins import lookup
from stockwise.operators.keys import Keyed


def purchase_delivery_metrics(fact_purchase: DataFrame, dim_date: Keyed,
                              dim_supplier: Keyed) -> DataFrame:
    """Delivered purchases with real dates, order calendar parts, supplier details,
    lead time, delay and a late flag (1 when the delay is positive, else 0). The
    purchases' surrogate key is kept where they have one."""
    d = lookup(dim_date)
    order = d.select(F.col("date_key").alias("order_date_key"),
                     F.col("full_date").alias("order_date"),
                     F.col("year").alias("order_year"), F.col("quarter").alias("order_quarter"),
                     F.col("month").alias("order_month"), F.col("week").alias("order_week"))
    promised = d.select(F.col("date_key").alias("promised_date_key"),
                        F.col("full_date").alias("promised_date"))
    actual = d.select(F.col("date_key").alias("actual_date_key"),
                      F.col("full_date").alias("actual_date"))
    sup = lookup(dim_supplier).select("supplier_key", "supplier_id", "supplier_name", "rating")
    rows = (fact_purchase.join(order, "order_date_key").join(promised, "promised_date_key")
            .join(actual, "actual_date_key").join(sup, "supplier_key"))
    delay = F.datediff("actual_date", "promised_date")
    keys = [c for c in ("purchase_fact_key",) if c in fact_purchase.columns]
    return rows.select(
        *keys, "purchase_order_id", "product_key", "supplier_key", "supplier_id",
        "supplier_name", "rating", "order_date", "promised_date", "actual_date", "order_year",
        "order_quarter", "order_month", "order_week", "quantity",
        F.datediff("actual_date", "order_date").alias("lead_time_days"),
        delay.alias("delay_days"),
        F.when(delay > 0, 1).otherwise(0).alias("delay_flag"))


def shipment_enriched(fact_logistics: DataFrame, metrics: DataFrame,
                      dim_transport_mode: Keyed) -> DataFrame:
    """Shipments with their mode name and their purchase's product, quantity and delay."""
    purchase = metrics.select("purchase_fact_key", "product_key", "quantity", "delay_days")
    return (fact_logistics
            .join(lookup(dim_transport_mode), "transport_mode_key")
            .join(purchase, "purchase_fact_key")
            .select("logistics_fact_key", "shipment_id", "purchase_fact_key", "transport_mode",
                    F.col("shipment_cost").cast("double").alias("shipment_cost"),
                    "transit_delay_days", "product_key", "quantity", "delay_days"))


def demand_features(fact_sales_forecast: DataFrame, dim_date: Keyed) -> DataFrame:
    """Monthly demand with the previous row's demand and the mean of the three
    previous rows (only when all three exist and are non-NULL); rows missing
    either feature are dropped."""
    d = lookup(dim_date).select("date_key", F.col("full_date").alias("date"),
                                "year", "month", "quarter")
    rows = fact_sales_forecast.join(d, "date_key")
    w = Window.partitionBy("product_key").orderBy(
        F.col("date").asc(), F.col("historical_demand").asc_nulls_first(),
        F.col("sales_forecast_key").asc())
    prev3 = w.rowsBetween(-3, -1)
    roll = F.when(F.count("historical_demand").over(prev3) == 3,
                  F.avg("historical_demand").over(prev3))
    return (rows.select("sales_forecast_key", "product_key", "date", "year", "month", "quarter",
                        "historical_demand",
                        F.lag("historical_demand", 1).over(w).alias("demand_lag1"),
                        roll.cast("double").alias("demand_roll3"))
            .filter(F.col("demand_lag1").isNotNull() & F.col("demand_roll3").isNotNull()))


def product_lead_time(metrics: DataFrame) -> DataFrame:
    """Plain mean lead time and order count per product."""
    return metrics.groupBy("product_key").agg(
        F.avg("lead_time_days").cast("double").alias("avg_lead_time"),
        F.count(F.lit(1)).alias("orders"))


def product_demand_stats(features: DataFrame) -> DataFrame:
    """Mean and sample deviation of demand per product over the feature rows."""
    return features.groupBy("product_key").agg(
        F.avg("historical_demand").cast("double").alias("avg_demand"),
        F.stddev_samp("historical_demand").cast("double").alias("demand_std"))


def stockout_flag(current_stock, reorder_level):
    """1 when stock is strictly below the reorder level; a NULL comparison gives 0."""
    return F.when(current_stock < reorder_level, 1).otherwise(0)


def inventory_risk_features(fact_inventory: DataFrame, dim_supplier: Keyed,
                            lead_time: DataFrame, demand_stats: DataFrame) -> DataFrame:
    """Inventory rows with supplier, lead-time and demand statistics, a stock-out
    flag, stock ratio and cover; rows with a NULL anywhere are dropped."""
    sup = lookup(dim_supplier).select("supplier_key", "supplier_id", "supplier_name", "rating")
    rows = (fact_inventory.join(sup, "supplier_key", "left")
            .join(lead_time.select("product_key", "avg_lead_time"), "product_key", "left")
            .join(demand_stats, "product_key", "left"))
    out = rows.select(
        "inventory_key", "product_key", "warehouse_key", "supplier_key", "current_stock",
        "reorder_level", "supplier_id", "supplier_name", "rating", "avg_lead_time",
        "avg_demand", "demand_std",
        stockout_flag(F.col("current_stock"), F.col("reorder_level")).alias("stockout_flag"),
        safe_ratio(F.col("current_stock"), F.col("reorder_level")).alias("stock_ratio"),
        safe_ratio(F.col("current_stock"), F.col("avg_demand")).alias("days_of_cover"))
    return out.dropna(how="any")


def latest_per_product(features: DataFrame) -> DataFrame:
    """The latest feature row with a demand value per product (greatest date, then
    greatest demand)."""
    kept = features.filter(F.col("historical_demand").isNotNull())
    best = kept.groupBy("product_key").agg(F.max_by(
        F.struct(*[c for c in kept.columns if c != "product_key"]),
        F.struct(F.col("date"), F.col("historical_demand"), F.col("sales_forecast_key")))
        .alias("r"))
    return best.select("r.sales_forecast_key", "product_key", "r.date", "r.year", "r.month",
                       "r.quarter", "r.historical_demand", "r.demand_lag1", "r.demand_roll3")


def future_frame(latest: DataFrame, horizon: int = 3) -> DataFrame:
    """One row per product and future month 1..horizon after its latest date,
    with the lag features frozen at their latest values (no recursion)."""
    steps = latest.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    month = F.add_months(F.col("date"), F.col("horizon"))
    return steps.select(
        "product_key", "horizon", F.year(month).alias("year"), F.month(month).alias("month"),
        F.quarter(month).alias("quarter"),
        F.col("historical_demand").alias("demand_lag1"), "demand_roll3")


def label_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows per value of a 0/1 label and their share, in percent."""
    counts = df.groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"))
    total = df.agg(F.count(F.lit(1)).alias("__n"))
    return (counts.crossJoin(F.broadcast(total))
            .select(F.lit(label).alias("label_name"), "label", "rows",
                    pct(F.col("rows"), F.col("__n")).alias("pct")))


def delivery_summary(metrics: DataFrame) -> DataFrame:
    """Delayed orders, all orders, and plain mean lead time and delay."""
    return metrics.agg(
        F.coalesce(F.sum("delay_flag"), F.lit(0)).cast("long").alias("delayed_orders"),
        F.count(F.lit(1)).alias("total_orders"),
        pct(F.sum("delay_flag"), F.count(F.lit(1))).alias("delayed_pct"),
        F.avg("lead_time_days").cast("double").alias("mean_lead_time_days"),
        F.avg("delay_days").cast("double").alias("mean_delay_days"))


def stockout_rate(fact_inventory: DataFrame) -> DataFrame:
    """Rows below the reorder level, all rows and their percentage."""
    flag = stockout_flag(F.col("current_stock"), F.col("reorder_level"))
    return fact_inventory.agg(
        F.coalesce(F.sum(flag), F.lit(0)).cast("long").alias("flagged_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        pct(F.sum(flag), F.count(F.lit(1))).alias("stockout_pct"))
