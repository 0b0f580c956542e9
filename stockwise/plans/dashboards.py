"""Aggregate tables behind the operational dashboards: supplier delivery,
logistics cost trend, warehouse stock balance and production impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import pct, safe_ratio, truncated_mean
from stockwise.operators.joins import lookup
from stockwise.plans.common import star_job
from stockwise.plans.star import AnalysisFrames, StarSchema


@star_job
def supplier_scorecard(star: StarSchema) -> DataFrame:
    """Orders, on-time share, mean delay and lead-time mean and spread per supplier key."""
    m = AnalysisFrames(star).deliveries
    per = m.groupBy("supplier_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_days") <= 0).alias("__on_time"),
        F.avg("delay_days").cast("double").alias("avg_delay_days"),
        F.sum("lead_time_days").alias("__lead_sum"),
        F.stddev_samp("lead_time_days").cast("double").alias("lead_time_std"))
    sup = lookup(star.k_dim_supplier).select("supplier_key", "supplier_id", "supplier_name",
                                             "rating")
    return per.join(sup, "supplier_key").select(
        "supplier_key", "supplier_id", "supplier_name", "rating", "orders",
        pct(F.col("__on_time"), F.col("orders")).alias("on_time_pct"), "avg_delay_days",
        truncated_mean(F.col("__lead_sum"), F.col("orders")).alias("avg_lead_time"),
        "lead_time_std")


@star_job
def logistics_trend(star: StarSchema) -> DataFrame:
    """Shipments, cost and mean transit delay per mode and order month."""
    a = AnalysisFrames(star)
    months = a.purchase_metrics.select("purchase_fact_key",
                                       F.trunc("order_date", "month").alias("order_month"))
    return (a.shipments.join(months, "purchase_fact_key")
            .groupBy("transport_mode", "order_month")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.sum("shipment_cost").alias("total_cost"),
                 F.avg("transit_delay_days").cast("double").alias("avg_transit_delay"))
            .select("transport_mode", "order_month", "shipments", "total_cost",
                    (F.col("total_cost") / F.col("shipments")).alias("avg_cost"),
                    "avg_transit_delay"))


@star_job
def inventory_imbalance(star: StarSchema) -> DataFrame:
    """Shortfall below and surplus above reorder levels and stock-out share per warehouse."""
    inv = star.rows("fact_inventory")
    per = inv.groupBy("warehouse_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.greatest(F.col("reorder_level") - F.col("current_stock"), F.lit(0)))
        .cast("long").alias("shortfall"),
        F.sum(F.greatest(F.col("current_stock") - F.col("reorder_level"), F.lit(0)))
        .cast("long").alias("surplus"),
        F.count_if(F.col("current_stock") < F.col("reorder_level")).alias("__out"))
    return per.join(lookup(star.k_dim_warehouse), "warehouse_key").select(
        "warehouse_key", "warehouse_id", "rows", "shortfall", "surplus",
        pct(F.col("__out"), F.col("rows")).alias("stockout_rate_pct"))


@star_job
def production_impact(star: StarSchema) -> DataFrame:
    """Output, downtime and downtime ratio per reason and month."""
    d = lookup(star.k_dim_date).select("date_key", "year", "month")
    runs = star.rows("fact_production").join(d, "date_key").withColumn(
        "downtime_reason", F.coalesce(F.col("downtime_reason"), F.lit("Unknown")))
    agg = runs.groupBy("downtime_reason", "year", "month").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("output_quantity").cast("long").alias("output_quantity"),
        F.sum("downtime_hours").cast("double").alias("downtime_hours"))
    return agg.withColumn("downtime_ratio",
                          safe_ratio(F.col("downtime_hours"), F.col("output_quantity")))


@star_job
def supplier_monthly_on_time(star: StarSchema) -> DataFrame:
    """Orders and on-time share per supplier id and order month. An id with several records
    goes by the first of its names."""
    names = star.dim_supplier.groupBy("supplier_id").agg(
        F.min("supplier_name").alias("supplier_name"))
    per = AnalysisFrames(star).deliveries.groupBy(
        "supplier_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count("*").alias("orders"), F.count_if(F.col("delay_days") <= 0).alias("on_time_orders"))
    return per.join(names, "supplier_id").select(
        "supplier_id", "supplier_name", "order_month", "orders", "on_time_orders",
        pct(F.col("on_time_orders"), F.col("orders")).alias("on_time_pct"))
