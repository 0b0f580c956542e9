"""Feature and enrichment jobs: decoded purchases and shipments, demand
features, per-product statistics and inventory risk features."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators import features as fe
from stockwise.plans.common import star_job
from stockwise.plans.star import AnalysisFrames, StarSchema


@star_job
def purchase_delivery_metrics(star: StarSchema) -> DataFrame:
    """Delivered purchases with real dates, supplier details, lead time and delay."""
    return AnalysisFrames(star).purchase_metrics


@star_job
def shipment_enriched(star: StarSchema) -> DataFrame:
    """Shipments with mode name and their purchase's product, quantity and delay."""
    return AnalysisFrames(star).shipments


@star_job
def demand_features(star: StarSchema) -> DataFrame:
    """Monthly demand with lag and three-row rolling mean features."""
    return AnalysisFrames(star).demand_features


@star_job
def product_lead_time(star: StarSchema) -> DataFrame:
    """Mean order-to-delivery days per product."""
    return AnalysisFrames(star).product_lead_time


@star_job
def product_demand_stats(star: StarSchema) -> DataFrame:
    """Mean and deviation of monthly demand per product over the feature rows."""
    return AnalysisFrames(star).product_demand_stats


@star_job
def inventory_risk_features(star: StarSchema) -> DataFrame:
    """Inventory rows with supplier, lead-time and demand statistics."""
    return AnalysisFrames(star).inventory_features


@star_job
def latest_demand_per_product(star: StarSchema) -> DataFrame:
    """Latest feature row of each product."""
    return AnalysisFrames(star).latest_demand


@star_job
def future_demand_frame(star: StarSchema) -> DataFrame:
    """Three future feature rows per product with frozen lag features."""
    return fe.future_frame(AnalysisFrames(star).latest_demand, 3)


@star_job
def class_balance(star: StarSchema) -> DataFrame:
    """Class counts and shares of the late-delivery and stock-out labels."""
    a = AnalysisFrames(star)
    delay = fe.label_balance(a.deliveries.filter(F.col("quantity").isNotNull()),
                             "delay_flag")
    stock = fe.label_balance(a.inventory_features, "stockout_flag")
    return reduce(DataFrame.unionByName, [delay, stock])


@star_job
def delivery_summary(star: StarSchema) -> DataFrame:
    """Delayed and total orders with plain mean lead time and delay."""
    return fe.delivery_summary(AnalysisFrames(star).deliveries)


@star_job
def stockout_rate(star: StarSchema) -> DataFrame:
    """Share of loaded inventory rows below their reorder level."""
    return fe.stockout_rate(star.rows("fact_inventory"))


@star_job
def shipment_cost_by_mode(star: StarSchema) -> DataFrame:
    """Mean shipment cost per transport mode, highest first, to cents."""
    ships = AnalysisFrames(star).shipments
    # costs are whole cents, so the mean is taken and rounded on exact decimals
    cents = F.col("shipment_cost").cast("decimal(12,2)")
    return (ships.groupBy("transport_mode")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.bround(F.sum(cents) / F.count(cents).cast("decimal(12,0)"), 2).cast("double").alias("mean_cost"))
            .orderBy(F.col("mean_cost").desc(), F.col("transport_mode").asc()))
