"""The six warehouse KPIs, each a one-row DataFrame.

The fill-rate and turnover KPIs are defined over all row pairs of two facts that
share a product. Neither forms the pairs: each side is first reduced per product
(and per value, for the fill rate), so the work stays linear in the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.numeric import pct, safe_ratio, truncated_mean
from stockwise.operators.joins import lookup
from stockwise.operators.keys import Keyed


def inventory_turnover(fact_sales_forecast: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Total demand over the truncated mean stock, across forecast-inventory pairs.

    With per-product forecast rows f, demand sum d, inventory rows i and stock sum s,
    the pairs contribute sum(d * i) demand, sum(s * f) stock and sum(f * i) pairs.
    """
    fc = fact_sales_forecast.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("f_rows"), F.sum("historical_demand").alias("demand"))
    inv = fact_inventory.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("i_rows"), F.sum("current_stock").alias("stock"))
    totals = fc.join(inv, "product_key").agg(
        F.sum(F.col("demand") * F.col("i_rows")).alias("d"),
        F.sum(F.col("stock") * F.col("f_rows")).alias("s"),
        F.sum(F.col("f_rows") * F.col("i_rows")).alias("pairs"))
    mean_stock = truncated_mean(F.col("s"), F.col("pairs"))
    return totals.select(safe_ratio(F.col("d"), mean_stock).alias("inventory_turnover"))


def order_fill_rate(fact_purchase: DataFrame, fact_inventory: DataFrame) -> DataFrame:
    """Share of purchase-inventory pairs of a product whose stock covers the quantity.

    Each side is counted per (product, value); a running count of stock values at
    or above each quantity, per product, gives the covered pairs. NULL quantity
    counts in the pairs but is never covered.
    """
    stock = fact_inventory.groupBy("product_key", F.col("current_stock").alias("v")).agg(
        F.count(F.lit(1)).alias("s_rows")).withColumn("q_rows", F.lit(0).cast("long"))
    qty = fact_purchase.groupBy("product_key", F.col("quantity").alias("v")).agg(
        F.count(F.lit(1)).alias("q_rows")).withColumn("s_rows", F.lit(0).cast("long"))
    both = stock.unionByName(qty.filter(F.col("v").isNotNull()))
    # at equal values stock rows sort first, since stock >= quantity covers it
    w = (Window.partitionBy("product_key")
         .orderBy(F.col("v").desc(), F.col("s_rows").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    covered = both.withColumn("stock_at_or_above", F.sum("s_rows").over(w)).agg(
        F.sum(F.col("q_rows") * F.col("stock_at_or_above")).alias("covered"))
    pairs = (fact_purchase.groupBy("product_key").agg(F.count(F.lit(1)).alias("p"))
             .join(fact_inventory.groupBy("product_key").agg(F.count(F.lit(1)).alias("i")),
                   "product_key")
             .agg(F.sum(F.col("p") * F.col("i")).alias("pairs")))
    return covered.crossJoin(pairs).select(
        pct(F.coalesce(F.col("covered"), F.lit(0)), F.col("pairs")).alias("order_fill_rate_pct"))


def _with_dates(fact_purchase: DataFrame, dim_date: Keyed, *roles: str) -> DataFrame:
    out = fact_purchase
    for role in roles:
        out = out.join(lookup(dim_date).select(
            F.col("date_key").alias(f"{role}_date_key"),
            F.col("full_date").alias(f"{role}_date")), f"{role}_date_key")
    return out


def supplier_on_time_pct(fact_purchase: DataFrame, dim_date: Keyed) -> DataFrame:
    """Percentage of delivered purchase rows that arrived on or before the promise."""
    rows = _with_dates(fact_purchase, dim_date, "promised", "actual")
    return rows.agg(pct(F.count_if(F.datediff("actual_date", "promised_date") <= 0),
                        F.count(F.lit(1))).alias("on_time_delivery_pct"))


def logistics_cost_pct(fact_logistics: DataFrame, fact_purchase: DataFrame) -> DataFrame:
    """Shipment cost per 100 units ordered over shipments joined to their purchase.

    Shipments are summed per purchase first, so the join sees one row per purchase.
    """
    per_purchase = fact_logistics.groupBy("purchase_fact_key").agg(
        F.sum("shipment_cost").alias("cost"), F.count(F.lit(1)).alias("shipments"))
    totals = per_purchase.join(fact_purchase.select("purchase_fact_key", "quantity"),
                               "purchase_fact_key").agg(
        F.sum("cost").alias("cost"),
        F.sum(F.col("quantity").cast("long") * F.col("shipments")).alias("qty"))
    return totals.select(pct(F.col("cost"), F.col("qty")).alias("logistics_cost_pct"))


def logistics_cost_pct_by_order_date(shipments_by_day: DataFrame, fact_purchase: DataFrame,
                                     dim_date: Keyed) -> DataFrame:
    """The cost KPI over shipments matched to purchases by order date alone.

    Purchases are reduced to (rows, quantity) per order day and shipments to
    (rows, cost) per day, so the many-to-many match is never formed.
    """
    per_day = (_with_dates(fact_purchase, dim_date, "order")
               .groupBy(F.col("order_date").alias("order_day"))
               .agg(F.count(F.lit(1)).alias("p_rows"),
                    F.sum("quantity").alias("p_qty")))
    ships = shipments_by_day.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("s_rows"), F.sum("shipment_cost").alias("s_cost"))
    totals = ships.join(per_day, "order_day").agg(
        F.sum(F.col("s_cost") * F.col("p_rows")).alias("cost"),
        F.sum(F.col("p_qty") * F.col("s_rows")).alias("qty"))
    return totals.select(pct(F.col("cost"), F.col("qty")).alias("logistics_cost_pct"))


def production_downtime_ratio(fact_production: DataFrame) -> DataFrame:
    """Downtime hours per unit produced."""
    return fact_production.agg(
        safe_ratio(F.sum("downtime_hours"), F.sum("output_quantity")).alias("downtime_ratio"))


def lead_time_variability(fact_purchase: DataFrame, dim_date: Keyed) -> DataFrame:
    """Truncated mean and sample standard deviation of order-to-delivery days."""
    rows = _with_dates(fact_purchase, dim_date, "order", "actual").select(
        F.datediff("actual_date", "order_date").alias("lead"))
    return rows.agg(
        truncated_mean(F.sum("lead"), F.count("lead")).alias("avg_lead_time"),
        F.stddev_samp("lead").cast("double").alias("lead_time_variability"))
