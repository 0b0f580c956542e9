"""Planning jobs: how good the planners' demand forecasts were, which products run out of
stock, which transfers between warehouses would fill shortfalls, and what to buy beyond them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first
from stockwise.functions.numeric import pct
from stockwise.operators.joins import lookup
from stockwise.plans.common import star_job
from stockwise.plans.deliveries import latest_orders
from stockwise.plans.predictive import DemandModels
from stockwise.plans.star import StarSchema


@star_job
def planned_demand_accuracy(star: StarSchema) -> DataFrame:
    """Bias, RMSE and MAPE of the planned demand of each product, over months with both a
    plan and an actual."""
    actual, planned = (F.col(c).cast("double") for c in ("historical_demand", "forecasted_demand"))
    off = planned - actual
    return (star.rows("fact_sales_forecast").filter(off.isNotNull())
            .groupBy("product_key").agg(
                F.count("*").alias("months"), F.avg(off).alias("bias"),
                F.sqrt(F.avg(off * off)).alias("rmse"),
                (100 * F.avg(F.abs(off) / F.greatest(F.abs(actual), F.lit(2.2e-16)))).alias("mape"))
            .join(lookup(star.k_dim_product), "product_key")
            .select("sku", "months", "bias", "rmse", "mape"))


def counted_stock(star: StarSchema) -> DataFrame:
    """One stock row per product, warehouse and supplier id: the lowest stock, of equal ones
    that with the highest reorder level. Repeats and supplier variants add no stock."""
    suppliers = lookup(star.k_dim_supplier).select("supplier_key", "supplier_id")
    return (star.rows("fact_inventory").join(suppliers, "supplier_key")
            .groupBy("product_key", "warehouse_key", "supplier_id")
            .agg(F.min(F.struct("current_stock", (-F.col("reorder_level")).alias("level")))
                 .alias("s"))
            .select("product_key", "warehouse_key", F.col("s.current_stock").cast("long")
                    .alias("current_stock"), (-F.col("s.level")).cast("long")
                    .alias("reorder_level")))


@star_job
def stock_transfer_plan(star: StarSchema) -> DataFrame:
    """Transfers that fill each product's shortfalls from other warehouses' spare stock.

    Spare and needed units of a product each form a line, by warehouse. A warehouse ends its
    line's stretch at a running total; between two neighbouring ends of either line, all
    units go from one warehouse to one other. So no pairs of warehouses are formed.
    """
    balance = (counted_stock(star).groupBy("product_key", "warehouse_key")
               .agg(F.sum(F.col("current_stock") - F.col("reorder_level")).alias("units"))
               .filter("units <> 0")
               .join(lookup(star.k_dim_warehouse), "warehouse_key"))
    spare = F.col("units") > 0
    ends = balance.select("product_key", "warehouse_id", spare.alias("spare"), F.sum(
        F.abs("units")).over(Window.partitionBy("product_key", spare).orderBy("warehouse_id"))
        .alias("end"))
    line = Window.partitionBy("product_key").orderBy("end", "spare")
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)

    def nearest(side: Column) -> Column:
        return F.first(F.when(side, F.col("warehouse_id")), ignorenulls=True).over(onwards)

    moves = ends.select(
        "product_key", nearest(F.col("spare")).alias("from_warehouse"),
        nearest(~F.col("spare")).alias("to_warehouse"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).alias("quantity"))
    return (moves.filter("quantity > 0 AND from_warehouse IS NOT NULL AND to_warehouse IS NOT NULL")
            .join(lookup(star.k_dim_product), "product_key")
            .select("sku", "from_warehouse", "to_warehouse", "quantity"))


def stock_projection(forecast: DataFrame, stock: DataFrame) -> DataFrame:
    """Stock of each product after each forecast month, without deliveries."""
    opening = stock.groupBy("product_key").agg(F.sum("current_stock").alias("opening_stock"))
    so_far = F.sum("forecast_demand").over(Window.partitionBy("product_key").orderBy("date"))
    rows = forecast.withColumn("so_far", so_far).join(opening, "product_key", "left")
    left = F.coalesce("opening_stock", F.lit(0).cast("long"))
    return rows.select("product_key", F.col("date").alias("month"), left.alias("opening_stock"),
                       "forecast_demand", (left - F.col("so_far")).alias("projected_stock"),
                       (left < F.col("so_far")).alias("runs_out"))


@star_job
def projected_stock_outs(star: StarSchema) -> DataFrame:
    """Stock on hand minus forecast demand over the next three months of each product."""
    rows = stock_projection(DemandModels(star).future(), counted_stock(star))
    return rows.join(lookup(star.k_dim_product), "product_key").select(
        "sku", "month", "opening_stock", "forecast_demand", "projected_stock", "runs_out")


def punctual_suppliers(orders: DataFrame) -> DataFrame:
    """The most punctual of the suppliers that have delivered each product, judged by all their
    deliveries. Ties go to the one with more deliveries, then to the first id."""
    arrived, promised = map(parse_day_first, ("actual_delivery_date", "promised_delivery_date"))
    delivered = (orders.select("sku", "supplier_id", F.datediff(arrived, promised).alias("delay"))
                 .where("supplier_id IS NOT NULL AND delay IS NOT NULL")
                 .groupBy("sku", "supplier_id")
                 .agg(F.count("*").alias("orders"), F.count_if(F.col("delay") <= 0).alias("on_time")))
    records = (delivered.groupBy("supplier_id")
               .agg(F.sum("orders").alias("orders"), F.sum("on_time").alias("on_time"))
               .select("supplier_id", F.struct(
                   (-pct(F.col("on_time"), F.col("orders"))).alias("late"),
                   (-F.col("orders")).alias("fewer"), "supplier_id").alias("record")))
    return (delivered.select("sku", "supplier_id").where("sku IS NOT NULL")
            .join(records, "supplier_id").groupBy("sku").agg(F.min("record").alias("best"))
            .select("sku", F.col("best.supplier_id").alias("supplier_id"),
                    F.abs("best.late").alias("on_time_pct")))


def proposals(shortages: DataFrame, orders: DataFrame) -> DataFrame:
    """What to buy for each product in ``shortages`` (sku, shortage) beyond its open orders."""
    open_units = (orders.where("actual_delivery_date IS NULL").groupBy("sku")
                  .agg(F.sum("quantity").alias("on_order")))
    on_order = F.coalesce("on_order", F.lit(0).cast("long"))
    return (shortages.join(open_units, "sku", "left").join(punctual_suppliers(orders), "sku", "left")
            .select("sku", "shortage", on_order.alias("on_order"), F.greatest(
                F.col("shortage") - on_order, F.lit(0).cast("long")).alias("order_quantity"),
                "supplier_id", "on_time_pct"))


@star_job
def purchase_proposals(star: StarSchema) -> DataFrame:
    """What to buy, and from whom, for products short of stock over all warehouses together."""
    shortages = (counted_stock(star).groupBy("product_key")
                 .agg(F.sum(F.col("reorder_level") - F.col("current_stock")).alias("shortage"))
                 .where("shortage > 0").join(lookup(star.k_dim_product), "product_key")
                 .select("sku", "shortage"))
    return proposals(shortages, latest_orders(
        star.feed("purchase_orders"), "sku", "supplier_id", "quantity", "promised_delivery_date",
        "actual_delivery_date"))
