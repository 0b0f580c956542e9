"""Fact loads of the star schema.

Every dimension join is an inner equi-join on exact text or on a parsed
day-first date, so rows with an unknown key, a NULL key or a date outside the
calendar drop out, and a natural key listed twice in a dimension multiplies its
fact rows. The rows carry no surrogate key of their own yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first
from stockwise.operators.joins import lookup
from stockwise.operators.keys import Keyed, assign_dense_keys, running_total

DAY_BLOCK = 10_000  # purchases of a day that one task links to the day's shipments
TASK_LINKS = 20_000_000


def _date_lookup(dim_date: Keyed, role: str) -> DataFrame:
    return lookup(dim_date).select(
        F.col("full_date").alias(f"{role}_date"), F.col("date_key").alias(f"{role}_date_key"))


def inventory_rows(inventory: DataFrame, dim_product: Keyed, dim_warehouse: Keyed,
                   dim_supplier: Keyed) -> DataFrame:
    """Stock rows with both measures, resolved to three keys, exact repeats removed."""
    return (inventory
            .filter(F.col("current_stock").isNotNull() & F.col("reorder_level").isNotNull())
            .join(lookup(dim_product), "sku")
            .join(lookup(dim_warehouse), "warehouse_id")
            .join(lookup(dim_supplier).select("supplier_id", "supplier_key"), "supplier_id")
            .select("product_key", "warehouse_key", "supplier_key",
                    "current_stock", "reorder_level")
            .distinct())


def production_rows(production: DataFrame, dim_product: Keyed, dim_date: Keyed) -> DataFrame:
    """Production runs with an output, resolved to product and date keys."""
    return (production
            .filter(F.col("output_quantity").isNotNull())
            .withColumn("run_date", parse_day_first("production_date"))
            .join(lookup(dim_product), "sku")
            .join(_date_lookup(dim_date, "run"), "run_date")
            .select("production_id", "product_key", F.col("run_date_key").alias("date_key"),
                    "output_quantity", "downtime_hours", "downtime_reason"))


def parsed_purchases(purchase_orders: DataFrame) -> DataFrame:
    """Purchase order rows with their three dates parsed once."""
    return (purchase_orders
            .withColumn("order_date_p", parse_day_first("order_date"))
            .withColumn("promised_date_p", parse_day_first("promised_delivery_date"))
            .withColumn("actual_date_p", parse_day_first("actual_delivery_date")))


def purchase_rows(purchase_orders: DataFrame, dim_product: Keyed, dim_supplier: Keyed,
                  dim_date: Keyed) -> DataFrame:
    """Delivered order rows resolved to product, supplier and three date keys.

    Every delivered version and repeated row stays; NULL quantity stays.
    """
    return (parsed_purchases(purchase_orders)
            .filter(F.col("actual_date_p").isNotNull())
            .join(_date_lookup(dim_date, "order").withColumnRenamed("order_date", "order_date_p"),
                  "order_date_p")
            .join(_date_lookup(dim_date, "promised")
                  .withColumnRenamed("promised_date", "promised_date_p"), "promised_date_p")
            .join(_date_lookup(dim_date, "actual")
                  .withColumnRenamed("actual_date", "actual_date_p"), "actual_date_p")
            .join(lookup(dim_product), "sku")
            .join(lookup(dim_supplier).select("supplier_id", "supplier_key"), "supplier_id")
            .select("purchase_order_id", "product_key", "supplier_key", "order_date_key",
                    F.col("promised_date_key"), "actual_date_key", "quantity"))


def sales_forecast_rows(sales_forecast: DataFrame, dim_product: Keyed, dim_date: Keyed) -> DataFrame:
    """Monthly demand rows resolved to product and date keys; NULL demand stays."""
    return (sales_forecast
            .withColumn("forecast_date_p", parse_day_first("forecast_date"))
            .join(lookup(dim_product), "sku")
            .join(_date_lookup(dim_date, "forecast")
                  .withColumnRenamed("forecast_date", "forecast_date_p"), "forecast_date_p")
            .select("product_key", F.col("forecast_date_key").alias("date_key"),
                    "historical_demand", "forecasted_demand"))


def logistics_rows(logistics: DataFrame, fact_purchase: Keyed,
                   dim_transport_mode: Keyed) -> DataFrame:
    """Costed shipments linked by order id to every purchase fact row of their order."""
    purchases = fact_purchase.df.select("purchase_order_id", "purchase_fact_key")
    return (logistics
            .filter(F.col("shipment_cost").isNotNull())
            .join(purchases, "purchase_order_id")
            .join(lookup(dim_transport_mode), "transport_mode")
            .select("shipment_id", "purchase_fact_key", "transport_mode_key",
                    "shipment_cost", "transit_delay_days"))


def shipments_by_order_date(logistics: DataFrame, purchase_orders: DataFrame,
                            dim_transport_mode: Keyed) -> DataFrame:
    """Costed shipments with the parsed order date of every purchase order row
    (all versions and repeats) carrying their order id, and their mode key."""
    orders = (purchase_orders.select("purchase_order_id", "order_date")
              .withColumn("order_day", parse_day_first("order_date"))
              .filter(F.col("order_day").isNotNull())
              .drop("order_date"))
    return (logistics
            .filter(F.col("shipment_cost").isNotNull())
            .join(orders, "purchase_order_id")
            .join(lookup(dim_transport_mode), "transport_mode")
            .select("shipment_id", "order_day", "transport_mode_key",
                    "shipment_cost", "transit_delay_days"))


def logistics_by_order_date(logistics: DataFrame, purchase_orders: DataFrame,
                            fact_purchase: Keyed, dim_date: Keyed, dim_transport_mode: Keyed,
                            key: str = "logistics_fact_key") -> Keyed:
    """The original logistics load: each shipment linked to every purchase fact
    row placed on its order's date, whatever the product, supplier or order.

    The result grows with shipments times orders per day, so it is neither sorted nor stored:
    a row's key is the number of links of all earlier shipments plus the purchase's place in
    its day. Days of many purchases are split across tasks.
    """
    by_day = fact_purchase.df.select("purchase_fact_key", "order_date_key").join(
        _date_lookup(dim_date, "order"), "order_date_key").select(
        F.col("order_date").alias("order_day"), "purchase_fact_key")
    placed = assign_dense_keys(by_day, "place", ["order_day", "purchase_fact_key"]).df
    days = placed.groupBy("order_day").agg(F.min("place").alias("first"),
                                           F.count(F.lit(1)).alias("links"))
    ships = shipments_by_order_date(logistics, purchase_orders, dim_transport_mode)
    ships = running_total(ships.join(days, "order_day"), "links", "before", ships.columns)
    rows = ships.agg(F.max(F.col("before") + F.col("links"))).first()[0] or 0

    def block(place: Column) -> Column:
        return F.floor(place / F.lit(DAY_BLOCK))

    blocks = F.sequence(block(F.col("first")), block(F.col("first") + F.col("links") - 1))
    linked = (ships.withColumn("block", F.explode(blocks))
              .repartition(1 + rows // TASK_LINKS, "order_day", "block")
              .join(placed.withColumn("block", block(F.col("place"))), ["order_day", "block"]))
    return Keyed(linked.select(
        (F.col("before") + F.col("place") - F.col("first") + 1).alias(key), "shipment_id",
        "purchase_fact_key", "transport_mode_key", "shipment_cost", "transit_delay_days"), rows)
