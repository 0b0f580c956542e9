"""Jobs that follow orders until they arrive: each supplier's backlog and delivery times, orders
against shipments, and production runs after the deliveries before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first
from stockwise.operators.versions import latest_versions
from stockwise.sources.feeds import read_feed


def latest_orders(purchase_orders: DataFrame, *columns: str) -> DataFrame:
    """The latest version of every purchase order, with the given columns."""
    return latest_versions(purchase_orders.select("purchase_order_id", "received_at", *columns),
                           "purchase_order_id", "received_at")


def dated_orders(purchase_orders: DataFrame) -> DataFrame:
    """Orders with a supplier and clean dates: ``ordered``, ``delivered`` (NULL while open),
    ``quantity`` and ``last_day``, the day on which the feed last brought an order."""
    orders = latest_orders(purchase_orders, "supplier_id", "order_date", "actual_delivery_date",
                           "quantity")
    last = purchase_orders.agg(F.max("received_at").cast("date").alias("last_day"))
    delivered = parse_day_first("actual_delivery_date")
    return (orders.where(F.col("actual_delivery_date").isNull() | delivered.isNotNull())
            .select("supplier_id", parse_day_first("order_date").alias("ordered"),
                    delivered.alias("delivered"), "quantity")
            .where("supplier_id IS NOT NULL AND ordered IS NOT NULL")
            .crossJoin(F.broadcast(last)))  # one row


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Open orders and units per supplier and day, from the result of :func:`dated_orders`.

    An order adds to the backlog on its first day and takes itself off on the day it arrives.
    Running totals over these changes, of which a supplier has at most one a day, give the
    backlog; it lasts until the next change.
    """
    units = F.coalesce("quantity", F.lit(0)).cast("long")
    changes = (orders.where("delivered IS NULL OR delivered > ordered")
               .select("supplier_id", "last_day", F.inline(F.array(
                   F.struct(F.col("ordered").alias("day"), F.lit(1).alias("orders"),
                            units.alias("units")),
                   F.struct(F.col("delivered").alias("day"), F.lit(-1).alias("orders"),
                            (-units).alias("units")))))
               .where("day <= last_day").groupBy("supplier_id", "day", "last_day")
               .agg(F.sum("orders").alias("orders"), F.sum("units").alias("units")))
    onwards = Window.partitionBy("supplier_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(onwards), 1), "last_day")
    stretches = changes.select("supplier_id", "day", until.alias("until"),
                               F.sum("orders").over(onwards).alias("open_orders"),
                               F.sum("units").over(onwards).alias("open_units"))
    return stretches.where("open_orders > 0").select(
        "supplier_id", F.explode(F.sequence("day", "until")).alias("day"),
        "open_orders", "open_units")


def supplier_open_orders_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Each supplier's backlog: orders and units on order on every day with an open order."""
    return open_orders_by_day(dated_orders(read_feed(spark, feed_dir, "purchase_orders").rows))


def delivery_curve(orders: DataFrame) -> DataFrame:
    """Share of each supplier's orders still undelivered after a number of days (Kaplan and
    Meier), from the result of :func:`dated_orders`.

    Orders still open count as long as they have been watched. They are counted per number of
    days first, so that a supplier's window holds one row for each.
    """
    days = F.datediff(F.coalesce("delivered", "last_day"), "ordered")
    counts = (orders.groupBy("supplier_id", days.alias("days"))
              .agg(F.count("delivered").alias("delivered"), F.count("*").alias("orders"))
              .where("days >= 0"))
    by_days = Window.partitionBy("supplier_id").orderBy("days")
    at_risk = F.sum("orders").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    left = F.product(1 - F.col("delivered") / F.col("at_risk")).over(
        by_days.rowsBetween(Window.unboundedPreceding, 0))
    return (counts.withColumn("at_risk", at_risk).withColumn("undelivered_share", left)
            .where("delivered > 0")
            .select("supplier_id", "days", "delivered", "at_risk", "undelivered_share"))


def supplier_delivery_curve(spark: SparkSession, feed_dir: str) -> DataFrame:
    """How long each supplier takes to deliver, with orders still open taken into account."""
    return delivery_curve(dated_orders(read_feed(spark, feed_dir, "purchase_orders").rows))


def runs_after_deliveries(production: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Every dated production run with the last delivery of its product on an earlier day.

    The delivery is looked up once per product and day, not per run, so a product that is
    made all the time has no more rows in its window than the calendar has days.
    """
    runs = (production.withColumn("production_date", parse_day_first("production_date"))
            .where("sku IS NOT NULL AND production_date IS NOT NULL")
            .select("production_id", "sku", "production_date", "downtime_hours", "downtime_reason")
            .dropDuplicates(["production_id"]))
    arrived, promised = map(parse_day_first, ("actual_delivery_date", "promised_delivery_date"))
    deliveries = (latest_orders(purchase_orders, "sku", "actual_delivery_date",
                                "promised_delivery_date")
                  .select("sku", arrived.alias("day"), F.datediff(arrived, promised).alias("delay"))
                  .where("sku IS NOT NULL AND delay IS NOT NULL"))
    days = (runs.select("sku", F.col("production_date").alias("day"),
                        F.lit(None).cast("int").alias("delay"), F.lit(True).alias("run"))
            .unionByName(deliveries.withColumn("run", F.lit(False)))
            .groupBy("sku", "day").agg(F.max("delay").alias("delay"), F.max("run").alias("run")))
    earlier = Window.partitionBy("sku").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    delivery = F.when(F.col("delay").isNotNull(), F.struct("day", "delay"))
    found = (days.withColumn("last", F.last(delivery, ignorenulls=True).over(earlier)).where("run")
             .select("sku", F.col("day").alias("production_date"),
                     F.col("last.day").alias("last_delivery_date"),
                     F.col("last.delay").alias("delay_days")))
    return runs.join(found, ["sku", "production_date"]).select(*runs.columns, "last_delivery_date",
                                                               "delay_days")


def production_after_delivery(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Production runs next to the last delivery before them, to see whether stoppages follow
    late deliveries."""
    return runs_after_deliveries(read_feed(spark, feed_dir, "production").rows,
                                 read_feed(spark, feed_dir, "purchase_orders").rows)


def reconcile(purchase_orders: DataFrame, logistics: DataFrame) -> DataFrame:
    """Order ids whose order and shipments disagree, with what is wrong. Shipments without an
    order id form one row."""
    orders = (latest_orders(purchase_orders, "supplier_id", "actual_delivery_date")
              .select(F.col("purchase_order_id").alias("order_id"), "supplier_id",
                      F.col("actual_delivery_date").isNotNull().alias("received")))
    shipped = (logistics.select("shipment_id", "purchase_order_id", "shipment_cost")
               .dropDuplicates(["shipment_id"]).groupBy("purchase_order_id")
               .agg(F.count("*").alias("shipments"), F.sum("shipment_cost").alias("shipment_cost")))
    finding = (F.when(F.col("received").isNull(), "unknown_order")
               .when(F.col("received") & F.col("shipments").isNull(), "received_not_shipped")
               .when(~F.col("received") & F.col("shipments").isNotNull(), "shipped_not_received"))
    return (orders.join(shipped, F.col("order_id") == F.col("purchase_order_id"), "full")
            .withColumn("finding", finding).where("finding IS NOT NULL")
            .select(F.coalesce("order_id", "purchase_order_id").alias("purchase_order_id"),
                    "finding", "supplier_id",
                    F.coalesce("shipments", F.lit(0).cast("long")).alias("shipments"),
                    F.col("shipment_cost").cast("decimal(20,2)").alias("shipment_cost")))


def order_shipment_reconciliation(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Shipments without a known order, received orders that never shipped, and shipped orders
    that were never received."""
    return reconcile(read_feed(spark, feed_dir, "purchase_orders").rows,
                     read_feed(spark, feed_dir, "logistics").rows)
