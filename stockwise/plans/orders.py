"""Purchase-order jobs: the current version of every order and the quarantine
of rows the purchase fact cannot load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first
from stockwise.operators.joins import lookup
from stockwise.operators.keys import Keyed
from stockwise.operators.versions import merge_versions, newer_versions
from stockwise.plans.common import star_job
from stockwise.plans.star import StarSchema
from stockwise.session import output_dir, run_token
from stockwise.sources.feeds import read_feed
from stockwise.sources.schemas import FEED_SCHEMAS
from stockwise.sources.store import TableStore
from stockwise.sources.tables import publish_parquet


ORDER_BUCKETS = 1024
IDS_TOGETHER = 6  # ids that differ in their last six characters alone share a bucket


def order_bucket() -> Column:
    """The bucket of an order. Neighbouring ids lie together, so new orders and recent
    deliveries touch few buckets."""
    order = F.col("purchase_order_id")
    return F.pmod(F.xxhash64(order.substr(F.lit(1), F.length(order) - IDS_TOGETHER)),
                  F.lit(ORDER_BUCKETS))


def order_store(spark: SparkSession, root: str) -> TableStore:
    """The current purchase orders below ``root``, a table for each bucket."""
    return TableStore(spark, root, {
        str(n): FEED_SCHEMAS["purchase_orders"] for n in range(ORDER_BUCKETS)})


def current_orders(store: TableStore, buckets: list[str] | None = None) -> DataFrame:
    """The latest version of every order, or of those in some buckets."""
    tables = store.snapshot().tables
    return store.rows_of("0", [part for name, parts in tables.items()
                               if buckets is None or name in buckets for part in parts])


def merge_orders(store: TableStore, batch: DataFrame) -> list[str]:
    """Merge arrived order versions into the stored table; the latest arrival of an order wins.

    Only buckets for which the batch brings something newer are written again; returns them.
    A batch that is merged twice, or after a later one, changes nothing that is newer.
    """
    change = store.change("orders")
    known = batch.where(F.col("purchase_order_id").isNotNull())
    newer = newer_versions(current_orders(store), known, "purchase_order_id", "received_at")
    touched = [str(r[0]) for r in newer.select(order_bucket()).distinct().collect()]
    if touched:
        merged = merge_versions(current_orders(store, touched),
                                known.where(order_bucket().cast("string").isin(touched)),
                                "purchase_order_id", "received_at")
        change.put_split(merged.withColumn("bucket", order_bucket()), "bucket")
        change.commit()
    return touched


def purchase_order_current(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per purchase order: its latest arrived version, values as delivered.

    The feed is merged into a stored table, a year of arrivals at a time.
    """
    store = order_store(spark, f"{output_dir(spark)}/purchase-orders/{run_token()}")
    feed = read_feed(spark, feed_dir, "purchase_orders").rows
    year = F.year("received_at")
    for row in feed.select(year.alias("year")).distinct().orderBy("year").collect():
        merge_orders(store, feed.where(year.eqNullSafe(F.lit(row.year))))
    return current_orders(store)


QUARANTINE_REASONS = ("bad_order_date", "bad_promised_date", "undelivered", "bad_actual_date",
                      "date_not_in_calendar", "missing_sku", "unknown_supplier")


def quarantine_purchases(purchase_orders: DataFrame, dim_date: Keyed, dim_product: Keyed,
                         dim_supplier: Keyed) -> DataFrame:
    """Every purchase order row the purchase fact does not load, with the first
    failing rule as ``reason``. Lookups are reduced to distinct keys and joined
    as existence flags, so an input row is never multiplied."""
    days = lookup(dim_date).select(F.col("full_date").alias("__day")).distinct()
    skus = lookup(dim_product).select(F.col("sku").alias("__sku")).distinct()
    sups = lookup(dim_supplier).select(F.col("supplier_id").alias("__sup")).distinct()
    rows = (purchase_orders
            .withColumn("__o", parse_day_first("order_date"))
            .withColumn("__p", parse_day_first("promised_delivery_date"))
            .withColumn("__a", parse_day_first("actual_delivery_date")))
    for col, name in (("__o", "__o_in"), ("__p", "__p_in"), ("__a", "__a_in")):
        d = days.select(F.col("__day").alias(name + "_d"), F.lit(True).alias(name))
        rows = rows.join(d, rows[col] == d[name + "_d"], "left").drop(name + "_d")
    rows = rows.join(skus.withColumn("__sku_in", F.lit(True)),
                     rows["sku"] == F.col("__sku"), "left").drop("__sku")
    rows = rows.join(sups.withColumn("__sup_in", F.lit(True)),
                     rows["supplier_id"] == F.col("__sup"), "left").drop("__sup")
    reason = (F.when(F.col("__o").isNull(), "bad_order_date")
              .when(F.col("__p").isNull(), "bad_promised_date")
              .when(F.col("actual_delivery_date").isNull(), "undelivered")
              .when(F.col("__a").isNull(), "bad_actual_date")
              .when(F.col("__o_in").isNull() | F.col("__p_in").isNull() | F.col("__a_in").isNull(),
                    "date_not_in_calendar")
              .when(F.col("__sku_in").isNull(), "missing_sku")
              .when(F.col("__sup_in").isNull(), "unknown_supplier"))
    return (rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*purchase_orders.columns, "reason"))


@star_job
def purchase_order_quarantine(star: StarSchema) -> DataFrame:
    """Purchase order rows rejected by the purchase fact's load rules, with reasons,
    written as a table that replaces its earlier version."""
    rejected = quarantine_purchases(star.feed("purchase_orders"), star.k_dim_date,
                                    star.k_dim_product, star.k_dim_supplier)
    return publish_parquet(rejected, output_dir(star.spark), "purchase_order_quarantine")
