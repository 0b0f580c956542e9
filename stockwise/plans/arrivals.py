"""Loading newly arrived feed rows into a stored star schema, batch by batch.

Production runs, purchase orders and shipments keep arriving; the calendar, suppliers, inventory
and sales forecast are complete before the first batch. A batch adds rows to the stored tables and
never changes a row or key that is there. All tables of a batch become visible in one commit.

A shipment enters the logistics fact once for every purchase row of its order, whichever of the two
arrives later. So shipments stay stored with their order's id: one that comes before its order was
delivered waits there.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import dimensions as dims
from stockwise.operators import facts
from stockwise.session import output_dir, run_token
from stockwise.sources.feeds import read_feed, read_feeds
from stockwise.sources.schemas import FEED_SCHEMAS, STAR_SCHEMAS
from stockwise.sources.store import Change, TableStore

ARRIVING_FEEDS = ("production", "purchase_orders", "logistics")
COMPLETE_FEEDS = ("calendar", "suppliers", "inventory", "sales_forecast")
GROWING_FACTS = ("fact_production", "fact_purchase", "fact_logistics")
SHIPMENTS = "shipments"


def at_once(*jobs: Callable[[], None]) -> None:
    """Run jobs that don't need each other side by side; a small batch leaves most cores idle."""
    with ThreadPoolExecutor() as pool:
        for job in [pool.submit(job) for job in jobs]:
            job.result()


def star_store(spark: SparkSession, root: str) -> TableStore:
    """The star tables below ``root``, and the shipments with their order ids."""
    return TableStore(spark, root, {**STAR_SCHEMAS, SHIPMENTS: FEED_SCHEMAS["logistics"]})


def add_members(change: Change, name: str, values: DataFrame) -> None:
    """Give keys to the values that a one-column dimension doesn't have yet."""
    key, column = STAR_SCHEMAS[name].fieldNames()
    new = values.toDF(column).where(F.col(column).isNotNull()).distinct()
    change.append(name, new.join(change.before(name), column, "left_anti"), key)


def load_complete_feeds(store: TableStore, feeds: dict[str, DataFrame]) -> None:
    """Fill an empty store with what is known before the first batch."""
    change = store.change("complete feeds")
    if change.start.number:
        return
    inventory, forecast = feeds["inventory"], feeds["sales_forecast"]
    change.put("dim_date", dims.dim_date(feeds["calendar"]).df)
    change.put("dim_supplier", dims.dim_supplier(feeds["suppliers"]).df)
    change.put("dim_warehouse", dims.dim_warehouse(inventory).df)
    add_members(change, "dim_product", inventory.select("sku").union(forecast.select("sku")))
    products = change.table("dim_product")
    change.append("fact_inventory", facts.inventory_rows(
        inventory, products, change.table("dim_warehouse"), change.table("dim_supplier")),
        "inventory_key")
    change.append("fact_sales_forecast", facts.sales_forecast_rows(
        forecast, products, change.table("dim_date")), "sales_forecast_key")
    change.commit()


def load_batch(store: TableStore, name: str, production: DataFrame, purchase_orders: DataFrame,
               logistics: DataFrame) -> None:
    """Add one batch of arrived rows. A batch whose name has been loaded changes nothing, so a
    stopped load can simply run again."""
    change = store.change(name)
    if any(load.name == name for load in change.start.loads):
        return
    at_once(
        lambda: add_members(change, "dim_product",
                            production.select("sku").union(purchase_orders.select("sku"))),
        lambda: add_members(change, "dim_transport_mode", logistics.select("transport_mode")),
        lambda: change.append(SHIPMENTS, logistics.dropna(
            subset=["purchase_order_id", "transport_mode", "shipment_cost"])))
    products, days = change.table("dim_product"), change.table("dim_date")
    modes = change.table("dim_transport_mode")
    at_once(
        lambda: change.append("fact_production", facts.production_rows(production, products, days),
                              "production_key"),
        lambda: change.append("fact_purchase", facts.purchase_rows(
            purchase_orders, products, change.table("dim_supplier"), days), "purchase_fact_key"))
    # Every pair of shipment and purchase row has its later half in this batch, or is old.
    arrived = facts.logistics_rows(change.added(SHIPMENTS).df, change.table("fact_purchase"), modes)
    waited = facts.logistics_rows(change.before(SHIPMENTS), change.added("fact_purchase"), modes)
    change.append("fact_logistics", arrived.unionByName(waited), "logistics_fact_key")
    change.commit()


def waiting_shipments(store: TableStore) -> DataFrame:
    """Stored shipments whose order has no purchase row yet."""
    return store.read(SHIPMENTS).join(store.read("fact_purchase"), "purchase_order_id", "left_anti")


def load_by_quarter(store: TableStore, spark: SparkSession, feed_dir: str) -> None:
    """Load a folder of feeds quarter by quarter of arrival, oldest first."""
    load_complete_feeds(store, read_feeds(spark, feed_dir, COMPLETE_FEEDS))
    feeds = [read_feed(spark, feed_dir, name).rows for name in ARRIVING_FEEDS]
    quarter = F.trunc("received_at", "quarter").alias("start")
    starts = reduce(DataFrame.union, [feed.select(quarter).distinct() for feed in feeds])
    for row in starts.distinct().orderBy("start").collect():
        end = (row.start.replace(day=1) + datetime.timedelta(days=95)).replace(day=1)
        load_batch(store, row.start.isoformat(), *[
            feed.where((F.col("received_at") >= F.lit(row.start).cast("timestamp_ntz"))
                       & (F.col("received_at") < F.lit(end).cast("timestamp_ntz")))
            for feed in feeds])


def rows_by_batch(store: TableStore) -> DataFrame:
    """For each growing fact and batch that added rows to it: how many, and the new total."""
    found, totals = [], dict.fromkeys(GROWING_FACTS, 0)
    for load in store.snapshot().loads:
        for name in GROWING_FACTS:
            if added := load.added.get(name, 0):
                totals[name] += added
                found.append((name, datetime.date.fromisoformat(load.name), added, totals[name]))
    return store.spark.createDataFrame(
        found, "table_name string, batch_start date, rows_added long, total_rows long")


def incremental_star_load(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build a star schema from arriving batches and report how its facts grew."""
    store = star_store(spark, f"{output_dir(spark)}/star-by-arrival/{run_token()}")
    load_by_quarter(store, spark, feed_dir)
    return rows_by_batch(store)
