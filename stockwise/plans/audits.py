"""Audit jobs over the raw feeds: missing keys, repeats, conflicts, bad dates,
dangling references and NULL profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import quality
from stockwise.operators.similar import similar_records
from stockwise.plans.common import star_job
from stockwise.plans.star import StarSchema
from stockwise.sources.feeds import read_feed, read_feeds
from stockwise.sources.schemas import FEEDS


def inventory_null_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Inventory rows missing sku, warehouse or supplier."""
    inv = read_feed(spark, feed_dir, "inventory").rows
    return quality.null_key_rows(inv, ["sku", "warehouse_id", "supplier_id"])


def production_null_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Production rows missing the sku or the production date."""
    prod = read_feed(spark, feed_dir, "production").rows
    return quality.null_key_rows(prod, ["sku", "production_date"])


def inventory_duplicate_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """(sku, warehouse, supplier) combinations listed more than once."""
    inv = read_feed(spark, feed_dir, "inventory").rows
    return quality.duplicate_keys(inv, ["sku", "warehouse_id", "supplier_id"])


def supplier_conflicts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Supplier ids delivered with more than one attribute set."""
    sup = read_feed(spark, feed_dir, "suppliers").rows
    return quality.conflicting_records(sup, "supplier_id",
                                       ["supplier_name", "location", "rating"])


def production_bad_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct production dates that are not day-first dates."""
    prod = read_feed(spark, feed_dir, "production").rows
    return quality.unparseable_dates(prod, "production_date")


def purchase_bad_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Distinct purchase order dates that are not day-first dates."""
    po = read_feed(spark, feed_dir, "purchase_orders").rows
    return quality.unparseable_dates(po, "order_date")


def unresolved_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed column, NULL rows and rows naming a supplier, order or day that
    does not exist."""
    f = read_feeds(spark, feed_dir)
    checks = [
        ("inventory", "supplier_id", "suppliers", "supplier_id", False),
        ("purchase_orders", "supplier_id", "suppliers", "supplier_id", False),
        ("logistics", "purchase_order_id", "purchase_orders", "purchase_order_id", False),
        ("production", "production_date", "calendar", "full_date", True),
        ("purchase_orders", "order_date", "calendar", "full_date", True),
        ("purchase_orders", "promised_delivery_date", "calendar", "full_date", True),
        ("purchase_orders", "actual_delivery_date", "calendar", "full_date", True),
        ("sales_forecast", "forecast_date", "calendar", "full_date", True),
    ]
    parts = [quality.orphan_counts(f[feed], feed, col, f[tgt], tcol, as_date)
             for feed, col, tgt, tcol, as_date in checks]
    return reduce(DataFrame.unionByName, parts)


def null_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """NULL counts per column of every raw feed, only columns that have any."""
    f = read_feeds(spark, feed_dir)
    return reduce(DataFrame.unionByName, [quality.null_profile(f[n], n) for n in FEEDS])


def duplicate_row_counts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rows and exact repeats per raw feed."""
    f = read_feeds(spark, feed_dir)
    return reduce(DataFrame.unionByName, [quality.duplicate_row_count(f[n], n) for n in FEEDS])


@star_job
def downtime_reason_counts(star: StarSchema) -> DataFrame:
    """Loaded production runs per downtime reason, missing reasons as Unknown."""
    runs = quality.fill_missing(star.rows("fact_production"), "downtime_reason", "Unknown")
    return quality.value_counts(runs, "downtime_reason", "runs")


@star_job
def dimension_member_counts(star: StarSchema) -> DataFrame:
    """Rows of each dimension per natural key; members with several multiply their facts."""
    members = {"dim_product": "sku", "dim_supplier": "supplier_id", "dim_date": "full_date",
               "dim_warehouse": "warehouse_id", "dim_transport_mode": "transport_mode"}
    return reduce(DataFrame.unionByName, [
        quality.member_counts(star.table(name), key).select(
            F.lit(name).alias("dimension"), F.col(key).cast("string").alias("member"),
            F.col("members").alias("rows"))
        for name, key in members.items()])


def canonical_spellings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every spelling of a warehouse, downtime reason or transport mode with the commonest
    spelling of the same name."""
    columns = {"warehouse_id": "inventory", "downtime_reason": "production",
               "transport_mode": "logistics"}
    return reduce(DataFrame.unionByName, [
        quality.canonical_values(read_feed(spark, feed_dir, feed).rows, column).select(
            F.lit(column).alias("column_name"), "value", "canonical", "rows")
        for column, feed in columns.items()])


def similar_suppliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Suppliers that may be registered twice: different ids, names that share at least 70 % of
    their groups of three letters."""
    return similar_records(read_feed(spark, feed_dir, "suppliers").rows, "supplier_id",
                           "supplier_name")
