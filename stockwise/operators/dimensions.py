"""Dimension loads of the star schema.

Every dimension is a distinct set of natural-key values with a dense surrogate
key. Text compares exactly (case, inner, trailing and non-breaking spaces all
count). Keys follow the natural-key order, so a refresh over the same feeds
gives the same keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first_strict
from stockwise.operators.keys import Keyed, assign_dense_keys


def dim_product(inventory: DataFrame, production: DataFrame, purchase_orders: DataFrame,
                sales_forecast: DataFrame) -> Keyed:
    """Distinct non-NULL SKUs named by any of the four feeds that carry SKUs."""
    skus = reduce(DataFrame.union, [
        f.select("sku") for f in (inventory, production, purchase_orders, sales_forecast)])
    distinct = skus.filter(F.col("sku").isNotNull()).distinct()
    return assign_dense_keys(distinct, "product_key", ["sku"])


def dim_supplier(suppliers: DataFrame) -> Keyed:
    """One row per distinct supplier record with a non-NULL id.

    An id delivered with conflicting attributes keeps one row per variant.
    """
    cols = ["supplier_id", "supplier_name", "location", "rating"]
    distinct = suppliers.filter(F.col("supplier_id").isNotNull()).select(*cols).distinct()
    return assign_dense_keys(distinct, "supplier_key", cols)


def dim_date(calendar: DataFrame) -> Keyed:
    """Calendar rows with a date, parsed day-first; a date that does not parse
    fails the load. Calendar parts are copied, repeated days are kept."""
    cols = ["full_date", "year", "quarter", "month", "week", "day", "day_of_week"]
    parsed = (calendar.filter(F.col("full_date").isNotNull())
              .withColumn("full_date", parse_day_first_strict("full_date", "calendar date"))
              .select(*cols))
    return assign_dense_keys(parsed, "date_key", cols)


def dim_warehouse(inventory: DataFrame) -> Keyed:
    """Distinct non-NULL warehouse ids of the inventory feed."""
    distinct = inventory.select("warehouse_id").filter(
        F.col("warehouse_id").isNotNull()).distinct()
    return assign_dense_keys(distinct, "warehouse_key", ["warehouse_id"])


def dim_transport_mode(logistics: DataFrame) -> Keyed:
    """Distinct non-NULL transport mode names of the logistics feed."""
    distinct = logistics.select("transport_mode").filter(
        F.col("transport_mode").isNotNull()).distinct()
    return assign_dense_keys(distinct, "transport_mode_key", ["transport_mode"])


def lookup_dimensions(calendar: DataFrame, suppliers: DataFrame, calendar_order: list[str],
                      supplier_order: list[str], strict: bool = False) -> tuple[Keyed, Keyed]:
    """Date and supplier lookups rebuilt from the raw feeds, keyed by position in
    the given orders. Unparseable dates become NULL, or fail the job when
    ``strict``."""
    from stockwise.functions.dates import parse_day_first

    parse = (parse_day_first_strict("full_date", "calendar date") if strict
             else parse_day_first("full_date"))
    dates = calendar.withColumn("date", parse)
    return (assign_dense_keys(dates, "date_key", calendar_order),
            assign_dense_keys(suppliers, "supplier_key", supplier_order))
