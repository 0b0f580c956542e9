"""Declared schemas of the seven raw supply-chain feeds and of the star schema.

Feeds bind by column name. Dates arrive as day-first text and stay text until a
load parses them; ``received_at`` is the arrival time of the row in the feed.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "calendar": _struct(
        ("full_date", _S), ("year", _I), ("quarter", _I), ("month", _I),
        ("week", _I), ("day", _I), ("day_of_week", _S)),
    "suppliers": _struct(
        ("supplier_id", _S), ("supplier_name", _S), ("location", _S), ("rating", _D)),
    "inventory": _struct(
        ("sku", _S), ("warehouse_id", _S), ("supplier_id", _S),
        ("current_stock", _I), ("reorder_level", _I)),
    "production": _struct(
        ("production_id", _S), ("production_date", _S), ("sku", _S),
        ("output_quantity", _I), ("downtime_hours", T.DecimalType(5, 2)),
        ("downtime_reason", _S), ("received_at", _TS)),
    "purchase_orders": _struct(
        ("purchase_order_id", _S), ("order_date", _S), ("sku", _S), ("supplier_id", _S),
        ("quantity", _I), ("promised_delivery_date", _S), ("actual_delivery_date", _S),
        ("received_at", _TS)),
    "sales_forecast": _struct(
        ("forecast_date", _S), ("sku", _S), ("historical_demand", _I),
        ("forecasted_demand", _I)),
    "logistics": _struct(
        ("shipment_id", _S), ("purchase_order_id", _S), ("transport_mode", _S),
        ("shipment_cost", T.DecimalType(10, 2)), ("transit_delay_days", _I),
        ("received_at", _TS)),
}

FEEDS: tuple[str, ...] = (
    "calendar", "suppliers", "inventory", "production",
    "purchase_orders", "sales_forecast", "logistics")

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_product": _struct(("product_key", _L), ("sku", _S)),
    "dim_supplier": _struct(
        ("supplier_key", _L), ("supplier_id", _S), ("supplier_name", _S),
        ("location", _S), ("rating", _D)),
    "dim_date": _struct(
        ("date_key", _L), ("full_date", T.DateType()), ("year", _I), ("quarter", _I),
        ("month", _I), ("week", _I), ("day", _I), ("day_of_week", _S)),
    "dim_warehouse": _struct(("warehouse_key", _L), ("warehouse_id", _S)),
    "dim_transport_mode": _struct(("transport_mode_key", _L), ("transport_mode", _S)),
    "fact_inventory": _struct(
        ("inventory_key", _L), ("product_key", _L), ("warehouse_key", _L),
        ("supplier_key", _L), ("current_stock", _I), ("reorder_level", _I)),
    "fact_production": _struct(
        ("production_key", _L), ("production_id", _S), ("product_key", _L),
        ("date_key", _L), ("output_quantity", _I),
        ("downtime_hours", T.DecimalType(5, 2)), ("downtime_reason", _S)),
    "fact_purchase": _struct(
        ("purchase_fact_key", _L), ("purchase_order_id", _S), ("product_key", _L),
        ("supplier_key", _L), ("order_date_key", _L), ("promised_date_key", _L),
        ("actual_date_key", _L), ("quantity", _I)),
    "fact_sales_forecast": _struct(
        ("sales_forecast_key", _L), ("product_key", _L), ("date_key", _L),
        ("historical_demand", _I), ("forecasted_demand", _I)),
    "fact_logistics": _struct(
        ("logistics_fact_key", _L), ("shipment_id", _S), ("purchase_fact_key", _L),
        ("transport_mode_key", _L), ("shipment_cost", T.DecimalType(10, 2)),
        ("transit_delay_days", _I)),
}

DIMENSIONS: tuple[str, ...] = (
    "dim_product", "dim_supplier", "dim_date", "dim_warehouse", "dim_transport_mode")
FACTS: tuple[str, ...] = (
    "fact_inventory", "fact_production", "fact_purchase",
    "fact_sales_forecast", "fact_logistics")
