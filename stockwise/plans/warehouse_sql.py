"""Reference SQL (DuckDB dialect) for the star tables and warehouse jobs."""

from stockwise.plans.star_sql import STAR_CTES


def _table(name: str) -> str:
    return f"WITH {STAR_CTES}\nSELECT * FROM {name}"


DIM_PRODUCT_SQL = _table("dim_product")
DIM_SUPPLIER_SQL = _table("dim_supplier")
DIM_DATE_SQL = _table("dim_date")
DIM_WAREHOUSE_SQL = _table("dim_warehouse")
DIM_TRANSPORT_MODE_SQL = _table("dim_transport_mode")
FACT_INVENTORY_SQL = _table("fact_inventory")
FACT_PRODUCTION_SQL = _table("fact_production")
FACT_PURCHASE_SQL = _table("fact_purchase")
FACT_SALES_FORECAST_SQL = _table("fact_sales_forecast")
FACT_LOGISTICS_SQL = _table("fact_logistics")
FACT_LOGISTICS_BY_ORDER_DATE_SQL = _table("fact_logistics_by_order_date")

LOAD_RAW_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feed, COUNT(*)::BIGINT AS rows_read, 0::BIGINT AS rows_rejected FROM {f}"
    for f in ("calendar", "suppliers", "inventory", "production", "purchase_orders",
              "sales_forecast", "logistics"))

REFRESH_STAR_SCHEMA_SQL = f"WITH {STAR_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {t}"
    for t in ("dim_product", "dim_supplier", "dim_date", "dim_warehouse", "dim_transport_mode",
              "fact_inventory", "fact_production", "fact_purchase", "fact_sales_forecast",
              "fact_logistics"))

EXPORT_CLEAN_FACTS_SQL = f"WITH {STAR_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_written FROM {t}"
    for t in ("fact_inventory", "fact_production", "fact_purchase", "fact_sales_forecast",
              "fact_logistics", "dim_supplier", "dim_date"))

# The same star over feeds in which text that is compared has lost case and trailing blanks.
STAR_IGNORING_CASE_SQL = "WITH " + ",\n".join(
    f"{feed} AS MATERIALIZED (SELECT * REPLACE ("
    + ", ".join(f"lower(rtrim({c}, ' ')) AS {c}" for c in columns) + f") FROM main.{feed})"
    for feed, columns in {
        "suppliers": ("supplier_id", "supplier_name", "location"),
        "inventory": ("sku", "warehouse_id", "supplier_id"),
        "production": ("sku", "production_id"),
        "purchase_orders": ("sku", "supplier_id", "purchase_order_id"),
        "sales_forecast": ("sku",),
        "logistics": ("purchase_order_id", "transport_mode", "shipment_id")}.items()
) + ",\n" + REFRESH_STAR_SCHEMA_SQL.removeprefix("WITH ")
