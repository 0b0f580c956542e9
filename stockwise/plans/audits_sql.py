"""Reference SQL (DuckDB dialect) for the audit jobs, over views named after the feeds."""

from stockwise.plans.star_sql import DAY_FIRST_SQL, STAR_CTES

INVENTORY_NULL_KEYS_SQL = """
SELECT * FROM inventory WHERE sku IS NULL OR warehouse_id IS NULL OR supplier_id IS NULL"""

PRODUCTION_NULL_KEYS_SQL = """
SELECT * FROM production WHERE sku IS NULL OR production_date IS NULL"""

INVENTORY_DUPLICATE_KEYS_SQL = """
SELECT sku, warehouse_id, supplier_id, COUNT(*)::BIGINT AS cnt FROM inventory
GROUP BY ALL HAVING COUNT(*) > 1"""

SUPPLIER_CONFLICTS_SQL = """
SELECT supplier_id, COUNT(DISTINCT (supplier_name, location, rating))::BIGINT AS variants,
       COUNT(*)::BIGINT AS rows
FROM suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id
HAVING COUNT(DISTINCT (supplier_name, location, rating)) > 1"""

PRODUCTION_BAD_DATES_SQL = f"""
SELECT production_date, COUNT(*)::BIGINT AS rows FROM production
WHERE {DAY_FIRST_SQL('production_date')} IS NULL GROUP BY production_date"""

PURCHASE_BAD_DATES_SQL = f"""
SELECT order_date, COUNT(*)::BIGINT AS rows FROM purchase_orders
WHERE {DAY_FIRST_SQL('order_date')} IS NULL GROUP BY order_date"""


def _ref(feed: str, col: str, tgt: str, tcol: str) -> str:
    return f"""SELECT '{feed}' AS feed, '{col}' AS column_name,
  COUNT(*) FILTER (WHERE {col} IS NULL)::BIGINT AS null_rows,
  COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {col} NOT IN
      (SELECT {tcol} FROM {tgt} WHERE {tcol} IS NOT NULL))::BIGINT AS unresolved_rows
FROM {feed}"""


def _date_ref(feed: str, col: str) -> str:
    days = f"SELECT {DAY_FIRST_SQL('full_date')} AS d FROM calendar"
    return f"""SELECT '{feed}' AS feed, '{col}' AS column_name,
  COUNT(*) FILTER (WHERE {col} IS NULL)::BIGINT AS null_rows,
  COUNT(*) FILTER (WHERE {col} IS NOT NULL AND ({DAY_FIRST_SQL(col)} IS NULL OR
      {DAY_FIRST_SQL(col)} NOT IN ({days} WHERE d IS NOT NULL)))::BIGINT AS unresolved_rows
FROM {feed}"""


UNRESOLVED_REFERENCES_SQL = "\nUNION ALL\n".join([
    _ref("inventory", "supplier_id", "suppliers", "supplier_id"),
    _ref("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    _ref("logistics", "purchase_order_id", "purchase_orders", "purchase_order_id"),
    _date_ref("production", "production_date"),
    _date_ref("purchase_orders", "order_date"),
    _date_ref("purchase_orders", "promised_delivery_date"),
    _date_ref("purchase_orders", "actual_delivery_date"),
    _date_ref("sales_forecast", "forecast_date"),
])

_FEED_COLUMNS = {
    "calendar": ["full_date", "year", "quarter", "month", "week", "day", "day_of_week"],
    "suppliers": ["supplier_id", "supplier_name", "location", "rating"],
    "inventory": ["sku", "warehouse_id", "supplier_id", "current_stock", "reorder_level"],
    "production": ["production_id", "production_date", "sku", "output_quantity",
                   "downtime_hours", "downtime_reason", "received_at"],
    "purchase_orders": ["purchase_order_id", "order_date", "sku", "supplier_id", "quantity",
                        "promised_delivery_date", "actual_delivery_date", "received_at"],
    "sales_forecast": ["forecast_date", "sku", "historical_demand", "forecasted_demand"],
    "logistics": ["shipment_id", "purchase_order_id", "transport_mode", "shipment_cost",
                  "transit_delay_days", "received_at"],
}

NULL_PROFILE_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count FROM {feed}"
    for feed, cols in _FEED_COLUMNS.items() for c in cols) + ") WHERE null_count > 0"

DUPLICATE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{feed}' AS feed, COUNT(*)::BIGINT AS rows, "
    f"(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {feed})))::BIGINT "
    f"AS duplicate_rows FROM {feed}"
    for feed in _FEED_COLUMNS)

DOWNTIME_REASON_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT COALESCE(downtime_reason, 'Unknown') AS downtime_reason, COUNT(*)::BIGINT AS runs,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM fact_production) AS pct
FROM fact_production GROUP BY 1"""

DIMENSION_MEMBER_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT dimension, member, COUNT(*)::BIGINT AS rows FROM (
  SELECT 'dim_product' AS dimension, sku AS member FROM dim_product
  UNION ALL SELECT 'dim_supplier', supplier_id FROM dim_supplier
  UNION ALL SELECT 'dim_date', full_date::VARCHAR FROM dim_date
  UNION ALL SELECT 'dim_warehouse', warehouse_id FROM dim_warehouse
  UNION ALL SELECT 'dim_transport_mode', transport_mode FROM dim_transport_mode) d
GROUP BY dimension, member"""

CANONICAL_SPELLINGS_SQL = r"""WITH counted AS (
  SELECT column_name, value, COUNT(*)::BIGINT AS rows,
         lower(trim(regexp_replace(value,
           '[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+',
           ' ', 'g'))) AS name
  FROM (SELECT 'warehouse_id' AS column_name, warehouse_id AS value FROM inventory
        UNION ALL SELECT 'downtime_reason', downtime_reason FROM production
        UNION ALL SELECT 'transport_mode', transport_mode FROM logistics) v
  WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, first_value(value) OVER (
         PARTITION BY column_name, name ORDER BY rows DESC, value) AS canonical, rows
FROM counted"""

_WHITE_SPACE = (r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
                r"\x{202F}\x{205F}\x{3000}]+")

SIMILAR_SUPPLIERS_SQL = f"""WITH named AS (
  SELECT DISTINCT supplier_id, supplier_name,
         lower(trim(regexp_replace(supplier_name, '{_WHITE_SPACE}', ' ', 'g'))) AS name
  FROM suppliers WHERE supplier_name IS NOT NULL),
grouped AS (
  SELECT supplier_id, supplier_name, list_distinct(list_transform(
           range(1, greatest(length(name) - 2, 1) + 1), lambda i: substring(name, i, 3))) AS parts
  FROM named),
pairs AS (
  SELECT a.supplier_id AS supplier_id_1, a.supplier_name AS supplier_name_1,
         b.supplier_id AS supplier_id_2, b.supplier_name AS supplier_name_2,
         len(list_intersect(a.parts, b.parts)) AS shared, len(a.parts) + len(b.parts) AS total
  FROM grouped a JOIN grouped b ON a.supplier_id < b.supplier_id)
SELECT * EXCLUDE (shared, total), shared / (total - shared) AS similarity
FROM pairs WHERE shared / (total - shared) >= 0.7"""
