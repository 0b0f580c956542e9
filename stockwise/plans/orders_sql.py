"""Reference SQL (DuckDB dialect) for the purchase-order jobs."""

from stockwise.plans.star_sql import DAY_FIRST_SQL, STAR_CTES

PURCHASE_ORDER_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY purchase_order_id ORDER BY received_at DESC) AS rn
  FROM purchase_orders WHERE purchase_order_id IS NOT NULL) x WHERE rn = 1"""

_DAYS = "(SELECT full_date FROM dim_date)"

PURCHASE_ORDER_QUARANTINE_SQL = f"""WITH {STAR_CTES},
r AS (SELECT po.*, CASE
  WHEN {DAY_FIRST_SQL('order_date')} IS NULL THEN 'bad_order_date'
  WHEN {DAY_FIRST_SQL('promised_delivery_date')} IS NULL THEN 'bad_promised_date'
  WHEN actual_delivery_date IS NULL THEN 'undelivered'
  WHEN {DAY_FIRST_SQL('actual_delivery_date')} IS NULL THEN 'bad_actual_date'
  WHEN {DAY_FIRST_SQL('order_date')} NOT IN {_DAYS}
    OR {DAY_FIRST_SQL('promised_delivery_date')} NOT IN {_DAYS}
    OR {DAY_FIRST_SQL('actual_delivery_date')} NOT IN {_DAYS} THEN 'date_not_in_calendar'
  WHEN sku IS NULL OR sku NOT IN (SELECT sku FROM dim_product) THEN 'missing_sku'
  WHEN supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
    THEN 'unknown_supplier' END AS reason
  FROM purchase_orders po)
SELECT * FROM r WHERE reason IS NOT NULL"""
