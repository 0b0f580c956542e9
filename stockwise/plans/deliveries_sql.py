"""Reference SQL (DuckDB dialect) for the jobs that follow orders until they arrive."""

from stockwise.plans.orders_sql import PURCHASE_ORDER_CURRENT_SQL
from stockwise.plans.star_sql import DAY_FIRST_SQL

_DATED_ORDERS = f"""
  SELECT supplier_id, {DAY_FIRST_SQL('order_date')} AS ordered,
         {DAY_FIRST_SQL('actual_delivery_date')} AS delivered, COALESCE(quantity, 0) AS quantity,
         (SELECT MAX(received_at)::DATE FROM purchase_orders) AS last_day
  FROM ({PURCHASE_ORDER_CURRENT_SQL}) c
  WHERE supplier_id IS NOT NULL AND {DAY_FIRST_SQL('order_date')} IS NOT NULL
    AND (actual_delivery_date IS NULL OR {DAY_FIRST_SQL('actual_delivery_date')} IS NOT NULL)"""

SUPPLIER_OPEN_ORDERS_DAILY_SQL = f"""
SELECT supplier_id, day::DATE AS day, COUNT(*)::BIGINT AS open_orders,
       SUM(quantity)::BIGINT AS open_units
FROM (SELECT supplier_id, quantity, unnest(generate_series(ordered, LEAST(
               COALESCE(delivered - 1, last_day), last_day), INTERVAL 1 DAY)) AS day
      FROM ({_DATED_ORDERS}) o) d
GROUP BY ALL"""

SUPPLIER_DELIVERY_CURVE_SQL = f"""WITH watched AS (
  SELECT supplier_id, delivered, COALESCE(delivered, last_day) - ordered AS days
  FROM ({_DATED_ORDERS}) o WHERE COALESCE(delivered, last_day) >= ordered),
steps AS (SELECT supplier_id, days, COUNT(delivered) AS delivered, COUNT(*) AS orders
          FROM watched GROUP BY ALL),
risk AS (SELECT *, SUM(orders) OVER (PARTITION BY supplier_id ORDER BY days DESC) AS at_risk
         FROM steps)
SELECT supplier_id, days::INT AS days, delivered::BIGINT AS delivered, at_risk::BIGINT AS at_risk,
       product(1 - delivered / at_risk) OVER (PARTITION BY supplier_id ORDER BY days)
         AS undelivered_share
FROM risk QUALIFY delivered > 0"""

PRODUCTION_AFTER_DELIVERY_SQL = f"""WITH runs AS (
  SELECT DISTINCT production_id, sku, {DAY_FIRST_SQL('production_date')} AS production_date,
         downtime_hours, downtime_reason
  FROM production WHERE sku IS NOT NULL AND {DAY_FIRST_SQL('production_date')} IS NOT NULL),
deliveries AS (
  SELECT sku, {DAY_FIRST_SQL('actual_delivery_date')} AS day,
         MAX({DAY_FIRST_SQL('actual_delivery_date')} - {DAY_FIRST_SQL('promised_delivery_date')})
           AS delay
  FROM ({PURCHASE_ORDER_CURRENT_SQL}) c
  WHERE {DAY_FIRST_SQL('actual_delivery_date')} IS NOT NULL
    AND {DAY_FIRST_SQL('promised_delivery_date')} IS NOT NULL GROUP BY ALL)
SELECT r.*, d.day AS last_delivery_date, d.delay::INT AS delay_days
FROM runs r ASOF LEFT JOIN deliveries d ON r.sku = d.sku AND r.production_date > d.day"""

ORDER_SHIPMENT_RECONCILIATION_SQL = f"""WITH shipped AS (
  SELECT purchase_order_id, COUNT(*)::BIGINT AS shipments, SUM(shipment_cost) AS cost
  FROM (SELECT DISTINCT ON (shipment_id) * FROM logistics) l GROUP BY 1)
SELECT COALESCE(o.purchase_order_id, s.purchase_order_id) AS purchase_order_id,
       CASE WHEN o.purchase_order_id IS NULL THEN 'unknown_order'
            WHEN s.shipments IS NULL THEN 'received_not_shipped'
            ELSE 'shipped_not_received' END AS finding,
       supplier_id, COALESCE(shipments, 0)::BIGINT AS shipments,
       cost::DECIMAL(20, 2) AS shipment_cost
FROM ({PURCHASE_ORDER_CURRENT_SQL}) o FULL JOIN shipped s USING (purchase_order_id)
WHERE o.purchase_order_id IS NULL
   OR (actual_delivery_date IS NULL) = (shipments IS NOT NULL)"""
