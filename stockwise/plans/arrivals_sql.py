"""Reference SQL (DuckDB dialect) for the star schema loaded by arrival."""

from stockwise.plans.star_sql import DAY_FIRST_SQL, STAR_CTES

# A fact row belongs to the quarter in which the last feed row that it needs arrived.
INCREMENTAL_STAR_LOAD_SQL = f"""
WITH {STAR_CTES},
runs AS (
  SELECT date_trunc('quarter', pr.received_at) AS batch
  FROM production pr
  JOIN dim_product p ON p.sku = pr.sku
  JOIN dim_date d ON d.full_date = {DAY_FIRST_SQL('pr.production_date')}
  WHERE pr.output_quantity IS NOT NULL),
orders AS (
  SELECT po.purchase_order_id, date_trunc('quarter', po.received_at) AS batch
  FROM purchase_orders po
  JOIN dim_date od ON od.full_date = {DAY_FIRST_SQL('po.order_date')}
  JOIN dim_date pd ON pd.full_date = {DAY_FIRST_SQL('po.promised_delivery_date')}
  JOIN dim_date ad ON ad.full_date = {DAY_FIRST_SQL('po.actual_delivery_date')}
  JOIN dim_product p ON p.sku = po.sku
  JOIN dim_supplier s ON s.supplier_id = po.supplier_id),
shipments AS (
  SELECT greatest(o.batch, date_trunc('quarter', l.received_at)) AS batch
  FROM logistics l
  JOIN orders o ON o.purchase_order_id = l.purchase_order_id
  WHERE l.shipment_cost IS NOT NULL AND l.transport_mode IS NOT NULL),
added AS (
  SELECT 'fact_production' AS table_name, batch, COUNT(*) AS n FROM runs GROUP BY batch
  UNION ALL SELECT 'fact_purchase', batch, COUNT(*) FROM orders GROUP BY batch
  UNION ALL SELECT 'fact_logistics', batch, COUNT(*) FROM shipments GROUP BY batch)
SELECT table_name, batch::DATE AS batch_start, n::BIGINT AS rows_added,
       SUM(n) OVER (PARTITION BY table_name ORDER BY batch)::BIGINT AS total_rows
FROM added
"""
