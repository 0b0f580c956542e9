"""Reference SQL (DuckDB dialect) for the planning jobs."""

from stockwise.plans.orders_sql import PURCHASE_ORDER_CURRENT_SQL
from stockwise.plans.star_sql import DAY_FIRST_SQL, STAR_CTES

PLANNED_DEMAND_ACCURACY_SQL = f"""WITH {STAR_CTES}
SELECT sku, COUNT(*)::BIGINT AS months, AVG(off) AS bias, SQRT(AVG(off * off)) AS rmse,
       100 * AVG(ABS(off) / GREATEST(ABS(y), 2.2e-16)) AS mape
FROM (SELECT product_key, historical_demand::DOUBLE AS y,
             forecasted_demand::DOUBLE - historical_demand AS off FROM fact_sales_forecast) f
JOIN dim_product USING (product_key) WHERE off IS NOT NULL GROUP BY sku"""

_BALANCE = """counted AS (
  SELECT p.sku, w.warehouse_id, f.current_stock - f.reorder_level AS units
  FROM fact_inventory f JOIN dim_product p USING (product_key)
  JOIN dim_warehouse w USING (warehouse_key) JOIN dim_supplier s USING (supplier_key)
  QUALIFY row_number() OVER (PARTITION BY p.sku, w.warehouse_id, s.supplier_id
                             ORDER BY f.current_stock, f.reorder_level DESC) = 1),
balance AS (SELECT sku, warehouse_id, SUM(units) AS units FROM counted GROUP BY ALL)"""

STOCK_TRANSFER_PLAN_SQL = f"""WITH {STAR_CTES},
{_BALANCE},
line AS (
  SELECT sku, warehouse_id, units > 0 AS spare, ABS(units) AS units,
         SUM(ABS(units)) OVER (PARTITION BY sku, units > 0 ORDER BY warehouse_id) AS ending
  FROM balance WHERE units <> 0),
moves AS (
  SELECT a.sku, a.warehouse_id AS from_warehouse, b.warehouse_id AS to_warehouse,
         LEAST(a.ending, b.ending) - GREATEST(a.ending - a.units, b.ending - b.units) AS quantity
  FROM line a JOIN line b ON a.sku = b.sku AND a.spare AND NOT b.spare)
SELECT sku, from_warehouse, to_warehouse, quantity::BIGINT AS quantity
FROM moves WHERE quantity > 0"""

PURCHASE_PROPOSALS_SQL = f"""WITH {STAR_CTES},
{_BALANCE},
short AS (SELECT sku, -SUM(units) AS shortage FROM balance GROUP BY sku HAVING SUM(units) < 0),
current_orders AS ({PURCHASE_ORDER_CURRENT_SQL}),
waiting AS (SELECT sku, SUM(COALESCE(quantity, 0)) AS units FROM current_orders
            WHERE actual_delivery_date IS NULL GROUP BY sku),
counted_orders AS (
  SELECT sku, supplier_id, {DAY_FIRST_SQL('actual_delivery_date')}
         <= {DAY_FIRST_SQL('promised_delivery_date')} AS on_time
  FROM current_orders WHERE supplier_id IS NOT NULL),
records AS (SELECT supplier_id, COUNT(*) AS delivered,
                   100.0 * COUNT(*) FILTER (WHERE on_time) / COUNT(*) AS on_time_pct
            FROM counted_orders WHERE on_time IS NOT NULL GROUP BY 1),
best AS (
  SELECT o.sku, r.supplier_id, r.on_time_pct
  FROM (SELECT DISTINCT sku, supplier_id FROM counted_orders WHERE on_time IS NOT NULL) o
  JOIN records r USING (supplier_id)
  QUALIFY row_number() OVER (PARTITION BY o.sku
                             ORDER BY on_time_pct DESC, delivered DESC, r.supplier_id) = 1)
SELECT sku, shortage::BIGINT AS shortage, COALESCE(w.units, 0)::BIGINT AS on_order,
       GREATEST(shortage - COALESCE(w.units, 0), 0)::BIGINT AS order_quantity,
       b.supplier_id, b.on_time_pct
FROM short LEFT JOIN waiting w USING (sku) LEFT JOIN best b USING (sku)"""
