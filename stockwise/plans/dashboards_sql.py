"""Reference SQL (DuckDB dialect) for the dashboard tables."""

from stockwise.plans.features_sql import FEATURE_CTES

SUPPLIER_SCORECARD_SQL = f"""WITH {FEATURE_CTES}
SELECT m.supplier_key, s.supplier_id, s.supplier_name, s.rating, COUNT(*)::BIGINT AS orders,
       100.0 * COUNT(*) FILTER (WHERE delay_days <= 0) / COUNT(*) AS on_time_pct,
       AVG(delay_days)::DOUBLE AS avg_delay_days,
       (SUM(lead_time_days)::BIGINT // COUNT(*))::BIGINT AS avg_lead_time,
       STDDEV_SAMP(lead_time_days) AS lead_time_std
FROM purchase_delivery_metrics m JOIN dim_supplier s ON s.supplier_key = m.supplier_key
GROUP BY m.supplier_key, s.supplier_id, s.supplier_name, s.rating"""

LOGISTICS_TREND_SQL = f"""WITH {FEATURE_CTES}
SELECT e.transport_mode, date_trunc('month', m.order_date)::DATE AS order_month,
       COUNT(*)::BIGINT AS shipments, SUM(e.shipment_cost) AS total_cost,
       SUM(e.shipment_cost) / COUNT(*) AS avg_cost, AVG(e.transit_delay_days) AS avg_transit_delay
FROM shipment_enriched e JOIN purchase_delivery_metrics m USING (purchase_fact_key)
GROUP BY 1, 2"""

INVENTORY_IMBALANCE_SQL = f"""WITH {FEATURE_CTES}
SELECT i.warehouse_key, w.warehouse_id, COUNT(*)::BIGINT AS rows,
       SUM(greatest(reorder_level - current_stock, 0))::BIGINT AS shortfall,
       SUM(greatest(current_stock - reorder_level, 0))::BIGINT AS surplus,
       100.0 * COUNT(*) FILTER (WHERE current_stock < reorder_level) / COUNT(*) AS stockout_rate_pct
FROM fact_inventory i JOIN dim_warehouse w USING (warehouse_key) GROUP BY 1, 2"""

PRODUCTION_IMPACT_SQL = f"""WITH {FEATURE_CTES}
SELECT COALESCE(p.downtime_reason, 'Unknown') AS downtime_reason, d.year, d.month,
       COUNT(*)::BIGINT AS runs, SUM(p.output_quantity)::BIGINT AS output_quantity,
       SUM(p.downtime_hours)::DOUBLE AS downtime_hours,
       SUM(p.downtime_hours)::DOUBLE / NULLIF(SUM(p.output_quantity), 0) AS downtime_ratio
FROM fact_production p JOIN dim_date d USING (date_key) GROUP BY 1, 2, 3"""

SUPPLIER_MONTHLY_ON_TIME_SQL = f"""WITH {FEATURE_CTES}
SELECT m.supplier_id, n.supplier_name, date_trunc('month', m.order_date)::DATE AS order_month,
       COUNT(*)::BIGINT AS orders,
       COUNT(*) FILTER (WHERE delay_days <= 0)::BIGINT AS on_time_orders,
       100.0 * COUNT(*) FILTER (WHERE delay_days <= 0) / COUNT(*) AS on_time_pct
FROM purchase_delivery_metrics m JOIN (
  SELECT supplier_id, MIN(supplier_name) AS supplier_name FROM dim_supplier GROUP BY 1) n
  ON n.supplier_id = m.supplier_id
GROUP BY 1, 2, 3"""
