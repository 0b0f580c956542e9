"""Reference SQL (DuckDB dialect) for the KPI jobs, over views named after the feeds."""

from stockwise.plans.star_sql import STAR_CTES

INVENTORY_TURNOVER_SQL = f"""WITH {STAR_CTES},
pairs AS (SELECT f.historical_demand, i.current_stock
          FROM fact_sales_forecast f JOIN fact_inventory i ON i.product_key = f.product_key)
SELECT (SUM(historical_demand)::DOUBLE
        / NULLIF(SUM(current_stock)::BIGINT // NULLIF(COUNT(*), 0), 0)) AS inventory_turnover
FROM pairs"""

ORDER_FILL_RATE_SQL = f"""WITH {STAR_CTES}
SELECT 100.0 * COUNT(*) FILTER (WHERE i.current_stock >= p.quantity) / NULLIF(COUNT(*), 0)
       AS order_fill_rate_pct
FROM fact_purchase p JOIN fact_inventory i ON i.product_key = p.product_key"""

SUPPLIER_ON_TIME_PCT_SQL = f"""WITH {STAR_CTES}
SELECT 100.0 * COUNT(*) FILTER (WHERE actual_date - promised_date <= 0) / NULLIF(COUNT(*), 0)
       AS on_time_delivery_pct
FROM purchase_dates"""

LOGISTICS_COST_PCT_SQL = f"""WITH {STAR_CTES}
SELECT 100.0 * SUM(l.shipment_cost)::DOUBLE / NULLIF(SUM(p.quantity), 0) AS logistics_cost_pct
FROM fact_logistics l JOIN fact_purchase p ON p.purchase_fact_key = l.purchase_fact_key"""

LOGISTICS_COST_PCT_BY_ORDER_DATE_SQL = f"""WITH {STAR_CTES}
SELECT 100.0 * SUM(l.shipment_cost)::DOUBLE / NULLIF(SUM(p.quantity), 0) AS logistics_cost_pct
FROM fact_logistics_by_order_date l
JOIN fact_purchase p ON p.purchase_fact_key = l.purchase_fact_key"""

PRODUCTION_DOWNTIME_RATIO_SQL = f"""WITH {STAR_CTES}
SELECT SUM(downtime_hours)::DOUBLE / NULLIF(SUM(output_quantity), 0) AS downtime_ratio
FROM fact_production"""

LEAD_TIME_VARIABILITY_SQL = f"""WITH {STAR_CTES}
SELECT (SUM(actual_date - order_date)::BIGINT // NULLIF(COUNT(*), 0))::BIGINT AS avg_lead_time,
       STDDEV_SAMP(actual_date - order_date) AS lead_time_variability
FROM purchase_dates"""

KPI_SCORECARD_SQL = f"""SELECT * FROM ({INVENTORY_TURNOVER_SQL}) a
CROSS JOIN ({ORDER_FILL_RATE_SQL}) b CROSS JOIN ({SUPPLIER_ON_TIME_PCT_SQL}) c
CROSS JOIN ({LOGISTICS_COST_PCT_SQL}) d CROSS JOIN ({PRODUCTION_DOWNTIME_RATIO_SQL}) e
CROSS JOIN ({LEAD_TIME_VARIABILITY_SQL}) f"""
