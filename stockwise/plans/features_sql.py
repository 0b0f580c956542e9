"""Reference SQL (DuckDB dialect) for the feature and enrichment jobs."""

from stockwise.plans.star_sql import STAR_CTES

FEATURE_CTES = f"""{STAR_CTES},
purchase_delivery_metrics AS (
  SELECT fp.purchase_fact_key, fp.purchase_order_id, fp.product_key, fp.supplier_key,
         s.supplier_id, s.supplier_name, s.rating, od.full_date AS order_date,
         pd.full_date AS promised_date, ad.full_date AS actual_date, od.year AS order_year,
         od.quarter AS order_quarter, od.month AS order_month, od.week AS order_week,
         fp.quantity, (ad.full_date - od.full_date)::INT AS lead_time_days,
         (ad.full_date - pd.full_date)::INT AS delay_days,
         CASE WHEN ad.full_date - pd.full_date > 0 THEN 1 ELSE 0 END AS delay_flag
  FROM fact_purchase fp
  JOIN dim_date od ON od.date_key = fp.order_date_key
  JOIN dim_date pd ON pd.date_key = fp.promised_date_key
  JOIN dim_date ad ON ad.date_key = fp.actual_date_key
  JOIN dim_supplier s ON s.supplier_key = fp.supplier_key),
shipment_enriched AS (
  SELECT l.logistics_fact_key, l.shipment_id, l.purchase_fact_key, m.transport_mode,
         l.shipment_cost::DOUBLE AS shipment_cost, l.transit_delay_days, p.product_key,
         p.quantity, p.delay_days
  FROM fact_logistics l
  JOIN dim_transport_mode m ON m.transport_mode_key = l.transport_mode_key
  JOIN purchase_delivery_metrics p ON p.purchase_fact_key = l.purchase_fact_key),
demand_ordered AS (
  SELECT f.sales_forecast_key, f.product_key, d.full_date AS date, d.year, d.month, d.quarter,
         f.historical_demand,
         LAG(f.historical_demand) OVER w AS demand_lag1,
         CASE WHEN COUNT(f.historical_demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
              THEN AVG(f.historical_demand) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
         END AS demand_roll3
  FROM fact_sales_forecast f JOIN dim_date d ON d.date_key = f.date_key
  WINDOW w AS (PARTITION BY f.product_key ORDER BY d.full_date,
               f.historical_demand NULLS FIRST, f.sales_forecast_key)),
demand_features AS (
  SELECT * FROM demand_ordered WHERE demand_lag1 IS NOT NULL AND demand_roll3 IS NOT NULL),
product_lead_time AS (
  SELECT product_key, AVG(lead_time_days)::DOUBLE AS avg_lead_time, COUNT(*)::BIGINT AS orders
  FROM purchase_delivery_metrics GROUP BY product_key),
product_demand_stats AS (
  SELECT product_key, AVG(historical_demand)::DOUBLE AS avg_demand,
         STDDEV_SAMP(historical_demand)::DOUBLE AS demand_std
  FROM demand_features GROUP BY product_key),
inventory_risk_features AS (
  SELECT * FROM (
    SELECT i.inventory_key, i.product_key, i.warehouse_key, i.supplier_key, i.current_stock,
           i.reorder_level, s.supplier_id, s.supplier_name, s.rating, lt.avg_lead_time,
           ds.avg_demand, ds.demand_std,
           CASE WHEN i.current_stock < i.reorder_level THEN 1 ELSE 0 END AS stockout_flag,
           i.current_stock::DOUBLE / NULLIF(i.reorder_level, 0) AS stock_ratio,
           i.current_stock::DOUBLE / NULLIF(ds.avg_demand, 0) AS days_of_cover
    FROM fact_inventory i
    LEFT JOIN dim_supplier s ON s.supplier_key = i.supplier_key
    LEFT JOIN product_lead_time lt ON lt.product_key = i.product_key
    LEFT JOIN product_demand_stats ds ON ds.product_key = i.product_key) r
  WHERE COLUMNS(*) IS NOT NULL),
latest_demand_per_product AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_key
             ORDER BY date DESC, historical_demand DESC, sales_forecast_key DESC) AS rn
    FROM demand_features WHERE historical_demand IS NOT NULL) x WHERE rn = 1)"""

PURCHASE_DELIVERY_METRICS_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM purchase_delivery_metrics"
SHIPMENT_ENRICHED_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM shipment_enriched"
DEMAND_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM demand_features"
PRODUCT_LEAD_TIME_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM product_lead_time"
PRODUCT_DEMAND_STATS_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM product_demand_stats"
INVENTORY_RISK_FEATURES_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM inventory_risk_features"
LATEST_DEMAND_PER_PRODUCT_SQL = f"WITH {FEATURE_CTES}\nSELECT * FROM latest_demand_per_product"

FUTURE_DEMAND_FRAME_SQL = f"""WITH {FEATURE_CTES}
SELECT product_key, h AS horizon, year(m)::INT AS year, month(m)::INT AS month,
       quarter(m)::INT AS quarter, historical_demand AS demand_lag1, demand_roll3
FROM (SELECT *, h, (date + h * INTERVAL 1 MONTH)::DATE AS m
      FROM latest_demand_per_product CROSS JOIN range(1, 4) t(h)) x"""

CLASS_BALANCE_SQL = f"""WITH {FEATURE_CTES}
SELECT 'delay_flag' AS label_name, delay_flag AS label, COUNT(*)::BIGINT AS rows,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS pct
FROM purchase_delivery_metrics WHERE quantity IS NOT NULL GROUP BY delay_flag
UNION ALL
SELECT 'stockout_flag', stockout_flag, COUNT(*)::BIGINT,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER ()
FROM inventory_risk_features GROUP BY stockout_flag"""

DELIVERY_SUMMARY_SQL = f"""WITH {FEATURE_CTES}
SELECT COALESCE(SUM(delay_flag), 0)::BIGINT AS delayed_orders, COUNT(*)::BIGINT AS total_orders,
       100.0 * SUM(delay_flag) / NULLIF(COUNT(*), 0) AS delayed_pct,
       AVG(lead_time_days) AS mean_lead_time_days, AVG(delay_days) AS mean_delay_days
FROM purchase_delivery_metrics"""

STOCKOUT_RATE_SQL = f"""WITH {FEATURE_CTES}
SELECT COUNT(*) FILTER (WHERE current_stock < reorder_level)::BIGINT AS flagged_rows,
       COUNT(*)::BIGINT AS total_rows,
       100.0 * COUNT(*) FILTER (WHERE current_stock < reorder_level) / NULLIF(COUNT(*), 0)
       AS stockout_pct
FROM fact_inventory"""

SHIPMENT_COST_BY_MODE_SQL = f"""WITH {FEATURE_CTES}
SELECT transport_mode, COUNT(*)::BIGINT AS shipments,
       -- whole cents divided in whole numbers, so that exact halves go to the even cent
       (SUM(cents) // COUNT(cents) + CASE
          WHEN 2 * (SUM(cents) % COUNT(cents)) > COUNT(cents) THEN 1
          WHEN 2 * (SUM(cents) % COUNT(cents)) = COUNT(cents)
            THEN (SUM(cents) // COUNT(cents)) % 2 ELSE 0 END) / 100.0 AS mean_cost
FROM (SELECT *, CAST(round(shipment_cost * 100) AS HUGEINT) AS cents FROM shipment_enriched)
GROUP BY transport_mode ORDER BY mean_cost DESC, transport_mode"""
