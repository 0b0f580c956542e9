"""The six KPIs as SQL views over the published star tables.

The views are defined by SQL text over the table names, so they compute on
read: after a refresh re-points the star tables, the views return the new
figures without being published again. The pair-based KPIs reduce each fact per
product before joining, as the DataFrame versions do.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

INVENTORY_TURNOVER_VIEW = """
SELECT try_divide(CAST(d AS DOUBLE),
                  CAST(CAST(CAST(s AS DOUBLE) / pairs AS BIGINT) AS DOUBLE)) AS inventory_turnover
FROM (SELECT SUM(f.demand * i.i_rows) AS d, SUM(i.stock * f.f_rows) AS s,
             SUM(f.f_rows * i.i_rows) AS pairs
      FROM (SELECT product_key, COUNT(1) AS f_rows, SUM(historical_demand) AS demand
            FROM fact_sales_forecast GROUP BY product_key) f
      JOIN (SELECT product_key, COUNT(1) AS i_rows, SUM(current_stock) AS stock
            FROM fact_inventory GROUP BY product_key) i USING (product_key)) t
"""

ORDER_FILL_RATE_VIEW = """
SELECT 100.0 * try_divide(CAST(COALESCE(c.covered, 0) AS DOUBLE), CAST(p.pairs AS DOUBLE))
       AS order_fill_rate_pct
FROM (SELECT SUM(q_rows * at_or_above) AS covered
      FROM (SELECT q_rows, SUM(s_rows) OVER (PARTITION BY product_key
                   ORDER BY v DESC, s_rows DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_above
            FROM (SELECT product_key, current_stock AS v, COUNT(1) AS s_rows, 0L AS q_rows
                  FROM fact_inventory GROUP BY product_key, current_stock
                  UNION ALL
                  SELECT product_key, quantity AS v, 0L AS s_rows, COUNT(1) AS q_rows
                  FROM fact_purchase WHERE quantity IS NOT NULL
                  GROUP BY product_key, quantity) u) w) c
CROSS JOIN (SELECT SUM(a.n * b.n) AS pairs
            FROM (SELECT product_key, COUNT(1) AS n FROM fact_purchase GROUP BY product_key) a
            JOIN (SELECT product_key, COUNT(1) AS n FROM fact_inventory GROUP BY product_key) b
            USING (product_key)) p
"""

SUPPLIER_ON_TIME_PCT_VIEW = """
SELECT 100.0 * try_divide(CAST(COUNT_IF(datediff(a.full_date, p.full_date) <= 0) AS DOUBLE),
                          CAST(COUNT(1) AS DOUBLE)) AS on_time_delivery_pct
FROM fact_purchase f
JOIN dim_date p ON p.date_key = f.promised_date_key
JOIN dim_date a ON a.date_key = f.actual_date_key
"""

LOGISTICS_COST_PCT_VIEW = """
SELECT 100.0 * try_divide(CAST(SUM(l.cost) AS DOUBLE),
                          CAST(NULLIF(SUM(CAST(p.quantity AS BIGINT) * l.shipments), 0) AS DOUBLE))
       AS logistics_cost_pct
FROM (SELECT purchase_fact_key, SUM(shipment_cost) AS cost, COUNT(1) AS shipments
      FROM fact_logistics GROUP BY purchase_fact_key) l
JOIN fact_purchase p USING (purchase_fact_key)
"""

PRODUCTION_DOWNTIME_RATIO_VIEW = """
SELECT try_divide(CAST(SUM(downtime_hours) AS DOUBLE),
                  CAST(NULLIF(SUM(output_quantity), 0) AS DOUBLE)) AS downtime_ratio
FROM fact_production
"""

LEAD_TIME_VARIABILITY_VIEW = """
SELECT CASE WHEN COUNT(lead) > 0 THEN CAST(CAST(SUM(lead) AS DOUBLE) / COUNT(lead) AS BIGINT) END
       AS avg_lead_time,
       CAST(STDDEV_SAMP(lead) AS DOUBLE) AS lead_time_variability
FROM (SELECT datediff(a.full_date, o.full_date) AS lead
      FROM fact_purchase f
      JOIN dim_date o ON o.date_key = f.order_date_key
      JOIN dim_date a ON a.date_key = f.actual_date_key) t
"""

KPI_VIEWS = {
    "inventory_turnover": INVENTORY_TURNOVER_VIEW,
    "order_fill_rate": ORDER_FILL_RATE_VIEW,
    "supplier_on_time_pct": SUPPLIER_ON_TIME_PCT_VIEW,
    "logistics_cost_pct": LOGISTICS_COST_PCT_VIEW,
    "production_downtime_ratio": PRODUCTION_DOWNTIME_RATIO_VIEW,
    "lead_time_variability": LEAD_TIME_VARIABILITY_VIEW,
}


def publish_kpi_views(spark: SparkSession) -> list[str]:
    """Create or replace the six KPI views over the star tables visible in the
    session (the views the last refresh registered)."""
    for name, body in KPI_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return list(KPI_VIEWS)
