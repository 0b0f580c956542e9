"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from stockwise.plans.orders_sql import PURCHASE_ORDER_CURRENT_SQL
from stockwise.plans.star_sql import DAY_FIRST_SQL

STREAM_SUPPLIER_ON_TIME_SQL = f"""
SELECT supplier_id, COUNT(*)::BIGINT AS delivered_orders,
       COUNT(*) FILTER (WHERE {DAY_FIRST_SQL('actual_delivery_date')}
                        <= {DAY_FIRST_SQL('promised_delivery_date')})::BIGINT AS on_time_orders,
       100.0 * COUNT(*) FILTER (WHERE {DAY_FIRST_SQL('actual_delivery_date')}
                        <= {DAY_FIRST_SQL('promised_delivery_date')}) / COUNT(*) AS on_time_pct
FROM ({PURCHASE_ORDER_CURRENT_SQL}) c
WHERE supplier_id IS NOT NULL AND {DAY_FIRST_SQL('promised_delivery_date')} IS NOT NULL
  AND {DAY_FIRST_SQL('actual_delivery_date')} IS NOT NULL
GROUP BY supplier_id"""

STREAM_SHIPMENT_COST_DAILY_SQL = """
SELECT received_at::DATE AS received_day, transport_mode, COUNT(*)::BIGINT AS shipments,
       COUNT(shipment_cost)::BIGINT AS cost_rows, SUM(shipment_cost)::DECIMAL(20, 2) AS total_cost
FROM logistics GROUP BY 1, 2"""

STREAM_PRODUCTION_DAILY_SQL = f"""
SELECT {DAY_FIRST_SQL('production_date')} AS production_day, COUNT(*)::BIGINT AS runs,
       SUM(output_quantity)::BIGINT AS output_quantity,
       SUM(downtime_hours)::DECIMAL(15, 2) AS downtime_hours
FROM production WHERE {DAY_FIRST_SQL('production_date')} IS NOT NULL GROUP BY 1"""
