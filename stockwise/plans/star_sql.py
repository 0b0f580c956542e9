"""Reference SQL (DuckDB dialect) for the star schema, used to test the Spark jobs.

``STAR_CTES`` defines every dimension and fact as a common table expression over
views named after the seven feeds, with surrogate keys numbered in the same
total order as the Spark loads. Query references append their own SELECT.
"""


def _day_first(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') "
            f"THEN try_strptime({col}, '%d-%m-%Y')::DATE END)")


STAR_CTES = f"""
dim_product AS (
  SELECT row_number() OVER (ORDER BY sku)::BIGINT AS product_key, sku FROM (
    SELECT sku FROM inventory UNION SELECT sku FROM production
    UNION SELECT sku FROM purchase_orders UNION SELECT sku FROM sales_forecast) s
  WHERE sku IS NOT NULL),
dim_supplier AS (
  SELECT row_number() OVER (ORDER BY supplier_id NULLS FIRST, supplier_name NULLS FIRST,
           location NULLS FIRST, rating NULLS FIRST)::BIGINT AS supplier_key, *
  FROM (SELECT DISTINCT supplier_id, supplier_name, location, rating FROM suppliers
        WHERE supplier_id IS NOT NULL) s),
dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date NULLS FIRST, year NULLS FIRST,
           quarter NULLS FIRST, month NULLS FIRST, week NULLS FIRST, day NULLS FIRST,
           day_of_week NULLS FIRST)::BIGINT AS date_key, *
  FROM (SELECT {_day_first('full_date')} AS full_date, year, quarter, month, week, day,
               day_of_week
        FROM calendar WHERE full_date IS NOT NULL) c),
dim_warehouse AS (
  SELECT row_number() OVER (ORDER BY warehouse_id)::BIGINT AS warehouse_key, warehouse_id
  FROM (SELECT DISTINCT warehouse_id FROM inventory WHERE warehouse_id IS NOT NULL) w),
dim_transport_mode AS (
  SELECT row_number() OVER (ORDER BY transport_mode)::BIGINT AS transport_mode_key,
         transport_mode
  FROM (SELECT DISTINCT transport_mode FROM logistics WHERE transport_mode IS NOT NULL) m),
fact_inventory AS (
  SELECT row_number() OVER (ORDER BY product_key, warehouse_key, supplier_key,
           current_stock, reorder_level)::BIGINT AS inventory_key, *
  FROM (SELECT DISTINCT p.product_key, w.warehouse_key, s.supplier_key,
               i.current_stock, i.reorder_level
        FROM inventory i
        JOIN dim_product p ON p.sku = i.sku
        JOIN dim_warehouse w ON w.warehouse_id = i.warehouse_id
        JOIN dim_supplier s ON s.supplier_id = i.supplier_id
        WHERE i.current_stock IS NOT NULL AND i.reorder_level IS NOT NULL) f),
fact_production AS (
  SELECT row_number() OVER (ORDER BY production_id NULLS FIRST, product_key, date_key,
           output_quantity NULLS FIRST, downtime_hours NULLS FIRST,
           downtime_reason NULLS FIRST)::BIGINT AS production_key, *
  FROM (SELECT pr.production_id, p.product_key, d.date_key, pr.output_quantity,
               pr.downtime_hours, pr.downtime_reason
        FROM production pr
        JOIN dim_product p ON p.sku = pr.sku
        JOIN dim_date d ON d.full_date = {_day_first('pr.production_date')}
        WHERE pr.output_quantity IS NOT NULL) f),
fact_purchase AS (
  SELECT row_number() OVER (ORDER BY purchase_order_id NULLS FIRST, product_key,
           supplier_key, order_date_key, promised_date_key, actual_date_key,
           quantity NULLS FIRST)::BIGINT AS purchase_fact_key, *
  FROM (SELECT po.purchase_order_id, p.product_key, s.supplier_key,
               od.date_key AS order_date_key, pd.date_key AS promised_date_key,
               ad.date_key AS actual_date_key, po.quantity
        FROM purchase_orders po
        JOIN dim_date od ON od.full_date = {_day_first('po.order_date')}
        JOIN dim_date pd ON pd.full_date = {_day_first('po.promised_delivery_date')}
        JOIN dim_date ad ON ad.full_date = {_day_first('po.actual_delivery_date')}
        JOIN dim_product p ON p.sku = po.sku
        JOIN dim_supplier s ON s.supplier_id = po.supplier_id) f),
fact_sales_forecast AS (
  SELECT row_number() OVER (ORDER BY product_key, date_key, historical_demand NULLS FIRST,
           forecasted_demand NULLS FIRST)::BIGINT AS sales_forecast_key, *
  FROM (SELECT p.product_key, d.date_key, sf.historical_demand, sf.forecasted_demand
        FROM sales_forecast sf
        JOIN dim_product p ON p.sku = sf.sku
        JOIN dim_date d ON d.full_date = {_day_first('sf.forecast_date')}) f),
fact_logistics AS (
  SELECT row_number() OVER (ORDER BY shipment_id NULLS FIRST, purchase_fact_key,
           transport_mode_key, shipment_cost, transit_delay_days NULLS FIRST)::BIGINT
           AS logistics_fact_key, *
  FROM (SELECT l.shipment_id, fp.purchase_fact_key, m.transport_mode_key, l.shipment_cost,
               l.transit_delay_days
        FROM logistics l
        JOIN fact_purchase fp ON fp.purchase_order_id = l.purchase_order_id
        JOIN dim_transport_mode m ON m.transport_mode = l.transport_mode
        WHERE l.shipment_cost IS NOT NULL) f),
purchase_dates AS (
  SELECT fp.*, od.full_date AS order_date, pd.full_date AS promised_date,
         ad.full_date AS actual_date
  FROM fact_purchase fp
  JOIN dim_date od ON od.date_key = fp.order_date_key
  JOIN dim_date pd ON pd.date_key = fp.promised_date_key
  JOIN dim_date ad ON ad.date_key = fp.actual_date_key),
fact_logistics_by_order_date AS (
  SELECT row_number() OVER (ORDER BY shipment_id NULLS FIRST, purchase_fact_key,
           transport_mode_key, shipment_cost, transit_delay_days NULLS FIRST)::BIGINT
           AS logistics_fact_key, *
  FROM (SELECT l.shipment_id, fp.purchase_fact_key, m.transport_mode_key, l.shipment_cost,
               l.transit_delay_days
        FROM logistics l
        JOIN purchase_orders po ON po.purchase_order_id = l.purchase_order_id
        JOIN purchase_dates fp ON fp.order_date = {_day_first('po.order_date')}
        JOIN dim_transport_mode m ON m.transport_mode = l.transport_mode
        WHERE l.shipment_cost IS NOT NULL) f)
"""

DAY_FIRST_SQL = _day_first
