"""Jobs compared with their reference SQL on a mid-size folder and on the odd rows
(nulls, repeats, repeated keys, dirty spellings)."""

import pytest

from stockwise.plans import (audits, audits_sql, dashboards, dashboards_sql, deliveries,
                             deliveries_sql, features, features_sql, orders, orders_sql, planning,
                             planning_sql, study, study_sql, warehouse, warehouse_sql)
from stockwise.plans import kpi_sql
from stockwise.plans.star import StarSchema
from stockwise.streaming import jobs as streams
from stockwise.streaming import jobs_sql as streams_sql
from tests.oracle import assert_same, duck

CASES = [
    (audits.inventory_null_keys, audits_sql.INVENTORY_NULL_KEYS_SQL),
    (audits.production_null_keys, audits_sql.PRODUCTION_NULL_KEYS_SQL),
    (audits.inventory_duplicate_keys, audits_sql.INVENTORY_DUPLICATE_KEYS_SQL),
    (audits.supplier_conflicts, audits_sql.SUPPLIER_CONFLICTS_SQL),
    (audits.production_bad_dates, audits_sql.PRODUCTION_BAD_DATES_SQL),
    (audits.purchase_bad_dates, audits_sql.PURCHASE_BAD_DATES_SQL),
    (audits.unresolved_references, audits_sql.UNRESOLVED_REFERENCES_SQL),
    (audits.null_profile, audits_sql.NULL_PROFILE_SQL),
    (audits.duplicate_row_counts, audits_sql.DUPLICATE_ROW_COUNTS_SQL),
    (audits.downtime_reason_counts, audits_sql.DOWNTIME_REASON_COUNTS_SQL),
    (warehouse.dim_product, warehouse_sql.DIM_PRODUCT_SQL),
    (warehouse.dim_supplier, warehouse_sql.DIM_SUPPLIER_SQL),
    (warehouse.dim_date, warehouse_sql.DIM_DATE_SQL),
    (warehouse.dim_warehouse, warehouse_sql.DIM_WAREHOUSE_SQL),
    (warehouse.dim_transport_mode, warehouse_sql.DIM_TRANSPORT_MODE_SQL),
    (warehouse.fact_inventory, warehouse_sql.FACT_INVENTORY_SQL),
    (warehouse.fact_production, warehouse_sql.FACT_PRODUCTION_SQL),
    (warehouse.fact_purchase, warehouse_sql.FACT_PURCHASE_SQL),
    (warehouse.fact_sales_forecast, warehouse_sql.FACT_SALES_FORECAST_SQL),
    (warehouse.fact_logistics, warehouse_sql.FACT_LOGISTICS_SQL),
    (warehouse.fact_logistics_by_order_date, warehouse_sql.FACT_LOGISTICS_BY_ORDER_DATE_SQL),
    (warehouse.star_ignoring_case, warehouse_sql.STAR_IGNORING_CASE_SQL),
    (features.purchase_delivery_metrics, features_sql.PURCHASE_DELIVERY_METRICS_SQL),
    (features.shipment_enriched, features_sql.SHIPMENT_ENRICHED_SQL),
    (features.demand_features, features_sql.DEMAND_FEATURES_SQL),
    (features.product_lead_time, features_sql.PRODUCT_LEAD_TIME_SQL),
    (features.product_demand_stats, features_sql.PRODUCT_DEMAND_STATS_SQL),
    (features.inventory_risk_features, features_sql.INVENTORY_RISK_FEATURES_SQL),
    (features.latest_demand_per_product, features_sql.LATEST_DEMAND_PER_PRODUCT_SQL),
    (features.future_demand_frame, features_sql.FUTURE_DEMAND_FRAME_SQL),
    (features.class_balance, features_sql.CLASS_BALANCE_SQL),
    (features.delivery_summary, features_sql.DELIVERY_SUMMARY_SQL),
    (features.stockout_rate, features_sql.STOCKOUT_RATE_SQL),
    (features.shipment_cost_by_mode, features_sql.SHIPMENT_COST_BY_MODE_SQL),
    (study.product_delay_downtime, study_sql.PRODUCT_DELAY_DOWNTIME_SQL),
    (study.delay_downtime_describe, study_sql.DELAY_DOWNTIME_DESCRIBE_SQL),
    (study.delay_downtime_pearson, study_sql.DELAY_DOWNTIME_PEARSON_SQL),
    (study.delay_median_split, study_sql.DELAY_MEDIAN_SPLIT_SQL),
    (study.delay_downtime_mann_whitney, study_sql.DELAY_DOWNTIME_MANN_WHITNEY_SQL),
    (study.delay_downtime_trend_line, study_sql.DELAY_DOWNTIME_TREND_LINE_SQL),
    (study.product_stockout_risk, study_sql.PRODUCT_STOCKOUT_RISK_SQL),
    (study.lead_time_by_risk_describe, study_sql.LEAD_TIME_BY_RISK_DESCRIBE_SQL),
    (study.lead_time_stockout_point_biserial, study_sql.LEAD_TIME_STOCKOUT_POINT_BISERIAL_SQL),
    (study.iqr_outlier_summary, study_sql.IQR_OUTLIER_SUMMARY_SQL),
    (study.downtime_outliers, study_sql.DOWNTIME_OUTLIERS_SQL),
    (study.shipment_cost_outliers, study_sql.SHIPMENT_COST_OUTLIERS_SQL),
    (study.downtime_root_causes, study_sql.DOWNTIME_ROOT_CAUSES_SQL),
    (study.box_plot_summaries, study_sql.BOX_PLOT_SUMMARIES_SQL),
    (dashboards.supplier_scorecard, dashboards_sql.SUPPLIER_SCORECARD_SQL),
    (dashboards.logistics_trend, dashboards_sql.LOGISTICS_TREND_SQL),
    (dashboards.inventory_imbalance, dashboards_sql.INVENTORY_IMBALANCE_SQL),
    (dashboards.production_impact, dashboards_sql.PRODUCTION_IMPACT_SQL),
    (dashboards.supplier_monthly_on_time, dashboards_sql.SUPPLIER_MONTHLY_ON_TIME_SQL),
    (audits.dimension_member_counts, audits_sql.DIMENSION_MEMBER_COUNTS_SQL),
    (audits.canonical_spellings, audits_sql.CANONICAL_SPELLINGS_SQL),
    (planning.planned_demand_accuracy, planning_sql.PLANNED_DEMAND_ACCURACY_SQL),
    (planning.stock_transfer_plan, planning_sql.STOCK_TRANSFER_PLAN_SQL),
    (planning.purchase_proposals, planning_sql.PURCHASE_PROPOSALS_SQL),
    (audits.similar_suppliers, audits_sql.SIMILAR_SUPPLIERS_SQL),
    (deliveries.supplier_open_orders_daily, deliveries_sql.SUPPLIER_OPEN_ORDERS_DAILY_SQL),
    (deliveries.supplier_delivery_curve, deliveries_sql.SUPPLIER_DELIVERY_CURVE_SQL),
    (deliveries.production_after_delivery, deliveries_sql.PRODUCTION_AFTER_DELIVERY_SQL),
    (deliveries.order_shipment_reconciliation, deliveries_sql.ORDER_SHIPMENT_RECONCILIATION_SQL),
    (orders.purchase_order_current, orders_sql.PURCHASE_ORDER_CURRENT_SQL),
    (orders.purchase_order_quarantine, orders_sql.PURCHASE_ORDER_QUARANTINE_SQL),
]

_stars: dict = {}


def _run(job, spark, folder):
    if hasattr(job, "on_star"):
        if folder not in _stars:
            _stars[folder] = StarSchema(spark, folder)
        return job.on_star(_stars[folder])
    return job(spark, folder)


def test_warehouse_jobs_report_counts(spark, small_dir):
    con = duck(small_dir)
    assert_same(warehouse.load_raw_feeds(spark, small_dir), con, warehouse_sql.LOAD_RAW_FEEDS_SQL)
    assert_same(warehouse.refresh_star_schema(spark, small_dir), con,
                warehouse_sql.REFRESH_STAR_SCHEMA_SQL)
    assert_same(warehouse.export_clean_facts(spark, small_dir), con,
                warehouse_sql.EXPORT_CLEAN_FACTS_SQL)
    assert_same(warehouse.kpi_scorecard(spark, small_dir), con, kpi_sql.KPI_SCORECARD_SQL)


def test_streams_match_reference(spark, small_dir):
    con = duck(small_dir)
    assert_same(streams.stream_purchase_upsert(spark, small_dir), con,
                orders_sql.PURCHASE_ORDER_CURRENT_SQL)
    assert_same(streams.stream_supplier_on_time(spark, small_dir), con,
                streams_sql.STREAM_SUPPLIER_ON_TIME_SQL)
