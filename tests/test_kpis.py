"""The six KPIs against the reference SQL, plus hand-worked cases."""

import pytest

from stockwise.plans import kpi, kpi_sql
from tests.oracle import assert_same, duck

CASES = [
    (kpi.inventory_turnover, kpi_sql.INVENTORY_TURNOVER_SQL),
    (kpi.order_fill_rate, kpi_sql.ORDER_FILL_RATE_SQL),
    (kpi.supplier_on_time_pct, kpi_sql.SUPPLIER_ON_TIME_PCT_SQL),
    (kpi.logistics_cost_pct, kpi_sql.LOGISTICS_COST_PCT_SQL),
    (kpi.logistics_cost_pct_by_order_date, kpi_sql.LOGISTICS_COST_PCT_BY_ORDER_DATE_SQL),
    (kpi.production_downtime_ratio, kpi_sql.PRODUCTION_DOWNTIME_RATIO_SQL),
    (kpi.lead_time_variability, kpi_sql.LEAD_TIME_VARIABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_matches_reference(spark, mid_dir, job, sql):
    assert_same(job(spark, mid_dir), duck(mid_dir), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_kpi_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
