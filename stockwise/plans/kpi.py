"""KPI jobs over the star schema built from a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stockwise.operators import facts, kpis
from stockwise.plans.common import star_job
from stockwise.plans.star import StarSchema


@star_job
def inventory_turnover(star: StarSchema) -> DataFrame:
    """Total demand over truncated mean stock across forecast-inventory pairs."""
    return kpis.inventory_turnover(star.rows("fact_sales_forecast"), star.rows("fact_inventory"))


@star_job
def order_fill_rate(star: StarSchema) -> DataFrame:
    """Share of purchase-inventory pairs whose stock covers the ordered quantity."""
    return kpis.order_fill_rate(star.rows("fact_purchase"), star.rows("fact_inventory"))


@star_job
def supplier_on_time_pct(star: StarSchema) -> DataFrame:
    """Share of delivered purchases that arrived on or before the promised date."""
    return kpis.supplier_on_time_pct(star.rows("fact_purchase"), star.k_dim_date)


@star_job
def logistics_cost_pct(star: StarSchema) -> DataFrame:
    """Shipment cost per 100 units ordered, shipments linked by order id."""
    return kpis.logistics_cost_pct(star.fact_logistics, star.fact_purchase)


@star_job
def logistics_cost_pct_by_order_date(star: StarSchema) -> DataFrame:
    """The cost KPI with shipments matched to purchases by order date alone."""
    ships = facts.shipments_by_order_date(star.feed("logistics"), star.feed("purchase_orders"),
                                          star.k_dim_transport_mode)
    return kpis.logistics_cost_pct_by_order_date(ships, star.rows("fact_purchase"), star.k_dim_date)


@star_job
def production_downtime_ratio(star: StarSchema) -> DataFrame:
    """Downtime hours per unit produced."""
    return kpis.production_downtime_ratio(star.rows("fact_production"))


@star_job
def lead_time_variability(star: StarSchema) -> DataFrame:
    """Truncated mean and sample deviation of order-to-delivery days."""
    return kpis.lead_time_variability(star.rows("fact_purchase"), star.k_dim_date)


def kpi_views(star: StarSchema) -> dict[str, DataFrame]:
    """The six KPI definitions over ``star``, keyed by view name."""
    return {
        "inventory_turnover": inventory_turnover.on_star(star),
        "order_fill_rate": order_fill_rate.on_star(star),
        "supplier_on_time_pct": supplier_on_time_pct.on_star(star),
        "logistics_cost_pct": logistics_cost_pct.on_star(star),
        "production_downtime_ratio": production_downtime_ratio.on_star(star),
        "lead_time_variability": lead_time_variability.on_star(star),
    }
