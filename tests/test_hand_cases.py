"""Hand-worked cases on a tiny feed folder built by the test.

The rows are made up for the test; they include odd rows (a NULL calendar date,
a repeated calendar day, an undated order, an unknown order id, a NULL mode, an
exact repeat and a NULL warehouse) that the loads must drop or keep as defined.
"""

import datetime
import tempfile
from decimal import Decimal

import pytest

from stockwise.operators import facts, keys
from stockwise.plans import kpi, warehouse
from stockwise.plans.star import StarSchema
from stockwise.sources.schemas import FEED_SCHEMAS

T0 = datetime.datetime(2023, 2, 1)


def _calendar():
    rows = []
    for d in range(1, 32):
        day = datetime.date(2023, 1, d)
        rows.append((day.strftime("%d-%m-%Y"), 2023, 1, 1, day.isocalendar()[1], d,
                     day.strftime("%A")))
    rows.append(("15-01-2023", 2023, 1, 1, 2, 15, "Sunday"))
    rows.append((None, 2023, 1, 1, 1, 1, "Sunday"))
    return rows


FEEDS = {
    "calendar": _calendar(),
    "suppliers": [("S1", "Alpha", "Town, Region", 4.0), ("S2", "Beta ", "Port, Coast", 3.0)],
    "inventory": [("P1", "WH-1", "S1", 10, 12), ("P1", "WH-2", "S1", 15, 12),
                  ("P1", "WH-1", "S1", 10, 12), ("P1", None, "S1", 3, 12)],
    "production": [("PRD1", "03-01-2023", "P1", 100, Decimal("1.50"), "Maintenance", T0)],
    "purchase_orders": [
        ("PO-1", "01-01-2023", "P2", "S1", 10, "05-01-2023", "04-01-2023", T0),
        ("PO-2", "01-01-2023", "P2", "S1", 30, "05-01-2023", "07-01-2023", T0),
        ("PO-3", "02-01-2023", "P2", "S2", 60, "06-01-2023", "06-01-2023", T0),
        ("PO-4", "10-01-2023", "P1", "S1", 12, "12-01-2023", "13-01-2023", T0),
        ("PO-5", "11-01-2023", "P1", "S1", None, "12-01-2023", "12-01-2023", T0),
        ("PO-6", "31-02-2023", "P1", "S1", 5, "12-01-2023", "12-01-2023", T0),
        ("PO-7", "11-01-2023", None, "S1", 5, "12-01-2023", "12-01-2023", T0),
    ],
    "sales_forecast": [("01-01-2023", "P1", 100, 90), ("02-01-2023", "P1", 50, 45)],
    "logistics": [
        ("SHP-1", "PO-1", "Road", Decimal("100.00"), 1, T0),
        ("SHP-2", "PO-2", "Road", Decimal("200.00"), 2, T0),
        ("SHP-3", "PO-3", "Road", Decimal("300.00"), 0, T0),
        ("SHP-4", "PO-404", "Road", Decimal("50.00"), 0, T0),
        ("SHP-5", "PO-1", None, Decimal("70.00"), 0, T0),
    ],
}


@pytest.fixture(scope="module")
def tiny(spark):
    root = tempfile.mkdtemp(prefix="stockwise-tiny-")
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return StarSchema(spark, root)


def test_turnover_weights_pairs_and_truncates_mean_stock(tiny):
    assert kpi.inventory_turnover.on_star(tiny).first()[0] == pytest.approx(300 / 12)


def test_fill_rate_counts_null_quantity_as_unfilled(tiny):
    assert kpi.order_fill_rate.on_star(tiny).first()[0] == pytest.approx(25.0)


def test_cost_kpi_by_order_id_and_by_order_date(tiny):
    assert tiny.fact_logistics.count() == 3
    assert kpi.logistics_cost_pct.on_star(tiny).first()[0] == pytest.approx(600.0)
    assert tiny.fact_logistics_by_order_date.count() == 5
    assert kpi.logistics_cost_pct_by_order_date.on_star(tiny).first()[0] == pytest.approx(
        642.857143, abs=1e-6)


def test_on_time_and_truncated_lead_time(tiny):
    assert kpi.supplier_on_time_pct.on_star(tiny).first()[0] == pytest.approx(60.0)
    row = kpi.lead_time_variability.on_star(tiny).first()
    assert row.avg_lead_time == 3


def test_dimensions_are_dense_and_keep_repeated_days(tiny):
    dates = tiny.dim_date
    assert dates.count() == 32
    keys = sorted(r.date_key for r in dates.collect())
    assert keys == list(range(1, 33))
    assert [r.sku for r in tiny.dim_product.orderBy("product_key").collect()] == ["P1", "P2"]


def test_inventory_fact_drops_repeats_and_null_keys(tiny):
    assert tiny.fact_inventory.count() == 2


def test_refresh_reports_every_table(spark, tiny):
    written = warehouse.refresh_warehouse(tiny, tempfile.mkdtemp(prefix="stockwise-refresh-"))
    assert set(written) == {"dim_product", "dim_supplier", "dim_date", "dim_warehouse",
                            "dim_transport_mode", "fact_inventory", "fact_production",
                            "fact_purchase", "fact_sales_forecast", "fact_logistics"}
    assert written["fact_purchase"].count() == 5


def test_member_counts_show_repeated_day(tiny):
    from stockwise.operators.quality import member_counts, preview
    counts = {r.full_date.isoformat(): r.members
              for r in member_counts(tiny.dim_date, "full_date").collect()}
    assert counts["2023-01-15"] == 2 and counts["2023-01-14"] == 1
    assert [r.sku for r in preview(tiny.dim_product, 1, ["sku"]).collect()] == ["P1"]


def test_position_keyed_lookups(tiny):
    from stockwise.operators.dimensions import lookup_dimensions
    dates, sups = lookup_dimensions(tiny.feed("calendar"), tiny.feed("suppliers"),
                                    ["year", "month", "day", "full_date"], ["supplier_id"])
    assert dates.rows == 33 and sups.rows == 2
    assert dates.df.filter("date IS NULL").count() == 1


def test_release_deletes_only_own_folders(spark):
    import os
    root = tempfile.mkdtemp(prefix="stockwise-tiny-")
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    with StarSchema(spark, root) as star:
        path = star.k_dim_product.path
        assert os.path.exists(path.replace("file:", ""))
    assert not os.path.exists(path.replace("file:", ""))
    assert os.path.exists(f"{root}/inventory.parquet")


def test_unparseable_calendar_date_fails_the_load(spark):
    root = tempfile.mkdtemp(prefix="stockwise-tiny-")
    bad = dict(FEEDS)
    # a made-up malformed calendar row
    bad["calendar"] = _calendar() + [("31-02-2023", 2023, 1, 2, 9, 31, "Friday")]
    for name, rows in bad.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    with pytest.raises(Exception, match="unparseable calendar date"):
        StarSchema(spark, root).dim_date.collect()


def test_keys_repeat_across_refreshes(spark, small_dir):
    first, second = StarSchema(spark, small_dir), StarSchema(spark, small_dir)
    for name in ("dim_product", "dim_supplier", "dim_date", "fact_purchase", "fact_logistics"):
        a = first.table(name).exceptAll(second.table(name).repartition(3)).count()
        b = second.table(name).exceptAll(first.table(name)).count()
        assert (a, b) == (0, 0), name


def test_links_by_order_date_are_numbered_without_storing_them(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(facts, "DAY_BLOCK", 7)
    monkeypatch.setattr(facts, "TASK_LINKS", 500)
    monkeypatch.setattr(keys, "checkpoint_dir", lambda _: str(tmp_path))
    orders = [(f"PO-{i}", f"0{1 + i % 2}-01-2023", "P1", "S1", 1, "05-01-2023", "06-01-2023", T0)
              for i in range(100)]
    ships = [(f"SHP-{i}", f"PO-{i}", "Road", Decimal("9.00"), 1, T0) for i in range(100)]
    for name, rows in (FEEDS | {"purchase_orders": orders, "logistics": ships}).items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}.parquet")
    star = StarSchema(spark, str(tmp_path))
    found = star.fact_logistics_by_order_date.collect()
    assert star.keyed("fact_logistics_by_order_date").rows == 100 * 50
    assert sorted(r.logistics_fact_key for r in found) == list(range(1, 100 * 50 + 1))
    assert len({(r.shipment_id, r.purchase_fact_key) for r in found}) == len(found)
    stored = [spark.read.parquet(str(p)).count() for p in (tmp_path / "stockwise-keyed").iterdir()]
    assert max(stored) < len(found) / 10
