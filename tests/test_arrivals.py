"""Stored tables that grow batch by batch, and the commits that show them to readers."""

import datetime
import tempfile
from decimal import Decimal

import pytest

from stockwise.plans import arrivals, arrivals_sql, orders, warehouse
from stockwise.plans.star import StarSchema
from stockwise.sources.schemas import DIMENSIONS, FACTS, FEED_SCHEMAS, STAR_SCHEMAS
from stockwise.sources.store import TableStore
from stockwise.sources.tables import read_published
from tests.oracle import assert_same, duck


def at(text):
    return datetime.datetime.fromisoformat(text)


# Made-up feeds. SHP-1 arrives before its order is delivered, and that delivery is reported again,
# with another quantity, in the third quarter.
FEEDS = {
    "calendar": [(f"{d:02d}-01-2024", 2024, 1, 1, 1, d, "Monday") for d in range(1, 21)],
    "suppliers": [("S1", "Alpha", "Town", 4.0)],
    "inventory": [("A", "W1", "S1", 5, 3)],
    "sales_forecast": [("01-01-2024", "A", 7, 8)],
    "production": [("PRD-1", "02-01-2024", "A", 10, None, None, at("2024-01-03")),
                   ("PRD-1", "02-01-2024", "A", 10, None, None, at("2024-01-03")),
                   ("PRD-2", "03-01-2024", "B", 10, None, None, at("2024-05-01"))],
    "purchase_orders": [
        ("PO-1", "02-01-2024", "A", "S1", 3, "05-01-2024", None, at("2024-01-02")),
        ("PO-1", "02-01-2024", "A", "S1", 3, "05-01-2024", "06-01-2024", at("2024-04-02")),
        ("PO-1", "02-01-2024", "A", "S1", 4, "05-01-2024", "06-01-2024", at("2024-07-02")),
        ("PO-2", "02-01-2024", "C", "S1", 3, "05-01-2024", "04-01-2024", at("2024-01-05"))],
    "logistics": [("SHP-1", "PO-1", "Road", Decimal(10), 0, at("2024-01-04")),
                  ("SHP-2", "PO-2", "Air", Decimal(20), 1, at("2024-04-04")),
                  ("SHP-3", "PO-9", "Road", Decimal(20), 1, at("2024-04-04")),
                  ("SHP-4", "PO-2", None, Decimal(20), 1, at("2024-04-04"))],
}


@pytest.fixture(scope="module")
def feed_dir(spark):
    root = tempfile.mkdtemp(prefix="stockwise-arrivals-")
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, FEED_SCHEMAS[name]).coalesce(1).write.parquet(
            f"{root}/{name}.parquet")
    return root


@pytest.fixture(scope="module")
def store(spark, feed_dir):
    found = arrivals.star_store(spark, tempfile.mkdtemp(prefix="stockwise-star-"))
    arrivals.load_by_quarter(found, spark, feed_dir)
    return found


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_waiting_shipment_is_linked_when_its_order_is_delivered(store):
    found = {(r.table_name, str(r.batch_start)): (r.rows_added, r.total_rows)
             for r in arrivals.rows_by_batch(store).collect()}
    assert found == {
        ("fact_production", "2024-01-01"): (2, 2), ("fact_production", "2024-04-01"): (1, 3),
        ("fact_purchase", "2024-01-01"): (1, 1), ("fact_purchase", "2024-04-01"): (1, 2),
        ("fact_purchase", "2024-07-01"): (1, 3),
        ("fact_logistics", "2024-04-01"): (2, 2), ("fact_logistics", "2024-07-01"): (1, 3)}
    assert [r.shipment_id for r in arrivals.waiting_shipments(store).collect()] == ["SHP-3"]


def named(read):
    """The facts with natural keys in place of surrogate ones."""
    product, day = read("dim_product"), read("dim_date").select("date_key", "full_date")
    purchase = (read("fact_purchase").withColumnRenamed("order_date_key", "date_key")
                .join(product, "product_key").join(day, "date_key"))
    return (rows(read("fact_production").join(product, "product_key").join(day, "date_key")
                 .select("production_id", "sku", "full_date", "output_quantity")),
            rows(purchase.select("purchase_order_id", "sku", "full_date", "quantity")),
            rows(read("fact_logistics").join(purchase, "purchase_fact_key")
                 .join(read("dim_transport_mode"), "transport_mode_key")
                 .select("shipment_id", "purchase_order_id", "quantity", "transport_mode")))


def test_the_last_batch_leaves_the_rows_of_a_full_refresh(spark, store, feed_dir):
    star = StarSchema(spark, feed_dir)
    assert named(store.read) == named(star.table)
    for name in DIMENSIONS + FACTS:
        stored, key = store.read(name), STAR_SCHEMAS[name].fieldNames()[0]
        assert stored.count() == star.table(name).count() == stored.select(key).distinct().count()


def test_a_repeated_batch_changes_nothing(spark, store, feed_dir):
    before = {name: rows(store.read(name)) for name in DIMENSIONS + FACTS}
    arrivals.load_by_quarter(store, spark, feed_dir)
    assert {name: rows(store.read(name)) for name in DIMENSIONS + FACTS} == before


def test_a_later_batch_keeps_earlier_rows_and_keys(spark, store, feed_dir):
    new = arrivals.star_store(spark, tempfile.mkdtemp(prefix="stockwise-star-"))
    arrivals.load_complete_feeds(new, {n: spark.read.parquet(f"{feed_dir}/{n}.parquet")
                                       for n in arrivals.COMPLETE_FEEDS})
    feeds = [spark.read.parquet(f"{feed_dir}/{n}.parquet") for n in arrivals.ARRIVING_FEEDS]
    arrivals.load_batch(new, "2024-01-01", *[f.where("received_at < '2024-04-01'") for f in feeds])
    early = {name: set(rows(new.read(name))) for name in DIMENSIONS + FACTS}
    arrivals.load_batch(new, "2024-04-01", *[f.where("received_at >= '2024-04-01'") for f in feeds])
    assert all(early[name] <= set(rows(new.read(name))) for name in early)


def test_growth_by_quarter_matches_reference_sql(spark, small_dir):
    assert_same(arrivals.incremental_star_load(spark, small_dir), duck(small_dir),
                arrivals_sql.INCREMENTAL_STAR_LOAD_SQL)


def test_a_stopped_refresh_leaves_the_old_star(spark, feed_dir, monkeypatch):
    root = tempfile.mkdtemp(prefix="stockwise-refresh-")
    warehouse.refresh_warehouse(StarSchema(spark, feed_dir), root)
    old = {name: rows(read_published(spark, f"{root}/star", name)) for name in DIMENSIONS + FACTS}
    other = StarSchema(spark, feed_dir)
    other._feeds["production"] = other.feed("production").where("sku = 'B'")
    load = StarSchema.table

    def table(star, name):
        if name == "fact_sales_forecast":
            raise RuntimeError("stopped")
        return load(star, name)

    monkeypatch.setattr(StarSchema, "table", table)
    with pytest.raises(RuntimeError, match="stopped"):
        warehouse.refresh_warehouse(other, root)
    assert old == {name: rows(read_published(spark, f"{root}/star", name)) for name in old}
    monkeypatch.undo()
    warehouse.refresh_warehouse(other, root)
    assert read_published(spark, f"{root}/star", "fact_production").count() == 1


def test_of_two_changes_at_once_the_second_fails(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="stockwise-store-"),
                       {"t": spark.range(0).schema})
    first, second = store.change("first"), store.change("second")
    first.put("t", spark.range(3))
    second.put("t", spark.range(5))
    first.commit()
    with pytest.raises(Exception, match="exist"):
        second.commit()
    assert store.read("t").count() == 3


def test_orders_merge_in_any_grouping_and_only_touch_their_buckets(spark):
    # Made-up order versions: (id, quantity, arrival).
    def versions(*found):
        return spark.createDataFrame(
            [(i, None, "A", None, q, None, None, at(t)) for i, q, t in found],
            FEED_SCHEMAS["purchase_orders"])

    store = orders.order_store(spark, tempfile.mkdtemp(prefix="stockwise-orders-"))
    assert orders.current_orders(store).count() == 0
    first = versions(("PO-000000000001", 1, "2024-01-01"), ("PO-000000000001", 2, "2024-01-03"),
                     ("PO-000007000001", 5, "2024-01-01"), (None, 9, "2024-01-01"))
    assert len(orders.merge_orders(store, first)) == 2
    parts = store.snapshot().tables
    assert orders.merge_orders(store, first) == []
    late = versions(("PO-000000000001", 7, "2024-01-02"), ("PO-000007000001", 6, "2024-02-01"),
                    ("PO-000007000002", 1, "2024-02-01"))
    (bucket,) = orders.merge_orders(store, late)
    after = store.snapshot().tables
    assert [name for name in after if after[name] != parts[name]] == [bucket]
    found = {r.purchase_order_id: r.quantity for r in orders.current_orders(store).collect()}
    assert found == {"PO-000000000001": 2, "PO-000007000001": 6, "PO-000007000002": 1}
