"""Jobs that follow orders until they arrive, proposals and similar names, on rows worked by hand.
All orders, runs and names are made up for the tests."""

import datetime
import itertools
import math
import random
from decimal import Decimal

import pytest

from stockwise.operators.similar import similar_names, similar_records
from stockwise.plans import deliveries, planning
from stockwise.sources.schemas import FEED_SCHEMAS


def day(month, n):
    return datetime.date(2024, month, n)


def orders_of(spark, rows):
    """Orders from (id, order date, sku, supplier, quantity, promised, actual, month received)."""
    return spark.createDataFrame([(*r[:7], datetime.datetime(2024, r[7], 6)) for r in rows],
                                 FEED_SCHEMAS["purchase_orders"])


def test_backlog_lasts_until_the_day_before_delivery(spark):
    orders = orders_of(spark, [
        ("P1", "01-03-2024", "A", "S1", 10, None, None, 2),
        ("P1", "1-3-2024", "A", "S1", 10, None, "04-03-2024", 3),  # a later version of it
        ("P2", "03-03-2024", "A", "S1", 5, None, None, 3),
        ("P3", "02-03-2024", "A", "S1", 7, None, "02-03-2024", 3),  # never open
        ("P4", "02-03-2024", "A", "S1", 7, None, "soon", 3),        # no clean date
        ("P5", "09-03-2024", "A", "S1", 7, None, None, 3),          # after the last day
        ("P6", "05-03-2024", "A", "S2", None, None, None, 3),
        ("P7", "05-03-2024", "A", None, 1, None, None, 3)])
    found = deliveries.open_orders_by_day(deliveries.dated_orders(orders)).collect()
    assert sorted(map(tuple, found)) == [
        ("S1", day(3, 1), 1, 10), ("S1", day(3, 2), 1, 10), ("S1", day(3, 3), 2, 15),
        ("S1", day(3, 4), 1, 5), ("S1", day(3, 5), 1, 5), ("S1", day(3, 6), 1, 5),
        ("S2", day(3, 5), 1, 0), ("S2", day(3, 6), 1, 0)]


def test_delivery_curve_counts_open_orders_while_watched(spark):
    orders = orders_of(spark, [
        ("P1", "01-03-2024", "A", "S1", 1, None, "03-03-2024", 3),
        ("P2", "01-03-2024", "A", "S1", 1, None, "06-03-2024", 3),
        ("P3", "03-03-2024", "A", "S1", 1, None, None, 3),
        ("P4", "03-03-2024", "A", "S1", 1, None, "01-03-2024", 3),  # before it was placed
        ("P5", "03-03-2024", "A", "S2", 1, None, None, 3)])
    found = deliveries.delivery_curve(deliveries.dated_orders(orders)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("S1", 2, 1, 3), ("S1", 5, 1, 1)]
    assert math.isclose(found[0].undelivered_share, 2 / 3) and found[1].undelivered_share == 0


def test_runs_meet_the_last_delivery_of_an_earlier_day(spark):
    orders = orders_of(spark, [
        ("P1", None, "A", "S1", 1, "01-05-2024", "03-05-2024", 5),
        ("P2", None, "A", "S1", 1, "04-05-2024", "03-05-2024", 5),
        ("P3", None, "A", "S1", 1, "09-05-2024", "09-05-2024", 5),
        ("P4", None, None, "S1", 1, "01-05-2024", "02-05-2024", 5)])
    at = datetime.datetime(2024, 5, 20)
    runs = spark.createDataFrame(
        [("R1", "09-05-2024", "A", 1, Decimal("1.50"), "Maintenance", at)] * 2
        + [("R2", "10-05-2024", "A", 1, None, None, at), ("R3", "03-05-2024", "A", 1, None, None, at),
           ("R4", "10-05-2024", "B", 1, None, None, at), ("R5", "2024", "A", 1, None, None, at),
           ("R6", "10-05-2024", None, 1, None, None, at)],
        "production_id string, production_date string, sku string, output_quantity int, "
        "downtime_hours decimal(5,2), downtime_reason string, received_at timestamp_ntz")
    found = {r.production_id: (r.last_delivery_date, r.delay_days) for r in
             deliveries.runs_after_deliveries(runs, orders).collect()}
    assert found == {"R1": (day(5, 3), 2), "R2": (day(5, 9), 0), "R3": (None, None),
                     "R4": (None, None)}


def test_reconciliation_lists_only_disagreements(spark):
    orders = orders_of(spark, [
        ("P1", None, "A", "S1", 1, None, "03-05-2024", 5), ("P2", None, "A", "S1", 1, None, "?", 5),
        ("P3", None, "A", "S2", 1, None, None, 5), ("P4", None, "A", "S2", 1, None, None, 5)])
    shipments = spark.createDataFrame(
        [("H1", "P1", Decimal("1.00")), ("H2", "P3", Decimal("1.25")), ("H2", "P3", Decimal("1.25")),
         ("H3", "P3", Decimal("2.00")), ("H4", "P9", None), ("H5", None, Decimal("4.00"))],
        "shipment_id string, purchase_order_id string, shipment_cost decimal(10,2)")
    found = {tuple(r) for r in deliveries.reconcile(orders, shipments).collect()}
    assert found == {("P2", "received_not_shipped", "S1", 0, None),
                     ("P3", "shipped_not_received", "S2", 2, Decimal("3.25")),
                     ("P9", "unknown_order", None, 1, None),
                     (None, "unknown_order", None, 1, Decimal("4.00"))}


def test_proposals_buy_what_is_short_from_the_most_punctual_supplier(spark):
    on_time, late = ("05-05-2024", "05-05-2024"), ("05-05-2024", "06-05-2024")
    orders = orders_of(spark, [
        ("P1", None, "A", "S1", 1, *late, 5), ("P2", None, "A", "S2", 1, *late, 5),
        ("P3", None, "B", "S2", 1, *on_time, 5), ("P4", None, "B", "S3", 1, *on_time, 5),
        ("P5", None, "A", "S3", 2, "05-05-2024", None, 5), ("P6", None, "C", "S3", 9, None, None, 5)])
    short = spark.createDataFrame([("A", 3), ("B", 4), ("C", 5)], "sku string, shortage long")
    assert sorted(map(tuple, planning.proposals(short, orders).collect())) == [
        ("A", 3, 2, 1, "S2", 50.0), ("B", 4, 0, 4, "S3", 100.0), ("C", 5, 9, 0, None, None)]


@pytest.mark.parametrize("least", ["0.5", "0.7", "0.9", "1"])
def test_similar_names_equal_a_comparison_of_all_pairs(spark, least):
    draw = random.Random(3)
    names = {"", "a", "ab", "abc", "abcd", "aaaaaaa", "é😀 x"}
    for _ in range(60):
        name = "".join(draw.choice("abcd ") for _ in range(draw.randint(2, 25)))
        names |= {name, name + draw.choice("abcd"), name.replace("a", "b", 1)}

    def groups(name):
        return {name[i:i + 3] for i in range(max(len(name) - 2, 1))}

    want = {}
    for a, b in itertools.combinations(sorted(names), 2):
        shared, either = len(groups(a) & groups(b)), len(groups(a) | groups(b))
        if Decimal(shared) >= Decimal(least) * either:
            want[a, b] = shared / either
    found = similar_names(spark.createDataFrame([(n,) for n in names], "name string"),
                          Decimal(least)).collect()
    assert want and {(r.name_1, r.name_2): r.similarity for r in found} == want
    assert len(found) == len(want)


def test_records_written_alike_are_similar(spark):
    rows = [("S2", "Acme  Steel "), ("S1", "acme steel"), ("S1", "Acme Steel"), ("S3", "Acme Steels"),
            ("S4", None), ("S5", "Abcd"), ("S6", "abcde "), (None, "acme steel")]
    found = similar_records(spark.createDataFrame(rows, "id string, name string"), "id", "name")
    assert {(r.id_1, r.name_1, r.id_2, r.name_2): round(r.similarity, 3) for r in found.collect()} == {
        ("S1", "acme steel", "S2", "Acme  Steel "): 1.0,
        ("S1", "Acme Steel", "S2", "Acme  Steel "): 1.0,
        ("S1", "acme steel", "S3", "Acme Steels"): 0.889,
        ("S1", "Acme Steel", "S3", "Acme Steels"): 0.889,
        ("S2", "Acme  Steel ", "S3", "Acme Steels"): 0.889}


def test_names_that_meet_are_not_compared_as_texts_inside_the_join(spark):
    names = spark.createDataFrame([("alpha metals",), ("alpha metal",)], "name string")
    found = similar_names(names, Decimal("0.7"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    meeting = [line for line in plan.splitlines() if "Join Inner" in line and "least(" in line]
    assert len(meeting) == 1 and "array_intersect" not in meeting[0]
    assert found.count() == 1
