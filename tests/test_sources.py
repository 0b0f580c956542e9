"""Reading feeds under their declared schemas, strict and tolerant, and CSV round trips."""

import tempfile

import pytest
from pyspark.sql import functions as F

from stockwise.sources.feeds import (FeedSchemaError, read_feed, read_feed_csv,
                                     read_table_csv)
from stockwise.sources.schemas import FEED_SCHEMAS, STAR_SCHEMAS
from stockwise.sources.tables import (current_path, export_csv, publish_parquet,
                                      read_csv_export, read_published, write_version)
from stockwise.plans import warehouse
from stockwise.plans.star import StarSchema
from stockwise.plans.warehouse import load_staging
from stockwise.session import run_token


def _bad_inventory(spark):
    root = tempfile.mkdtemp(prefix="stockwise-feeds-")
    # made-up rows: stock delivered as text, one value not a number
    rows = [("SKU1", "WH-1", "S1", "5", 3), ("SKU2", "WH-1", "S1", "five", 3),
            ("SKU3", "WH-2", "S1", None, 3)]
    spark.createDataFrame(rows, "sku string, warehouse_id string, supplier_id string, "
                                "current_stock string, reorder_level int").write.parquet(
        f"{root}/inventory.parquet")
    return root


def test_strict_read_names_the_feed(spark):
    root = _bad_inventory(spark)
    with pytest.raises(FeedSchemaError, match="inventory"):
        read_feed(spark, root, "inventory")


def test_tolerant_read_counts_rejected_rows(spark):
    root = _bad_inventory(spark)
    feed = read_feed(spark, root, "inventory", tolerant=True)
    got = feed.df.agg(F.count_if("__sw_rejected"), F.count(F.lit(1))).first()
    assert tuple(got) == (1, 3)
    assert [r.current_stock for r in feed.rows.orderBy("sku").collect()] == [5, None, None]


def test_staging_reports_rows_read_and_rejected(spark, small_dir):
    out = load_staging(spark, small_dir, tempfile.mkdtemp(prefix="stockwise-stage-"))
    rows = {r.feed: (r.rows_read, r.rows_rejected) for r in out.collect()}
    assert len(rows) == 7 and all(rej == 0 for _, rej in rows.values())
    again = load_staging(spark, small_dir, tempfile.mkdtemp(prefix="stockwise-stage-"))
    assert {r.feed: (r.rows_read, r.rows_rejected) for r in again.collect()} == rows


def test_a_rerun_replaces_tables_for_every_session(spark):
    root = tempfile.mkdtemp(prefix="stockwise-tables-")
    for n in (3, 5):
        publish_parquet(spark.range(n), root, "some_table")
        assert read_published(spark.newSession(), root, "some_table").count() == n
    # A version that was written but never made current stays unseen.
    write_version(spark.range(9), root, "some_table", run_token())
    assert read_published(spark, root, "some_table").count() == 5
    with pytest.raises(Exception):
        read_published(spark, root, "no_table")


def test_refresh_and_exports_leave_one_copy(spark, small_dir):
    root, star = tempfile.mkdtemp(prefix="stockwise-star-"), StarSchema(spark, small_dir)
    for _ in range(2):
        warehouse.refresh_warehouse(star, root)
        warehouse.export_facts(star, root)
    days = star.dim_date.count()
    assert read_published(spark.newSession(), f"{root}/star", "dim_date").count() == days
    exported = current_path(spark, f"{root}/exports", "dim_date")
    assert read_csv_export(spark, exported, STAR_SCHEMAS["dim_date"]).count() == days


def test_csv_feed_strict_and_tolerant(spark):
    root = tempfile.mkdtemp(prefix="stockwise-csv-")
    path = f"{root}/suppliers.csv"
    with open(path, "w") as fh:
        # made-up supplier rows; the second has a rating that is not a number
        fh.write('supplier_id,supplier_name,location,rating\n'
                 'S1,"Alpha, Ltd","Town, Region",4.5\nS2,Beta,Port,high\n')
    tolerant = read_feed_csv(spark, path, "suppliers", tolerant=True)
    assert tolerant.df.filter("__sw_rejected").count() == 1
    assert tolerant.rows.filter("supplier_id = 'S1'").first().supplier_name == "Alpha, Ltd"
    with pytest.raises(Exception):
        read_feed_csv(spark, path, "suppliers").rows.collect()


def test_csv_export_round_trips(spark):
    root = tempfile.mkdtemp(prefix="stockwise-export-")
    # made-up names with commas, quotes, a line break, outer blanks, an empty string and NULLs
    rows = [(1, "S1", 'A "quoted", name', "Town,\nRegion", 4.5),
            (2, "S2", "", None, None), (3, "S3 ", " Outer blanks\t", " ", 1.0)]
    df = spark.createDataFrame(rows, STAR_SCHEMAS["dim_supplier"])
    export_csv(df, f"{root}/dim_supplier")
    back = read_csv_export(spark, f"{root}/dim_supplier", STAR_SCHEMAS["dim_supplier"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_declared_schemas_cover_seven_feeds():
    assert len(FEED_SCHEMAS) == 7


def test_csv_calendar_binds_by_position(spark):
    root = tempfile.mkdtemp(prefix="stockwise-csv-")
    path = f"{root}/calendar.csv"
    with open(path, "w") as fh:
        # made-up calendar rows whose first header differs from the declared name
        fh.write("date,year,quarter,month,week,day,day_of_week\n"
                 "01-01-2024,2024,1,1,1,1,Monday\n02-01-2024,2024,1,1,1,2,Tuesday\n")
    rows = read_feed_csv(spark, path, "calendar", by_position=True).rows.collect()
    assert [r.full_date for r in rows] == ["01-01-2024", "02-01-2024"]
    with pytest.raises(Exception):
        read_feed_csv(spark, path, "calendar").rows.collect()


def test_command_line_resolves_jobs():
    from stockwise.__main__ import resolve
    from stockwise.plans import kpi
    from stockwise.streaming import jobs
    assert resolve("kpi.order_fill_rate") is kpi.order_fill_rate
    assert resolve("streaming.jobs.stream_production_daily") is jobs.stream_production_daily


def test_tolerant_staging_counts_rejections(spark, small_dir):
    import os
    root = _bad_inventory(spark)
    for name in ("calendar", "suppliers", "production", "purchase_orders", "sales_forecast",
                 "logistics"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet")
    with pytest.raises(FeedSchemaError):
        load_staging(spark, root, tempfile.mkdtemp(prefix="stockwise-stage-"))
    out = load_staging(spark, root, tempfile.mkdtemp(prefix="stockwise-stage-"), tolerant=True)
    rows = {r.feed: (r.rows_read, r.rows_rejected) for r in out.collect()}
    assert rows["inventory"] == (3, 1)
    assert rows["calendar"][1] == 0


def test_types_are_told_after_missing_marks_are_removed(spark):
    root = tempfile.mkdtemp(prefix="stockwise-types-")
    # made-up values: whole numbers with a mark, decimals, days, codes, nothing, too large for long
    with open(f"{root}/t.csv", "w") as fh:
        fh.write("n,x,day,code,none,huge,a b,flag\n5,1.5,2024-01-02,A1,NA,99999999999999999999,1e3,true\n"
                 "NA,NaN,,007,,1,2,FALSE\n-7,2,2024-02-30x,,null,2,.5,n/a\n")
    found = read_table_csv(spark, f"{root}/t.csv")
    assert dict(found.dtypes) == {"n": "bigint", "x": "double", "day": "string", "code": "string",
                                  "none": "string", "huge": "double", "a b": "double",
                                  "flag": "boolean"}
    assert [r.n for r in found.collect()] == [5, None, -7]


def test_reimported_facts_keep_types_and_missing_values(spark, small_dir):
    whole = {"int": "bigint", "decimal(5,2)": "double", "decimal(10,2)": "double"}
    found = {(r.table_name, r.column_name): r
             for r in warehouse.reimported_facts(spark, small_dir).collect()}
    star = StarSchema(spark, small_dir)
    for name in warehouse.EXPORTED_TABLES:
        table = star.table(name).cache()
        for column, kind in table.dtypes:
            row = found.pop((name, column))
            assert row.column_type == whole.get(kind, kind)
            assert row.row_count == table.count()
            assert row.missing_values == table.where(table[column].isNull()).count()
    assert not found


def test_imports_tell_numbers_from_text_and_replace_earlier_ones(spark):
    root = tempfile.mkdtemp(prefix="stockwise-import-")
    # made-up values: whole numbers with a mark, decimals, a flag, a day, nothing, padded text
    with open(f"{root}/t.csv", "w") as fh:
        fh.write("n,x,flag,day,none,padded\n5,1.5,true,2024-01-02,NA, 7\nNA,2,false,,,8\n")
    for _ in range(2):
        table = warehouse.import_tables(spark, {"t": f"{root}/t.csv"}, root)["t"]
    found = {r.column_name: (r.column_type, r.row_count, r.missing_values)
             for r in warehouse.column_report("t", table).collect()}
    assert found == {"n": ("bigint", 2, 1), "x": ("double", 2, 0), "flag": ("string", 2, 0),
                     "day": ("string", 2, 1), "none": ("double", 2, 2), "padded": ("string", 2, 0)}
    assert {r.padded for r in read_published(spark, f"{root}/imports", "t").collect()} == {" 7", "8"}
