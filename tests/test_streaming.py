"""Streaming jobs: results equal the batch reference after stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from stockwise.plans import orders_sql
from stockwise.sources.schemas import FEED_SCHEMAS
from stockwise.streaming import jobs, jobs_sql
from stockwise.streaming.ledger import read_ledger, write_once
from tests.oracle import assert_same, duck


def _split_feed(spark, feed_dir, feed, parts):
    """Write a feed as several files in arrival order, in two folders: the first
    half of the files and all of them."""
    root = tempfile.mkdtemp(prefix="stockwise-stream-")
    df = spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{feed_dir}/{feed}.parquet")
    ordered = df.repartitionByRange(parts, "received_at")
    ordered.write.parquet(f"{root}/all")
    files = sorted(f for f in os.listdir(f"{root}/all") if f.endswith(".parquet"))
    os.makedirs(f"{root}/src")
    return root, files


def _feed_in(root, files, upto):
    for f in files[:upto]:
        dst = f"{root}/src/{f}"
        if not os.path.exists(dst):
            os.link(f"{root}/all/{f}", dst)


def test_purchase_upsert_survives_restart(spark, mid_dir):
    root, files = _split_feed(spark, mid_dir, "purchase_orders", 6)
    paths = jobs.StreamPaths(f"{root}/ck", f"{root}/out")
    _feed_in(root, files, 3)
    jobs.start_purchase_upsert(jobs.read_feed_stream(spark, f"{root}/src", "purchase_orders", 1),
                               paths)
    _feed_in(root, files, len(files))
    jobs.start_purchase_upsert(jobs.read_feed_stream(spark, f"{root}/src", "purchase_orders", 1),
                               paths)
    assert_same(jobs.current_purchase_orders(spark, paths), duck(mid_dir),
                orders_sql.PURCHASE_ORDER_CURRENT_SQL)


def test_supplier_on_time_retracts_across_batches(spark, mid_dir):
    root, files = _split_feed(spark, mid_dir, "purchase_orders", 5)
    paths = jobs.StreamPaths(f"{root}/ck", f"{root}/out")
    _feed_in(root, files, 2)
    jobs.start_supplier_on_time(
        jobs.read_feed_stream(spark, f"{root}/src", "purchase_orders", 1), paths)
    _feed_in(root, files, len(files))
    jobs.start_supplier_on_time(
        jobs.read_feed_stream(spark, f"{root}/src", "purchase_orders", 2), paths)
    assert_same(jobs.supplier_on_time(spark, paths), duck(mid_dir),
                jobs_sql.STREAM_SUPPLIER_ON_TIME_SQL)


def test_daily_totals_count_late_rows(spark, mid_dir):
    root, files = _split_feed(spark, mid_dir, "production", 4)
    paths = jobs.StreamPaths(f"{root}/ck", f"{root}/out")
    _feed_in(root, files, 1)
    jobs.start_production_daily(jobs.read_feed_stream(spark, f"{root}/src", "production", 1),
                                paths)
    _feed_in(root, files, len(files))
    jobs.start_production_daily(jobs.read_feed_stream(spark, f"{root}/src", "production", 1),
                                paths)
    assert_same(jobs.production_daily(spark, paths), duck(mid_dir),
                jobs_sql.STREAM_PRODUCTION_DAILY_SQL)


def test_shipment_totals_single_file_source(spark, small_dir):
    assert_same(jobs.stream_shipment_cost_daily(spark, small_dir), duck(small_dir),
                jobs_sql.STREAM_SHIPMENT_COST_DAILY_SQL)


def test_replayed_batch_is_skipped(spark):
    root = tempfile.mkdtemp(prefix="stockwise-ledger-")
    df = spark.range(3).withColumn("v", F.lit(1))
    assert write_once(df, f"{root}/l", 0) is True
    assert write_once(df, f"{root}/l", 0) is False
    assert spark.read.parquet(f"{root}/l").count() == 3


def test_batch_stopped_before_its_commit_counts_once(spark):
    root = tempfile.mkdtemp(prefix="stockwise-ledger-")
    df = spark.range(3)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{root}/l/batch_id=0/attempt=stopped")
    assert read_ledger(spark, f"{root}/l", df.schema).count() == 0
    assert write_once(df, f"{root}/l", 0) is True
    assert sorted(r.id for r in read_ledger(spark, f"{root}/l", df.schema).collect()) == [0, 1, 2]
