"""Streaming jobs over the feeds read as file streams.

Every job records its progress in a checkpoint folder, so a stop followed by a
restart with the same folders resumes where it left off. Sinks are
``foreachBatch`` writers into ledgers (one committed folder per batch id, a
replayed batch is skipped), so no batch takes effect twice.

- The current-version table keeps, per order, the version with the greatest
  arrival time; merging is idempotent, so the ledger holds each batch's
  newest versions and the table is their merge.
- Supplier on-time counts retract an order's previous current version when a
  newer one arrives: each batch looks up the previous versions of its orders
  and writes signed deltas together with the new versions.
- The daily totals use Spark's stateful streaming aggregation (no watermark,
  so late rows still update their own day); each batch writes the updated
  totals, and the newest total per key is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stockwise.functions.dates import parse_day_first
from stockwise.operators.versions import latest_versions
from stockwise.session import output_dir, run_token
from stockwise.sources.feeds import feed_path
from stockwise.sources.schemas import FEED_SCHEMAS
from stockwise.streaming.ledger import committed, fs_is_file, read_ledger, write_once


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its progress and its output."""

    checkpoint: str
    output: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "StreamPaths":
        root = f"{output_dir(spark)}/streams/{name}/run={run_token()}"
        return StreamPaths(f"{root}/checkpoint", f"{root}/output")


def read_feed_stream(spark: SparkSession, source: str, feed: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as a stream: ``source`` is a folder of Parquet files or one file."""
    path = source
    if fs_is_file(spark, source):
        # a file stream source lists a folder or a glob; a one-character class
        # turns the single file's path into a glob that matches only it
        path = source[:-1] + "[" + source[-1] + "]"
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(query: StreamingQuery, until_done: bool) -> None:
    if until_done:
        query.awaitTermination()


def _start(stream: DataFrame, handler, paths: StreamPaths, until_done: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if until_done else writer
    q = writer.start()
    _run(q, until_done)
    return q


# ----- current version of every purchase order -----

PO_SCHEMA = FEED_SCHEMAS["purchase_orders"]


def start_purchase_upsert(stream: DataFrame, paths: StreamPaths,
                          until_done: bool = True) -> StreamingQuery:
    """Merge each batch's newest versions into the current-version ledger."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(latest_versions(batch, "purchase_order_id", "received_at"),
                   paths.output, batch_id)
    return _start(stream, handle, paths, until_done)


def current_purchase_orders(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current-version table: the merge of every committed batch."""
    versions = read_ledger(spark, paths.output, PO_SCHEMA).drop("batch_id")
    return latest_versions(versions, "purchase_order_id", "received_at")


def stream_purchase_upsert(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the purchase order feed into the current-version table."""
    paths = StreamPaths.fresh(spark, "purchase_upsert")
    start_purchase_upsert(read_feed_stream(spark, feed_path(feed_dir, "purchase_orders"),
                                           "purchase_orders"), paths)
    return current_purchase_orders(spark, paths)


# ----- supplier on-time counts with retraction -----

DELTA_SCHEMA = T.StructType([
    T.StructField("supplier_id", T.StringType()),
    T.StructField("delivered", T.LongType()),
    T.StructField("on_time", T.LongType()),
])


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    promised = parse_day_first("promised_delivery_date")
    actual = parse_day_first("actual_delivery_date")
    counted = F.col("supplier_id").isNotNull() & promised.isNotNull() & actual.isNotNull()
    on_time: Column = F.datediff(actual, promised) <= 0
    return (df.filter(counted)
            .groupBy("supplier_id")
            .agg((F.lit(sign) * F.count(F.lit(1))).cast("long").alias("delivered"),
                 (F.lit(sign) * F.count_if(on_time)).cast("long").alias("on_time")))


def start_supplier_on_time(stream: DataFrame, paths: StreamPaths,
                           until_done: bool = True) -> StreamingQuery:
    """Maintain per-supplier delivered and on-time counts under current versions."""
    versions_root, deltas_root = f"{paths.output}/versions", f"{paths.output}/deltas"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if committed(spark, versions_root, batch_id):
            return
        newest = latest_versions(batch, "purchase_order_id", "received_at").checkpoint()
        keys = newest.select("purchase_order_id")
        known = read_ledger(spark, versions_root, PO_SCHEMA).drop("batch_id")
        before = latest_versions(known.join(keys, "purchase_order_id", "left_semi"),
                                 "purchase_order_id", "received_at")
        prev = before.select("purchase_order_id", F.col("received_at").alias("__prev_at"))
        replaced = (newest.join(prev, "purchase_order_id", "left")
                    .filter(F.col("__prev_at").isNull()
                            | (F.col("received_at") > F.col("__prev_at")))
                    .drop("__prev_at"))
        retracted = before.join(replaced.select("purchase_order_id"), "purchase_order_id",
                                "left_semi")
        deltas = _contribution(replaced, 1).unionByName(_contribution(retracted, -1))
        write_once(deltas, deltas_root, batch_id)
        write_once(replaced, versions_root, batch_id)

    return _start(stream, handle, paths, until_done)


def supplier_on_time(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Sum of the committed deltas per supplier."""
    deltas = read_ledger(spark, f"{paths.output}/deltas", DELTA_SCHEMA)
    agg = deltas.groupBy("supplier_id").agg(F.sum("delivered").alias("delivered_orders"),
                                            F.sum("on_time").alias("on_time_orders"))
    return (agg.filter(F.col("delivered_orders") > 0)
            .withColumn("on_time_pct",
                        F.lit(100.0) * F.col("on_time_orders") / F.col("delivered_orders")))


def stream_supplier_on_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream purchase orders into per-supplier on-time counts."""
    paths = StreamPaths.fresh(spark, "supplier_on_time")
    start_supplier_on_time(read_feed_stream(spark, feed_path(feed_dir, "purchase_orders"),
                                            "purchase_orders"), paths)
    return supplier_on_time(spark, paths)


# ----- running totals with Spark's streaming aggregation -----

def _start_totals(agg: DataFrame, paths: StreamPaths, until_done: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, paths.output, batch_id)
    return _start(agg, handle, paths, until_done, output_mode="update")


def _newest_totals(spark: SparkSession, paths: StreamPaths, schema: T.StructType,
                   keys: list[str]) -> DataFrame:
    rows = read_ledger(spark, paths.output, schema)
    others = [f.name for f in schema.fields if f.name not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in others])


SHIPMENT_TOTALS_SCHEMA = T.StructType([
    T.StructField("received_day", T.DateType()),
    T.StructField("transport_mode", T.StringType()),
    T.StructField("shipments", T.LongType()),
    T.StructField("cost_rows", T.LongType()),
    T.StructField("total_cost", T.DecimalType(20, 2)),
])


def shipment_cost_totals(stream: DataFrame) -> DataFrame:
    """Shipments, costed shipments and cost per arrival day and mode."""
    return (stream.groupBy(F.to_date("received_at").alias("received_day"), "transport_mode")
            .agg(F.count(F.lit(1)).alias("shipments"),
                 F.count("shipment_cost").alias("cost_rows"),
                 F.sum("shipment_cost").alias("total_cost")))


def start_shipment_cost_daily(stream: DataFrame, paths: StreamPaths,
                              until_done: bool = True) -> StreamingQuery:
    return _start_totals(shipment_cost_totals(stream), paths, until_done)


def shipment_cost_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _newest_totals(spark, paths, SHIPMENT_TOTALS_SCHEMA,
                          ["received_day", "transport_mode"])


def stream_shipment_cost_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the logistics feed into shipment totals per arrival day and mode."""
    paths = StreamPaths.fresh(spark, "shipment_cost_daily")
    start_shipment_cost_daily(read_feed_stream(spark, feed_path(feed_dir, "logistics"),
                                               "logistics"), paths)
    return shipment_cost_daily(spark, paths)


PRODUCTION_TOTALS_SCHEMA = T.StructType([
    T.StructField("production_day", T.DateType()),
    T.StructField("runs", T.LongType()),
    T.StructField("output_quantity", T.LongType()),
    T.StructField("downtime_hours", T.DecimalType(15, 2)),
])


def production_totals(stream: DataFrame) -> DataFrame:
    """Runs, output and downtime per production day (unparseable days left out)."""
    return (stream.withColumn("production_day", parse_day_first("production_date"))
            .filter(F.col("production_day").isNotNull())
            .groupBy("production_day")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.sum("output_quantity").cast("long").alias("output_quantity"),
                 F.sum("downtime_hours").alias("downtime_hours")))


def start_production_daily(stream: DataFrame, paths: StreamPaths,
                           until_done: bool = True) -> StreamingQuery:
    return _start_totals(production_totals(stream), paths, until_done)


def production_daily(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return _newest_totals(spark, paths, PRODUCTION_TOTALS_SCHEMA, ["production_day"])


def stream_production_daily(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream the production feed into output and downtime per production day."""
    paths = StreamPaths.fresh(spark, "production_daily")
    start_production_daily(read_feed_stream(spark, feed_path(feed_dir, "production"),
                                            "production"), paths)
    return production_daily(spark, paths)
