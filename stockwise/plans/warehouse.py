"""Warehouse jobs: staging the raw feeds, refreshing the star schema, publishing
the KPI views and exporting the facts as CSV."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.plans.common import star_job
from stockwise.plans.kpi_views import publish_kpi_views
from stockwise.plans.star import LOOSE_TEXT, StarSchema
from stockwise.session import output_dir, run_token
from stockwise.sources.feeds import NUMBERS, REJECT_FLAG, read_feed, read_table_csv
from stockwise.sources.schemas import DIMENSIONS, FACTS, FEEDS, STAR_SCHEMAS
from stockwise.sources.store import TableStore
from stockwise.sources.tables import (export_csv, make_current, publish_parquet,
                                      read_csv_export, version_path, write_version)

# (fact, key column, dimension, dimension key) for every reference a fact holds
FACT_REFERENCES = (
    ("fact_inventory", "product_key", "dim_product", "product_key"),
    ("fact_inventory", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_inventory", "supplier_key", "dim_supplier", "supplier_key"),
    ("fact_production", "product_key", "dim_product", "product_key"),
    ("fact_production", "date_key", "dim_date", "date_key"),
    ("fact_purchase", "product_key", "dim_product", "product_key"),
    ("fact_purchase", "supplier_key", "dim_supplier", "supplier_key"),
    ("fact_purchase", "order_date_key", "dim_date", "date_key"),
    ("fact_purchase", "promised_date_key", "dim_date", "date_key"),
    ("fact_purchase", "actual_date_key", "dim_date", "date_key"),
    ("fact_sales_forecast", "product_key", "dim_product", "product_key"),
    ("fact_sales_forecast", "date_key", "dim_date", "date_key"),
    ("fact_logistics", "purchase_fact_key", "fact_purchase", "purchase_fact_key"),
    ("fact_logistics", "transport_mode_key", "dim_transport_mode", "transport_mode_key"),
)


def load_staging(spark: SparkSession, feed_dir: str, target: str,
                 tolerant: bool = False) -> DataFrame:
    """Read the seven feeds with their declared schemas and write them as staging
    tables under ``target``, each replacing its earlier version. Returns rows read and
    rejected per feed."""
    token = run_token()
    parts = []
    for name in FEEDS:
        feed = read_feed(spark, feed_dir, name, tolerant)
        if tolerant:
            staged = publish_parquet(feed.df, f"{target}/staging_with_flags", name, token)
            publish_parquet(staged.drop(REJECT_FLAG), f"{target}/staging", name, token)
            counts = staged.agg(F.count(F.lit(1)).alias("rows_read"),
                                F.count_if(F.col(REJECT_FLAG)).alias("rows_rejected"))
        else:
            staged = publish_parquet(feed.rows, f"{target}/staging", name, token)
            counts = staged.agg(F.count(F.lit(1)).alias("rows_read"),
                                F.lit(0).cast("long").alias("rows_rejected"))
        parts.append(counts.select(F.lit(name).alias("feed"), "rows_read", "rows_rejected"))
    return reduce(DataFrame.unionByName, parts)


def load_raw_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stage the seven raw feeds and report the rows taken from each."""
    return load_staging(spark, feed_dir, output_dir(spark))


def orphaned_fact_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact reference, the fact rows whose key has no row in its target."""
    parts = []
    for fact, col, dim, dim_col in FACT_REFERENCES:
        keys = tables[dim].select(F.col(dim_col).alias("__k")).distinct()
        missing = tables[fact].join(keys, tables[fact][col] == keys["__k"], "left_anti")
        parts.append(missing.agg(F.lit(f"{fact}.{col}").alias("reference"),
                                 F.count(F.lit(1)).alias("orphans")))
    return reduce(DataFrame.unionByName, parts)


def refresh_warehouse(star: StarSchema, target: str) -> dict[str, DataFrame]:
    """Write the ten star tables under ``target``, dimensions first and
    ``fact_logistics`` after ``fact_purchase``. They replace the earlier tables in
    one commit, once no fact key is orphaned. Returns the written tables."""
    change = TableStore(star.spark, f"{target}/star", STAR_SCHEMAS).change("full refresh")
    for name in DIMENSIONS + FACTS:
        change.put(name, star.table(name))
    written = {name: change.table(name).df for name in DIMENSIONS + FACTS}
    bad = orphaned_fact_keys(written).filter(F.col("orphans") > 0).collect()
    if bad:
        raise RuntimeError("orphaned fact keys after refresh: "
                           + ", ".join(f"{r['reference']}={r['orphans']}" for r in bad))
    change.commit()
    for name, df in written.items():
        df.createOrReplaceTempView(name)
    return written


def publish_star_table(star: StarSchema, name: str) -> DataFrame:
    """Write one star table, replacing its earlier version, and return what was written. It
    lies apart from the whole star schema, whose keys it need not match."""
    return publish_parquet(star.table(name), f"{output_dir(star.spark)}/star-tables", name)


def refresh_star_schema(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Rebuild the ten star tables from the feeds and report their row counts."""
    written = refresh_warehouse(StarSchema(spark, feed_dir), output_dir(spark))
    return reduce(DataFrame.unionByName, [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, df in written.items()])


@star_job
def dim_product(star: StarSchema) -> DataFrame:
    """Every SKU named by a feed that carries SKUs, with a dense key."""
    return publish_star_table(star, "dim_product")


@star_job
def dim_supplier(star: StarSchema) -> DataFrame:
    """One row per distinct supplier record."""
    return publish_star_table(star, "dim_supplier")


@star_job
def dim_date(star: StarSchema) -> DataFrame:
    """Parsed calendar days with their calendar parts."""
    return publish_star_table(star, "dim_date")


@star_job
def dim_warehouse(star: StarSchema) -> DataFrame:
    """Distinct warehouse ids of the inventory feed."""
    return publish_star_table(star, "dim_warehouse")


@star_job
def dim_transport_mode(star: StarSchema) -> DataFrame:
    """Distinct transport mode names of the logistics feed."""
    return publish_star_table(star, "dim_transport_mode")


@star_job
def fact_inventory(star: StarSchema) -> DataFrame:
    """Stock rows resolved to product, warehouse and supplier keys."""
    return publish_star_table(star, "fact_inventory")


@star_job
def fact_production(star: StarSchema) -> DataFrame:
    """Production runs resolved to product and date keys."""
    return publish_star_table(star, "fact_production")


@star_job
def fact_purchase(star: StarSchema) -> DataFrame:
    """Delivered order rows resolved to product, supplier and date keys."""
    return publish_star_table(star, "fact_purchase")


@star_job
def fact_sales_forecast(star: StarSchema) -> DataFrame:
    """Monthly demand rows resolved to product and date keys."""
    return publish_star_table(star, "fact_sales_forecast")


@star_job
def fact_logistics(star: StarSchema) -> DataFrame:
    """Costed shipments linked by order id to their purchase rows and mode."""
    return publish_star_table(star, "fact_logistics")


@star_job
def fact_logistics_by_order_date(star: StarSchema) -> DataFrame:
    """Shipments linked to every purchase placed on their order's date."""
    return star.fact_logistics_by_order_date


def kpi_scorecard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Refresh the star, publish the six KPI views over it and read them back
    as one row."""
    refresh_warehouse(StarSchema(spark, feed_dir), output_dir(spark))
    publish_kpi_views(spark)
    return spark.sql(
        "SELECT t.inventory_turnover, f.order_fill_rate_pct, o.on_time_delivery_pct, "
        "c.logistics_cost_pct, d.downtime_ratio, l.avg_lead_time, l.lead_time_variability "
        "FROM inventory_turnover t CROSS JOIN order_fill_rate f "
        "CROSS JOIN supplier_on_time_pct o CROSS JOIN logistics_cost_pct c "
        "CROSS JOIN production_downtime_ratio d CROSS JOIN lead_time_variability l")


def star_ignoring_case(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Row counts of the star tables when ``Air``, ``AIR`` and ``air `` are one transport mode:
    names and ids are compared without regard to case and trailing blanks, as many databases do
    by default. Exact text stays the rule everywhere else."""
    star = StarSchema(spark, feed_dir, collation=LOOSE_TEXT)
    return reduce(DataFrame.unionByName, [
        star.rows(name).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in DIMENSIONS + FACTS])


EXPORTED_TABLES = ("fact_inventory", "fact_production", "fact_purchase",
                   "fact_sales_forecast", "fact_logistics", "dim_supplier", "dim_date")


def export_facts(star: StarSchema, target: str) -> dict[str, str]:
    """Write the facts and the supplier and date lookups as header-row CSV
    folders under ``target``, replacing earlier exports; returns table -> folder."""
    token = run_token()
    paths = {}
    for name in EXPORTED_TABLES:
        path = version_path(f"{target}/exports", name, token)
        export_csv(star.table(name), path)
        make_current(star.spark, path)
        paths[name] = path
    return paths


def export_clean_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the facts and lookups as CSV and report the rows written, counted
    by reading each folder back with the table's schema."""
    paths = export_facts(StarSchema(spark, feed_dir), output_dir(spark))
    return reduce(DataFrame.unionByName, [
        read_csv_export(spark, path, STAR_SCHEMAS[name]).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
        for name, path in paths.items()])


def column_report(name: str, table: DataFrame) -> DataFrame:
    """The type of each column of a table, and how many of its rows lack a value there."""
    counts = table.agg(F.count(F.lit(1)).alias("row_count"), *[
        F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("column_type"),
                                 F.col(c).alias("missing_values")) for c, kind in table.dtypes])
    return counts.select(F.lit(name).alias("table_name"), "row_count", F.inline(columns)).select(
        "table_name", "column_name", "column_type", "row_count", "missing_values")


def reimported_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Export the facts and lookups as CSV, read them as an analysis would, without a schema, and
    report each column's type and missing values."""
    paths = export_facts(StarSchema(spark, feed_dir), output_dir(spark))
    return reduce(DataFrame.unionByName, [
        column_report(name, read_table_csv(spark, path)) for name, path in paths.items()])


def import_tables(spark: SparkSession, paths: dict[str, str], target: str) -> dict[str, DataFrame]:
    """Store exported CSV folders as typed tables under ``target``, replacing earlier imports.

    Only numbers get a type of their own; days stay text, and a column without values counts as
    decimal numbers, as analysis tools have it. Returns the stored tables.
    """
    token, stored = run_token(), {}
    for name, path in paths.items():
        table = read_table_csv(spark, path, types=NUMBERS, without_values="double")
        stored[name] = write_version(table, f"{target}/imports", name, token)
        make_current(spark, version_path(f"{target}/imports", name, token))
    return stored


def import_clean_facts(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Import the exported facts and lookups into typed tables for analysis, and report each
    column's type and missing values."""
    target = output_dir(spark)
    tables = import_tables(spark, export_facts(StarSchema(spark, feed_dir), target), target)
    return reduce(DataFrame.unionByName, [
        column_report(name, table) for name, table in tables.items()]).withColumnsRenamed(
        {"row_count": "rows", "missing_values": "missing"})
