"""The star schema built from the seven feeds, table by table on first use.

Each table is built once per ``StarSchema`` and keeps its surrogate keys for the
life of the object, because each keyed table is written to the shared checkpoint
folder when its keys are assigned.
Dimensions come before the facts that reference them and ``fact_logistics``
after ``fact_purchase``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.operators import dimensions as dims
from stockwise.operators import facts
from stockwise.operators.keys import Keyed, assign_dense_keys
from stockwise.sources.feeds import read_feed
from stockwise.sources.schemas import DIMENSIONS


# Text by which feeds refer to each other or that tells members of a dimension apart; a star
# schema with a collation compares it under that collation.
COMPARED_TEXT = ("sku", "supplier_id", "supplier_name", "location", "warehouse_id",
                 "transport_mode", "purchase_order_id", "production_id", "shipment_id")
LOOSE_TEXT = "UNICODE_CI_RTRIM"  # ignores case and trailing blanks

# The surrogate key of each fact, and how its rows are loaded.
FACT_LOADS = {
    "fact_inventory": ("inventory_key", lambda s: facts.inventory_rows(
        s.feed("inventory"), s.k_dim_product, s.k_dim_warehouse, s.k_dim_supplier)),
    "fact_production": ("production_key", lambda s: facts.production_rows(
        s.feed("production"), s.k_dim_product, s.k_dim_date)),
    "fact_purchase": ("purchase_fact_key", lambda s: facts.purchase_rows(
        s.feed("purchase_orders"), s.k_dim_product, s.k_dim_supplier, s.k_dim_date)),
    "fact_sales_forecast": ("sales_forecast_key", lambda s: facts.sales_forecast_rows(
        s.feed("sales_forecast"), s.k_dim_product, s.k_dim_date)),
    "fact_logistics": ("logistics_fact_key", lambda s: facts.logistics_rows(
        s.feed("logistics"), s.keyed("fact_purchase"), s.k_dim_transport_mode)),
}


class StarSchema:
    """Lazily built dimensions and facts over feeds stored under ``feed_dir``."""

    def __init__(self, spark: SparkSession, feed_dir: str, tolerant: bool = False,
                 collation: str | None = None):
        self.spark = spark
        self.feed_dir = feed_dir
        self.tolerant = tolerant
        self.collation = collation
        self._feeds: dict[str, DataFrame] = {}

    def feed(self, name: str) -> DataFrame:
        if name not in self._feeds:
            rows = read_feed(self.spark, self.feed_dir, name, self.tolerant).rows
            if self.collation:
                rows = rows.withColumns({c: F.collate(c, self.collation)
                                         for c in COMPARED_TEXT if c in rows.columns})
            self._feeds[name] = rows
        return self._feeds[name]

    # dimensions
    @cached_property
    def k_dim_product(self) -> Keyed:
        return dims.dim_product(self.feed("inventory"), self.feed("production"),
                                self.feed("purchase_orders"), self.feed("sales_forecast"))

    @cached_property
    def k_dim_supplier(self) -> Keyed:
        return dims.dim_supplier(self.feed("suppliers"))

    @cached_property
    def k_dim_date(self) -> Keyed:
        return dims.dim_date(self.feed("calendar"))

    @cached_property
    def k_dim_warehouse(self) -> Keyed:
        return dims.dim_warehouse(self.feed("inventory"))

    @cached_property
    def k_dim_transport_mode(self) -> Keyed:
        return dims.dim_transport_mode(self.feed("logistics"))

    @cached_property
    def k_fact_logistics_by_order_date(self) -> Keyed:
        return facts.logistics_by_order_date(
            self.feed("logistics"), self.feed("purchase_orders"), self.keyed("fact_purchase"),
            self.k_dim_date, self.k_dim_transport_mode)

    def rows(self, name: str) -> DataFrame:
        """A fact's rows. Surrogate keys take a sort and a copy of the fact, so they are
        there only if something has asked for them; aggregates don't need them."""
        if name not in FACT_LOADS:
            return self.table(name)
        built = self.__dict__.get("k_" + name)
        return built.df if built else FACT_LOADS[name][1](self)

    def keyed(self, name: str) -> Keyed:
        """A dimension, or a fact with surrogate keys in the order of its own columns."""
        if name in FACT_LOADS and "k_" + name not in self.__dict__:
            rows = self.rows(name)
            self.__dict__["k_" + name] = assign_dense_keys(rows, FACT_LOADS[name][0],
                                                           rows.columns)
        return getattr(self, "k_" + name)

    def release(self) -> None:
        """Delete the keyed-table folders this object wrote. Call it only when no
        DataFrame derived from this star schema will be read again."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for attr, value in list(vars(self).items()):
            if attr.startswith("k_") and isinstance(value, Keyed) and value.path:
                p = jvm.org.apache.hadoop.fs.Path(value.path)
                p.getFileSystem(conf).delete(p, True)
                del self.__dict__[attr]

    def __enter__(self) -> "StarSchema":
        return self

    def __exit__(self, *exc) -> None:
        self.release()

    def table(self, name: str) -> DataFrame:
        return self.keyed(name).df

    def __getattr__(self, name: str) -> DataFrame:
        if name in DIMENSIONS or name in FACT_LOADS or name == "fact_logistics_by_order_date":
            return self.keyed(name).df
        raise AttributeError(name)


class AnalysisFrames:
    """Feature frames derived from one star schema, each built once."""

    def __init__(self, star: StarSchema):
        self.star = star

    @cached_property
    def purchase_metrics(self) -> DataFrame:
        from stockwise.operators.features import purchase_delivery_metrics
        s = self.star
        return purchase_delivery_metrics(s.fact_purchase, s.k_dim_date, s.k_dim_supplier)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The purchase metrics for aggregates, without surrogate keys."""
        from stockwise.operators.features import purchase_delivery_metrics
        s = self.star
        return purchase_delivery_metrics(s.rows("fact_purchase"), s.k_dim_date, s.k_dim_supplier)

    @cached_property
    def shipments(self) -> DataFrame:
        from stockwise.operators.features import shipment_enriched
        s = self.star
        return shipment_enriched(s.fact_logistics, self.purchase_metrics, s.k_dim_transport_mode)

    @cached_property
    def demand_features(self) -> DataFrame:
        from stockwise.operators.features import demand_features
        return demand_features(self.star.fact_sales_forecast, self.star.k_dim_date)

    @cached_property
    def product_lead_time(self) -> DataFrame:
        from stockwise.operators.features import product_lead_time
        return product_lead_time(self.deliveries)

    @cached_property
    def product_demand_stats(self) -> DataFrame:
        from stockwise.operators.features import product_demand_stats
        return product_demand_stats(self.demand_features)

    @cached_property
    def inventory_features(self) -> DataFrame:
        from stockwise.operators.features import inventory_risk_features
        s = self.star
        return inventory_risk_features(s.fact_inventory, s.k_dim_supplier,
                                       self.product_lead_time, self.product_demand_stats)

    @cached_property
    def latest_demand(self) -> DataFrame:
        from stockwise.operators.features import latest_per_product
        return latest_per_product(self.demand_features)
