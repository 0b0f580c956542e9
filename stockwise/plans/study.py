"""The statistical study: supplier delay against production downtime, lead
time against stock-out risk, and outliers in shipment cost and downtime."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators import quality, stats
from stockwise.operators.features import stockout_flag
from stockwise.plans.common import star_job
from stockwise.plans.star import AnalysisFrames, StarSchema


def delay_downtime_frame(star: StarSchema) -> DataFrame:
    """Per product: mean delay over its purchases next to mean non-NULL downtime
    over its runs, for products that have both."""
    a = AnalysisFrames(star)
    delay = a.deliveries.groupBy("product_key").agg(
        F.avg("delay_days").cast("double").alias("avg_delay"),
        F.count(F.lit(1)).alias("purchases"))
    down = (star.rows("fact_production").filter(F.col("downtime_hours").isNotNull())
            .groupBy("product_key")
            .agg(F.avg(F.col("downtime_hours").cast("double")).alias("avg_downtime"),
                 F.count(F.lit(1)).alias("runs")))
    return delay.join(down, "product_key").select(
        "product_key", "avg_delay", "purchases", "avg_downtime", "runs")


def stockout_risk_frame(star: StarSchema) -> DataFrame:
    """Per product with lead time and inventory: 1 when any inventory row is below
    its reorder level, its label and the mean lead time."""
    a = AnalysisFrames(star)
    risk = star.rows("fact_inventory").groupBy("product_key").agg(
        F.max(stockout_flag(F.col("current_stock"), F.col("reorder_level")))
        .alias("stockout_risk"))
    return (a.product_lead_time.join(risk, "product_key")
            .select("product_key", "avg_lead_time", F.col("stockout_risk").cast("int"),
                    F.when(F.col("stockout_risk") == 1, "At Risk").otherwise("Safe")
                    .alias("risk_label")))


def delay_groups(star: StarSchema) -> DataFrame:
    return stats.median_split(delay_downtime_frame(star), "avg_delay", "High Delay",
                              "Low Delay", "delay_group", "median_delay")


@star_job
def product_delay_downtime(star: StarSchema) -> DataFrame:
    """Mean delay and mean downtime per product that has both."""
    return delay_downtime_frame(star)


@star_job
def delay_downtime_describe(star: StarSchema) -> DataFrame:
    """Summary statistics of per-product mean delay and mean downtime."""
    return stats.describe(delay_downtime_frame(star), ["avg_delay", "avg_downtime"])


@star_job
def delay_downtime_pearson(star: StarSchema) -> DataFrame:
    """Pearson correlation of mean delay and mean downtime with a two-sided p."""
    return stats.pearson_test(delay_downtime_frame(star), "avg_delay", "avg_downtime")


@star_job
def delay_median_split(star: StarSchema) -> DataFrame:
    """High- and low-delay product groups and their mean downtime."""
    return delay_groups(star).groupBy("delay_group").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("avg_downtime").cast("double").alias("mean_downtime"),
        F.first("median_delay").alias("median_delay"))


@star_job
def delay_downtime_mann_whitney(star: StarSchema) -> DataFrame:
    """One-sided Mann-Whitney test: high-delay products have more downtime."""
    return stats.mann_whitney_test(delay_groups(star), "avg_downtime", "delay_group",
                                   "High Delay")


@star_job
def delay_downtime_trend_line(star: StarSchema) -> DataFrame:
    """Least-squares line of mean downtime on mean delay."""
    return stats.trend_line(delay_downtime_frame(star), "avg_delay", "avg_downtime")


@star_job
def product_stockout_risk(star: StarSchema) -> DataFrame:
    """At Risk / Safe per product next to its mean lead time."""
    return stockout_risk_frame(star)


@star_job
def lead_time_by_risk_describe(star: StarSchema) -> DataFrame:
    """Summary statistics of mean lead time for at-risk and safe products."""
    return stats.describe(stockout_risk_frame(star), ["avg_lead_time"], "risk_label",
                          by="risk_label")


@star_job
def lead_time_stockout_point_biserial(star: StarSchema) -> DataFrame:
    """Point-biserial correlation of stock-out risk and lead time."""
    frame = stockout_risk_frame(star)
    test = stats.pearson_test(frame, "stockout_risk", "avg_lead_time")
    at_risk = frame.agg(F.count_if(F.col("stockout_risk") == 1).alias("at_risk"))
    return test.crossJoin(at_risk).select(
        "n", "at_risk", "r", "p", "significant",
        F.when(F.col("r") > 0, "positive").when(F.col("r") < 0, "negative")
        .otherwise("none").alias("direction"))


def _measures(star: StarSchema) -> dict[str, tuple[DataFrame, str]]:
    return {"shipment_cost": (AnalysisFrames(star).shipments, "shipment_cost"),
            "downtime_hours": (star.rows("fact_production"), "downtime_hours")}


@star_job
def iqr_outlier_summary(star: StarSchema) -> DataFrame:
    """Interquartile fences and outlier counts for shipment cost and downtime."""
    return reduce(DataFrame.unionByName, [
        stats.outlier_summary(df, col).select(F.lit(name).alias("measure"), "*")
        for name, (df, col) in _measures(star).items()])


@star_job
def downtime_outliers(star: StarSchema) -> DataFrame:
    """Production runs with downtime outside the interquartile fences."""
    return stats.iqr_outliers(star.fact_production, "downtime_hours")


@star_job
def shipment_cost_outliers(star: StarSchema) -> DataFrame:
    """Shipments with cost outside the interquartile fences."""
    return stats.iqr_outliers(AnalysisFrames(star).shipments, "shipment_cost")


@star_job
def downtime_root_causes(star: StarSchema) -> DataFrame:
    """Downtime outliers per recorded reason, most frequent first."""
    out = quality.fill_missing(stats.iqr_outliers(star.rows("fact_production"), "downtime_hours"),
                               "downtime_reason", "Unknown")
    return (out.groupBy("downtime_reason").agg(F.count(F.lit(1)).alias("outliers"))
            .orderBy(F.col("outliers").desc(), F.col("downtime_reason").asc()))


@star_job
def box_plot_summaries(star: StarSchema) -> DataFrame:
    """Quartiles, whiskers and outlier counts behind the study's box plots."""
    groups = delay_groups(star)
    risk = stockout_risk_frame(star)
    parts = [
        stats.box_summary(groups, "avg_downtime", "delay_group")
        .select(F.lit("avg_downtime").alias("measure"), "*"),
        stats.box_summary(risk, "avg_lead_time", "risk_label")
        .select(F.lit("avg_lead_time").alias("measure"), "*"),
    ]
    for name, (df, col) in _measures(star).items():
        parts.append(stats.box_summary(df, col, None)
                     .select(F.lit(name).alias("measure"), "*"))
    return reduce(DataFrame.unionByName, parts)


@star_job
def approx_downtime_fences(star: StarSchema) -> DataFrame:
    """Approximate interquartile fences and outliers for downtime at scale."""
    prod = star.rows("fact_production")
    bounds = stats.iqr_bounds(prod, "downtime_hours", exact=False)
    return stats.outlier_summary(prod, "downtime_hours", bounds)


@star_job
def approx_cost_quantiles_by_mode(star: StarSchema) -> DataFrame:
    """Approximate shipment cost percentiles per transport mode."""
    q = stats.approx_quantiles(AnalysisFrames(star).shipments, "shipment_cost", "transport_mode",
                               [0.25, 0.5, 0.75, 0.9, 0.99], ["p25", "p50", "p75", "p90", "p99"])
    return q.withColumnRenamed("n", "shipments")
