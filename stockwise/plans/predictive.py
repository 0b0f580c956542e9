"""Predictive jobs: the shipment cost model, the monthly demand forecaster and
the late-delivery and stock-out classifiers, with their evaluation tables.

Each model family is fitted once per job run; scored frames are checkpointed so
that publishing a CSV and returning the table reuse one scoring pass.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.functions.numeric import round_half_even
from stockwise.operators import models as ml
from stockwise.operators import splits
from stockwise.operators.features import future_frame
from stockwise.operators.joins import lookup
from stockwise.operators.versions import latest_versions
from stockwise.plans.common import star_job
from stockwise.plans.star import AnalysisFrames, StarSchema
from stockwise.session import output_dir, run_token
from stockwise.sources.tables import export_csv, make_current, version_path

DELAY_NAMES = {0: "On Time", 1: "Delayed"}
STOCKOUT_NAMES = {0: "Safe", 1: "At Risk"}

# Forest sizes. Classifiers choose their depth by how well they predict held-out rows.
FOREST_TREES = 200
DEMAND_DEPTH = 8


def publish_csv(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a header-row CSV folder under the output root and return it."""
    path = version_path(f"{output_dir(df.sparkSession)}/exports", name, run_token())
    export_csv(df, path)
    make_current(df.sparkSession, path)
    return df


class CostModel:
    """Least squares of shipment cost on transit delay, quantity and mode."""

    def __init__(self, star: StarSchema, seed: int = 42):
        self.star, self.seed = star, seed

    @cached_property
    def rows(self) -> DataFrame:
        ships = AnalysisFrames(self.star).shipments
        return ships.dropna(subset=["transport_mode", "transit_delay_days", "quantity",
                                    "shipment_cost"])

    @cached_property
    def modes(self) -> list[str]:
        # distinct mode names: bounded by the transport mode dimension
        return sorted(r[0] for r in self.rows.select("transport_mode").distinct().collect())

    @cached_property
    def design(self) -> DataFrame:
        indicators = [(F.col("transport_mode") == m).cast("double").alias(f"__mode{i}")
                      for i, m in enumerate(self.modes[1:])]
        framed = self.rows.select("logistics_fact_key", "shipment_cost",
                                  F.col("transit_delay_days").cast("double"),
                                  F.col("quantity").cast("double"), *indicators)
        return splits.random_split(framed, "logistics_fact_key", 0.2, self.seed)

    @cached_property
    def trained_modes(self) -> set[int]:
        """Indicator columns with at least one training row. A mode seen only in
        held-out rows has an all-zero training column; it is left out of the fit
        and gets coefficient 0, the minimum-norm least-squares solution."""
        train = self.design.filter(~F.col(splits.TEST_FLAG))
        cols = [f"__mode{i}" for i in range(len(self.modes) - 1)]
        if not cols:
            return set()
        row = train.agg(*[F.max(c).alias(c) for c in cols]).first()
        return {i for i, c in enumerate(cols) if row[c] == 1.0}

    @property
    def feature_cols(self) -> list[str]:
        return ["transit_delay_days", "quantity"] + [
            f"__mode{i}" for i in range(len(self.modes) - 1) if i in self.trained_modes]

    @cached_property
    def model(self):
        train = self.design.filter(~F.col(splits.TEST_FLAG))
        return ml.fit_linear(train, self.feature_cols, "shipment_cost")

    def coefficients(self) -> DataFrame:
        lr = self.model.stages[-1]
        fitted = dict(zip(self.feature_cols, (float(v) for v in lr.coefficients)))
        terms = [("intercept", float(lr.intercept)),
                 ("transit_delay_days", fitted["transit_delay_days"]),
                 ("quantity", fitted["quantity"])]
        terms += [(f"mode_{m}", fitted.get(f"__mode{i}", 0.0))
                  for i, m in enumerate(self.modes[1:])]
        return self.star.spark.createDataFrame(terms, "term string, coefficient double")

    def metrics(self) -> DataFrame:
        scored = self.model.transform(self.design.filter(F.col(splits.TEST_FLAG)))
        m = ml.regression_metrics(scored, "shipment_cost")
        train_rows = self.design.agg(F.count_if(~F.col(splits.TEST_FLAG)).alias("train_rows"))
        return train_rows.crossJoin(m).select("train_rows", "test_rows", "r2", "rmse")


    def predictions(self) -> DataFrame:
        """Held-out shipments with their actual and predicted cost."""
        scored = self.model.transform(self.design.filter(F.col(splits.TEST_FLAG))).select(
            "logistics_fact_key", F.col("prediction").alias("predicted_cost"))
        return self.rows.join(scored, "logistics_fact_key").select(
            "shipment_id", "transport_mode", "transit_delay_days", "quantity", "shipment_cost",
            "predicted_cost")


DEMAND_FEATURES = ["month", "quarter", "year", "product_key", "demand_lag1", "demand_roll3"]


# The original split orders rows by product first, so it holds out the last
# products; ordering by date first holds out the latest months instead.
PRODUCT_FIRST_ORDER = ["product_key", "date", "historical_demand", "sales_forecast_key"]
DATE_FIRST_ORDER = ["date", "product_key", "historical_demand", "sales_forecast_key"]


class DemandModels:
    """Monthly demand forecasters trained on the first 80% of feature rows in
    ``split_order``."""

    def __init__(self, star: StarSchema, trees: int = FOREST_TREES, depth: int = DEMAND_DEPTH,
                 split_order: list[str] = PRODUCT_FIRST_ORDER):
        self.star, self.trees, self.depth = star, trees, depth
        self.split_order = split_order
        self.frames = AnalysisFrames(star)

    @cached_property
    def rows(self) -> DataFrame:
        return self.frames.demand_features.filter(F.col("historical_demand").isNotNull())

    @cached_property
    def split(self) -> DataFrame:
        return splits.ordered_split(self.rows, self.split_order, 0.8)

    def _train(self) -> DataFrame:
        return self.split.filter(~F.col(splits.TEST_FLAG))

    def _test(self) -> DataFrame:
        return self.split.filter(F.col(splits.TEST_FLAG))

    @cached_property
    def forest(self):
        return ml.fit_forest_regressor(self._train(), DEMAND_FEATURES, "historical_demand",
                                       self.trees, self.depth)

    @cached_property
    def linear(self):
        return ml.fit_linear(self._train(), DEMAND_FEATURES, "historical_demand")

    @cached_property
    def scored_test(self) -> DataFrame:
        return self.forest.transform(self._test()).checkpoint()

    def evaluation(self) -> DataFrame:
        return self.scored_test.select(
            "product_key", "date", "year", "month", "quarter", "historical_demand",
            round_half_even(F.col("prediction")).cast("int").alias("predicted_demand"))

    def metrics(self) -> DataFrame:
        lin = ml.regression_metrics(self.linear.transform(self._test()), "historical_demand")
        rf = ml.regression_metrics(self.scored_test, "historical_demand")
        return reduce(DataFrame.unionByName, [
            lin.select(F.lit("linear").alias("model"), "*"),
            rf.select(F.lit("random_forest").alias("model"), "*")])

    def future(self, horizon: int = 3) -> DataFrame:
        refit = ml.fit_forest_regressor(self.rows.checkpoint(), DEMAND_FEATURES,
                                        "historical_demand", self.trees, self.depth)
        frame = future_frame(self.frames.latest_demand, horizon)
        scored = refit.transform(frame)
        return scored.select(
            "product_key", F.make_date("year", "month", F.lit(1)).alias("date"), "year", "month",
            round_half_even(F.col("prediction")).cast("int").alias("forecast_demand"))


class Classifier:
    """A balanced binary classifier over a stratified 80/20 split."""

    def __init__(self, rows: DataFrame, id_col: str, label: str, features: list[str],
                 trees: int = FOREST_TREES, seed: int = 42):
        self.rows, self.id_col, self.label, self.features = rows, id_col, label, features
        self.trees, self.seed = trees, seed

    @cached_property
    def depth(self) -> int:
        return ml.forest_depth(self.train(), self.id_col, self.features, self.label,
                               seed=self.seed)

    @cached_property
    def split(self) -> DataFrame:
        return splits.stratified_split(self.rows, self.id_col, self.label, 0.2, self.seed)

    def train(self) -> DataFrame:
        return self.split.filter(~F.col(splits.TEST_FLAG))

    def test(self) -> DataFrame:
        return self.split.filter(F.col(splits.TEST_FLAG))

    @cached_property
    def forest(self):
        return ml.fit_forest_classifier(self.train(), self.features, self.label, self.trees,
                                        self.depth, self.seed)

    @cached_property
    def logistic(self):
        return ml.fit_logistic(self.train(), self.features, self.label)

    def score(self, model, rows: DataFrame) -> DataFrame:
        return ml.positive_probability(model.transform(rows)).drop(
            "features", "rawPrediction", "probability", "prediction", *ml.bin_columns(self.features))

    @cached_property
    def forest_test(self) -> DataFrame:
        return self.score(self.forest, self.test()).checkpoint()

    def scored_test(self, model_name: str) -> DataFrame:
        if model_name == "random_forest":
            return self.forest_test
        return self.score(self.logistic, self.test())


def delay_classifier(star: StarSchema) -> Classifier:
    rows = AnalysisFrames(star).purchase_metrics.filter(F.col("quantity").isNotNull())
    return Classifier(rows, "purchase_fact_key", "delay_flag",
                      ["product_key", "supplier_key", "quantity"])


STOCKOUT_FEATURES = ["stock_ratio", "days_of_cover", "avg_lead_time", "avg_demand",
                     "demand_std", "warehouse_key", "supplier_key"]


def stockout_classifier(star: StarSchema, features: list[str] = STOCKOUT_FEATURES) -> Classifier:
    """The stock-out classifier. Its default features include stock_ratio, from
    which the label (stock below reorder level) follows; pass a feature list
    without it to train on the other signals alone."""
    return Classifier(AnalysisFrames(star).inventory_features, "inventory_key",
                      "stockout_flag", features)


def _tiered(df: DataFrame, prob: str) -> DataFrame:
    return df.withColumn(prob, round_half_even(F.col("p1"), 4)).withColumn(
        "risk_label", ml.risk_tier(prob))


def delay_risk_table(star: StarSchema) -> DataFrame:
    """Held-out purchases scored by the delay forest; the rows already carry the
    supplier's id, name and rating from the decoded purchases."""
    clf = delay_classifier(star)
    status = F.create_map(F.lit(0), F.lit("On Time"), F.lit(1), F.lit("Delayed"))
    scored = _tiered(clf.forest_test, "delay_probability")
    return scored.select(
        "product_key", "supplier_key", "quantity",
        F.col("delay_flag").alias("actual_delay_flag"),
        F.col("predicted").alias("predicted_delay_flag"), "delay_probability", "risk_label",
        status[F.col("predicted")].alias("predicted_status"),
        status[F.col("delay_flag")].alias("actual_status"),
        "supplier_id", "supplier_name", "rating")


def stockout_risk_table(star: StarSchema) -> DataFrame:
    clf = stockout_classifier(star)
    scored = _tiered(clf.score(clf.forest, clf.rows), "stockout_probability")
    return scored.select("product_key", "warehouse_key", "supplier_name", "current_stock",
                         "reorder_level", "stock_ratio", "days_of_cover", "avg_lead_time",
                         "avg_demand", "stockout_probability", "risk_label", "stockout_flag")


@star_job
def shipment_cost_regression(star: StarSchema) -> DataFrame:
    """Least-squares coefficients of shipment cost on delay, quantity and mode."""
    return CostModel(star).coefficients()


@star_job
def shipment_cost_predictions(star: StarSchema) -> DataFrame:
    """Actual against predicted cost of each held-out shipment."""
    return CostModel(star).predictions()


@star_job
def shipment_cost_metrics(star: StarSchema) -> DataFrame:
    """Hold-out R^2 and RMSE of the shipment cost model."""
    return CostModel(star).metrics()


@star_job
def demand_forecast_eval(star: StarSchema) -> DataFrame:
    """Actual against predicted demand on the held-out later rows (also as CSV)."""
    return publish_csv(DemandModels(star).evaluation(), "demand_forecast_eval")


@star_job
def demand_forecast_future(star: StarSchema) -> DataFrame:
    """Three-month demand forecast per product from a model refitted on all rows."""
    out = DemandModels(star).future().checkpoint()
    return publish_csv(out, "demand_forecast_future")


@star_job
def demand_model_metrics(star: StarSchema) -> DataFrame:
    """R^2, RMSE and MAPE of the linear and forest demand models."""
    return DemandModels(star).metrics()


@star_job
def demand_model_metrics_by_date(star: StarSchema) -> DataFrame:
    """The demand model comparison on a time-based split: train on the earliest
    80% of rows by date, test on the latest months."""
    return DemandModels(star, split_order=DATE_FIRST_ORDER).metrics()


def _delay_scored(star: StarSchema) -> dict[str, DataFrame]:
    clf = delay_classifier(star)
    return {m: clf.scored_test(m) for m in ("logistic", "random_forest")}


@star_job
def delay_model_accuracy(star: StarSchema) -> DataFrame:
    """Hold-out accuracy of the logistic and forest late-delivery models."""
    return reduce(DataFrame.unionByName, [
        s.agg(F.lit(m).alias("model"), F.count(F.lit(1)).alias("test_rows"),
              F.avg((F.col("predicted") == F.col("delay_flag")).cast("double")).alias("accuracy"))
        for m, s in _delay_scored(star).items()])


@star_job
def delay_logistic_coefficients(star: StarSchema) -> DataFrame:
    """Coefficients of the logistic late-delivery model, as odds ratios and per standard
    deviation of each input."""
    clf = delay_classifier(star)
    fitted = clf.logistic.stages[-1]
    spread = clf.train().agg(*[F.stddev_samp(c).alias(c) for c in clf.features]).first()
    terms = [("intercept", float(fitted.intercept), None)] + [
        (name, float(value), spread[name])
        for name, value in zip(clf.features, fitted.coefficients, strict=True)]
    return star.spark.createDataFrame(terms, "term string, coefficient double, sd double").select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio"),
        (F.col("coefficient") * F.col("sd")).alias("effect_per_sd"))


@star_job
def open_order_delay_risk(star: StarSchema) -> DataFrame:
    """Every order not yet delivered with its probability of arriving late, from a forest
    that learned from all delivered orders. Orders without a known product, supplier or
    quantity have no probability."""
    clf = delay_classifier(star)
    model = ml.fit_forest_classifier(clf.rows, clf.features, clf.label, clf.trees, clf.depth,
                                     clf.seed)
    current = latest_versions(star.feed("purchase_orders"), "purchase_order_id", "received_at")
    suppliers = star.dim_supplier.groupBy("supplier_id").agg(
        F.min("supplier_key").alias("supplier_key"))
    waiting = (current.filter(F.col("actual_delivery_date").isNull())
               .join(lookup(star.k_dim_product), "sku", "left")
               .join(suppliers, "supplier_id", "left"))
    # Equal inputs get equal scores, so each combination is scored once.
    asked = waiting.select(*clf.features).dropna().distinct()
    scored = _tiered(clf.score(model, asked), "delay_probability").select(
        *clf.features, "delay_probability", "risk_label")
    return waiting.join(scored, clf.features, "left").select(
        "purchase_order_id", "order_date", "promised_delivery_date", "sku", "supplier_id",
        "quantity", "delay_probability", "risk_label")


@star_job
def delay_confusion_matrix(star: StarSchema) -> DataFrame:
    """Confusion matrix of both late-delivery models on held-out purchases."""
    return reduce(DataFrame.unionByName, [
        ml.confusion_matrix(s, "delay_flag", "predicted", DELAY_NAMES)
        .select(F.lit(m).alias("model"), "*")
        for m, s in _delay_scored(star).items()])


@star_job
def delay_classification_report(star: StarSchema) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of both delay models."""
    return reduce(DataFrame.unionByName, [
        ml.classification_report(ml.confusion_matrix(s, "delay_flag", "predicted", DELAY_NAMES),
                                 DELAY_NAMES).select(F.lit(m).alias("model"), "*")
        for m, s in _delay_scored(star).items()])


@star_job
def supplier_delay_risk(star: StarSchema) -> DataFrame:
    """Held-out purchases with predicted delay, probability, tier and supplier."""
    return publish_csv(delay_risk_table(star), "supplier_delay_risk")


@star_job
def stockout_risk(star: StarSchema) -> DataFrame:
    """Stock-out probability and tier for every enriched inventory row."""
    return publish_csv(stockout_risk_table(star).checkpoint(), "stockout_risk")


@star_job
def stockout_confusion_matrix(star: StarSchema) -> DataFrame:
    """Confusion matrix and accuracy of the stock-out model on held-out rows."""
    cm = ml.confusion_matrix(stockout_classifier(star).forest_test, "stockout_flag", "predicted",
                             STOCKOUT_NAMES)
    acc = cm.agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")))
                  / F.sum("rows")).alias("accuracy"))
    return cm.crossJoin(acc)


@star_job
def stockout_classification_report(star: StarSchema) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stock-out model."""
    cm = ml.confusion_matrix(stockout_classifier(star).forest_test, "stockout_flag", "predicted",
                             STOCKOUT_NAMES)
    return ml.classification_report(cm, STOCKOUT_NAMES)


@star_job
def stockout_confusion_without_ratio(star: StarSchema) -> DataFrame:
    """Confusion matrix and accuracy of the stock-out classifier trained without
    stock_ratio, which restates the label; it shows how much the other signals
    carry on their own."""
    features = [f for f in STOCKOUT_FEATURES if f != "stock_ratio"]
    cm = ml.confusion_matrix(stockout_classifier(star, features).forest_test, "stockout_flag",
                             "predicted", STOCKOUT_NAMES)
    acc = cm.agg((F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")))
                  / F.sum("rows")).alias("accuracy"))
    return cm.crossJoin(acc)


@star_job
def risk_distribution(star: StarSchema) -> DataFrame:
    """Rows per risk tier of the published delay and stock-out risk tables."""
    delay = delay_risk_table(star).groupBy("risk_label").agg(F.count(F.lit(1)).alias("rows"))
    stock = stockout_risk_table(star).groupBy("risk_label").agg(F.count(F.lit(1)).alias("rows"))
    return reduce(DataFrame.unionByName, [
        delay.select(F.lit("supplier_delay").alias("source"), "risk_label", "rows"),
        stock.select(F.lit("stockout").alias("source"), "risk_label", "rows")])


@star_job
def risk_overview(star: StarSchema) -> DataFrame:
    """Dashboard table: late-delivery risk per supplier, stock-out risk per
    warehouse and forecast demand per month, from the model outputs."""
    delay = delay_risk_table(star).groupBy(F.col("supplier_id").alias("entity")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("risk_label") == "High Risk").alias("high_risk_rows"),
        F.avg("delay_probability").alias("mean_probability"),
        F.lit(None).cast("long").alias("forecast_demand"))
    wh = lookup(star.k_dim_warehouse)
    stock = (stockout_risk_table(star).join(wh, "warehouse_key")
             .groupBy(F.col("warehouse_id").alias("entity")).agg(
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("risk_label") == "High Risk").alias("high_risk_rows"),
                 F.avg("stockout_probability").alias("mean_probability"),
                 F.lit(None).cast("long").alias("forecast_demand")))
    demand = (DemandModels(star).future()
              .groupBy(F.date_format("date", "yyyy-MM").alias("entity")).agg(
                  F.count(F.lit(1)).alias("rows"),
                  F.lit(None).cast("long").alias("high_risk_rows"),
                  F.lit(None).cast("double").alias("mean_probability"),
                  F.sum("forecast_demand").cast("long").alias("forecast_demand")))
    return reduce(DataFrame.unionByName, [
        delay.select(F.lit("supplier_delay").alias("section"), "*"),
        stock.select(F.lit("warehouse_stockout").alias("section"), "*"),
        demand.select(F.lit("monthly_forecast").alias("section"), "*")])


def statistical_findings(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Headline results of the statistical study in one row."""
    from stockwise.plans import study
    star = StarSchema(spark, feed_dir)
    pearson = study.delay_downtime_pearson.on_star(star).select(
        F.col("r").alias("pearson_r"), F.col("p").alias("pearson_p"))
    mw = study.delay_downtime_mann_whitney.on_star(star).select(
        F.col("u").alias("mann_whitney_u"), F.col("p").alias("mann_whitney_p"))
    pb = study.lead_time_stockout_point_biserial.on_star(star).select(
        F.col("r").alias("point_biserial_r"), F.col("p").alias("point_biserial_p"))
    iqr = study.iqr_outlier_summary.on_star(star).agg(
        F.max(F.when(F.col("measure") == "shipment_cost", F.col("outliers"))).alias("cost_outliers"),
        F.max(F.when(F.col("measure") == "downtime_hours", F.col("outliers")))
        .alias("downtime_outliers"))
    r2 = CostModel(star).metrics().select(F.col("r2").alias("cost_r2"))
    return pearson.crossJoin(mw).crossJoin(pb).crossJoin(iqr).crossJoin(r2)
