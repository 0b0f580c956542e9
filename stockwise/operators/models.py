"""Model fitting and evaluation with Spark ML.

Fitting runs on the executors (Spark ML's distributed trees and least squares);
evaluation metrics are aggregates over scored rows. Training frames should
be stored before fitting, so that iterative solvers read a fixed input.
"""

from __future__ import annotations

import math

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.functions.numeric import round_half_even
from stockwise.session import checkpoint_dir, run_token

FEATURES = "features"
WEIGHT = "class_weight"


PARTITION_ROWS = 10_000
SEARCHED_DEPTHS = (4, 6, 8, 12, 16, 24)
MERGED_FROM = 1_000_000  # training rows beyond which a forest learns from merged rows
BLOCKS = 8


def spread(df: DataFrame) -> DataFrame:
    """Deal a training frame into partitions that depend on its rows alone. Forests draw
    their samples by partition, so a fit is the same on every cluster. Beyond a million rows
    both the number and the size of partitions grow, each with the square root of the rows."""
    row, n = F.xxhash64(*df.columns), df.count()
    parts = max(1, math.ceil(n / max(PARTITION_ROWS, 10 * math.isqrt(n))))
    return df.repartition(parts, row).sortWithinPartitions(row)


def _assembler(cols: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=cols, outputCol=FEATURES, handleInvalid="error")


def fit_linear(train: DataFrame, features: list[str], label: str) -> PipelineModel:
    """Ordinary least squares with an intercept (normal equations, no penalty)."""
    lr = LinearRegression(featuresCol=FEATURES, labelCol=label, predictionCol="prediction",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    return Pipeline(stages=[_assembler(features), lr]).fit(spread(train.select(label, *features)))


def bin_columns(features: list[str]) -> list[str]:
    """The columns that a forest fitted on merged rows adds to the rows it scores."""
    return [f"{c}_bin" for c in features]


def feature_bins(train: DataFrame, features: list[str], max_bins: int) -> Bucketizer:
    """Bins of about equally many rows for each feature, or one per value if there are few."""
    kinds = train.agg(*[F.approx_count_distinct(c).alias(c) for c in features]).first()
    shares = [i / max_bins for i in range(1, max_bins)]
    cuts = dict(zip(features, train.approxQuantile(features, shares, 0.001), strict=True))
    for c in features:
        if kinds[c] <= 2 * max_bins:
            values = sorted(float(r[0]) for r in train.select(c).distinct().collect())
            if len(values) <= max_bins:
                cuts[c] = values[1:] or values
    return Bucketizer(inputCols=features, outputCols=bin_columns(features), handleInvalid="error",
                      splitsArray=[[-math.inf, *sorted(set(cuts[c])), math.inf] for c in features])


def _fit_forest(forest, train: DataFrame, features: list[str], label: str,
                merged_from: int) -> PipelineModel:
    """Fit a forest on all rows of ``train``.

    A forest sees features only by their bins, and keeps a number for each row and tree. In a
    large table, rows of equal bins are therefore merged into one that has their total weight
    (and mean label, for a regressor), so the fit grows with the bins, not with the rows. Trees
    draw merged rows; each bin is dealt into several of them, so that trees still differ little
    in what they know of it.
    """
    if train.count() <= merged_from:
        return Pipeline(stages=[_assembler(features), forest]).fit(spread(train))
    bins, names = feature_bins(train, features, forest.getMaxBins()), bin_columns(features)
    rows = bins.transform(train).withColumn(
        "block", F.pmod(F.xxhash64(*train.columns), F.lit(BLOCKS)))
    if isinstance(forest, RandomForestClassifier):
        merged = rows.groupBy(*names, "block", label).agg(F.sum(WEIGHT).alias(WEIGHT))
    else:
        merged = rows.groupBy(*names, "block").agg(F.avg(label).alias(label),
                                                   F.count("*").cast("double").alias(WEIGHT))
    learned = Pipeline(stages=[_assembler(names), forest.copy().setWeightCol(WEIGHT)]).fit(
        spread(merged.checkpoint()))
    return PipelineModel([bins, *learned.stages])


def fit_forest_regressor(train: DataFrame, features: list[str], label: str, trees: int = 200,
                         depth: int = 8, seed: int = 42, max_bins: int = 32,
                         merged_from: int = MERGED_FROM) -> PipelineModel:
    """Random forest regressor trying every feature at each split."""
    rf = RandomForestRegressor(featuresCol=FEATURES, labelCol=label, numTrees=trees,
                               maxDepth=depth, maxBins=max_bins, seed=seed,
                               featureSubsetStrategy="all")
    return _fit_forest(rf, train, features, label, merged_from)


def balanced_weights(train: DataFrame, label: str) -> DataFrame:
    """Weight n / (classes * n_c) per row, from the training rows only."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    totals = counts.agg(F.sum("__nc").alias("__n"), F.count(F.lit(1)).alias("__k"))
    weights = counts.crossJoin(totals).select(
        label, (F.col("__n") / (F.col("__k") * F.col("__nc"))).alias(WEIGHT))
    return train.join(F.broadcast(weights), label)


def fit_forest_classifier(train: DataFrame, features: list[str], label: str, trees: int = 200,
                          depth: int = 8, seed: int = 42, max_bins: int = 32,
                          merged_from: int = MERGED_FROM) -> PipelineModel:
    """Random forest classifier with balanced class weights."""
    weighted = balanced_weights(train, label).withColumn(label, F.col(label).cast("double"))
    rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT,
                                numTrees=trees, maxDepth=depth, maxBins=max_bins, seed=seed)
    # The fitted model's training summary refers to the session, which can't be sent to tasks
    # once rows were observed in it. A copy of a forest has no summary.
    return _fit_forest(rf, weighted, features, label, merged_from).copy()


def log_loss(scored: DataFrame, label: str) -> float:
    """Mean surprise at the labels of scored rows, both classes counting alike."""
    given = F.when(F.col(label) == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    per_class = scored.groupBy(label).agg(F.avg(-F.log(F.greatest(given, F.lit(1e-6)))).alias("loss"))
    return per_class.agg(F.avg("loss")).first()[0] or 0.0


def forest_depth(train: DataFrame, id_col: str, features: list[str], label: str, trees: int = 20,
                 seed: int = 42, depths: tuple[int, ...] = SEARCHED_DEPTHS,
                 most_rows: int = 100_000) -> int:
    """The depth at which a smaller forest predicts a held-out fifth of the training rows best.

    Depths are tried from shallow to deep, until going deeper doesn't help any more: each
    further level can double the time of a fit. The search takes about ``most_rows`` rows, chosen
    by hash; the forest itself is then fitted on all.
    """
    place = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 20))
    held_out = place % 5 == 0
    train = train.where(place < (1 << 20) * min(1.0, most_rows / max(1, train.count()))).checkpoint()
    best, least = depths[0], math.inf
    for depth in depths:
        model = fit_forest_classifier(train.where(~held_out), features, label, trees, depth, seed)
        loss = log_loss(positive_probability(model.transform(train.where(held_out))), label)
        if loss >= least:
            break
        best, least = depth, loss
    return best


def fit_logistic(train: DataFrame, features: list[str], label: str, c: float = 1.0,
                 max_iter: int = 1000) -> PipelineModel:
    """Balanced, L2-penalised logistic regression on unscaled features.

    The penalty 1 / (2C) ||w||^2 added to the weighted log-loss sum is, in Spark's
    per-weight scaling, regParam = 1 / (C * sum of weights); balanced weights sum
    to the number of training rows.
    """
    weighted = balanced_weights(train.select(label, *features), label).withColumn(
        label, F.col(label).cast("double"))
    total = weighted.agg(F.sum(WEIGHT)).first()[0]
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, weightCol=WEIGHT,
                            regParam=1.0 / (c * total), elasticNetParam=0.0,
                            standardization=False, maxIter=max_iter, tol=1e-8)
    # Copies of this model keep the training summary; a stored model has none.
    path = f"{checkpoint_dir(train.sparkSession)}/stockwise-models/{run_token()}"
    Pipeline(stages=[_assembler(features), lr]).fit(spread(weighted)).save(path)
    return PipelineModel.load(path)


def positive_probability(scored: DataFrame, out: str = "p1") -> DataFrame:
    """Probability of class 1 as a double column; predicted class is p1 >= 0.5."""
    return (scored.withColumn(out, vector_to_array("probability")[1])
            .withColumn("predicted", (F.col(out) >= 0.5).cast("int")))


def regression_metrics(scored: DataFrame, label: str, pred: str = "prediction") -> DataFrame:
    """test_rows, R^2, RMSE and MAPE (%) over scored rows, one row."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    mean = scored.agg(F.avg(y).alias("__ybar"))
    agg = scored.crossJoin(F.broadcast(mean)).agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.sum((y - p) * (y - p)).alias("__sse"),
        F.sum((y - F.col("__ybar")) * (y - F.col("__ybar"))).alias("__sst"),
        F.avg(F.abs(y - p) / F.greatest(F.abs(y), F.lit(2.220446049250313e-16))).alias("__mape"))
    return agg.select(
        "test_rows",
        (F.lit(1.0) - F.try_divide(F.col("__sse"), F.when(F.col("__sst") > 0, F.col("__sst"))))
        .alias("r2"),
        F.sqrt(F.col("__sse") / F.col("test_rows")).alias("rmse"),
        (F.lit(100.0) * F.col("__mape")).alias("mape"))


def confusion_matrix(scored: DataFrame, actual: str, predicted: str,
                     names: dict[int, str]) -> DataFrame:
    """Rows per (actual, predicted) over the full label grid, empty cells as 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame([(a, p) for a in names for p in names],
                                 "actual int, predicted int")
    counts = scored.groupBy(F.col(actual).cast("int").alias("actual"),
                            F.col(predicted).cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows"))
    label = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
    return (F.broadcast(grid).join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", label[F.col("actual")].alias("actual_label"),
                    label[F.col("predicted")].alias("predicted_label"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")))


def classification_report(confusion: DataFrame, names: dict[int, str]) -> DataFrame:
    """Precision, recall, F1 and support per class plus macro and weighted means,
    0 where a denominator is 0, from a confusion matrix."""
    per_class = []
    for k, name in names.items():
        tp = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") == k), F.col("rows")))
        fp = F.sum(F.when((F.col("actual") != k) & (F.col("predicted") == k), F.col("rows")))
        fn = F.sum(F.when((F.col("actual") == k) & (F.col("predicted") != k), F.col("rows")))
        per_class.append(confusion.agg(
            F.lit(name).alias("class_label"),
            F.coalesce(tp, F.lit(0)).alias("tp"), F.coalesce(fp, F.lit(0)).alias("fp"),
            F.coalesce(fn, F.lit(0)).alias("fn")))
    classes = reduce(DataFrame.unionByName, per_class)

    def zero_div(n, d):
        return F.when(d > 0, n / d).otherwise(F.lit(0.0))

    classes = (classes
               .withColumn("precision", zero_div(F.col("tp"), F.col("tp") + F.col("fp")))
               .withColumn("recall", zero_div(F.col("tp"), F.col("tp") + F.col("fn")))
               .withColumn("f1", zero_div(2 * F.col("precision") * F.col("recall"),
                                          F.col("precision") + F.col("recall")))
               .withColumn("support", (F.col("tp") + F.col("fn")).cast("long"))
               .select("class_label", "precision", "recall", "f1", "support"))
    total = F.sum("support")
    macro = classes.agg(F.lit("macro avg").alias("class_label"),
                        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                        F.avg("f1").alias("f1"), total.alias("support"))

    def wmean(c):
        return zero_div(F.sum(F.col(c) * F.col("support")), total)

    weighted = classes.agg(F.lit("weighted avg").alias("class_label"),
                           wmean("precision").alias("precision"),
                           wmean("recall").alias("recall"), wmean("f1").alias("f1"),
                           total.alias("support"))
    return reduce(DataFrame.unionByName, [classes, macro, weighted])


def risk_tier(prob_col: str):
    """High Risk at >= 0.7, Medium Risk at >= 0.4, else Low Risk, on the value
    already rounded to 4 places."""
    p = F.col(prob_col)
    return (F.when(p >= 0.7, "High Risk").when(p >= 0.4, "Medium Risk").otherwise("Low Risk"))


def rounded_probability(col: str, places: int = 4):
    return round_half_even(F.col(col), places)


def actual_vs_predicted(scored: DataFrame, label: str, pred: str = "prediction") -> DataFrame:
    """Data behind a fit plot: actual and predicted values with the range of the
    actuals (for the diagonal reference line)."""
    rng = scored.agg(F.min(label).cast("double").alias("actual_min"),
                     F.max(label).cast("double").alias("actual_max"))
    return scored.select(F.col(label).cast("double").alias("actual"),
                         F.col(pred).cast("double").alias("predicted")).crossJoin(
        F.broadcast(rng))
