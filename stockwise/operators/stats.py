"""Statistical tests and summaries as distributed aggregates.

Quantiles are exact (linear interpolation at (n - 1) q) and come from counts per distinct
value with a distributed running total. The approximate variants use ``percentile_approx``.
Every test ends in a one-row DataFrame; p-values come from
``stockwise.functions.distributions``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.distributions import correlation_two_sided_p, normal_upper_tail
from stockwise.functions.numeric import round_decimal, safe_ratio
from stockwise.operators.keys import running_total

QUARTILES = [0.25, 0.5, 0.75]


def sample_correlation(x: str, y: str) -> Column:
    """Sample correlation; NULL when n < 2 or either column is constant."""
    return F.try_divide(F.covar_samp(x, y),
                        F.when((F.stddev_samp(x) > 0) & (F.stddev_samp(y) > 0),
                               F.stddev_samp(x) * F.stddev_samp(y)))


def describe(df: DataFrame, cols: list[str], name_col: str = "variable",
             by: str | None = None, places: int = 2) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, rounded
    half to even to ``places``; per group of ``by`` when given (one column only)."""
    def stats(c: str) -> DataFrame:
        group = F.col(by) if by else F.lit(c)
        plain = df.groupBy(group.alias(name_col)) if by else df.groupBy()
        plain = plain.agg(F.count(c).alias("count"), F.avg(c).alias("mean"),
                          F.stddev_samp(c).alias("std"), F.min(c).cast("double").alias("min"),
                          F.max(c).cast("double").alias("max"))
        quartiles = exact_quantiles(df, c, QUARTILES, ["p25", "p50", "p75"], by)
        if by:
            return plain.join(quartiles, F.col(name_col).eqNullSafe(F.col("grp")), "left")
        return plain.crossJoin(quartiles).select(group.alias(name_col), "*")

    def r(c: Column) -> Column:
        return round_decimal(c, places)

    def finish(d: DataFrame) -> DataFrame:
        return d.select(name_col, "count", *[
            r(F.col(c)).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])

    if by is not None:
        (c,) = cols
        return finish(stats(c))
    return finish(reduce(DataFrame.unionByName, map(stats, cols)))


def pearson_test(df: DataFrame, x: str, y: str, alpha: float = 0.05) -> DataFrame:
    """n, sample correlation r, two-sided p (Student t, n - 2 df) and p < alpha."""
    base = df.agg(F.count(F.lit(1)).alias("n"), sample_correlation(x, y).alias("r"))
    p = correlation_two_sided_p(F.col("r"), F.col("n"))
    return base.select("n", "r", p.alias("p")).withColumn("significant", F.col("p") < alpha)


def median_split(df: DataFrame, col: str, high: str, low: str,
                 group_col: str = "group", median_col: str = "median") -> DataFrame:
    """Label rows ``high`` when ``col`` is above its median, else ``low``; the
    median is attached as ``median_col``."""
    med = exact_quantiles(df, col, [0.5], [median_col]).select(median_col)
    return (df.crossJoin(F.broadcast(med))
            .withColumn(group_col, F.when(F.col(col) > F.col(median_col), F.lit(high))
                        .otherwise(F.lit(low))))


def mann_whitney_test(df: DataFrame, value: str, group: str, first: str,
                      alpha: float = 0.05) -> DataFrame:
    """One-sided Mann-Whitney U test that group ``first`` tends to larger values.

    Ties share mid-ranks. Values are counted per distinct value first, and the
    count of smaller values comes from a distributed running total over the
    distinct values. Normal approximation with tie and continuity correction;
    p = 1 - Phi(z).
    """
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(
        F.count(F.lit(1)).alias("t"),
        F.count_if(F.col(group) == first).alias("t1"))
    ranked = running_total(per_value, "t", "before", [value])
    mid = F.col("before") + (F.col("t") + F.lit(1)) / F.lit(2.0)
    sums = ranked.agg(
        F.sum("t1").cast("double").alias("n1"),
        (F.sum("t") - F.sum("t1")).cast("double").alias("n2"),
        F.sum(F.col("t1") * mid).alias("r1"),
        F.sum(F.pow(F.col("t"), 3) - F.col("t")).alias("ties"))
    n = F.col("n1") + F.col("n2")
    empty = (F.col("n1") == 0) | (F.col("n2") == 0) | F.col("n1").isNull()
    u = F.when(~empty, F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2)
    var = (F.col("n1") * F.col("n2") / 12.0) * (
        (n + 1) - F.try_divide(F.col("ties"), n * (n - 1)))
    sigma = F.when(var > 0, F.sqrt(var))
    z = (F.col("u") - F.col("n1") * F.col("n2") / 2.0 - 0.5) / F.col("sigma")
    out = sums.select("*", u.alias("u"), sigma.alias("sigma")).select(
        F.coalesce(F.col("n1"), F.lit(0)).cast("long").alias("n_high"),
        F.coalesce(F.col("n2"), F.lit(0)).cast("long").alias("n_low"),
        F.col("u").cast("double").alias("u"),
        F.when(F.col("u").isNotNull() & F.col("sigma").isNotNull(),
               normal_upper_tail(z)).alias("p"))
    return out.withColumn("significant", F.col("p") < alpha)


def trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """n and the least-squares slope and intercept of y on x."""
    agg = df.agg(F.count(F.lit(1)).alias("n"),
                 F.try_divide(F.covar_samp(x, y),
                              F.when(F.var_samp(x) > 0, F.var_samp(x))).alias("slope"),
                 F.avg(x).alias("mx"), F.avg(y).alias("my"))
    return agg.select("n", "slope",
                      (F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"))


def _holds_rank(rank: Column) -> Column:
    """True on the distinct value whose block of sorted positions contains ``rank``."""
    return (F.col("before") <= rank) & (rank < F.col("before") + F.col("c"))


def exact_quantiles(df: DataFrame, col: str, probs: list[float], names: list[str],
                    by: str | None = None) -> DataFrame:
    """``n`` and exact quantiles of the non-NULL values of ``col``, interpolated linearly at
    position (n - 1) q of the sorted values: one row, or one per group of ``by`` as ``grp``.

    Values are counted per distinct value (a map-side combined aggregation), and
    a distributed running total gives each distinct value its range of ranks, so
    no task ever holds all distinct values, not even those of one group.
    """
    group = F.col(by) if by else F.lit(0)
    counts = (df.select(group.alias("grp"), F.col(col).cast("double").alias("v"))
              .filter(F.col("v").isNotNull()).groupBy("grp", "v").agg(F.count("*").alias("c")))
    ranked = running_total(counts, "c", "before", ["grp", "v"])
    sizes = ranked.groupBy(F.col("grp").alias("g")).agg(
        F.sum("c").alias("n"), F.min("before").alias("start"))
    ranked = ranked.join(sizes, F.col("grp").eqNullSafe(F.col("g"))).withColumn(
        "before", F.col("before") - F.col("start"))
    picks = []
    for p, name in zip(probs, names):
        pos = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        low = F.max(F.when(_holds_rank(lo), F.col("v")))
        high = F.max(F.when(_holds_rank(hi), F.col("v")))
        picks.append((low + F.max(pos - lo) * (high - low)).alias(name))
    found = ranked.groupBy("grp") if by else ranked.groupBy()
    return found.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *picks)


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5, exact: bool = True,
               accuracy: int = 10000) -> DataFrame:
    """One row: q1, q3 and the fences q1 - k IQR and q3 + k IQR."""
    if exact:
        b = exact_quantiles(df, col, [0.25, 0.75], ["q1", "q3"])
    else:
        q = F.percentile_approx(F.col(col).cast("double"),
                                F.array(F.lit(0.25), F.lit(0.75)), accuracy)
        b = df.agg(q.alias("q")).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return b.select("q1", "q3", (F.col("q1") - k * iqr).alias("lower_fence"),
                    (F.col("q3") + k * iqr).alias("upper_fence"))


def _outside(col: str) -> Column:
    v = F.col(col).cast("double")
    return (v < F.col("lower_fence")) | (v > F.col("upper_fence"))


def iqr_outliers(df: DataFrame, col: str, bounds: DataFrame | None = None) -> DataFrame:
    """Rows whose value lies strictly outside the fences; NULL is never an outlier."""
    bounds = bounds if bounds is not None else iqr_bounds(df, col)
    fences = bounds.select("lower_fence", "upper_fence")
    return (df.crossJoin(F.broadcast(fences)).filter(_outside(col))
            .drop("lower_fence", "upper_fence"))


def outlier_summary(df: DataFrame, col: str, bounds: DataFrame | None = None) -> DataFrame:
    """Fences, outlier count, all rows (NULL values included) and outlier share."""
    bounds = bounds if bounds is not None else iqr_bounds(df, col)
    counted = df.crossJoin(F.broadcast(bounds.select("lower_fence", "upper_fence"))).agg(
        F.count_if(_outside(col)).alias("outliers"), F.count(F.lit(1)).alias("rows"))
    return bounds.crossJoin(counted).select(
        "q1", "q3", "lower_fence", "upper_fence", "outliers", "rows",
        (F.lit(100.0) * safe_ratio(F.col("outliers"), F.col("rows"))).alias("outlier_pct"))


def box_summary(df: DataFrame, col: str, by: str | None, k: float = 1.5,
                all_label: str = "all") -> DataFrame:
    """Per group (or over all rows, labelled ``all_label``, when ``by`` is None):
    n, quartiles, whiskers (extreme values inside the fences) and the count of
    values beyond them. Group statistics are joined back by group."""
    v = F.col(col).cast("double")
    vals = df.select((F.col(by) if by else F.lit(all_label)).alias("grp"), v.alias("v")).filter(
        F.col("v").isNotNull())
    q = exact_quantiles(vals, "v", QUARTILES, ["q1", "median", "q3"], "grp" if by else None)
    if by is None:
        q = q.select(F.lit(all_label).alias("grp"), "*")
    iqr = F.col("q3") - F.col("q1")
    q = q.withColumn("lo", F.col("q1") - k * iqr).withColumn("hi", F.col("q3") + k * iqr)
    fences = q.select("grp", "lo", "hi")
    # one row over the whole table; per-group fences are left to the optimizer
    fences = F.broadcast(fences) if by is None else fences
    ext = vals.join(fences, "grp").groupBy("grp").agg(
        F.min(F.when(F.col("v") >= F.col("lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("hi"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lo")) | (F.col("v") > F.col("hi"))).alias("outliers"))
    return q.join(ext, "grp").select("grp", "n", "q1", "median", "q3", "lower_whisker",
                                     "upper_whisker", "outliers")


def approx_quantiles(df: DataFrame, col: str, by: str, probs: list[float],
                     names: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles per group (each returned value is
    a value of the group; rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col(col).cast("double"),
                            F.array(*[F.lit(p) for p in probs]), accuracy)
    agg = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(by, "n", *[F.col("q")[i].alias(nm) for i, nm in enumerate(names)])
