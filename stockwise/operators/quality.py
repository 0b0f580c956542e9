"""Data-quality audits over raw feeds and star tables.

Each audit is one pass (or one aggregation) over the feed. NULL means SQL NULL
only; empty or blank text is a value. Text compares exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.functions.dates import parse_day_first


def null_key_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows where any of ``keys`` is NULL, repeats kept."""
    cond = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return df.filter(cond)


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "cnt") -> DataFrame:
    """Key combinations (NULL as a value of its own) that occur more than once."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .filter(F.col(count_col) > 1))


def unparseable_dates(df: DataFrame, col: str, count_col: str = "rows") -> DataFrame:
    """Distinct texts of ``col`` that are not day-first dates, NULL included."""
    return (df.filter(parse_day_first(col).isNull())
            .groupBy(col).agg(F.count(F.lit(1)).alias(count_col)))


def conflicting_records(df: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Keys delivered with more than one distinct attribute set (NULL equals NULL).

    Distinct attribute sets are counted by a two-level aggregation, which stays
    distributed even when one key carries a large share of the rows.
    """
    per_variant = (df.filter(F.col(key).isNotNull())
                   .groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("n")))
    return (per_variant.groupBy(key)
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .filter(F.col("variants") > 1))


def null_profile(df: DataFrame, feed: str) -> DataFrame:
    """NULL count per column of ``df``, keeping only columns with at least one NULL."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = counts.select(F.lit(feed).alias("feed"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count"))
        for c in df.columns])).alias("s"))
    return (stacked.select("feed", "s.column_name", "s.null_count")
            .filter(F.col("null_count") > 0))


def duplicate_row_count(df: DataFrame, feed: str) -> DataFrame:
    """Rows and rows that repeat an earlier row exactly (k copies count k - 1)."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("k"))
    return per_row.agg(
        F.lit(feed).alias("feed"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def orphan_counts(df: DataFrame, feed: str, column: str, target: DataFrame,
                  target_col: str, as_date: bool = False) -> DataFrame:
    """For one feed column, rows that are NULL and rows naming no target value.

    Date columns match on the parsed day-first date; unparseable text counts as
    unresolved. The target side is reduced to distinct values first.
    """
    if as_date:
        value: Column = parse_day_first(column)
        tgt = target.select(parse_day_first(target_col).alias("__t")).filter(
            F.col("__t").isNotNull()).distinct()
    else:
        value = F.col(column)
        tgt = target.select(F.col(target_col).alias("__t")).filter(
            F.col("__t").isNotNull()).distinct()
    src = df.select(F.col(column).isNull().alias("__null"), value.alias("__v"))
    matched = src.join(tgt, src["__v"] == tgt["__t"], "left")
    return matched.agg(
        F.lit(feed).alias("feed"), F.lit(column).alias("column_name"),
        F.count_if(F.col("__null")).alias("null_rows"),
        F.count_if(~F.col("__null") & F.col("__t").isNull()).alias("unresolved_rows"))


def value_counts(df: DataFrame, col: str, count_col: str, pct_col: str = "pct") -> DataFrame:
    """Rows per value of ``col`` and their share of all rows, in percent."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn(pct_col, F.lit(100.0) * F.col(count_col) / F.col("__total"))
            .drop("__total"))


def fill_missing(df: DataFrame, col: str, value: str) -> DataFrame:
    """Replace NULL in ``col`` with ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(value)))


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (a sample for reading
    by eye; the limit is the feature)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def member_counts(dim: DataFrame, key: str) -> DataFrame:
    """Rows per natural key of a dimension; a count above 1 means the key repeats."""
    return dim.groupBy(key).agg(F.count(F.lit(1)).alias("members"))


# Every character with Unicode's White_Space property.
WHITE_SPACE = (r"[\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
               r"\x{205F}\x{3000}]+")


def plain_name(text: Column) -> Column:
    """Lower-cased text with single spaces, by which differently written names are compared."""
    return F.lower(F.trim(F.regexp_replace(text, WHITE_SPACE, " ")))


def canonical_values(df: DataFrame, col: str) -> DataFrame:
    """Each ``value`` of a text column, its ``rows`` and its ``canonical`` spelling: of the
    values that differ only in case and white space the commonest, ties by code point."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count("*").alias("rows"))
    named = counts.withColumn("name", plain_name(F.col("value")))
    best = named.groupBy("name").agg(
        F.min(F.struct((-F.col("rows")).alias("fewer"), "value")).alias("best"))
    return named.join(best, "name").select("value", F.col("best.value").alias("canonical"), "rows")
