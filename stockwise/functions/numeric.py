"""Numeric helpers shared by the KPI, statistics and scoring code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 0) -> Column:
    """Scale, round half to even on the binary double, scale back.

    This is how array libraries round (``rint(x * 10**d) / 10**d``); Spark's
    ``round`` rounds half up and ``bround`` rounds the decimal expansion.
    """
    if places == 0:
        return F.rint(c.cast("double"))
    scale = float(10 ** places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def round_decimal(c: Column, places: int) -> Column:
    """Round half to even on the decimal digits a number is written with: 0.575 gives 0.58."""
    return F.bround(c.cast("double").cast("decimal(38,12)"), places).cast("double")


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer mean truncated toward zero, as integer ``AVG`` behaves in many SQL engines."""
    return F.when(count > 0, F.call_function("div", total.cast("long"), count.cast("long")))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))


def pct(num: Column, den: Column) -> Column:
    """Percentage ``100 * num / den``, NULL when ``den`` is 0 or NULL."""
    return F.lit(100.0) * safe_ratio(num, den)
