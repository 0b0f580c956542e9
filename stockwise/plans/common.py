"""Turning a computation over the star schema into a job over a folder of feeds."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockwise.plans.star import StarSchema


def star_job(fn: Callable[[StarSchema], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap ``fn(star)`` as ``job(spark, feed_dir)``; ``job.on_star`` runs it on a
    star schema that is already being built, sharing its tables."""

    @functools.wraps(fn)
    def job(spark: SparkSession, feed_dir: str) -> DataFrame:
        return fn(StarSchema(spark, feed_dir))

    job.on_star = fn
    return job
