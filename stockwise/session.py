"""Session settings the library reads: where durable intermediate data goes."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.stockwise.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; a job cannot run without one."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Root for published tables and exports: ``spark.stockwise.output.dir`` or a
    folder inside the checkpoint directory."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/stockwise-output"


def run_token() -> str:
    """A fresh name for one run, so that it writes to folders of its own; later runs have
    names that sort later."""
    return f"{time.time_ns():016x}{uuid.uuid4().hex[:6]}"
