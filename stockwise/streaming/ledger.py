"""An append-only folder of micro-batch outputs, written once per batch id.

``foreachBatch`` may run a batch again after a failure, with the same batch id.
Every attempt at a batch writes a folder of its own below the batch's, and the
write is skipped when an attempt has already been committed, so a replay has no
further effect. Readers take one committed attempt of each batch; what a stopped
attempt left behind is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.session import run_token


def fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def fs_is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def committed_attempts(spark: SparkSession, batches: str) -> dict[str, str]:
    """The first committed attempt's folder of each batch that the pattern matches."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{batches}/attempt=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    folders = sorted((f.getPath().getParent().toString() for f in found or []), reverse=True)
    return {folder.rpartition("/")[0]: folder for folder in folders}


def committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return bool(committed_attempts(spark, batch_path(root, batch_id)))


def write_once(df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
    if committed(df.sparkSession, root, batch_id):
        return False
    df.write.parquet(f"{batch_path(root, batch_id)}/attempt={run_token()}")
    return True


def read_ledger(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches with their ``batch_id``; empty before the first batch."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    folders = committed_attempts(spark, f"{root.rstrip('/')}/batch_id=*")
    if not folders:
        return spark.createDataFrame([], full)
    return (spark.read.schema(full).option("basePath", root).parquet(*folders.values())
            .drop("attempt").withColumn("batch_id", F.col("batch_id").cast("long")))
