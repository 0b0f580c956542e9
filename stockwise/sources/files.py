"""Small files on the cluster's file systems, reached through Hadoop."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Hadoop sees them."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    path, files = hadoop_path(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []


def read_text(spark: SparkSession, path: str) -> str:
    found, files = hadoop_path(spark, path)
    stream = files.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str, draft: str) -> None:
    """Create the file with all its text at once; fails if it exists. The text is first written
    to ``draft``, a new path in the same folder."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    (new, files), (final, _) = hadoop_path(spark, draft), hadoop_path(spark, path)
    stream = files.create(new, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(new, final, no_options)
