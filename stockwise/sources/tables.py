"""Publishing tables and CSV exports.

Each run writes a new version folder below the table's folder. A marker file in it makes the
version current; readers take the newest marked one, so they see exactly one whole copy, from
any session, and a failed run changes nothing. The library deletes no earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.session import run_token
from stockwise.sources.files import hadoop_path
from stockwise.sources.store import TableStore

_MARKER = "_PUBLISHED"  # Spark's readers skip files whose name starts with an underscore


def version_path(root: str, name: str, token: str) -> str:
    return f"{root.rstrip('/')}/{name}/version={token}"


def make_current(spark: SparkSession, path: str) -> None:
    """Let readers of the table see the version at ``path``."""
    marker, files = hadoop_path(spark, f"{path}/{_MARKER}")
    files.create(marker).close()


def current_path(spark: SparkSession, root: str, name: str) -> str:
    """Folder of the newest published version of a table or export."""
    folder, files = hadoop_path(spark, f"{root.rstrip('/')}/{name}")
    found = [str(s.getPath().toString()) for s in files.listStatus(folder)]
    marked = [p for p in found if files.exists(hadoop_path(spark, f"{p}/{_MARKER}")[0])]
    if not marked:
        raise FileNotFoundError(f"{name} has no published version under {root}")
    return max(marked)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a published table, also one from another session."""
    parts = TableStore(spark, root, {}).snapshot().tables.get(name)
    paths = [f"{root}/{p.folder}" for p in parts] if parts else [current_path(spark, root, name)]
    return spark.read.parquet(*paths)


def write_version(df: DataFrame, root: str, name: str, token: str) -> DataFrame:
    """Write ``df`` as a version that readers don't see yet, and read it back."""
    path = version_path(root, name, token)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_parquet(df: DataFrame, root: str, name: str, token: str | None = None) -> DataFrame:
    """Write ``df`` as the current version of table ``name`` and point the session's view of
    that name at it."""
    token = token or run_token()
    back = write_version(df, root, name, token)
    make_current(df.sparkSession, version_path(root, name, token))
    back.createOrReplaceTempView(name)
    return back


def export_csv(df: DataFrame, path: str) -> None:
    """Write a header-row CSV folder: standard quoting, NULL as an empty field,
    an empty string quoted, dates as yyyy-MM-dd."""
    (df.write
     .option("header", True)
     .option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))


# Quoted empty fields are read as this marker and turned back into empty text, so
# that they stay apart from NULL, which is written as an unquoted empty field.
_EMPTY_MARK = "\u0001"


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`export_csv` with the table's schema."""
    df = (spark.read
          .option("header", True)
          .option("escape", '"')
          .option("multiLine", True)
          .option("nullValue", "")
          .option("emptyValue", _EMPTY_MARK)
          .option("dateFormat", "yyyy-MM-dd")
          .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(path))
    return df.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields])
