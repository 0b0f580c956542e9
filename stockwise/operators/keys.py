"""Dense surrogate keys for dimensions and facts.

Keys run 1..n with no gaps. The rows are range-partitioned and sorted on a total
order, each row is tagged with its partition and its position inside it, and the
tagged rows are written as Parquet into the shared checkpoint folder (so a lost
executor cannot renumber them, and later reads get column pruning and filter
pushdown). A row's key is its position plus the number of rows in earlier
partitions; only the per-partition row counts reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.session import checkpoint_dir, run_token

_PID = "__sw_pid"
_POS = "__sw_pos"


@dataclass(frozen=True)
class Keyed:
    """A keyed table, its row count (used to decide whether it may be broadcast)
    and the folder its tagged rows were written to."""

    df: DataFrame
    rows: int
    path: str | None = None


def _order_cols(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def assign_dense_keys(df: DataFrame, key: str, order_by: list[str | Column] | None) -> Keyed:
    """Add ``key`` numbering the rows 1..n.

    With ``order_by`` (which should be a total order up to identical rows) the
    numbering is repeatable: the same input gives the same keys. Without it the
    rows keep their current partitioning, which avoids a sort but numbers them
    in whatever order they arrive.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stockwise-keyed/{key}-{run_token()}"
    ordered = df.orderBy(*_order_cols(order_by)) if order_by else df
    (ordered
     .withColumn(_PID, F.spark_partition_id())
     .withColumn(_POS, F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    counts = sorted((r[0], r[1]) for r in
                    tagged.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    if not offsets:
        offsets = [(0, 0)]
    offset_df = spark.createDataFrame(offsets, f"{_PID} int, __sw_offset long")
    # position inside the partition: monotonically_increasing_id is (pid << 33) + index
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = (tagged.join(F.broadcast(offset_df), _PID)
           .withColumn(key, F.col("__sw_offset") + local + F.lit(1))
           .drop(_PID, _POS, "__sw_offset"))
    cols = [key] + [c for c in df.columns if c != key]
    return Keyed(out.select(*cols), running, path)


def next_keys(df: DataFrame, key: str, start: int) -> DataFrame:
    """Add ``key``, unique numbers from ``start`` on, while the rows stream through their tasks.

    For rows that join a stored table: nothing is sorted, counted or written for the keys. Tasks
    take numbers in turn, up to 2^20 tasks, so the numbers have gaps.
    """
    row = F.monotonically_increasing_id()  # (task << 33) + place in the task
    place, task = row.bitwiseAND(F.lit((1 << 33) - 1)), F.shiftright(row, 33)
    return df.select((F.lit(start) + F.shiftleft(place, 20) + task).alias(key),
                     *[c for c in df.columns if c != key])


def running_total(df: DataFrame, weight: str, out: str, order_by: list[str | Column]) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows before each row in the
    order (0 for the first row).

    Distributed like the dense keys: range-sort, write with partition and
    position, then a running sum inside each partition (a window partitioned by
    partition id) plus the totals of earlier partitions.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stockwise-keyed/{out}-{run_token()}"
    (df.orderBy(*_order_cols(order_by))
     .withColumn(_PID, F.spark_partition_id())
     .withColumn(_POS, F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = spark.read.parquet(path)
    totals = sorted((r[0], r[1] or 0) for r in
                    tagged.groupBy(_PID).agg(F.sum(weight)).collect())
    offsets, running = [], 0
    for pid, total in totals:
        offsets.append((pid, running))
        running += total
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, __sw_offset long")
    w = (Window.partitionBy(_PID).orderBy(_POS)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (tagged.join(F.broadcast(offset_df), _PID)
            .withColumn(out, F.col("__sw_offset") + F.coalesce(F.sum(weight).over(w), F.lit(0)))
            .drop(_PID, _POS, "__sw_offset"))
