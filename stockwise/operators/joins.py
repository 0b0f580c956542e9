"""Join helpers that broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.operators.keys import Keyed

# Dimension rows up to which a lookup is shipped to every task. Dimensions carry a
# few short columns, so this keeps a broadcast well under a hundred megabytes.
BROADCAST_ROW_LIMIT = 1_000_000


def lookup(dim: Keyed | DataFrame, rows: int | None = None) -> DataFrame:
    """The dimension, marked for broadcast when its row count is known and small.

    Larger or unsized dimensions are left to the optimizer (sort-merge join, with
    adaptive execution free to convert or split skewed partitions at run time).
    """
    if isinstance(dim, Keyed):
        df, rows = dim.df, dim.rows
    else:
        df = dim
    if rows is not None and rows <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return df
