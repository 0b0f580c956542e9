"""Shards whose source mixture equals the corpus mixture.

Rows are shuffled within their source by a seeded hash and ranked; row r of a source
with n rows gets the fractional rank (r - 1/2) / n. Sorting all rows by that fraction
interleaves the sources in proportion, so every contiguous cut has the same mixture.

No window covers a whole source or the whole table: ranks are counted inside hash
ranges, and what lies before a range comes from counts. The number of rows below a
fraction follows from the source sizes alone, so the global order needs no second count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.common import with_columns

DRAW_RANGES = 1024
FRACTION_RANGES = 4096


def interleave(docs: DataFrame, shards: int = 16, source: str = "source",
               key: str = "doc_id", seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (place in the shard from 0).

    Shard sizes differ by one row at most, and each source is spread evenly over the
    shards. Rows without a source form a source of their own. Rows with equal keys are
    ordered by their other columns; rows alike in all columns are interchangeable.
    An input column named ``shard`` or ``slot`` is replaced. An empty table stays empty.
    """
    # Below, a row is one struct, so its columns cannot clash with the working ones.
    draw = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    rows = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`").cast("string")),
                   F.lit("")).alias("stratum"),
        draw.alias("draw"),
        F.pmod(F.shiftright(draw, 20), F.lit(DRAW_RANGES)).cast("int").alias("part"),
        F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("tie"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))

    cells = rows.groupBy("stratum", "part").agg(F.count("*").alias("n"))
    by_stratum = Window.partitionBy("stratum")
    cells = cells.select(
        "stratum", "part",
        (F.sum("n").over(by_stratum.orderBy("part").rowsBetween(
            Window.unboundedPreceding, Window.currentRow)) - F.col("n")).alias("before"),
        F.sum("n").over(by_stratum).alias("total"))
    in_cell = Window.partitionBy("stratum", "part").orderBy("draw", "tie")
    ranked = (rows.withColumn("rank", F.row_number().over(in_cell))
              .join(cells, ["stratum", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))

    # Rank r of n lies in fraction range floor((2r - 1) * ranges / 2n), in whole numbers.
    ranked = ranked.select(
        "row", "draw", "tie",
        ((F.col("rank") - 0.5) / F.col("total")).alias("fraction"),
        F.expr(f"cast((2 * rank - 1) * {FRACTION_RANGES} div (2 * total) as int)")
        .alias("reach"))
    placed = ranked.withColumn("place", F.row_number().over(
        Window.partitionBy("reach").orderBy("fraction", "draw", "tie")) - 1)
    placed = placed.join(F.broadcast(_rows_below(rows)), "reach").select(
        "row", (F.col("place") + F.col("below")).alias("place"), "rows")
    shard = F.expr(f"place * {shards} div rows")
    first = F.expr(f"(({shard_sql(shards)}) * rows + {shards - 1}) div {shards}")
    placed = placed.select("row", shard.cast("int").alias("shard"),
                           (F.col("place") - first).alias("slot"))
    columns = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("shard", "slot")]
    return placed.select(*columns, "shard", "slot")


def shard_sql(shards: int) -> str:
    return f"place * {shards} div rows"


def _rows_below(rows: DataFrame) -> DataFrame:
    """For each of the FRACTION_RANGES ranges, how many rows lie below it, and all rows.

    Of n rows, floor(ceil(2nk / ranges) / 2) lie below range k. Sources of equal size
    count together.
    """
    sizes = (rows.groupBy("stratum").agg(F.count("*").alias("n"))
             .groupBy("n").agg(F.count("*").alias("times")))
    edges = sizes.select("n", "times", F.explode(
        F.sequence(F.lit(0), F.lit(FRACTION_RANGES - 1))).alias("reach"))
    below = F.expr(
        f"((2 * n * reach + {FRACTION_RANGES - 1}) div {FRACTION_RANGES}) div 2 * times")
    return edges.groupBy("reach").agg(F.sum(below).alias("below"),
                                      F.sum(F.col("n") * F.col("times")).alias("rows"))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text (null: none) plus one for the end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def mixture_shards(docs: DataFrame) -> DataFrame:
    """Every document's shard of 16, with its size and checksum.

    Only the digest of a text travels through the shuffles, not the text.
    """
    text = F.col("text")
    narrow = docs.select(
        "doc_id", "source", text_size(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"))
    return with_columns(interleave(narrow).drop("source"), law=F.lit("rows"),
                        grown_shard=F.lit(None).cast("int"))
