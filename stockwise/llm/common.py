"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.session import checkpoint_dir, run_token

WORD_BLOCK = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the cluster's checkpoint folder and read it
    back: the plan before it is not run again, and lost executors cost nothing."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/corpus/{name}-{run_token()}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, with rows of equal ``key`` in one bucket, so that grouping and
    joining by it later moves none of them."""
    spark, table = df.sparkSession, f"{name}_{run_token()}"
    (df.write.option("path", f"{checkpoint_dir(spark)}/corpus/{table}")
     .option("compression", "zstd")
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table))
    back = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the catalog's entry; the files stay
    return back


def with_columns(docs: DataFrame, **added: Column) -> DataFrame:
    """``docs`` plus the given columns; an input column of the same name (in any case)
    gives way to the new one."""
    taken = {name.lower() for name in added}
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]
    return docs.select(*kept, *[value.alias(name) for name, value in added.items()])


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where the body uses it inside
    another lambda."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(lengths: Column) -> Column:
    """For an array of whole numbers, the sum of the elements before each one.

    Sums of blocks come first, so that the work stays near linear for long arrays.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    def by_blocks(numbers: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / WORD_BLOCK).cast("int")),
            lambda b: total(F.slice(numbers, b * WORD_BLOCK + 1, WORD_BLOCK)))
        return let(blocks, lambda sums: let(
            F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
            lambda before: F.transform(
                numbers, lambda _, i: before[F.floor(i / WORD_BLOCK).cast("int")] + total(
                    F.slice(numbers, i - i % WORD_BLOCK + 1, i % WORD_BLOCK)))))

    return F.when(F.size(lengths) > 0, let(lengths, by_blocks)).otherwise(
        F.array().cast("array<bigint>"))


def matches(text: Column, pattern: Column, group: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern: an array of structs with ``start``
    and ``end`` (code points, end exclusive) and ``value``, the text of the group.

    The text between matches comes from splitting at the same pattern, so positions need no
    function outside SQL. The pattern must not match empty text.
    """
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("gaps"))

    def placed(p: Column) -> Column:
        steps = F.transform(p.found, lambda m, i: (F.length(m) + F.length(p.gaps[i])).cast("long"))
        return let(running_totals(steps), lambda before: F.transform(p.found, lambda m, i: F.struct(
            (before[i] + F.length(p.gaps[i])).alias("start"),
            (before[i] + F.length(p.gaps[i]) + F.length(m)).alias("end"),
            p.value[i].alias("value"))))

    return let(parts, placed)
