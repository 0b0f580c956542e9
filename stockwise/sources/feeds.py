"""Reading the raw feeds with their declared schemas.

Feeds are stored as Parquet (one file or folder per feed) or delivered as CSV with
a header row. Columns bind by name. A stored column whose type differs from the
declaration stops the job, unless tolerant reading is asked for; then values
that do not convert become NULL and their rows count as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockwise.sources.schemas import FEED_SCHEMAS, FEEDS

REJECT_FLAG = "__sw_rejected"


class FeedSchemaError(ValueError):
    """A feed's stored columns or types differ from its declaration."""


@dataclass(frozen=True)
class Feed:
    """A feed read under its declared schema, with a flag column marking rejected rows."""

    name: str
    df: DataFrame

    @property
    def rows(self) -> DataFrame:
        return self.df.drop(REJECT_FLAG)


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _type_str(t: T.DataType) -> str:
    return t.simpleString()


def read_feed(spark: SparkSession, root: str, name: str, tolerant: bool = False) -> Feed:
    """Read one feed stored as Parquet under ``root`` with its declared schema."""
    declared = FEED_SCHEMAS[name]
    raw = spark.read.parquet(feed_path(root, name))
    stored = {f.name: f.dataType for f in raw.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif _type_str(stored[field.name]) != _type_str(field.dataType):
            problems.append(f"column {field.name} is {_type_str(stored[field.name])}, "
                            f"declared {_type_str(field.dataType)}")
    declared_names = {field.name for field in declared.fields}
    problems += [f"undeclared column {name}" for name in stored if name not in declared_names]
    if problems and not tolerant:
        raise FeedSchemaError(f"feed {name}: " + "; ".join(problems))
    cols: list[Column] = []
    bad: list[Column] = []
    for field in declared.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        src = F.col(field.name)
        if _type_str(stored[field.name]) == _type_str(field.dataType):
            cols.append(src.alias(field.name))
        else:
            conv = src.try_cast(field.dataType)
            cols.append(conv.alias(field.name))
            bad.append(src.isNotNull() & conv.isNull())
    flag = F.lit(False)
    for b in bad:
        flag = flag | b
    return Feed(name, raw.select(*cols, flag.alias(REJECT_FLAG)))


def read_feed_csv(spark: SparkSession, path: str, name: str, tolerant: bool = False,
                  null_tokens: tuple[str, ...] = (), by_position: bool = False) -> Feed:
    """Read one feed delivered as comma-separated text with a header row.

    Columns bind by header name, or by position when ``by_position`` (the header
    row is then skipped whatever it says). Standard quoting. Strict reading fails
    on a malformed value; tolerant reading keeps the row, sets unreadable values
    to NULL and flags the row as rejected. ``null_tokens`` lists texts to read as
    NULL (for example ``NULL``, ``NA``).
    """
    declared = FEED_SCHEMAS[name]
    as_text = T.StructType([T.StructField(f.name, T.StringType(), True) for f in declared])
    reader = (spark.read.option("header", True).option("enforceSchema", by_position)
              .option("mode", "PERMISSIVE" if tolerant else "FAILFAST").schema(as_text))
    try:
        raw = reader.csv(path)
    except Exception as exc:
        raise FeedSchemaError(f"feed {name}: header does not match the declaration") from exc
    cols, bad = [], []
    for field in declared.fields:
        src = F.col(field.name)
        if null_tokens:
            src = F.when(~src.isin(*null_tokens), src)
        if isinstance(field.dataType, T.StringType):
            cols.append(src.alias(field.name))
            continue
        conv = src.try_cast(field.dataType)
        cols.append(conv.alias(field.name))
        bad.append(src.isNotNull() & conv.isNull())
    flag = F.lit(False)
    for b in bad:
        flag = flag | b
    df = raw.select(*cols, flag.alias(REJECT_FLAG))
    if not tolerant:
        # a filter, unlike a column, cannot be pruned away by a later projection
        df = df.filter(F.when(
            F.col(REJECT_FLAG),
            F.raise_error(F.lit(f"feed {name}: a value does not match the declared type"))
            .cast("boolean")).otherwise(F.lit(True)))
    return Feed(name, df)


def read_feeds(spark: SparkSession, root: str, names: tuple[str, ...] = FEEDS,
               tolerant: bool = False) -> dict[str, DataFrame]:
    """Read several feeds; returns plain DataFrames without the rejection flag."""
    return {n: read_feed(spark, root, n, tolerant).rows for n in names}


# Texts that analysis tools commonly read as a missing value.
MISSING_MARKS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                 "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Types that a column of text may turn out to have, the narrowest first, with the shape of a value.
INFERRED_TYPES = (
    ("boolean", r"(?i)^(true|false)$"),
    ("bigint", r"^[+-]?[0-9]+$"),
    ("double", r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
    ("date", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("timestamp_ntz", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$"),
)

NUMBERS = tuple(t for t in INFERRED_TYPES if t[0] in ("bigint", "double"))


def read_table_csv(spark: SparkSession, path: str,
                   missing_marks: tuple[str, ...] = MISSING_MARKS,
                   types: tuple[tuple[str, str], ...] = INFERRED_TYPES,
                   without_values: str = "string") -> DataFrame:
    """Read an exported table by its header, with types told from the values.

    Marks of missing values become NULL first, so ``5, NA`` is a column of whole numbers. A
    column takes the first of ``types`` that all its values fit, found for all columns in one pass
    over the table, else it stays text. ``without_values`` is the type of a column without any.
    """
    table = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
             .csv(path))
    names = [f"`{c.replace('`', '``')}`" for c in table.columns]
    texts = [F.when(~F.col(c).isin(*missing_marks), F.col(c)) for c in names]
    fits = table.agg(*[
        F.struct(F.count(text).alias("values"), *[
            F.count_if(text.rlike(shape) & text.try_cast(kind).isNotNull()).alias(kind)
            for kind, shape in types]).alias(f"c{i}")
        for i, text in enumerate(texts)]).first()
    kinds = [next((kind for kind, _ in types if fit["values"] == fit[kind]), "string")
             if fit["values"] else without_values for fit in fits]
    return table.select(*[text.cast(kind).alias(c) for text, kind, c in
                          zip(texts, kinds, table.columns, strict=True)])
