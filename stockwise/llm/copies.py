"""Exact copies of texts, found by counting quotient filters.

Each partition keeps its texts' 64-bit fingerprints in a counting quotient filter: the high
bits say which run a fingerprint belongs to, and only the low bits, the remainder, are
stored, sorted within the run, with a count. Filters merge without loss by merging the
sorted remainders of each run. Only texts whose fingerprint counts above one are then
compared byte by byte, so texts without a copy never travel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import stored

RUN_BITS = 12
LARGE_GROUPS = 1000  # a group is large if it holds a thousandth of all rows; no more can be
FILTER = "slice int, runs binary, remainders binary, counts binary"


def to_filter(fingerprints: np.ndarray, counts: np.ndarray, slice_bits: int) -> tuple:
    """Run lengths, remainders and counts of sorted fingerprints of one slice."""
    shift = np.uint64(64 - slice_bits - RUN_BITS)
    quotient = (fingerprints >> shift) & np.uint64((1 << RUN_BITS) - 1)
    runs = np.bincount(quotient.astype(np.int64), minlength=1 << RUN_BITS)
    remainders = fingerprints & ((np.uint64(1) << shift) - np.uint64(1))
    return (runs.astype("<u4").tobytes(), remainders.astype("<u8").tobytes(),
            counts.astype("<u8").tobytes())


def from_filter(part: int, runs: bytes, remainders: bytes, counts: bytes,
                slice_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints and counts that a slice's filter holds."""
    shift = np.uint64(64 - slice_bits - RUN_BITS)
    quotient = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), np.frombuffer(runs, "<u4"))
    high = np.uint64(part << RUN_BITS) | quotient
    return high << shift | np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<u8")


def merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal fingerprints as one, with the sum of their counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def repeated_fingerprints(prints: DataFrame, column: str = "fingerprint",
                          slice_rows: int = 1 << 18) -> DataFrame:
    """The fingerprints that occur more than once in a column of longs.

    Filters are merged slice by slice; the number of slices follows from the row count, so
    a merge holds about ``slice_rows`` fingerprints, however large the table.
    """
    slice_bits = max(5, math.ceil(math.log2(max(1, prints.count()) / slice_rows)))

    def build(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [part[column].to_numpy(np.int64).view(np.uint64) for part in parts]
        if not sum(map(len, held)):
            return
        values, counts = np.unique(np.concatenate(held), return_counts=True)
        slices = (values >> np.uint64(64 - slice_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, slices[1:] != slices[:-1]))
        yield pd.DataFrame(
            [(int(slices[a]), *to_filter(values[a:b], counts[a:b], slice_bits))
             for a, b in zip(cuts, [*cuts[1:], len(values)], strict=True)],
            columns=["slice", "runs", "remainders", "counts"])

    def merge(part: pd.DataFrame) -> pd.DataFrame:
        found = [from_filter(*row, slice_bits) for row in part.itertuples(index=False)]
        values, counts = merged(*map(np.concatenate, zip(*found, strict=True)))
        return pd.DataFrame({column: values[counts > 1].view(np.int64)})

    filters = prints.select(column).mapInPandas(build, FILTER)
    return filters.groupBy("slice").applyInPandas(merge, f"{column} bigint")


def with_fingerprint(docs: DataFrame, text: str) -> DataFrame:
    """Rows as one struct ``row`` beside ``body``, the text with null as empty, and its
    ``fingerprint``."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       body.alias("body"), F.xxhash64(body).alias("fingerprint"))


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each text: the one with the largest key. Null counts as empty text; of
    rows with equal keys too, one stays. All columns are kept, and texts are unchanged."""
    rows = with_fingerprint(docs, text)
    repeated = stored(repeated_fingerprints(rows), "repeated-fingerprints")
    single = rows.join(repeated, "fingerprint", "left_anti").select("row.*")
    # Grouping by the text itself compares bytes; copies meet before the shuffle.
    kept = (rows.join(repeated, "fingerprint", "left_semi").groupBy("body")
            .agg(F.max_by("row", F.struct(F.col("row")[key], F.xxhash64("row"))).alias("row"))
            .select("row.*"))
    return single.unionByName(kept)


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every document, which document of the same text stays and how many there are.

    A row per input row. Null counts as empty text. The largest doc_id of a text stays; if
    several rows share it, one of them is marked as kept.
    """
    keys = stored(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("place"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("fingerprint"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256")),
        "text-keys")
    repeated = stored(repeated_fingerprints(keys), "repeated-fingerprints")
    same_bytes = (with_fingerprint(docs.select("text"), "text")
                  .join(repeated, "fingerprint", "left_semi")
                  .groupBy("body").agg(F.count("*").alias("group_size"))
                  .where("group_size > 1")
                  .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
                          "group_size"))
    stays = (keys.join(repeated, "fingerprint", "left_semi").groupBy("text_sha256")
             .agg(F.max(F.struct("doc_id", "place")).alias("stays")))
    groups = stored(same_bytes.join(stays, "text_sha256"), "copy-groups")
    # Rows of a large group stay where they are: such groups, few by definition, come to them.
    large = groups.where(F.col("group_size") * LARGE_GROUPS >= keys.count())
    in_large = keys.join(F.broadcast(large), "text_sha256")
    others = (keys.join(F.broadcast(large.select("text_sha256")), "text_sha256", "left_anti")
              .join(groups, "text_sha256", "left"))
    return in_large.unionByName(others).select(
        "doc_id",
        F.when(F.col("stays").isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("stays").isNull() | (F.col("stays.place") == F.col("place"))).alias("kept"),
        "text_sha256")
