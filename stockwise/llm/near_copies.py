"""Near copies of texts by weighted MinHash.

A text is a weighted set of five-word shingles. Improved consistent weighted sampling draws
64 samples from it; two texts agree in a sample with a probability equal to their weighted
Jaccard similarity. Texts that agree in a band of samples meet in a bucket, and the true
similarity of a pair decides. Texts linked by such pairs form a group. Exact copies count as
one text throughout.

In a bucket, all texts are first compared with four pivots. Then every text outside the
bucket's largest group is compared with the whole bucket, so any two texts of a bucket are
compared unless others link them already.

Weights are damped: (1 + ln tf) times an idf between 1 and 1 + IDF_SPAN. Shared boilerplate
counts a little less, but a pair's similarity stays close to that of plain shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import stored

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
SAMPLES = BANDS * ROWS
LIKELY = 0.6  # share of equal samples below which a pair cannot reach SIMILARITY (4 sigma)
FREQUENCY_CELLS = 1 << 18
FREQUENCY_BLOCKS = 16
IDF_SPAN, RARE = 0.15, 0.002
LEVEL = 0.1  # weights are powers of e ** LEVEL
LEVELS = 32
DRAWS = 1 << 16
SLICE = 500  # texts; larger buckets are compared slice by slice
MIX = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and their counts; a shorter text is one shingle."""
    words = np.asarray(words, np.int64).view(np.uint64)
    if not len(words):
        return words, words
    length = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(length, np.uint64)
    for i in range(min(WORDS, len(words))):
        mixed = (mixed ^ words[i:i + length]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed, return_counts=True)


def cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(46)).astype(np.int64)


def shingle_frequencies(words: DataFrame) -> np.ndarray:
    """In how many texts shingles occur, counted over the whole corpus in a fixed number of
    hash cells. A cell's other shingles add about 0.2 % of all texts to a count."""
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(FREQUENCY_CELLS, np.int64)
        for part in parts:
            for text in part["words"]:
                np.add.at(total, cells(shingles(text)[0]), 1)
        yield pd.DataFrame({"block": range(FREQUENCY_BLOCKS), "counts": [
            x.tobytes() for x in np.split(total, FREQUENCY_BLOCKS)]})

    def add(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(x, np.int64) for x in part["counts"]], axis=0)
        return pd.DataFrame({"block": part["block"][:1], "counts": [total.tobytes()]})

    schema = "block int, counts binary"
    rows = words.mapInPandas(count, schema).groupBy("block").applyInPandas(add, schema).collect()
    return np.frombuffer(b"".join(r["counts"] for r in sorted(rows)) or bytes(
        8 * FREQUENCY_CELLS), np.int64)


def idf(frequencies: np.ndarray, texts: int) -> np.ndarray:
    share = np.clip(frequencies / max(1, texts), RARE, 1)
    return (1 + IDF_SPAN * np.log(share) / math.log(RARE)).astype(np.float32)


def weighted(words: np.ndarray, weight_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles and the levels of their weights."""
    found, counts = shingles(words)
    weight = (1 + np.log(np.maximum(counts, 1))) * weight_of[cells(found)]
    return found, np.minimum(np.rint(np.log(weight) / LEVEL), LEVELS - 1).astype(np.int64)


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers of the sampling scheme by weight level and draw: the value that the
    sample minimises, and the quantised weight; and a multiplier for each sample."""
    random = np.random.Generator(np.random.PCG64(7))
    r, c = random.gamma(2, 1, DRAWS), random.gamma(2, 1, DRAWS)
    beta, log_weight = random.random(DRAWS), LEVEL * np.arange(LEVELS)[:, None]
    t = np.floor(log_weight / r + beta)
    value = np.log(c) - r * (t - beta) - r
    return (value.astype(np.float32).ravel(), t.astype(np.int64).view(np.uint64).ravel(),
            random.integers(1, 1 << 63, SAMPLES, np.uint64) | np.uint64(1))


def samples(found: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The weighted samples of one text, as hashes of shingle and quantised weight."""
    value, quantised, multipliers = draws()
    best = np.full(SAMPLES, np.inf, np.float32)
    out = np.zeros(SAMPLES, np.uint64)
    every = np.arange(SAMPLES)
    for start in range(0, len(found), 4096):
        part = found[start:start + 4096]
        at = ((part * multipliers[:, None]) >> np.uint64(48)).astype(np.int64)
        at += levels[start:start + 4096] * DRAWS
        drawn = value[at]
        least = drawn.argmin(axis=1)
        lower = drawn[every, least] < best
        best = np.where(lower, drawn[every, least], best)
        out = np.where(lower, part[least] * MIX ^ quantised[at[every, least]], out)
    return out


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: the sum of smaller over that of larger weights."""
    weights_a, weights_b = np.exp(LEVEL * a[1]), np.exp(LEVEL * b[1])
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(weights_a[i], weights_b[j]).sum()
    return float(common / max(weights_a.sum() + weights_b.sum() - common, 1e-9))


def missing_links(part: pd.DataFrame, weight_of: np.ndarray) -> pd.DataFrame:
    """Links between the groups (``root``) of some texts: each text that is ``open`` is
    compared with all of them. One link between two groups is enough."""
    sets = [weighted(words, weight_of) for words in part["words"]]
    ends = np.cumsum([len(found) for found, _ in sets])
    starts = np.append(0, ends[:-1])
    distinct, place = np.unique(np.concatenate([found for found, _ in sets]), return_inverse=True)
    weights = np.exp(LEVEL * np.concatenate([levels for _, levels in sets]))
    total, own = np.add.reduceat(weights, starts), np.zeros(len(distinct))
    keys, group, links = part["key"].to_numpy(), pd.factorize(part["root"])[0], []
    for i in np.flatnonzero(part["open"]):
        mine = slice(starts[i], ends[i])
        own[place[mine]] = weights[mine]
        common = np.add.reduceat(np.minimum(own[place], weights), starts)
        own[place[mine]] = 0
        near = np.flatnonzero((common >= SIMILARITY * (total[i] + total - common))
                              & (group != group[i]))
        joined, first = np.unique(group[near], return_index=True)
        links += [(keys[i], keys[j]) for j in near[first]]
        group[np.isin(group, joined)] = group[i]
    return pd.DataFrame(links, columns=["a", "b"])


def linked_texts(docs: DataFrame, text: str) -> tuple[DataFrame, DataFrame]:
    """All texts by key, with their largest document id and count, and the keys of texts
    similar to others with the root of their group."""
    words = docs.select(word_hashes(F.col(text)).alias("words")).where("words is not null")
    weight_of = idf(shingle_frequencies(words), docs.count())

    @F.pandas_udf("buckets array<long>, slots array<short>")
    def sketch(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            buckets, slots = [], []
            for one in texts:
                found, levels = weighted(one if one is not None else [], weight_of)
                drawn = samples(found, levels) if len(found) else np.zeros(0, np.uint64)
                slots.append((drawn >> np.uint64(48)).astype(np.uint16).view(np.int16))
                band = np.arange(BANDS, dtype=np.uint64)[:len(drawn)]
                for row in drawn.reshape(-1, ROWS).T:
                    band = (band ^ row) * MIX
                    band ^= band >> np.uint64(31)
                buckets.append(band.view(np.int64))
            yield pd.DataFrame({"buckets": buckets, "slots": slots})

    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([similarity(weighted(a, weight_of), weighted(b, weight_of))
                          for a, b in zip(left, right, strict=True)], dtype="float64")

    texts = stored(
        docs.select("doc_id", text_key(F.col(text)).alias("key"),
                    sketch.asNondeterministic()(word_hashes(F.col(text))).alias("s"))
        .groupBy("key").agg(F.max("doc_id").alias("last_id"), F.min("doc_id").alias("first_id"),
                            F.count("*").alias("copies"), F.first("s").alias("s")), "sketches")
    members = texts.select("key", F.explode("s.buckets").alias("bucket"))
    one, two = (F.struct(F.xxhash64("key", "bucket", F.lit(i)), F.col("key").alias("key"))
                for i in (1, 2))
    chosen = F.array(F.min(one), F.max(one), F.min(two), F.max(two))
    pivots = members.groupBy("bucket").agg(
        F.array_distinct(F.transform(chosen, lambda x: x.key)).alias("pivots"),
        F.count("*").alias("size")).where("size > 1")
    pairs = (members.join(pivots, "bucket").select("key", F.explode("pivots").alias("pivot"))
             .where("key <> pivot")
             .select(F.least("key", "pivot").alias("a"), F.greatest("key", "pivot").alias("b"))
             .distinct())
    slots = texts.select("key", "s.slots")
    equal = F.size(F.filter(F.zip_with("slots_a", "slots_b", lambda x, y: x == y), lambda x: x))
    likely = stored(
        pairs.join(slots.toDF("a", "slots_a"), "a").join(slots.toDF("b", "slots_b"), "b")
        .where(equal >= LIKELY * SAMPLES).select("a", "b"), "likely-pairs")

    def bodies(needed: DataFrame) -> DataFrame:
        return (docs.select(text_key(F.col(text)).alias("key"), F.col(text).alias("body"))
                .join(needed, "key", "left_semi").dropDuplicates(["key"]))

    both = bodies(likely.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    verified = (likely.join(both.toDF("a", "text_a"), "a").join(both.toDF("b", "text_b"), "b")
                .where(alike(word_hashes(F.col("text_a")), word_hashes(F.col("text_b")))
                       >= SIMILARITY).select("a", "b"))
    roots = components(stored(verified, "similar-pairs"))

    # Where at most one member was no pivot, all pairs have been compared.
    rooted = (members.join(pivots.where(F.col("size") > F.size("pivots") + 1), "bucket")
              .select("bucket", "key", F.array_contains("pivots", F.col("key")).alias("pivot"))
              .join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")))
    rooted, largest = stored(rooted, "larger-buckets"), F.struct("n", "root")
    unfinished = (rooted.groupBy("bucket", "root")
                  .agg(F.count("*").alias("n"), F.count_if(~F.col("pivot")).alias("open"))
                  .groupBy("bucket").agg(
                      F.max_by("root", largest).alias("main"),
                      F.ceil(F.sum("n") / SLICE).alias("slices"),
                      (F.sum("open") - F.max_by("open", largest)).alias("left"))
                  .where("left > 0"))
    own = F.pmod(F.xxhash64("key"), F.col("slices"))
    # Any two slices of a bucket meet in one block.
    blocks = stored(
        rooted.join(unfinished, "bucket").select(
            "bucket", "key", "root", (~F.col("pivot") & (F.col("root") != F.col("main")))
            .alias("open"), own.alias("own"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)).alias("other"))
        .select("key", "root", "open", F.struct(
            "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
            .alias("block")), "blocks")
    words = bodies(blocks.select("key").distinct()).select(
        "key", word_hashes(F.col("body")).alias("words"))
    links = stored(blocks.join(words, "key").groupBy("block").applyInPandas(
        lambda part: missing_links(part, weight_of), "a binary, b binary"), "missing-links")
    if links.isEmpty():
        return texts, roots
    return texts, components(links.unionByName(roots.where("key <> root").toDF("a", "b")))


def components(links: DataFrame) -> DataFrame:
    """For each linked key, the smallest key (``root``) that it is linked to over any number
    of links. Links move towards smaller keys until every group is a star."""
    links, before = links.select("a", "b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")),
            F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = stored(small.select("x.*").where("a <> b").distinct(), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            roots = links.select(F.col("a").alias("key"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("key"), "root").distinct())
        before = now


def near_groups(docs: DataFrame, text: str = "text") -> DataFrame:
    """``key`` of each text with its group's ``root``, ``group_id`` (smallest document id),
    ``keep_id`` (largest) and ``group_size`` in documents."""
    texts, roots = linked_texts(docs, text)
    rooted = texts.drop("s").join(roots, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    rooted = stored(rooted, "rooted-texts")
    groups = rooted.groupBy("root").agg(
        F.min("first_id").alias("group_id"), F.max("last_id").alias("keep_id"),
        F.sum("copies").alias("group_size"))
    return rooted.select("key", "root").join(groups, "root")


def drop_near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near or exact copies, the one with the largest key.

    All columns are kept. Null counts as empty text; texts without a word are alike only if
    they are equal. An empty table stays empty.
    """
    shared = stored(near_groups(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")),
                                "text").where("group_size > 1").select("key", "root"),
                    "grouped-texts").withColumnRenamed("key", "text_key")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       text_key(F.col(text)).alias("text_key"))
    single = rows.join(shared, "text_key", "left_anti").select("row.*")
    kept = rows.join(shared, "text_key").groupBy("root").agg(F.max_by(
        "row", F.struct(F.col("row")[key], F.xxhash64("row"))).alias("row")).select("row.*")
    return single.unionByName(kept)


def near_copy_classes(docs: DataFrame) -> DataFrame:
    """For every document its group of near copies, the group's size and who stays."""
    groups = near_groups(docs.select("doc_id", "text"))
    keys = docs.select("doc_id", text_key(F.col("text")).alias("key"))
    return keys.join(groups, "key").select(
        "doc_id", "group_id", "group_size", "keep_id",
        F.equal_null("doc_id", "keep_id").alias("kept"))
