"""Exact search for the vectors with the highest inner products.

Candidates lie in shards, each with a KD-tree: median splits along the widest side, and a
tight bounding box for every node. A query visits nodes best first by the highest product
that a box allows, and stops where no box can reach its k-th best score. That score, found
in one shard first, goes along to all other shards.

Queries and candidates meet in cells of a block of queries and a shard, both of bounded size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.llm.common import stored

SHARD_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 11
LEAF_ROWS = 256
FOUND = "query_place long, query_id long, vec_id long, score long"


class Tree:
    """KD-tree over rows of whole numbers; node i has children 2i + 1 and 2i + 2."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        depth = max(0, math.ceil(math.log2(max(1, len(points) / LEAF_ROWS))))
        self.first_leaf = (1 << depth) - 1
        self.span = [(0, len(points))]
        boxes = []
        for node in range(2 * self.first_leaf + 1):
            start, end = self.span[node]
            part = points[self.order[start:end]]
            low, high = part.min(axis=0), part.max(axis=0)
            boxes.append((low, high))
            if node < self.first_leaf:
                middle = (end - start) // 2
                side = part[:, int((high - low).argmax())]
                self.order[start:end] = self.order[start:end][np.argpartition(side, middle)]
                self.span += [(start, start + middle), (start + middle, end)]
        self.low, self.high = (np.array(x) for x in zip(*boxes, strict=True))
        self.points = points[self.order]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each node's box allows for each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, skip: int,
               k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, -id) that reach ``least``; ``skip`` is the query's own row."""
        best: list[tuple[float, int]] = []
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[1]
            if node < self.first_leaf:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[child], child))
                continue
            start, end = self.span[node]
            scores, rows = self.points[start:end] @ query, self.order[start:end]
            hits = np.flatnonzero((scores >= least) & (rows != skip))
            if len(hits) > k:
                hits = hits[np.lexsort((ids[rows[hits]], -scores[hits]))[:k]]
            best = heapq.nlargest(k, best + list(zip(scores[hits].tolist(),
                                                     (-ids[rows[hits]]).tolist(), strict=True)))
            if len(best) == k:
                least = max(least, best[-1][0])
        return [(int(score), int(name)) for score, name in best]


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows as doubles, which hold these whole-number products exactly; short vectors are
    filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, :len(vector)] = vector
    return out


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row its ``k`` highest inner products with all other rows.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose products stay
    below 2^53. Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id. Rows with repeated ids are rows of their own. Without another row a
    query has no result.
    """
    rows = stored(vectors.select("vec_id", "vector", is_query.alias("is_query"),
                                 F.monotonically_increasing_id().alias("place")), "vectors")
    n, asking, width = rows.agg(F.count("*"), F.count_if("is_query"),
                                F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    shards, blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(asking / BLOCK_QUERIES))
    points = rows.withColumn("shard", (F.xxhash64("place") % shards + shards) % shards)
    queries = rows.where("is_query").select(
        F.col("place").alias("query_place"), F.col("vec_id").alias("query_id"),
        F.col("vector").alias("query"),
        ((F.xxhash64("place", F.lit(1)) % blocks + blocks) % blocks).alias("block"))
    home = F.col("block") % shards

    def cell(key: tuple, asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            tree = Tree(matrix(held["vector"], width))
            at, ids = matrix(asked["query"], width), held["vec_id"].to_numpy()
            row_of = {place: i for i, place in enumerate(held["place"].tolist())}
            for query, bounds, place, name, least in zip(
                    at, tree.bounds(at), asked["query_place"].tolist(),
                    asked["query_id"].tolist(), asked["least"].tolist(), strict=True):
                found += [(place, name, -other, score) for score, other in tree.search(
                    query, bounds, ids, row_of.get(place, -1), k, least)]
        return pd.DataFrame(found, columns=["query_place", "query_id", "vec_id", "score"])

    def meet(asked: DataFrame, held: DataFrame) -> DataFrame:
        return (asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard"))
                .applyInPandas(cell, FOUND))

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    held = points.select("place", "vec_id", "vector", "shard", every_block.alias("block"))
    near = stored(meet(queries.select("*", home.alias("shard"), F.lit(-math.inf).alias("least")),
                       held.where(home == F.col("shard"))), "nearest-home")
    reached = near.groupBy("query_place").agg(
        F.when(F.count("*") == k, F.min("score").cast("double")).alias("reached"))
    asked = (queries.join(reached, "query_place", "left")
             .withColumn("least", F.coalesce("reached", F.lit(-math.inf)))
             .select("*", every_shard.alias("shard")).where(home != F.col("shard")))
    found = near.unionByName(meet(asked, held.where(home != F.col("shard"))))
    rank = F.row_number().over(Window.partitionBy("query_place", "query_id")
                               .orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Components as floor(scale * x). Vectors that are null or hold a null, infinite or
    undefined component are left out, as are rows without an id."""
    x = F.col("embedding")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    return embeddings.where(x.isNotNull() & F.col("vec_id").isNotNull() & ~odd).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"))


def nearest_vectors(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best partners of each vector whose id is divisible by ``every``."""
    return top_products(whole_vectors(embeddings), F.col("vec_id") % every == 0, k)
