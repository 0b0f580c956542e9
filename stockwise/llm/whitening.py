"""Whitening of embeddings along their leading principal components.

Spark sums the covariance in two passes over the distinct vectors: means first, then products of
centred entries. The square matrix of a row's width is all that reaches the driver. There it is
made tridiagonal by Householder reflections; counting sign changes of its Sturm sequence brackets
each leading eigenvalue, and inverse iteration finds the components. They go back to the tasks,
which project every vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwise.llm.common import stored, with_columns

SMALLEST_SHARE = 1e-12  # eigenvalues below this share of the largest count as zero
LONG_LIMIT = 1 << 63


@dataclass(frozen=True)
class Moments:
    """Row count, sums and covariance (divisor ``rows``) of a table of vectors."""

    rows: int
    sums: np.ndarray
    covariance: np.ndarray


def matrix(batch: pa.RecordBatch, width: int, kind: type = np.float64) -> np.ndarray:
    """The batch's ``vector`` column as a matrix; short vectors are filled up with zeros."""
    column = batch.column("vector")
    lengths = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def moments(vectors: DataFrame, width: int) -> Moments:
    """Moments of the column ``vector``. Entries are centred before they are multiplied."""
    rows = vectors.count()
    entries = vectors.select(F.posexplode("vector").alias("at", "x"))
    sums = np.zeros(width, object if dict(entries.dtypes)["x"] == "bigint" else float)
    for at, total in entries.groupBy("at").agg(F.sum("x")).collect():
        sums[at] = total
    if not rows:
        return Moments(0, sums, np.zeros((width, width)))
    mean = np.array([total / rows for total in sums], float)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = matrix(batch, width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"at": np.arange(width * width), "x": total.ravel()})

    covariance = np.zeros(width * width)
    for at, total in (vectors.select("vector").mapInArrow(products, "at long, x double")
                      .groupBy("at").agg(F.sum("x")).collect()):
        covariance[at] = total / rows
    covariance = covariance.reshape(width, width)
    return Moments(rows, sums, (covariance + covariance.T) / 2)


def tridiagonal(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q with symmetric = Q T Q'."""
    a, q = symmetric.copy(), np.eye(len(symmetric))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += math.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: float) -> int:
    """How many eigenvalues lie below ``x``: negative terms of the Sturm sequence."""
    tiny, below, term = np.finfo(float).tiny, 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()], strict=True):
        term = d - x - b * b / term or tiny
        if abs(term) < tiny:
            term = -tiny
        below += term < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> list[float]:
    """The ``k`` largest eigenvalues, in falling order, each bisected to the last bit."""
    n = len(diagonal)
    spread = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    found, top = [], float((diagonal + spread).max())
    top += abs(top) * 1e-12 + np.finfo(float).tiny
    for i in range(min(k, n)):
        low, high = float((diagonal - spread).min()), top
        while low < (middle := low + (high - low) / 2) < high:
            if count_below(diagonal, beside, middle) <= n - 1 - i:
                low = middle
            else:
                high = middle
        found.append(low)
    return found


def components_of(covariance: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of up to ``k`` leading components whose
    eigenvalue isn't zero.

    Inverse iteration starts from fixed vectors. Components whose eigenvalues lie close
    together are kept orthogonal to each other at every step.
    """
    if not len(covariance):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, k)
    values = [v for v in values if v > 0 and v > SMALLEST_SHARE * values[0]]
    t = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = np.abs(t).max()
    vectors = np.zeros((len(t), len(values)))
    random = np.random.default_rng(7)
    for i, value in enumerate(values):
        close = [j for j in range(i) if values[j] - value < 1e-3 * scale]
        # A slight shift keeps the system solvable; it grows within a group of equal values.
        shifted = t - (value + (len(close) + 1) * 4e-16 * scale) * np.eye(len(t))
        v = random.standard_normal(len(t))
        for _ in range(5):
            try:
                v = np.linalg.solve(shifted, v)
            except np.linalg.LinAlgError:
                v = np.linalg.lstsq(shifted + 1e-14 * scale * np.eye(len(t)), v)[0]
            for _ in range(2):
                v -= vectors[:, close] @ (vectors[:, close].T @ v)
            v /= np.linalg.norm(v)
        vectors[:, i] = v
    return np.array(values), q @ vectors


def whole_vectors(embeddings: DataFrame, vector: str, scale: int) -> DataFrame:
    """``embeddings`` with ``vector``, the entries as floor(scale * x). Rows whose vector is null
    or holds a null, infinite or undefined entry are left out."""
    x = F.col(vector)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == math.inf))
    return with_columns(embeddings.where(x.isNotNull() & ~odd), vector=F.transform(
        x, lambda v: F.floor(v.cast("double") * scale).cast("long")))


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 4,
           scale: int = 256) -> DataFrame:
    """``embeddings`` with ``vector`` (whole numbers) and ``found``: an array with a struct for
    each component, of ``component`` (from 1), ``whitened`` and ``explained``, its share of all
    variance; further ``n``, ``deviation`` and ``identity_error``.

    The model is fitted on every distinct vector once, so copies carry no weight. ``deviation``
    is the sum of (n * x - sum of x)^2 over the entries, null where it exceeds a long.
    ``identity_error`` tells how far the covariance of the whitened vectors is from the identity.
    Short vectors are filled up with zeros. Where all vectors are equal, or there are none,
    ``found`` is empty. Input columns with the new names are replaced.
    """
    rows = whole_vectors(embeddings, vector, scale)
    fit = stored(rows.select("vector").distinct(), "distinct-vectors")
    width = fit.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    model = moments(fit, width)
    values, vectors = components_of(model.covariance, components)
    n, sums = model.rows, model.sums
    mean = np.array([total / n for total in sums], float) if n else np.zeros(width)
    project = vectors / np.sqrt(values)
    explained = values / np.trace(model.covariance) if len(values) else values

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                {"vector": list((matrix(batch, width) - mean) @ project)})

    error = 0.0
    if len(values):
        after = moments(fit.mapInArrow(whitened, "vector array<double>"), len(values))
        error = float(np.abs(after.covariance - np.eye(len(values))).max())

    def deviation(whole: np.ndarray) -> list[int | None]:
        size = np.abs(whole).max(initial=0) * n + max(map(abs, sums), default=0)
        if size * size * width < LONG_LIMIT:
            return ((n * whole - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
        exact = ((n * whole.astype(object) - sums) ** 2).sum(axis=1).tolist()
        return [x if x < LONG_LIMIT else None for x in exact]

    @F.arrow_udf("struct<found: array<struct<component: int, whitened: double,"
                 " explained: double>>, deviation: bigint>")
    def projected(column: pa.Array) -> pa.Array:
        whole = matrix(pa.RecordBatch.from_arrays([column], ["vector"]), width, np.int64)
        parts = [[{"component": i + 1, "whitened": x, "explained": share}
                  for i, (x, share) in enumerate(zip(row, explained.tolist(), strict=True))]
                 for row in ((whole - mean) @ project).tolist()]
        return pa.array([{"found": p, "deviation": d} for p, d in
                         zip(parts, deviation(whole), strict=True)], pa.struct([
                             ("found", pa.list_(pa.struct([
                                 ("component", pa.int32()), ("whitened", pa.float64()),
                                 ("explained", pa.float64())]))),
                             ("deviation", pa.int64())]))

    done = rows.withColumn("_done", projected.asNondeterministic()("vector"))
    return with_columns(done, found=F.col("_done.found"), n=F.lit(n).cast("long"),
                        deviation=F.col("_done.deviation"),
                        identity_error=F.lit(error)).drop("_done")


def whitened_components(embeddings: DataFrame) -> DataFrame:
    """A row for each vector and leading component, with the figures of :func:`whiten`."""
    done = whiten(embeddings.select("vec_id", "embedding"))
    return done.select("vec_id", F.explode("found").alias("found"), "n", "deviation",
                       "identity_error").select(
        "vec_id", "found.component", "n", "deviation", "found.whitened", "found.explained",
        "identity_error")
