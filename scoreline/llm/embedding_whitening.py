"""Whitening of embeddings: uncorrelated components of unit variance, strongest first.

Entries are turned into whole numbers (64ths, rounded down), so sums, and with
them the scatter matrix, are exact whatever the number of vectors or the order
in which partial sums meet:

1. One pass counts the vectors and adds them up. A second one adds up the
   products of centred entries: each entry less the rounded mean of its
   dimension. What the rounding leaves is taken off exactly.
2. A pivoted Cholesky factorisation of the scatter takes the dimension with the
   greatest rest first and leaves out those that depend on others.
3. One-sided Jacobi rotations make the columns of the triangular factor
   orthogonal. The squares of their norms are the eigenvalues, and the
   normalised columns are the components. Working on the factor instead of the
   scatter keeps small eigenvalues accurate.

Only sums, of a size set by the number of dimensions, reach the driver.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

STEPS = 64  # whole numbers for each unit of an entry
SHIFT = 1_000_000
COMPONENTS = 32
#: Vectors whose products are added up at once.
ROWS = 4096
#: Greater entries have no place among 64-bit whole numbers.
GREATEST = 2.0**56


def usable_vectors(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id, x``: entries as whole numbers; without vectors that are null or hold null, non-finite or oversized entries."""
    finite = F.forall("x", lambda c: c.isNotNull() & (F.abs(c) < GREATEST))  # in Spark, NaN is the greatest number
    entries = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("x"))
    return entries.where(F.col("x").isNotNull() & finite).withColumn(
        "x", F.transform("x", lambda c: F.try_add(F.floor(c * STEPS), F.lit(SHIFT).cast("long")))
    )


def matrix(x: pa.Array, dimensions: int) -> np.ndarray:
    return x.flatten().to_numpy().reshape(-1, dimensions)


def entry_sums(usable: DataFrame) -> tuple[int, list[int]]:
    """Number of vectors with the most common number of dimensions, and the exact sum of each dimension."""
    sums = (
        usable.select(F.size("x").alias("d"), F.posexplode("x").alias("i", "x"))
        .groupBy("d", "i")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("x").cast("decimal(20,0)")).alias("total"))
        .collect()  # one row per dimension
    )
    if not sums:
        return 0, []
    n, d = max((row["n"], row["d"]) for row in sums)
    return n, [int(row["total"]) for row in sorted(sums, key=lambda row: row["i"]) if row["d"] == d]


def rounded_means(n: int, sums: list[int]) -> list[int]:
    return [(2 * total + n) // (2 * n) for total in sums]


def centred_scatter(usable: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """Sums of products of the centred entries, exact up to one rounding to double precision.

    With ``m`` the rounded means, the centred products are those of ``x - m`` less
    what the rounding of the means adds, ``t t' / n`` with ``t = sums - n m``.
    """
    means = rounded_means(n, sums)
    d = len(sums)
    above = np.triu_indices(d)

    def products(batches):
        total = np.zeros(len(above[0]), object)
        for batch in batches:
            x = matrix(batch.column(0), d) - np.array(means, np.int64)
            # so few rows at once that no sum of products passes the 53 bits of a double
            rows = min(ROWS, 2**52 // max(1, int(np.abs(x).max(initial=0)) ** 2))
            for at in range(0, len(x), rows or ROWS):
                part = x[at : at + (rows or ROWS)].astype(np.float64 if rows else object)
                sums_here = (part.T @ part)[above]
                total += (sums_here.astype(np.int64) if rows else sums_here).astype(object)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array([str(v) for v in total])], ["k", "s"])

    found = (
        usable.select("x").mapInArrow(products, "k long, s string")
        .groupBy("k").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
        .collect()  # one row per pair of dimensions
    )
    rest = [total - n * mean for total, mean in zip(sums, means, strict=True)]
    scatter = np.zeros((d, d))
    for row in found:
        i, j = int(above[0][row["k"]]), int(above[1][row["k"]])
        scatter[i, j] = scatter[j, i] = (n * int(row["s"]) - rest[i] * rest[j]) / n
    return scatter


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a``: triangular once its rows are put in the order of the pivots; a column for each rank."""
    d = len(a)
    left, columns, waiting = a.diagonal().copy(), np.zeros((d, d)), np.ones(d, bool)
    negligible = 8 * d * np.finfo(float).eps * left
    for k in range(d):
        rest = np.where(waiting & (left > negligible), left, 0.0)
        pivot = int(rest.argmax())
        if not rest[pivot]:
            return columns[:, :k]
        column = np.where(waiting, a[:, pivot] - columns[:, :k] @ columns[pivot, :k], 0.0)
        columns[:, k] = column / np.sqrt(left[pivot])
        columns[pivot, k] = np.sqrt(left[pivot])
        waiting[pivot] = False
        left = left - columns[:, k] ** 2
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor``, rotated pairwise until all are orthogonal.

    Each step rotates disjoint pairs at once, dealt as in a round-robin
    tournament, so that every pair has met after a sweep.
    """
    g = factor.copy()
    if g.shape[1] % 2:
        g = np.hstack([g, np.zeros((len(g), 1))])
    order = np.arange(g.shape[1])
    half = len(order) // 2
    for _ in range(60):
        turned = False
        for _ in range(len(order) - 1):
            i, j = order[:half], order[half:][::-1]
            p, q = g[:, i], g[:, j]
            alpha, beta, gamma = (p * p).sum(axis=0), (q * q).sum(axis=0), (p * q).sum(axis=0)
            turn = np.abs(gamma) > len(g) * np.finfo(float).eps * np.sqrt(alpha * beta)
            if turn.any():
                turned = True
                zeta = (beta - alpha) / (2 * np.where(turn, gamma, 1.0))
                t = np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1.0, zeta))
                cosine = np.where(turn, 1 / np.hypot(1.0, t), 1.0)
                sine = np.where(turn, cosine * t, 0.0)
                g[:, i], g[:, j] = cosine * p - sine * q, sine * p + cosine * q
            order[1:] = np.roll(order[1:], 1)
        if not turned:
            break
    return g


class Whitening(NamedTuple):
    """``components`` holds a unit vector in each column, by falling eigenvalue of the covariance."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def centre(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less the rounded means, and ``n`` times what is left of the means: exact whatever their size."""
        means = rounded_means(self.n, self.sums)
        return x - np.array(means, np.int64), np.array([t - self.n * m for t, m in zip(self.sums, means, strict=True)])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Components of whole-number vectors, with unit variance over the vectors of the fit."""
        near, rest = self.centre(x)
        return (near - rest / self.n) @ self.components / np.sqrt(self.eigenvalues)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """For each vector the sum of ``(n x - sums) ** 2``, exact; None where it passes 64 bits."""
        near, rest = self.centre(x)
        greatest = self.n * (int(np.abs(near).max(initial=0)) + 1)
        kind = np.int64 if len(rest) * greatest**2 < 2**63 else object
        apart = near.astype(kind) * self.n - rest.astype(kind)
        return [int(v) if v < 2**63 else None for v in (apart * apart).sum(axis=1)]


def fit_whitening(usable: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all of ``usable`` (``x``: whole numbers); None without vectors. Components without variance are left out."""
    n, sums = entry_sums(usable)
    if not n:
        return None
    usable = usable.where(F.size("x") == len(sums))
    scatter = centred_scatter(usable, n, sums)
    rotated = orthogonal_columns(pivoted_cholesky(scatter))
    norms = np.linalg.norm(rotated, axis=0)
    order = np.argsort(-norms, kind="stable")[: min(components, int((norms > 0).sum()))]
    eigenvalues = norms[order] ** 2 / n
    trace = scatter.trace() / n
    return Whitening(n, sums, eigenvalues, rotated[:, order] / norms[order], eigenvalues / trace if trace else eigenvalues)


def identity_error(usable: DataFrame, model: Whitening) -> float:
    """Largest entry of the covariance of all whitened vectors, less the identity."""
    d, size = len(model.sums), len(model.eigenvalues)

    def products(batches):
        total = np.zeros((size + 1, size))
        for batch in batches:
            white = model.whiten(matrix(batch.column(0), d))
            total[:size] += white.T @ white
            total[size] += white.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["k", "s"])

    sums = usable.select("x").mapInArrow(products, "k long, s double").groupBy("k").agg(F.sum("s").alias("s")).collect()
    total = np.zeros((size + 1) * size)
    for row in sums:  # one for each pair of components
        total[row["k"]] = row["s"]
    total = total.reshape(size + 1, size) / model.n
    return float(np.abs(total[:size] - np.outer(total[size], total[size]) - np.eye(size)).max(initial=0.0))


def whiten_vectors(
    vectors: DataFrame, components: int = COMPONENTS, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Whitened vectors, a row for each vector and component from 1.

    Columns: ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    Vectors that are null or hold null or non-finite entries are left out, of the
    fit too, and so are those of another length than most; repeated ones count
    each time. Where vectors span fewer dimensions there are fewer components,
    and no rows if all are equal.
    """
    usable = usable_vectors(vectors, vec_id, embedding)
    model = fit_whitening(usable, components)
    names = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = StructType([usable.schema["vec_id"]])
    for name, kind in zip(names, [IntegerType(), LongType(), LongType(), DoubleType(), DoubleType(), DoubleType()], strict=True):
        schema = schema.add(name, kind)
    if model is None or not len(model.eigenvalues):
        return vectors.sparkSession.createDataFrame([], schema)
    d, size = len(model.sums), len(model.eigenvalues)
    usable = usable.where(F.size("x") == d)
    error = identity_error(usable, model)

    def rows(batches):
        for batch in batches:
            x = matrix(batch.column("x"), d)
            each = np.repeat(np.arange(len(x)), size)
            columns = [
                np.tile(np.arange(1, size + 1, dtype=np.int32), len(x)),
                np.full(len(each), model.n),
                pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                model.whiten(x).ravel(),
                np.tile(model.explained, len(x)),
                np.full(len(each), error),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(each)), *map(pa.array, columns)], ["vec_id", *names])

    return usable.mapInArrow(rows, schema)


def table_whitening(spark: SparkSession, source: str) -> DataFrame:
    """Whitened vectors of the ``embeddings`` table in the folder ``source``."""
    return whiten_vectors(spark.read.parquet(f"{source.rstrip('/')}/embeddings.parquet"))
