"""Whitening of embedding vectors: the leading principal directions, scaled to unit variance.

Components are scaled to whole numbers first, so counts and sums are exact and
copies of a vector can be left out of the fit. Every task reduces its centred rows
to a triangular matrix (QR), the triangles of many tasks are reduced again, and only
one, as wide as the vectors, reaches the driver. There, Householder reflections make
it bidiagonal, quotient-difference steps find its singular values, and a twisted
factorisation gives the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.session import cut_lineage

EPS = np.finfo(float).eps


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right rotation ``v`` with ``r = u @ b @ v.T`` for some rotation ``u``."""
    b, size = r.astype(float).copy(), r.shape[1]
    v = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        u = x.copy()
        u[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(u)
        return u / norm if norm else u

    for k in range(size):
        u = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(u, u @ b[k:, k:])
        if k < size - 1:
            u = reflector(b[k, k + 1:])
            b[k:, k + 1:] -= 2 * np.outer(b[k:, k + 1:] @ u, u)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ u, u)
    return np.diag(b).copy(), np.diag(b, 1).copy(), v


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One differential quotient-difference step; None if ``shift`` exceeds the smallest value."""
    new_q, new_e, pivots = np.empty_like(q), np.empty_like(e), np.empty_like(q)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        pivots[i] = d
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    if d < 0:
        return None
    pivots[-1] = new_q[-1] = d
    return new_q, new_e, pivots


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, falling, to high relative accuracy (dqds)."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if not scale:
        return np.zeros(len(diagonal))
    # A zero on the diagonal would stop the quotients; this value is far below rounding.
    floor = (EPS * 1e-3) ** 2
    blocks = [(np.maximum((diagonal / scale) ** 2, floor), (upper / scale) ** 2, 0.0)]
    found = []
    while blocks:
        q, e, moved = blocks.pop()
        while len(q) > 1:
            cut = np.flatnonzero((e <= EPS * moved) | (e <= EPS ** 2 * q[1:]))
            if len(cut):
                at = cut[-1] + 1
                blocks.append((q[:at], e[:at - 1], moved))
                q, e = q[at:], e[at:]
                continue
            q, e, pivots = _step(q, e, 0.0)
            low, high = 1 / np.sum(1 / np.maximum(pivots, 1e-300)), pivots.min()
            # The smallest value lies between these two. A bold shift is tried first.
            for shift in (high - (high - low) * 0.1, sqrt(low * high), low * (1 - 1e-10)):
                after = _step(q, e, shift)
                if after:
                    q, e, moved = after[0], after[1], moved + shift
                    break
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1] * scale ** 2


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of a bidiagonal matrix for a squared singular value.

    The shifted product is factorised from the top and from the bottom; the two
    meet where the remainder is smallest, and the vector is read off from there.
    """
    size, tiny = len(diagonal), EPS * EPS * max(value, 1e-300)
    d = np.maximum(diagonal ** 2, tiny)
    ratio = upper / np.copysign(np.sqrt(d), diagonal)[:-1]
    safe = lambda x: x if abs(x) > tiny else tiny
    down, top, s = np.empty(size - 1), np.empty(size), -value
    for i in range(size - 1):
        top[i] = s
        down[i] = d[i] * ratio[i] / safe(s + d[i])
        s = down[i] * ratio[i] * s - value
    top[-1] = s
    up, bottom, p = np.empty(size - 1), np.empty(size), d[-1] - value
    bottom[-1] = p
    for i in range(size - 2, -1, -1):
        t = d[i] / safe(d[i] * ratio[i] ** 2 + p)
        up[i] = ratio[i] * t
        p = bottom[i] = p * t - value
    meet = int(np.argmin(np.abs(top + bottom + value)))
    z = np.zeros(size)
    z[meet] = 1
    for i in range(meet - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(meet, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def leading_directions(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r`` and their right singular vectors, as columns.

    Values that vanish beside the largest have no direction of their own and are left out.
    """
    diagonal, upper, rotation = bidiagonal(r)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > values[:1].max(initial=0) * EPS * len(values)]
    product = np.diag(diagonal ** 2 + np.append(0, upper ** 2)) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    vectors = np.zeros((len(diagonal), 0))
    for value in values:
        z = _twisted(diagonal, upper, value)
        # Near-equal values: their vectors are only fixed together, so each is turned away from those before.
        for attempt in range(5):
            other = vectors @ (vectors.T @ z)
            if np.linalg.norm(other) < 1e-12 and (attempt or np.linalg.norm(product @ z - value * z) <= 1e-10 * values[0]):
                break
            z = z - other if np.linalg.norm(z - other) > 1e-3 else np.random.default_rng(attempt).standard_normal(len(z))
            z -= vectors @ (vectors.T @ z)
            z = np.linalg.solve(product - value * (1 + 4 * EPS) * np.eye(len(z)), z / np.linalg.norm(z))
            z /= np.linalg.norm(z)
            z -= vectors @ (vectors.T @ z)
            z /= np.linalg.norm(z)
        vectors = np.column_stack([vectors, z])
    return values, rotation @ vectors


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: how many different vectors it saw, their sums, and the leading directions."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    trace: float

    def project(self, x: np.ndarray) -> np.ndarray:
        centred = x - np.array([s / self.n for s in self.sums])
        return centred @ self.directions / np.sqrt(self.variances)


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column without nulls, all of one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangles(width: int, means: np.ndarray | None = None):
    """Reduces the rows of a task to as many as they are wide, with the same products of columns."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, width))
        for batch in batches:
            if batch.num_rows:
                rows = matrix(batch.column(0)).astype(float)
                r = np.linalg.qr(np.vstack([r, rows - means if means is not None else rows]), mode="r")
        if len(r):
            yield pa.RecordBatch.from_arrays([pa.array(list(r))], names=["r"])
    return reduce


def scaled(vector: Column, scale: int = 256) -> Column:
    """A vector's components as whole numbers, or null if it is null or holds null or non-finite ones."""
    fine = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(fine, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def fit(vectors: DataFrame, count: int = 4) -> Whitening | None:
    """Fit on the only column of ``vectors``, arrays of whole numbers, all of one length; None without rows."""
    name = vectors.columns[0]
    totals = vectors.select(F.posexplode(name)).groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")).orderBy("pos").collect()
    if not totals:
        return None
    n, sums, width = totals[0]["n"], [int(r["s"]) for r in totals], len(totals)
    parts = vectors.mapInArrow(_triangles(width, np.array([s / n for s in sums])), "r array<double>")
    for groups in (ceil(sqrt(vectors.rdd.getNumPartitions())), 1):
        parts = parts.repartition(groups).mapInArrow(_triangles(width), "r array<double>")
    r = np.array([row[0] for row in parts.collect()])
    if len(r) < width:
        r = np.vstack([r, np.zeros((width - len(r), width))])
    values, directions = leading_directions(r, count)
    return Whitening(n, sums, values / n, directions, float(np.sum(r ** 2)) / n)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                w = np.column_stack([model.project(matrix(batch.column(0))), np.ones(batch.num_rows)])
                total = total + w.T @ w
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "v"])

    size = len(model.variances)
    rows = vectors.mapInArrow(products, "at long, v double").groupBy("at").agg(F.sum("v")).orderBy("at").collect()
    total = np.array([r[1] for r in rows]).reshape(size + 1, size + 1) / model.n
    covariance = total[:size, :size] - np.outer(total[size, :size], total[size, :size])
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def _squares(x: np.ndarray, model: Whitening) -> pa.Array:
    """Exact sums of ``(n * x - sums) ** 2`` per row; null beyond 38 digits."""
    largest = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
    if largest ** 2 * x.shape[1] < 1 << 62:
        return pa.array(((model.n * x - np.array(model.sums)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    exact = ((model.n * x.astype(object) - np.array(model.sums, object)) ** 2).sum(axis=1)
    return pa.array([int(v) if v < 10 ** 38 else None for v in exact], pa.decimal128(38, 0))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 4, scale: int = 256) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error`` per row and leading component.

    Rows whose vector is null or holds null or non-finite components are left
    out, and so are vectors of another length than most. The model is fitted on
    every different vector once. ``deviation`` is the squared distance from the
    mean, times ``n`` squared, exactly. There are fewer components than ``count``
    if the vectors vary in fewer directions, and no rows if they are all equal.
    """
    kind = rows.schema[key].dataType.simpleString()
    x = rows.select(rows[key].alias("key"), scaled(rows[vector], scale).alias("x")).where("size(x) > 0")
    lengths = x.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = (f"{key} {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    empty = rows.sparkSession.createDataFrame([], schema)
    if not lengths:
        return empty
    x = x.where(F.size("x") == lengths["length"])
    different = cut_lineage(x.select("x").distinct())
    model = fit(different, count)
    if not len(model.variances):
        return empty
    error, size = identity_error(different, model), len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = matrix(batch.column(1)) if batch.num_rows else np.zeros((0, len(model.sums)), np.int64)
            of, many = np.repeat(np.arange(batch.num_rows), size), batch.num_rows * size
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(of)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(many, model.n)), _squares(values, model).take(pa.array(of)),
                pa.array(model.project(values).ravel()), pa.array(np.tile(model.variances / model.trace, batch.num_rows)),
                pa.array(np.full(many, error))], names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return x.mapInArrow(project, schema)
