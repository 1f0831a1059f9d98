"""Whiten embeddings: independent components of equal variance, to double precision.

Vectors are taken as whole numbers (fixed point), so that their sums do not depend on how rows
are split. Spark adds up the covariance; its eigenvectors are first found in single precision,
then corrected by the matrix-multiplication iterations of Ogita and Aishima in extended
precision. Eigenvalues too close to be told apart yet are solved again within their own
subspace, after a shift that leaves only their differences."""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import stage

#: Fixed point: steps for each unit, and what is added to keep numbers positive.
STEPS, SHIFT = 64, 1_000_000
#: Entries of this size or more count as not finite.
LIMIT = 2.0 ** 34
COMPONENTS = 32


def fixed_point(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and ``x``, the vector in whole steps. Rows are left out if the vector is null or empty,
    holds a null, NaN, infinite or huge entry, or differs from the most frequent length."""
    v = F.col(vector)
    # abs(NaN) is greater than any limit
    good = rows.where((F.size(v) > 0) & F.forall(v, lambda c: F.coalesce(F.abs(c) < LIMIT, F.lit(False))))
    lengths = good.groupBy(F.size(v).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(v) == (lengths["length"] if lengths else 0)).select(
        key, F.transform(v, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT).alias("x"))


def refine(a: np.ndarray, x: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors (columns) of the symmetric ``a`` in its own precision,
    from approximate eigenvectors ``x``."""
    x, unit = x.astype(a.dtype), np.eye(len(a), dtype=a.dtype)
    noise = 8 * len(a) * np.finfo(a.dtype).eps
    for _ in range(steps):
        r, s = unit - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2  # rounding must not differ between a pair's two entries
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-values, kind="stable")
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        size = np.abs(values).max()
        error = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + size * np.linalg.norm(r.astype(float)))
        if error <= noise * size:
            break
        # runs of eigenvalues that the present error does not separate
        group = np.concatenate([[0], np.cumsum(-np.diff(values) > error)])
        together = group[:, None] == group
        gaps = np.where(together, 1, values - values[:, None])
        x = x + x @ np.where(together, r / 2, (s + values * r) / gaps)
        for g in np.flatnonzero(np.bincount(group) > 1):
            own = np.flatnonzero(group == g)
            basis = x[:, own]
            # without the common part, only the differences within the run are left
            inner = basis.T @ ((a - values[own].mean() * unit) @ basis)
            most = np.abs(inner).max()
            if most > noise * size:
                x[:, own] = basis @ np.linalg.eigh((-(inner + inner.T) / (2 * most)).astype(float))[1].astype(a.dtype)
    return values, x @ (3 * unit - x.T @ x) / 2


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a covariance, as doubles. The largest entry
    of each vector is positive."""
    scale = np.abs(a).max() or 1
    values, x = refine(a / scale, np.linalg.eigh((a / scale).astype(np.float32))[1])
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(len(x))])
    return (values * scale).astype(float), x.astype(float)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def summed_products(vectors: DataFrame, form) -> np.ndarray:
    """The sum of z'z over all rows, where ``form`` makes a batch of vectors z from one of x. Each task
    passes on one matrix; its rows are added up by number in other tasks."""
    def multiply(batches):
        total = 0
        for batch in batches:
            z = form(_matrix(batch))
            total = total + z.T @ z
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(len(total)), "sums": list(total)})

    def add(batches):
        totals = {}
        for batch in batches:
            for i, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[i] = totals.get(i, 0) + sums.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                         names=["i", "sums"])

    kind = "i long, sums array<double>"
    rows = vectors.select("x").mapInArrow(multiply, kind).repartition("i").mapInArrow(add, kind).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["i"])])


@dataclass
class Whitening:
    """What was learned from ``n`` vectors: exact sums, and the components with a variance above zero."""

    n: int
    sums: np.ndarray
    centre: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.centre) - (self.sums - self.n * self.centre) / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sums of (n x - sums) squared; null where they exceed a long."""
        off = self.n * (x - self.centre) - (self.sums - self.n * self.centre)
        size = (np.square(self.n * self.centred(x))).sum(axis=1)
        return pa.array(np.square(off).sum(axis=1), mask=size > 9.2e18)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all rows of ``vectors`` (``x``, whole numbers, of one length). None without rows.

    The driver gets one number for each pair of dimensions. Dimensions that never vary, or that
    follow from others, give fewer components than asked for."""
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col"), F.count("*")).sort("pos").collect()
    if not sums:
        return None
    n, total = sums[0][2], np.array([r[1] for r in sums])
    centre = np.array([(2 * r[1] + n) // (2 * n) for r in sums])
    # the mean is taken off to the nearest whole number first, which keeps the products exact
    products = summed_products(vectors, lambda x: (x - centre).astype(float)).astype(np.longdouble)
    rest = (total - n * centre).astype(np.longdouble)
    covariance = (products - np.outer(rest, rest) / n) / n
    values, x = eigenvectors(covariance)
    real = np.flatnonzero(values[:components] > max(values[0], 0) * len(values) * 2.0 ** -50)
    model = Whitening(n, total, centre, values[real], x[:, real], values[real] / max(float(np.trace(covariance)), 1e-300))
    if len(real):
        model.identity_error = float(np.abs(summed_products(vectors, model.whiten) / n - np.eye(len(real))).max())
    return model


def whiten_vectors(vectors: DataFrame, key: str, components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component (from 1, by falling variance): ``key``, component, n,
    ``deviation``, ``whitened``, ``explained`` (its share of all variance) and ``identity_error``, the
    largest difference between the covariance of the results and the identity."""
    spark = vectors.sparkSession
    vectors = stage(vectors, "vectors")
    model = spark.sparkContext.broadcast(fit_whitening(vectors, components))

    def run(batches):
        m = model.value
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                rows = batch.slice(i, 1000)
                x, c = _matrix(rows), len(m.variances)
                again = pa.array(np.repeat(np.arange(len(x)), c))
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(again), pa.array(np.tile(np.arange(1, c + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * c, m.n)), m.deviations(x).take(again), pa.array(m.whiten(x).ravel()),
                    pa.array(np.tile(m.explained, len(x))), pa.array(np.full(len(x) * c, m.identity_error))],
                    names=[key, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(key, "x").mapInArrow(run, f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, "
                                                    "n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable embedding."""
    rows = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return whiten_vectors(fixed_point(rows, "vec_id", "embedding"), "vec_id")
