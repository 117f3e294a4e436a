"""Whitening of embeddings: uncorrelated components of unit variance, the most telling ones first.

Components come from spectral divide and conquer. The polar factor of the covariance, shifted to between its smallest and
largest eigenvalue, is 1 on one half of the space and -1 on the other, so it gives projectors onto both halves. Each half
is split in the same way until single components are left. Polar factors come from the dynamically weighted Halley
iteration (Nakatsukasa and Higham, 2013), which needs QR decompositions only. The covariance is as large as the vectors
are wide; the components, no larger, then go to all tasks.

Entries are counted in whole steps, so sums are exact and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.llm.vectors import common_width, matrix
from tessera.sources.tables import read_table

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric, regular matrix: the same eigenvectors, with eigenvalues 1 and -1."""
    x, least = a / np.linalg.norm(a), EPS
    for _ in range(12):
        s = least * least
        d = np.cbrt(4 * (1 - s) / s**2)
        f = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - s) / (s * np.sqrt(1 + d))) / 2
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(h) * x, np.eye(len(x))]))
        x, before = g / h * x + (f - g / h) / np.sqrt(h) * q[:len(x)] @ q[len(x):].T, x
        least = min(least * (f + g * s) / (1 + h * s), 1.0)
        if np.linalg.norm(x - before) < 1e-10:
            break
    return (x + x.T) / 2


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of ``a``, which has at least two different eigenvalues."""
    size, mean, unit = len(a), np.trace(a) / len(a), np.eye(len(a))
    # Eigenvalues lie on both sides of the mean, at least this far away.
    reach = np.linalg.norm(a - mean * unit) / size
    best = None
    for at in (0, 0.3, -0.3, 0.6, -0.6, 0.9, -0.9):  # in case a shift is itself an eigenvalue
        upper = (polar_factor(a - (mean + at * reach) * unit) + unit) / 2
        error, rank = np.linalg.norm(upper @ upper - upper), round(np.trace(upper))
        if 0 < rank < size and (best is None or error < best[0]):
            best = error, rank, upper
            if error < 1e-12 * size:
                break
    _, rank, upper = best
    start, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))
    bases = []
    for projector, basis in ((upper, start[:, :rank]), (unit - upper, start[:, rank:])):
        for _ in range(3):
            basis, _ = np.linalg.qr(projector @ basis)
        bases.append(basis)
    return bases[0], bases[1]


def components_of(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns."""
    smallest = EPS * np.linalg.norm(covariance)
    found, parts = [], [np.eye(len(covariance))]
    while parts:
        basis = parts.pop()
        inner = basis.T @ covariance @ basis
        inner = (inner + inner.T) / 2
        if np.linalg.norm(inner - np.trace(inner) / len(inner) * np.eye(len(inner))) <= smallest * len(inner):
            found.append((np.diag(inner), basis))
        else:
            parts += [basis @ half for half in _halves(inner)]
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([b for _, b in found])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening. Component i has the variance ``variances[i]`` of ``total``; entries are in steps."""

    n: int
    sums: np.ndarray
    steps: int
    offset: int
    directions: np.ndarray
    variances: np.ndarray
    total: float

    def counted(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return counted(vectors, len(self.sums), self.steps, self.offset)

    def centred(self, entries: np.ndarray) -> np.ndarray:
        """Entries less their mean; whole steps are taken off first, so nothing is lost for large means."""
        return (entries - self.sums // self.n) - (self.sums % self.n) / self.n

    def deviations(self, entries: np.ndarray) -> pa.Array:
        """Per row the sum of (n x - sum)^2 in whole numbers, null where it exceeds 64 bits."""
        near = entries - self.sums // self.n
        fits = ((self.n * near.astype(float) - self.sums % self.n) ** 2).sum(axis=1) < 2.0**62
        parts = self.n * np.where(fits[:, None], near, 0) - self.sums % self.n * fits[:, None]
        return pa.array((parts ** 2).sum(axis=1), mask=~fits)


def counted(vectors: pa.Array, width: int, steps: int, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, entries): usable vectors, with every entry as floor(steps x entry) + offset."""
    places, values = matrix(vectors, width)
    values = np.floor(values * steps)
    fits = (np.abs(values) < 2.0**52).all(axis=1)
    return places[fits], values[fits].astype(np.int64) + offset


def _summed(vectors: DataFrame, column: str, part: Callable[[pa.Array], np.ndarray], shape: tuple[int, int], kind: str) -> np.ndarray:
    """The sum over all rows of a matrix that ``part`` makes of each batch. One matrix a task is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(batch[column]) for batch in batches)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(range(shape[0])), pa.array(list(total))], names=["i", "values"])

    cells = (vectors.select(column).mapInArrow(run, f"i long, values array<{kind}>")
             .select("i", F.posexplode("values").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value"))).toArrow()
    whole = np.zeros(shape, np.int64 if kind == "long" else float)
    whole[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["value"].to_numpy()
    return whole


def fit_whitening(vectors: DataFrame, column: str = "embedding", most: int = 32, steps: int = 64, offset: int = 0) -> Whitening:
    """The ``most`` components with the greatest variance, learned from all usable vectors.

    Vectors that are null, hold null, non-finite or immense entries (2^52 steps), or differ in length from most take no part.
    Components without variance are left out, so equal vectors, or none, have no components. ``vectors`` is read three times.
    """
    width = common_width(vectors, column)

    def count(batch: pa.Array) -> np.ndarray:
        _, entries = counted(batch, width, steps, offset)
        return np.append(entries.sum(axis=0), len(entries))[None, :]

    sums = _summed(vectors, column, count, (1, width + 1), "long")[0]
    n, sums = int(sums[-1]), sums[:-1]
    if n == 0:
        return Whitening(1, sums, steps, offset, np.empty((width, 0)), np.empty(0), 0.0)
    mean = Whitening(n, sums, steps, offset, np.empty((width, 0)), np.empty(0), 0.0)

    def products(batch: pa.Array) -> np.ndarray:
        centred = mean.centred(mean.counted(batch)[1])
        return centred.T @ centred

    covariance = _summed(vectors, column, products, (width, width), "double") / n
    values, directions = components_of(covariance)
    kept = np.flatnonzero(values > width * EPS * max(values[0], 0))[:most]
    return Whitening(n, sums, steps, offset, directions[:, kept], values[kept], float(np.trace(covariance)))


def whitened(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """(item, deviation, whitened): every usable row of ``vectors``, as a struct, with its whitened components.

    ``deviation`` is the sum over dimensions of (n x - sum of x)^2 in whole numbers. Repeated rows are kept.
    """
    turn = fitted.directions / np.sqrt(fitted.variances)
    items = vectors.select(F.struct(*[vectors[c] for c in vectors.columns]).alias("item"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, entries = fitted.counted(batch["item"].field(column))
            values = fitted.centred(entries) @ turn
            bounds = pa.array(np.arange(len(values) + 1, dtype=np.int32) * turn.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(places)), fitted.deviations(entries),
                 pa.ListArray.from_arrays(bounds, pa.array(values.ravel()))], names=["item", "deviation", "whitened"])

    return items.mapInArrow(run, items.select("item").schema.add("deviation", "long").add("whitened", ArrayType(DoubleType())))


def identity_error(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest absolute difference."""
    turn = fitted.directions / np.sqrt(fitted.variances)
    size = turn.shape[1]
    if not size:
        return 0.0

    def products(batch: pa.Array) -> np.ndarray:
        values = fitted.centred(fitted.counted(batch)[1]) @ turn
        return np.vstack([values.T @ values, values.sum(axis=0)])

    sums = _summed(vectors, column, products, (size + 1, size), "double") / fitted.n
    return float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(size)).max())


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding, with each component's share of the variance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(vectors, steps=64, offset=1_000_000)
    error = identity_error(vectors, fitted)
    shares = F.array(*[F.lit(float(v) / fitted.total) for v in fitted.variances]).cast("array<double>")
    return (whitened(vectors, fitted).select("item.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error")))
