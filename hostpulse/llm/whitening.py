"""Whitening of embeddings: their leading principal components, with variance 1.

The covariance matrix is never formed. All that the solver asks for is its product
with a few vectors at a time, which is one pass over the data: each task centres
its own vectors and sends back one partial product.

Jacobi-Davidson finds the components. Rayleigh-Ritz takes the best approximations
within a growing subspace. For each one that isn't exact yet, a few steps of
MINRES solve the correction equation, projected away from the components found so
far, and the corrections widen the subspace. Those whose residual has reached
double precision are locked: they stay, and nothing more is spent on them.

Defined results: no vectors give no rows. Repeated rows count each time. Components
without variance, as with fewer vectors than components, are left out."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.vectors import matrix, staged_vectors

#: Steps of MINRES for each correction, and vectors carried beside the wanted ones.
INNER_STEPS, EXTRA = 5, 2
EPSILON = np.finfo(float).eps
Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right`` for all columns at once, by
    Lanczos vectors and plane rotations."""
    solution, before, direction, older = np.zeros((4, *right.shape))
    left_over = length = np.linalg.norm(right, axis=0)
    current = right / np.maximum(length, 1e-300)
    cosine, old_cosine = np.ones((2, right.shape[1]))
    sine, old_sine, length = np.zeros((3, right.shape[1]))
    for _ in range(steps):
        image = product(current)
        along = (current * image).sum(0)
        image = image - along * current - length * before
        next_length = np.linalg.norm(image, axis=0)
        bend = cosine * along - old_cosine * sine * length
        size = np.maximum(np.hypot(bend, next_length), 1e-300)
        new = (current - old_sine * length * older - (sine * along + old_cosine * cosine * length) * direction) / size
        older, direction = direction, new
        old_cosine, cosine, old_sine, sine = cosine, bend / size, sine, next_length / size
        solution = solution + cosine * left_over * direction
        left_over = -sine * left_over
        before, current, length = current, image / np.maximum(next_length, 1e-300), next_length
    return solution


def _widened(basis: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``new`` that ``basis`` lacks."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        left, sizes, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, sizes > 1e-10]
    return new[:, : basis.shape[0] - basis.shape[1]]


def leading_components(product: Product, size: int, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors (as columns) of the
    symmetric matrix of ``size`` rows that ``product`` multiplies with."""
    wanted = min(wanted, size)
    width = min(size, wanted + EXTRA)
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, width)))[0]
    image, worst = product(basis), np.inf
    while True:
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1][:width], turn[:, ::-1][:, :width]
        found, found_image = basis @ turn, image @ turn
        residual = found_image - found * values
        lengths = np.linalg.norm(residual, axis=0)[:wanted]
        exact = size * EPSILON * max(values[0], 0)
        settled = lengths.max() > worst / 2 and lengths.max() <= 100 * exact  # rounding allows no less
        if lengths.max() <= exact or settled or basis.shape[1] == size:
            return values[:wanted], found[:, :wanted]
        worst = lengths.max()
        if basis.shape[1] + width > 8 * width:
            basis, image = found, found_image
        open_ = np.flatnonzero(lengths > exact)
        known = found[:, :wanted]
        aside = lambda x: x - known @ (known.T @ x)
        correction = minres(lambda x: aside(product(aside(x)) - values[open_] * aside(x)), -aside(residual[:, open_]), INNER_STEPS)
        new = _widened(basis, correction)
        if not new.shape[1]:
            return values[:wanted], found[:, :wanted]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])


@dataclass
class _Mean:
    """A mean, split into whole numbers and a rest, so that nothing is lost where
    it is much larger than the differences from it."""

    whole: np.ndarray
    rest: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.whole) - self.rest


class _Centred:
    """Passes over staged vectors, relative to their mean."""

    def __init__(self, vectors: DataFrame, size: int, width: int) -> None:
        self._vectors, self._size, self._width = vectors, size, width
        self.n = vectors.count()

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum((matrix(batch["vector"], size).sum(0) for batch in batches), np.zeros(size, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "total"])

        sums = vectors.select("vector").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        self.sums = np.array([r.total for r in sums.orderBy("place").collect()], np.int64)
        self.mean = _Mean(self.sums // self.n, self.sums % self.n / self.n)

    def product(self, right: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``right``, in one pass."""
        size, width, columns, centred = self._size, self._width, right.shape[1], self.mean.centred
        names = [f"c{i}" for i in range(width)]
        padded = np.zeros((size, width))
        padded[:, :columns] = right

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((size, width))
            for batch in batches:
                rows = centred(matrix(batch["vector"], size))
                total += rows.T @ (rows @ padded)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, total.T.copy())], ["place", *names])

        parts = self._vectors.select("vector").mapInArrow(multiply, "place long, " + ", ".join(f"{c} double" for c in names))
        found = parts.groupBy("place").agg(*(F.sum(c).alias(c) for c in names)).toPandas().sort_values("place")
        return found[names].to_numpy()[:, :columns] / self.n

    def variance(self) -> float:
        """The sum of the variances of all components."""
        size, centred = self._size, self.mean.centred

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(float((centred(matrix(batch["vector"], size)) ** 2).sum()) for batch in batches)
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.float64())], ["total"])

        return self._vectors.select("vector").mapInArrow(add, "total double").agg(F.sum("total")).first()[0] / self.n


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Every vector's coordinates along the leading principal components, scaled
    to variance 1.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; nulls are
    left out. One row per vector and ``component`` (from 1, by falling variance):
    ``n``, the number of vectors; ``deviation``, the exact squared distance between
    ``n`` times the vector and the sum of all, null where a long can't hold it;
    ``whitened``, the coordinate; ``explained``, the component's share of all
    variance; ``identity_error``, how far the covariance of all coordinates is from
    the identity matrix at most."""
    vectors, size = staged_vectors(vectors.select(F.col("vec_id").cast("long"), "vector"))
    if not size:
        return vectors.sparkSession.createDataFrame([], RESULT)
    data = _Centred(vectors, size, min(size, components + EXTRA))
    values, found = leading_components(data.product, size, components)
    varied = values > size * EPSILON * max(values[0], 0)
    scaled = found[:, varied] / np.sqrt(values[varied])
    m, explained, error = scaled.shape[1], [], 0.0
    if m:
        explained = values[varied] / data.variance()
        error = float(np.abs(scaled.T @ data.product(scaled) - np.eye(m)).max())
    n, sums, centred = data.n, data.sums, data.mean.centred

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = matrix(batch["vector"], size)
            rows = centred(whole)
            fits = (rows**2).sum(1) * float(n) ** 2 < 2.0**63
            exact = np.where(fits, ((n * whole - sums) ** 2).sum(1), 0)
            k = len(whole)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["vec_id"].take(pa.array(np.repeat(np.arange(k), m))), pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), k)),
                    pa.array(np.full(k * m, n)), pa.array(np.repeat(exact, m), mask=np.repeat(~fits, m)),
                    pa.array((rows @ scaled).ravel()), pa.array(np.tile(explained, k)), pa.array(np.full(k * m, error)),
                ],
                [field.split()[0] for field in RESULT.split(", ")],
            )

    return vectors.mapInArrow(project, RESULT)
