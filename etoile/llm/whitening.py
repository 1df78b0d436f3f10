"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Two passes over all vectors give exact sums and the covariance, a small matrix.  Its
eigenvectors are found by spectral divide and conquer: the polar factor of the matrix
less a shift has the eigenvalues 1 and -1, so it yields projectors onto the
eigenvectors above and below the shift.  Each half is split again until single
directions are left.  Dynamically weighted Halley iterations (QDWH) give the polar
factor with QR decompositions alone.  Tasks receive the components in a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Entries become whole numbers: this many steps to one, from this offset.
SCALE, OFFSET = 1024, 100_000
#: Rows handed to Python at a time.
BATCH_ROWS = 4096


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a regular symmetric matrix, by QDWH iterations."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    # A lower bound of the singular values; the weights follow from it.
    low = min(1.0, 1 / np.linalg.norm(np.linalg.inv(x)))
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c) * x, np.eye(size))))
        step = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        step = (step + step.T) / 2
        change = np.linalg.norm(step - x)
        x, low = step, min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        if change < 1e-15 * size or (1 - low < 1e-15 and change < 1e-8):
            return x
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the spaces of the larger and of the smaller eigenvalues; None if all are equal."""
    size = len(matrix)
    mean = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4e-16 * size * max(abs(mean), spread):
        return None
    best = None
    # An eigenvalue right at the shift belongs to neither side, so other shifts follow.
    for shift in (0.0, 0.1, -0.1, 0.23, -0.23, 0.37, -0.37):
        shifted = matrix - (mean + shift * spread) * np.eye(size)
        if np.linalg.cond(shifted) > 1e12:
            continue
        projector = (np.eye(size) + polar_factor(shifted)) / 2
        upper = round(np.trace(projector))
        if not 0 < upper < size:
            continue
        # The projector's range, from its products with any vectors, made orthogonal twice.
        any_ones = np.random.default_rng(size).standard_normal((size, size))
        basis, _ = np.linalg.qr(np.hstack((projector @ any_ones[:, :upper], any_ones[:, upper:] - projector @ any_ones[:, upper:])))
        left = np.linalg.norm(basis[:, :upper].T @ matrix @ basis[:, upper:])
        if best is None or left < best[0]:
            best = left, basis[:, :upper], basis[:, upper:]
        if left <= 1e-14 * size * np.linalg.norm(matrix):
            break
    return None if best is None else best[1:]


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns."""

    def solve(part: np.ndarray, wanted: int) -> np.ndarray:
        halves = _split(part) if len(part) > 1 else None
        if halves is None:
            return np.eye(len(part))[:, :wanted]
        found = []
        for basis in halves:
            if wanted > 0:
                inner = basis.T @ part @ basis
                found.append(basis @ solve((inner + inner.T) / 2, min(wanted, basis.shape[1])))
                wanted -= found[-1].shape[1]
        return np.hstack(found)

    vectors = solve(matrix, min(count, len(matrix)))
    vectors, signs = np.linalg.qr(vectors)
    vectors = vectors * np.where(np.diag(signs) < 0, -1, 1)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def whole_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``: each vector without NULL or non-finite entries, in whole steps."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    # Spark may compute entries before it filters rows, so each is tested by itself as well.
    whole = F.transform(column, lambda c: F.when(finite(c), F.floor(c.cast("double") * SCALE) + OFFSET))
    return rows.filter(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, finite)).select("vec_id", whole.alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


class Whitening(NamedTuple):
    """What tasks need: sums and number of all vectors, and the components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``x`` less its whole mean, exact, and less its mean."""
        near = x - self.sums // self.n
        return near, near - (self.sums % self.n) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each vector's components; 0 in directions without any variance."""
        regular = self.values > 1e-14 * self.variance
        return self.centred(x)[1] @ (self.vectors * np.where(regular, 1 / np.sqrt(np.where(regular, self.values, 1)), 0))

    def deviations(self, x: np.ndarray) -> list[int]:
        """The exact sum of ``(n * x - sums)**2`` of each vector, of any size."""
        near, rest = self.centred(x)[0], self.sums % self.n
        largest = int(np.abs(near).max(initial=0))
        if largest * max(largest, self.n) * len(rest) >= 1 << 62:  # products need more than 64 bits
            near, rest = near.astype(object), rest.astype(object)
        squares, products = (near * near).sum(axis=1).tolist(), (near @ rest).tolist()
        last = sum(r * r for r in rest.tolist())
        return [self.n * (self.n * s - 2 * p) + last for s, p in zip(squares, products, strict=True)]


def _products(vectors: DataFrame, transform) -> np.ndarray:
    """The sum over all vectors of the products of every two entries of ``transform(x)``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = transform(_matrix(batch.column("x")))
                total = part.T @ part + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "product"])

    # Each task sends one small matrix.
    summed = vectors.select("x").mapInArrow(add, "place bigint, product double").groupBy("place").agg(F.sum("product").alias("product"))
    found = summed.toArrow().sort_by("place")["product"].to_numpy()
    return found.reshape(round(len(found) ** 0.5), -1)


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading components of ``vectors`` (``x``, all of one length); None if there are none."""
    entries = vectors.select(F.posexplode("x").alias("place", "entry")).groupBy("place")
    sums = entries.agg(F.sum("entry").alias("sum"), F.count("entry").alias("n")).orderBy("place").collect()
    if not sums:
        return None
    if len({r.n for r in sums}) > 1:
        raise ValueError("vectors have different lengths")
    start = Whitening(sums[0].n, np.array([r.sum for r in sums], np.int64), np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    covariance = _products(vectors, lambda x: start.centred(x)[1]) / start.n
    values, directions = leading_components(covariance, components)
    return start._replace(values=values, vectors=directions, variance=float(np.trace(covariance)))


def whiten(rows: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """The leading whitened components of all embeddings, fitted on all of them.

    Returns a row for each row of ``rows`` (``vec_id`` and ``column``) and component:
    ``vec_id``, ``component`` (from 1), ``n`` (number of vectors), ``deviation``
    (exact sum of ``(n * x - sums)**2``, a decimal), ``whitened``, ``explained``
    (share of all variance) and ``identity_error`` (largest difference between the
    covariance of all whitened vectors and the identity matrix).

    Vectors that are NULL or empty, or hold NULL or non-finite entries take no part.  Repeated rows
    count and are returned as often as they occur; other columns are ignored.
    Vectors of different lengths are an error.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    vectors = whole_vectors(rows, column)
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(vectors, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error = float(np.abs(_products(vectors, model.whitened) / model.n - np.eye(len(model.values))).max())
    shares = model.values / model.variance if model.variance > 0 else np.zeros(len(model.values))
    known = spark.sparkContext.broadcast(model)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, count = known.value, len(shares)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("x"))
                each = pa.array(np.repeat(np.arange(len(x)), count))
                size = len(each)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id").take(each),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                        pa.array(np.full(size, model.n)),
                        pa.array(list(map(str, model.deviations(x)))).take(each),
                        pa.array(model.whitened(x).ravel()),
                        pa.array(np.tile(shares, len(x))),
                        pa.array(np.full(size, error)),
                    ],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    whole: Column = F.col("deviation").cast("decimal(38,0)").alias("deviation")
    found = vectors.mapInArrow(project, schema.replace("decimal(38,0)", "string"))
    return found.select(*(whole if c == "deviation" else c for c in found.columns))
