"""Whitening embeddings: uncorrelated components with unit variance, strongest first.

Spark adds up the scatter of all distinct vectors around their mean. A pivoted Cholesky
factorisation turns this small matrix V into a triangular factor with V = L Lᵀ, and one-sided
Jacobi rotations make the columns of L orthogonal. Their squared lengths are then V's
eigenvalues, and the columns in unit length its eigenvectors. As V is never multiplied by itself,
weak components come out as precisely as strong ones.

Vectors are first put on a grid of whole numbers, so counts, sums and differences are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.frames import settled

#: Steps of the grid for each unit, and what is added to every grid value.
STEPS, SHIFT = 64, 1_000_000
#: Larger grid values than this can't be summed exactly; no embedding comes near it.
LARGEST = float(1 << 40)
#: Components with a smaller share of the variance than this are rounding noise.
LEAST_SHARE = 1e-13
COLUMNS = (
    "vec_id long, component int, n long, deviation decimal(38,0), "
    "whitened double, explained double, identity_error double"
)


def cholesky(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == matrix`` (positive semidefinite), a column for each pivot above rounding noise.

    The largest remaining diagonal entry is the next pivot. Rows stay in their order, so ``L`` is
    triangular only up to their permutation.
    """
    rest, factor = matrix.copy(), []
    noise = LEAST_SHARE * max(np.trace(matrix), 0.0)
    for _ in range(len(matrix)):
        pivot = int(np.diagonal(rest).argmax())
        if rest[pivot, pivot] <= noise:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        factor.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(factor).T.reshape(len(matrix), len(factor))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times the rotations that make its columns orthogonal, longest first."""
    columns = factor.T.copy()
    for _ in range(60):
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) > 1e-15 * np.sqrt(aa * bb):
                    turned = True
                    zeta = (bb - aa) / (2 * ab)
                    tangent = (1.0 if zeta >= 0 else -1.0) / (abs(zeta) + np.hypot(1.0, zeta))
                    cosine = 1 / np.hypot(1.0, tangent)
                    columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not turned:
            break
    return columns[np.argsort(-(columns**2).sum(axis=1), kind="stable")].T


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``grid``, the whole numbers of each usable vector, without ``SHIFT``.

    Vectors that are null or empty, or hold null, non-finite or enormous entries, are left out.
    """
    values = F.transform("embedding", lambda c: c.cast("double") * STEPS)
    usable = F.forall("values", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    return rows.where(usable & (F.size("values") > 0)).select("vec_id", F.transform("values", lambda c: F.floor(c)).alias("grid"))


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch.column("grid").flatten().to_numpy().reshape(-1, width)


def _centred(grid: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n`` times each row minus the ``sums``, exactly, as Python numbers where 64 bits are too few."""
    largest = n * max(int(np.abs(grid).max(initial=0)), 1) + max(map(abs, sums))
    kind = np.int64 if largest < 1 << 62 else object
    return grid.astype(kind) * n - np.array(sums, dtype=kind)


def _total(rows: DataFrame, entries, size: int) -> np.ndarray:
    """Adds up ``entries(batch)``, ``size`` numbers, over all batches of ``rows``: first in tasks, then by place."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += entries(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    found = rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size)
    for row in found.collect():  # as many rows as the matrix has entries, however large the table is
        total[row.place] = row.value
    return total


def _whitened(rows: DataFrame, width: int, components: int) -> DataFrame:
    """The whitened components of ``rows``, grid vectors of ``width`` entries."""
    kinds = settled(rows.select("grid").distinct())
    sums = kinds.agg(F.count("*"), *[F.sum(F.get("grid", F.lit(at))) for at in range(width)]).first()
    n, sums = sums[0], list(sums[1:])

    def scatter(batch: pa.RecordBatch) -> np.ndarray:
        centred = _centred(_matrix(batch, width), n, sums).astype(float) / n
        return (centred.T @ centred).ravel()

    covariance = _total(kinds, scatter, width * width).reshape(width, width) / n
    columns = orthogonal_columns(cholesky(covariance))[:, :components]
    values = (columns**2).sum(axis=0)
    explained = values / max(np.trace(covariance), np.finfo(float).tiny)
    scale = columns / values  # a unit vector over the root of its eigenvalue
    many = len(values)

    def covariances(batch: pa.RecordBatch) -> np.ndarray:
        white = _centred(_matrix(batch, width), n, sums).astype(float) / n @ scale
        return (white.T @ white).ravel()

    error = np.abs(_total(kinds, covariances, many * many).reshape(many, many) / n - np.eye(many)).max() if many else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = _centred(_matrix(batch, width), n, sums)
            wide = centred.astype(object) if width * int(np.abs(centred).max(initial=0)) ** 2 >= 1 << 63 else centred
            deviation = pa.array((wide * wide).sum(axis=1).tolist(), pa.decimal128(38, 0))
            places = pa.array(np.repeat(np.arange(batch.num_rows), many))
            columns = {
                "vec_id": batch.column("vec_id").take(places),
                "component": pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), batch.num_rows)),
                "n": pa.array(np.full(len(places), n)),
                "deviation": deviation.take(places),
                "whitened": pa.array((centred.astype(float) / n @ scale).ravel()),
                "explained": pa.array(np.tile(explained, batch.num_rows)),
                "identity_error": pa.array(np.full(len(places), error)),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(project, COLUMNS)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row for each usable row of ``vectors`` and component, up to ``components`` of them.

    Each entry is put on a grid of ``STEPS`` to the unit. The covariance is that of all distinct grid vectors.
    Columns: ``vec_id``; ``component``, from 1 by falling variance; ``n``, the distinct vectors; ``deviation``, the
    squared distance of ``n`` times the vector from their sum; ``whitened``, the value of the component;
    ``explained``, its share of the variance; and ``identity_error``, the largest difference between the covariances
    of the whitened components, measured on the distinct vectors, and the identity.

    Vectors that are null or empty, or hold null or non-finite entries, have no rows. Components without
    variance have none either, so a table of equal vectors and an empty table give no rows. Vectors of each length
    are whitened apart. Repeated rows all get their values, and other columns are ignored.
    """
    rows = grid_vectors(vectors)
    widths = sorted(r[0] for r in rows.select(F.size("grid")).distinct().collect())
    parts = [_whitened(rows.where(F.size("grid") == width), width, components) for width in widths]
    if not parts:
        return vectors.sparkSession.createDataFrame([], COLUMNS)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
