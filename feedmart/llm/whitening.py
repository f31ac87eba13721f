"""Whiten vectors: turn them so that their dimensions are uncorrelated and spread alike.

The principal axes come from a QR decomposition of all centred vectors, made
by passes over the table. Each pass adds up the Gram matrix of the rows as
orthogonalised so far; its Cholesky factor orthogonalises them further. The
first pass shifts the matrix a little, so that vectors of nearly dependent
dimensions have a factor too, and two more passes bring the rows to double
precision. The factors multiply to one small triangular matrix, whose singular
value decomposition gives the axes and the spread along them. The covariance
matrix itself, which would square the error, is never decomposed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.config import ship_code
from feedmart.llm.common import map_batches

PASSES = 3
# Axes with less than this share of all variance hold nothing but rounding errors.
LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """`n` vectors with exact `sums` for each dimension, and their axes by falling variance.

    `axes` has a unit vector in each row. Axes along which the vectors don't
    spread are left out, so one vector, or none, has no axes.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """An Arrow array of vectors as a matrix with a vector in each row."""
    sizes = set(vectors.value_lengths().to_pylist())
    if len(sizes) > 1:
        raise ValueError(f"vectors have different lengths: {sorted(sizes)[:5]}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), *sizes)


def summed(vectors: DataFrame, column: str, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of the matrices that `measure` makes of blocks of vectors, or None without vectors.

    A task sends one matrix, whatever it has read, and the rows of all
    matrices are added up apart from each other.
    """
    ship_code()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(matrix(b.column(0))) for b in batches if b.num_rows)
        if not isinstance(total, int):
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "entries": pa.array(list(total))})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total, place = total + matrix(batch.column("entries")).sum(0), batch.column("place").slice(0, 1)
        yield pa.record_batch({"place": place, "entries": pa.array([total])})

    schema = f"place int, entries array<{kind}>"
    rows = map_batches(vectors, [column], run, schema).groupBy("place").applyInArrow(add, schema).collect()
    return np.array([r.entries for r in sorted(rows, key=lambda r: r.place)]) if rows else None


def centred(block: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number vectors less their mean; the difference is exact before the division."""
    return (n * block - sums) / n


def factor(gram: np.ndarray, shift: float) -> np.ndarray:
    """The upper triangular Cholesky factor of a Gram matrix, shifted further while it has none."""
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, len(gram) * np.finfo(float).eps * np.trace(gram))


def fit(vectors: DataFrame, column: str) -> Whitening:
    """The axes of all vectors in `column`, an array of whole numbers without missing entries.

    Repeated vectors count each time. Other columns are ignored. Only sums
    and matrices of the vectors' dimensions reach the driver.
    """
    totals = summed(vectors, column, lambda x: np.vstack([np.full(x.shape[1], len(x)), x.sum(0)]), "long")
    if totals is None:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    n, sums = int(totals[0, 0]), totals[1]
    size, composed = len(sums), np.eye(len(sums))

    def gram(block: np.ndarray) -> np.ndarray:
        rows = np.linalg.solve(composed.T, centred(block, n, sums).T)
        return rows @ rows.T

    for number in range(PASSES):
        found = summed(vectors, column, gram, "double")
        if not np.trace(found):
            return Whitening(n, sums, np.zeros((0, size)), np.zeros(0))
        # A bound on the rounding errors of the whole decomposition keeps the first factor positive.
        rounding = 11 * (n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.trace(found)
        composed = factor(found, 0.0 if number else rounding) @ composed
    _, spread, axes = np.linalg.svd(composed)
    variances = spread**2 / n
    real = variances > LEAST_SHARE * variances.sum()
    return Whitening(n, sums, axes[real], variances[real])


def whitened(vectors: DataFrame, column: str, found: Whitening, components: int | None = None) -> DataFrame:
    """`vectors` with a column `whitened`: each vector's place along the first axes, in standard deviations.

    All columns stay, but for one of that name, which is replaced.
    """
    scales = found.axes[:components].T / np.sqrt(found.variances[:components])
    vectors = vectors.drop("whitened")
    place = vectors.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = centred(matrix(batch.column(place)), found.n, found.sums) @ scales if batch.num_rows else []
            yield pa.record_batch([*batch.columns, pa.array(list(rows), pa.list_(pa.float64()))], [*batch.schema.names, "whitened"])

    return map_batches(vectors, ["*"], run, vectors.withColumn("whitened", F.lit(None).cast("array<double>")).schema)


def identity_error(vectors: DataFrame, column: str, found: Whitening, components: int | None = None) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    scales = found.axes[:components].T / np.sqrt(found.variances[:components])
    if not scales.size:
        return 0.0

    def products(block: np.ndarray) -> np.ndarray:
        rows = centred(block, found.n, found.sums) @ scales
        return rows.T @ rows

    return float(np.abs(summed(vectors, column, products, "double") / found.n - np.eye(scales.shape[1])).max())
