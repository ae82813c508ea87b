"""Whitening of embeddings: principal components of their covariance, found in mixed precision."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_STEPS = 10
WIDE = np.longdouble


@dataclass(frozen=True)
class Whitening:
    """n vectors with sums ``totals``; ``axes`` are unit columns by falling ``variances``."""

    n: int
    totals: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def near_mean(self) -> np.ndarray:
        """The mean to the nearest whole number, so that differences from it are exact."""
        return np.array([(2 * int(s) + self.n) // (2 * self.n) for s in self.totals], np.int64)


def _off_diagonal(matrix: np.ndarray) -> float:
    return float(np.abs(matrix - np.diag(np.diag(matrix))).max(initial=0))


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors of a symmetric matrix, to double precision.

    Single-precision eigenvectors are corrected by matrix products in extended precision:
    the products show how far the vectors are from being orthogonal and from diagonalising
    the matrix, and both errors shrink quadratically. Vectors whose eigenvalues are too close
    to be told apart at the present error are only made orthogonal in that step; the small
    matrix that they span, shifted by its mean eigenvalue, is then solved on its own. For
    equal eigenvalues any basis of their space is right.
    """
    a = matrix.astype(WIDE)
    size = np.abs(a).max(initial=0)
    if size == 0:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(WIDE)
    identity = np.eye(len(a), dtype=WIDE)
    done = len(a) * np.finfo(float).eps  # closer eigenvalues differ by the rounding of the matrix only
    for _ in range(MAX_STEPS):
        skew, image = identity - x.T @ x, x.T @ a @ x
        values = np.diag(image) / (1 - np.diag(skew))
        error = 2 * (_off_diagonal(image) + np.abs(skew).max()) * len(a) ** 0.5
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > max(error, done)
        step = np.where(apart, (image + values[None, :] * skew) / np.where(apart, gaps, 1), skew / 2)
        x = x + x @ step
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        ends = np.flatnonzero(np.append(-np.diff(values) > max(error, done), True)) + 1
        for begin, end in zip([0, *ends[:-1]], ends):
            if end - begin > 1:
                basis = x[:, begin:end]
                own = basis.T @ a @ basis
                own = own - np.trace(own) / (end - begin) * np.eye(end - begin, dtype=WIDE)
                spread = np.abs(own).max()
                if spread > done:
                    x[:, begin:end] = basis @ np.linalg.eigh((own / spread).astype(float))[1][:, ::-1].astype(WIDE)
        if np.abs(step).max() < 1e-17:
            break
    for _ in range(2):
        x = x + x @ (identity - x.T @ x) / 2
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def _rows(vectors: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """The sum of ``part`` over all blocks of rows: each task adds up its own, Spark adds those."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                found = part(_rows(batch.column(0), dims))
                held = found if held is None else held + found
        if held is not None:
            yield pa.record_batch({"place": pa.array(range(held.size), pa.int32()), "value": pa.array(held.ravel())})

    kind = "double" if part(np.zeros((1, dims), np.int64)).dtype == float else "bigint"
    sums = vectors.select(column).mapInArrow(partial, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.orderBy("place").toPandas()["value"].to_numpy()


def _centred(rows: np.ndarray, near_mean: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return (rows - near_mean).astype(float) - rest


def fit_whitening(vectors: DataFrame, column: str) -> Whitening | None:
    """Components of all vectors (whole numbers, one length, no nulls); None without rows.

    Sums are exact. The covariance is summed from vectors centred on the mean; only its
    dims x dims matrix reaches the driver, whatever the number of rows.
    """
    first = vectors.select(F.size(column)).head()
    if first is None:
        return None
    dims = first[0]
    sums = _summed(vectors, column, lambda rows: np.append(rows.sum(axis=0), len(rows)), dims)
    n, totals = int(sums[-1]), sums[:-1]
    start = Whitening(n, totals, np.empty(0), np.empty(0), 0.0)
    near, rest = start.near_mean, _rest(start)
    products = _summed(vectors, column, lambda rows: (z := _centred(rows, near, rest)).T @ z, dims).reshape(dims, dims)
    covariance = (products + products.T) / (2 * n)
    variances, axes = refined_eigenvectors(covariance)
    return Whitening(n, totals, axes, variances, float(np.trace(covariance)))


def _rest(fitted: Whitening) -> np.ndarray:
    """What the mean has beyond its nearest whole number."""
    return np.array([(int(s) - fitted.n * int(m)) / fitted.n for s, m in zip(fitted.totals, fitted.near_mean)])


def whiten(vectors: DataFrame, column: str, fitted: Whitening, components: int) -> DataFrame:
    """``vectors`` with ``whitened`` (array of the first components) and ``deviation``.

    ``deviation`` is the exact sum over dimensions of (n * x - total) squared; null where it
    exceeds a long. Components without variance are left out.
    """
    near, rest = fitted.near_mean, _rest(fitted)
    kept = np.flatnonzero(fitted.variances[:components] > 1e-12 * fitted.total_variance)
    scaled = fitted.axes[:, kept] / np.sqrt(fitted.variances[kept])
    remainder = np.array([int(s) - fitted.n * int(m) for s, m in zip(fitted.totals, near)], np.int64)
    kind = T.StructType([T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

    @F.arrow_udf(kind)
    def projected(batch: pa.Array) -> pa.Array:
        rows = _rows(batch, len(near))
        values = _centred(rows, near, rest) @ scaled
        exact = (rows - near) * fitted.n - remainder
        fits = (exact.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(kept), pa.int32()), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([lists, pa.array((exact * exact).sum(axis=1), mask=~fits)], names=kind.names)

    return vectors.withColumn("__found", projected(column)).select(*vectors.columns, "__found.*")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the ``whitened`` vectors is from the identity, at its worst entry."""
    first = whitened.select(F.size("whitened")).head()
    if not first or not first[0]:
        return 0.0
    dims = first[0]
    sums = _summed(whitened, "whitened", lambda rows: np.append(rows.sum(axis=0), float(len(rows))), dims)
    mean = sums[:-1] / sums[-1]
    products = _summed(whitened, "whitened", lambda rows: (rows - mean).T @ (rows - mean), dims).reshape(dims, dims)
    return float(np.abs(products / sums[-1] - np.eye(dims)).max())


def usable_vectors(embeddings: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has entries, all of them finite numbers."""
    return embeddings.where((F.size(column) > 0) & F.forall(column, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))


def whitened_components(embeddings: DataFrame, scale: float = 64, shift: int = 1_000_000, components: int = 32) -> DataFrame:
    """One row per usable vector and component: its whitened coordinate and what the component explains.

    Entries are put on a grid of ``1 / scale`` first, as whole numbers around ``shift``, which
    makes sums exact. Rows with a null vector, or null or non-finite entries, are left out;
    repeated rows count each; an empty table stays empty; other columns are not read. All
    vectors must have one length. With fewer dimensions of spread than ``components``, only
    those with variance are returned.
    """
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("long"))
    vectors = usable_vectors(embeddings).select("vec_id", on_grid.alias("x"))
    fitted = fit_whitening(vectors, "x")
    if fitted is None:
        fitted = Whitening(1, np.empty(0), np.empty((0, 0)), np.empty(0), 1.0)
    found = whiten(vectors, "x", fitted, components)
    share = F.array(*map(F.lit, (fitted.variances / (fitted.total_variance or 1.0)).tolist()[:components])).cast("array<double>")
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("place")).alias("explained"), F.lit(identity_error(found)).alias("identity_error"))


def document_whitening(spark: SparkSession, root: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    return whitened_components(spark.read.parquet(f"{root}/embeddings.parquet"))
