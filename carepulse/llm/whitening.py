"""Whitened embeddings: uncorrelated components of equal variance, with eigenvectors refined in mixed precision.

The covariance is summed over the cluster from whole numbers, so it doesn't depend on how rows are spread.  Its
eigenvectors are first found in single precision and then corrected by matrix products in double precision, as
Ogita and Aishima describe; each correction doubles the number of right digits.  Eigenvalues too close to be told
apart at some step form a cluster, whose few vectors are turned by an eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.lineage import checkpoint
from carepulse.llm.vectors import finite, matrix, whole_numbers

EPS = np.finfo(np.float64).eps
RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def _error(a: np.ndarray, x: np.ndarray) -> float:
    """How far the columns of ``x`` are from orthonormal eigenvectors of ``a``."""
    turned = a @ x
    return np.linalg.norm(turned - x * (x * turned).sum(axis=0)) + np.linalg.norm(np.eye(len(a)) - x.T @ x)


def corrected(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Better eigenvectors of ``a`` from the columns of ``x``, in ascending order."""
    rest = np.eye(len(a)) - x.T @ x
    inner = x.T @ a @ x
    values = np.diag(inner) / (1 - np.diag(rest))
    order = np.argsort(values)
    x, values, rest, inner = x[:, order], values[order], rest[np.ix_(order, order)], inner[np.ix_(order, order)]
    off = np.linalg.norm(inner - np.diag(values)) + np.linalg.norm(a, 2) * np.linalg.norm(rest)
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > 2 * off
    x = x + x @ np.where(apart, (inner + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
    edges = np.flatnonzero(np.diff(values) > 2 * off) + 1
    for first, last in zip([0, *edges], [*edges, len(a)], strict=True):
        if last - first > 1:  # a cluster: only differences from its mean value matter
            part = np.linalg.qr(x[:, first:last])[0]
            middle = values[first:last].mean()
            turned = np.linalg.eigh(part.T @ (a @ part - middle * part))[1]
            x[:, first:last] = part @ turned
    return x


def eigenvectors(covariance: np.ndarray, steps: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down and their unit eigenvectors, to double precision."""
    size = np.abs(covariance).max(initial=0.0)
    if size == 0:
        return np.zeros(len(covariance)), np.eye(len(covariance))
    a = covariance / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    tried = [x]
    for _ in range(steps):
        tried.append(corrected(a, tried[-1]))
    x = min(tried, key=lambda x: _error(a, x))
    x = x @ (3 * np.eye(len(a)) - x.T @ x) / 2  # the nearest orthogonal matrix
    x = x / np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x) * size
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


def _product_sums(values: DataFrame, transform) -> np.ndarray:
    """Sum of outer products of transformed rows with themselves.  One matrix a task is shuffled, by its rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = transform(matrix(batch.column("x")))
                total = total + rows.T @ rows
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], ["i", "products"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"i": table.column("i")[:1], "products": pa.array([matrix(table.column("products")).sum(axis=0)])})

    kind = "i int, products array<double>"
    rows = values.mapInArrow(partial, kind).groupBy("i").applyInArrow(add, kind).collect()
    return np.array([r.products for r in sorted(rows)])


def _deviations(away: np.ndarray, n: int, rest: list[int]) -> pa.Array:
    """Exact sums of squares of ``n * away - rest``; NULL beyond 38 digits."""
    kind = pa.decimal128(38, 0)
    if away.shape[1] * (n * int(np.abs(away).max(initial=0)) + max(map(abs, rest))) ** 2 < 1 << 63:
        return pa.array(((n * away - np.array(rest, np.int64)) ** 2).sum(axis=1)).cast(kind)
    exact = ((n * away.astype(object) - np.array(rest, object)) ** 2).sum(axis=1)
    return pa.array([Decimal(x) if x < 10**38 else None for x in exact], kind)


def _whitened(rows: DataFrame, length: int, components: int, id_type: str) -> DataFrame:
    """Whitens vectors ``x`` of one length."""
    fit = checkpoint(rows.select("x").distinct())
    n = fit.count()
    summed = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum(F.col("x").cast("decimal(19,0)")).alias("s")).collect()
    sums = [int(r.s) for r in sorted(summed)]
    # Vectors are measured from the whole numbers nearest to their mean; the rest of the mean is below 1.
    centre = [(2 * s + n) // (2 * n) for s in sums]
    rest = [s - c * n for s, c in zip(sums, centre, strict=True)]
    middle, shift = np.array(centre, np.float64), np.array([r / n for r in rest])

    covariance = _product_sums(fit, lambda x: x - middle) / n - np.outer(shift, shift)
    values, vectors = eigenvectors((covariance + covariance.T) / 2)
    kept = min(components, length)
    varied = values[:kept] > length * EPS * max(values[0], 0)
    axes = vectors[:, :kept][:, varied] / np.sqrt(values[:kept][varied])
    explained = values[:kept] / np.trace(covariance) if values[0] > 0 else np.full(kept, np.nan)
    error = float(np.abs(_product_sums(fit, lambda x: (x - middle - shift) @ axes) / n - np.eye(varied.sum())).max()) if varied.any() else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("x").flatten().to_numpy().reshape(-1, length)
            out = np.full((len(x), kept), np.nan)
            out[:, varied] = (x - middle - shift) @ axes
            each = np.repeat(np.arange(len(x)), kept)
            large = max(map(abs, centre)) + int(np.abs(x.astype(np.float64)).max()) >= 1 << 62
            away = x.astype(object) - np.array(centre, object) if large else x - np.array(centre, np.int64)
            columns = [
                batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))), pa.array(np.full(len(each), n)),
                _deviations(away, n, rest).take(pa.array(each)), pa.array(out.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(x)), from_pandas=True), pa.array(np.full(len(each), error))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("id", "x").mapInArrow(project, f"id {id_type}, {RESULT}")


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The first whitened components of each vector: (id, component, n, deviation, whitened, explained, identity_error).

    Vectors are taken in whole steps of 1 / ``scale``.  The mean and the covariance are those of the ``n`` different
    vectors, so copies have no more weight than one.  ``deviation`` is the vector's squared distance from the mean
    times n squared, exactly.  ``explained`` is the component's share of all variance, and ``identity_error`` how far
    the whitened values of the n vectors are from unit covariance.  A component without variance has ``whitened``
    NULL.  Vectors that are NULL or hold NULL or non-finite numbers get no rows; repeated rows and rows without an
    id get theirs.  Vectors of another length are another space, whitened by itself; one without numbers has no
    components.  The driver holds one matrix with as many rows and columns as a vector has numbers.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.where(finite(F.col(vector_col))).select(F.col(id_col).alias("id"), whole_numbers(F.col(vector_col), scale).alias("x"))
    lengths = sorted(r.n for r in rows.select(F.size("x").alias("n")).distinct().collect() if r.n)
    spaces = [_whitened(rows.where(F.size("x") == n), n, components, id_type) for n in lengths]
    empty = vectors.sparkSession.createDataFrame([], f"id {id_type}, {RESULT}")
    return reduce(DataFrame.unionAll, spaces, empty).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened components of every embedding."""
    found = whiten(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
