"""Embedding columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there and has finite numbers only."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: Column) -> Column:
    """Whether a vector is there, isn't zero and has finite numbers only."""
    return finite(vector) & F.coalesce(F.exists(vector, lambda x: x != 0), F.lit(False))


def whole_numbers(vector: Column, scale: int) -> Column:
    """A vector in steps of 1 / ``scale``, rounded down: sums and products of whole numbers are exact in any order."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def same_length(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has the commonest length: only those can be compared."""
    lengths = vectors.groupBy(F.size(vector).alias("n")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "n").first()
    return vectors.where(F.size(vector) == lengths["n"]) if lengths else vectors


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column whose rows have equal lengths as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
