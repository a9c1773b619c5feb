"""Vectors of whole numbers, and exact products and distances between them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def integer_vectors(vectors: DataFrame, key: str, vector: str, scale: int, *more: Column) -> DataFrame:
    """The key as ``id``, ``floor(scale * x)`` of every component x as ``vector``, and ``more`` columns of the input.

    Rows whose vector is NULL, or holds NULL or non-finite components, are left out. Components are kept within
    ``sqrt(2**60 / length)``, so that neither products nor squared distances of two vectors leave 64 bits.
    """
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    most = F.least(F.floor(F.sqrt(F.lit(2.0 ** 60) / F.greatest(F.size(x), F.lit(1)))), F.lit(2 ** 30)).cast("double")
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, most), -most)).cast("int"))
    return vectors.filter(fine).select(F.col(key).alias("id"), whole.alias("vector"), *more)


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector; all of them have ``width`` components."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width).astype(np.int64)


def by_width(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vectors: the length, which rows have it, and their matrix."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for width in np.unique(sizes):
        at = np.flatnonzero(sizes == width)
        yield int(width), at, matrix(vectors.take(pa.array(at)), int(width))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all of ``b``; in floating point where no digit can be lost."""
    most = [int(np.abs(x).max(initial=0)) for x in (a, b)]
    if most[0] * most[1] * max(1, a.shape[1]) < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a @ b.T


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of all rows of ``a`` from all of ``b``."""
    return (a * a).sum(1)[:, None] - 2 * products(a, b) + (b * b).sum(1)
