"""Whole-number vectors: from components to integers, and products without rounding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x as a long; null where a component is null or not finite, or too large."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < float(1 << 62)))
    return F.when(F.coalesce(fits, F.lit(False)), scaled)


def usual_size(rows: DataFrame, vector: str) -> int:
    """The number of components that most vectors have; the smallest of equally common ones, 0 without vectors."""
    found = rows.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.n if found else 0


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of 64-bit integers."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.int64)


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact wherever they fit in 64 bits.

    Floating-point products are much faster and exact while every partial sum stays
    below 2**53; they are used, and returned, exactly then.
    """
    reach = [float(np.abs(m).max(initial=0)) for m in (left, right)]
    if reach[0] * reach[1] * left.shape[1] < 2**53:
        return left.astype(np.float64) @ right.T.astype(np.float64)
    return left @ right.T
