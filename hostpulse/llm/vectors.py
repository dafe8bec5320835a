"""Embedding vectors as whole numbers, so that sums over them are exact in any order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.staging import stage


def fixed_point(vector: Column, scale: int = 1024, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of every component; null for vectors that are
    null or hold a null, infinite or undefined component."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(whole, F.transform(vector, lambda c: F.floor(scale * c.cast("double")) + F.lit(offset).cast("long")))


def staged_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """``vectors`` without those whose ``vector`` is null, written once for many
    passes, and the number of components."""
    kept = stage(vectors.where("vector is not null"), "vectors")
    sizes = kept.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if sizes[0] != sizes[1]:
        raise ValueError(f"vectors have between {sizes[0]} and {sizes[1]} components")
    return kept, sizes[0] or 0


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A column of vectors with ``size`` components each, one row per vector."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
