"""Vectors of whole numbers, for jobs whose results must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Scaled components must stay below this, so that sums of their products fit a long.
LARGEST = 1 << 24


def whole_vectors(vectors: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding", keep: tuple[str, ...] = ()) -> tuple[DataFrame, int, int]:
    """``id``, the columns of ``keep`` and ``vector``, its components ``floor(scale * x)`` as int; the
    length of the vectors and their number.

    Rows whose id or vector is null, or whose vector holds null or non-finite numbers, are left out, and
    so are vectors of another length than most. A component that grows too large is an error.
    """
    numbers = F.col(vector_col).cast("array<double>")
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    sizes = rows.groupBy(F.size(vector_col).alias("width")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), "width").first()
    width, n = (most.width, most.n) if most else (0, 0)
    too_large = F.raise_error(F.lit(f"a scaled component is {LARGEST} or more")).cast("int")
    whole = F.transform(numbers, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int")).otherwise(too_large))
    kept = rows.where(F.size(vector_col) == width)
    return kept.select(F.col(id_col).cast("long").alias("id"), *keep, whole.alias("vector")), width, n


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column of ``width`` numbers each as a matrix with one row for each list."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    flat = [c.flatten().to_numpy(zero_copy_only=False) for c in chunks]
    return (np.concatenate(flat) if flat else np.empty(0, np.int32)).reshape(-1, width)
