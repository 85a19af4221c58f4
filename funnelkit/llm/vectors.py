"""Helpers for columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is there, not empty, and has no null or non-finite component."""
    good = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return F.coalesce(F.forall(vector, good) & (F.size(vector) > 0), F.lit(False))


def dense(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A list column of equal lengths as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def hash_sample(table: DataFrame, key: str, rows: int, total: int) -> pa.Table:
    """At most ``rows`` rows of a table of ``total``, those whose keys have the smallest hashes."""
    share = min(1.0, 2 * rows / max(total, 1))
    # Only a share of the rows is sorted, and sent by each partition.
    few = table.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) <= int(share * (1 << 40)))
    return few.orderBy(F.xxhash64(key)).limit(rows).toArrow()
