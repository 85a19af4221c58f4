"""Helpers for Arrow-batched column functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def slices(column: pa.Array, max_bytes: int = 8 << 20) -> Iterator[pa.Array]:
    """Cut a text or list array, or structs that begin with one, into runs of rows holding at most ``max_bytes`` bytes or items (one row at least)."""
    if not len(column):
        return
    measured = column.field(0) if pa.types.is_struct(column.type) else column
    measure = pc.list_value_length if pa.types.is_list(measured.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(measure(measured), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield column.slice(start, stop - start)
        start = stop


def column_function(apply: Callable[[pa.Array], pa.Array], returns: str, column: Column | str) -> Column:
    """A column computed by ``apply`` from slices of ``column`` that are small enough to hold all intermediates.

    It is declared non-deterministic so that the optimizer never evaluates it twice for one row.
    """

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        empty = None
        for array in arrays:
            array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
            parts = [apply(part) for part in slices(array)]
            if parts:
                yield pa.concat_arrays(parts)
            else:
                empty = apply(array) if empty is None else empty
                yield empty

    run.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()(column)
