"""Helpers for passing text to Arrow UDFs in batches bounded by byte size as well as row count."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

from pinmap.functions.columns import ColumnOrName, column

BATCH_BYTES = 1 << 19


def to_utf8_bytes(text: ColumnOrName) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(column(text).cast("string"), lit("")).cast("binary")


def slice_by_size(sizes: Sequence[int], limit: int) -> list[slice]:
    """Split `sizes` into consecutive slices, each exceeding `limit` by at most its last item."""
    offsets = np.cumsum(sizes) - sizes
    starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def map_texts(
    text: ColumnOrName,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    limit: int = BATCH_BYTES,
) -> Column:
    """Apply `func` to text in batches of about `limit` bytes, returning a `return_type` column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            _release_memory()
            for batch_slice in slice_by_size(pc.binary_length(batch).to_numpy(), limit):
                yield func(batch[batch_slice].to_pylist())
        _release_memory()

    return arrow_udf(process_batches, return_type)(to_utf8_bytes(text))


def list_array(values: np.ndarray | pa.Array, lengths: Sequence[int]) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine named arrays into a `StructArray`, as required by UDFs that return a struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _release_memory() -> None:
    """Free unused Arrow memory. Workers are reused, and each pool would retain its peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
