"""Additive document fingerprints that support incremental updates.

Each paragraph (non-empty line) is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraph vectors modulo powers of two. It depends on the multiset of paragraphs, not on
their order, so an edit only requires hashing the changed paragraphs.

The vector has 16 identity lanes, uniform modulo 2^64, for equality checks, and 128 sign lanes of
+1 or -1 modulo 2^16, whose inner products estimate how many paragraphs two documents share.
The hash resists accidental collisions but is not secure against adversarial input.
"""

import hashlib
from collections.abc import Callable
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from pinmap.functions.columns import ColumnOrName, column
from pinmap.llm.batches import map_texts

IDENTITY_LANES, SIGN_LANES = 16, 128
FINGERPRINT_DTYPE = np.dtype(
    [("identity", "<u8", IDENTITY_LANES), ("signs", "<i2", SIGN_LANES)]
)
PARAGRAPH_HASH_DTYPE = np.dtype(
    [("identity", "<u8", IDENTITY_LANES), ("bits", "u1", SIGN_LANES // 8)]
)
PARAGRAPH_BATCH_SIZE = 1 << 14


def with_fingerprint(documents: DataFrame) -> DataFrame:
    """Hash the full `text` column, adding or replacing the binary `fingerprint` column.

    Null and empty texts have no paragraphs and get an all-zero fingerprint. Rows are hashed
    independently, regardless of ids, duplicates or other columns. Empty input returns no rows.
    """
    return documents.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: ColumnOrName) -> Column:
    """Compute the fingerprint of each value in a text column."""
    return map_texts(text, _compute_fingerprints, "binary")


def insert_paragraphs(base_fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Add the paragraphs of `text` to `base_fingerprint`. Nulls are treated as empty."""
    return _combine_fingerprints(np.add, base_fingerprint, fingerprint(text))


def delete_paragraphs(base_fingerprint: ColumnOrName, text: ColumnOrName) -> Column:
    """Subtract the paragraphs of `text` from `base_fingerprint`, which must include them."""
    return _combine_fingerprints(np.subtract, base_fingerprint, fingerprint(text))


def fingerprint_similarity(left_col: ColumnOrName, right_col: ColumnOrName) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprints have in common.

    Uses the Tanimoto coefficient of the sign lanes, which has a standard error of about 0.05.
    Equal fingerprints score exactly 1.
    """

    def estimate_similarity(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _unpack_lanes(left_batch)
        right = _unpack_lanes(right_batch)
        a = left["signs"].astype(np.float64)
        b = right["signs"].astype(np.float64)
        dot_product = np.vecdot(a, b)
        tanimoto = dot_product / np.maximum(
            np.vecdot(a, a) + np.vecdot(b, b) - dot_product, 1
        )
        return pa.array(np.where(left == right, 1, np.maximum(tanimoto, 0)))

    return arrow_udf(estimate_similarity, "double")(column(left_col), column(right_col))


def _compute_fingerprints(texts: list[bytes]) -> pa.Array:
    sums = np.zeros(len(texts), FINGERPRINT_DTYPE)
    paragraphs = (
        (row, p) for row, text in enumerate(texts) for p in text.splitlines() if p
    )
    for chunk in batched(paragraphs, PARAGRAPH_BATCH_SIZE):
        digests = b"".join(
            hashlib.shake_128(p).digest(PARAGRAPH_HASH_DTYPE.itemsize) for _, p in chunk
        )
        hashes = np.frombuffer(digests, PARAGRAPH_HASH_DTYPE)
        signs = 2 * np.unpackbits(hashes["bits"], axis=1).astype(np.int16) - 1
        rows, row_offsets = np.unique([row for row, _ in chunk], return_index=True)
        sums["identity"][rows] += np.add.reduceat(hashes["identity"], row_offsets)
        sums["signs"][rows] += np.add.reduceat(signs, row_offsets, dtype=np.int16)
    return _pack_lanes(sums)


def _combine_fingerprints(
    operation: Callable, left_col: ColumnOrName, right_col: Column
) -> Column:
    def combine_lanes(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        left = _unpack_lanes(left_batch)
        right = _unpack_lanes(right_batch)
        result = np.empty(len(left_batch), FINGERPRINT_DTYPE)
        for name in FINGERPRINT_DTYPE.names:
            result[name] = operation(left[name], right[name])
        return _pack_lanes(result)

    return arrow_udf(combine_lanes, "binary")(column(left_col), right_col)


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    fixed_width = fingerprints.fill_null(bytes(FINGERPRINT_DTYPE.itemsize)).cast(
        pa.binary(FINGERPRINT_DTYPE.itemsize)
    )
    return np.frombuffer(
        fixed_width.buffers()[1],
        FINGERPRINT_DTYPE,
        len(fixed_width),
        fixed_width.offset * FINGERPRINT_DTYPE.itemsize,
    )


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(lanes.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(FINGERPRINT_DTYPE.itemsize), len(lanes), buffers
    ).cast(pa.binary())
