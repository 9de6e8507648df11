"""Executor-side helpers for ragged arrays (flat NumPy values plus row offsets) and their Arrow representations."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The smallest values whose varint encoding takes 2, 3, ..., 9 bytes, at 7 bits per byte.
_VARINT_LIMITS = 1 << np.arange(7, 63, 7)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the element count of each list or the byte length of each string. The column must have no nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly so that none exceeds ``limit`` elements or bytes in ``column`` by more than one row."""
    for batch in batches:
        offsets = lengths_to_offsets(row_lengths(batch[column]) + 1)
        split_points = np.linspace(0, offsets[-1], math.ceil(offsets[-1] / limit) + 1)
        for start, end in pairwise(np.unique(np.searchsorted(offsets, split_points))):
            yield batch.slice(start, end - start)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows of non-negative integers as varints to reduce shuffle size."""
    byte_offsets = lengths_to_offsets(
        1 + np.searchsorted(_VARINT_LIMITS, values, side="right")
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return to_binary_array(data, byte_offsets[offsets])


def unpack_varints(rows: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_varints`` into the original values and offsets."""
    data = np.frombuffer(b"".join(rows.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    widths = np.diff(ends, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > offset_from_end)
        values[pending] = (values[pending] << 7) | (
            data[ends[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(ends, lengths_to_offsets(row_lengths(rows)))
