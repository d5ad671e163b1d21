"""Utilities for processing Arrow batches within a task using bounded memory."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

MEBIBYTE = 1 << 20

_BYTES_PER_ROW = 256
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def split_batches(batches: Batches, max_bytes: int) -> Batches:
    """Split batches into slices of about ``max_bytes``. Oversized rows are never split."""
    for batch in batches:
        for start, stop in _slice_bounds(_cumulative_row_bytes(batch), max_bytes):
            yield batch.slice(start, stop - start)


def split_batches_by_group(
    batches: Batches, keys: Sequence[str], max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Split batches sorted by ``keys`` at group boundaries into slices of about ``max_bytes``.

    Yield each slice with its group offsets. Unlike ``applyInArrow``, this lets a single NumPy
    call process thousands of small groups.
    """
    pending = None
    for batch in batches:
        if pending is not None:
            batch = pa.concat_batches([pending, batch])
        key_changes = [pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys]
        bounds = np.append(0, np.flatnonzero(np.any(key_changes, axis=0)) + 1)
        for first, last in _slice_bounds(
            _cumulative_row_bytes(batch)[bounds[1:] - 1], max_bytes
        ):
            start, stop = bounds[first], bounds[last]
            yield batch.slice(start, stop - start), bounds[first : last + 1] - start
        pending = batch.slice(bounds[-1])
    if pending is not None and pending.num_rows:
        yield pending, np.array([0, pending.num_rows])


def byte_strings(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each string as UTF-8 bytes. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, along with the string offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slice ``data`` at ``offsets`` into an Arrow binary array that shares its memory."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def _cumulative_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    row_bytes = np.full(batch.num_rows, _BYTES_PER_ROW)
    for column in batch.columns:
        if column.type in _TEXT_TYPES:
            row_bytes += pc.binary_length(column).fill_null(0).to_numpy()
    return np.cumsum(row_bytes)


def _slice_bounds(
    cumulative_bytes: np.ndarray, max_bytes: int
) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(np.diff(cumulative_bytes // max_bytes, prepend=-1))
    return pairwise([*starts.tolist(), len(cumulative_bytes)])
