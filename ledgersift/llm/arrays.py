"""Vectorized NumPy and Arrow helpers for processing batches of text."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group items into consecutive slices of roughly ``target_size`` each, without splitting any item."""
    starts = np.flatnonzero(
        mark_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds roughly ``target_bytes`` of a binary column."""
    for batch in batches:
        for row_slice in slice_by_size(
            np.diff(flatten_binary_column(batch[column])[1]), target_bytes
        ):
            yield batch[row_slice]


def flatten_binary_column(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary column into a contiguous byte array and the offsets of its values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from items of any width. The inverse of :func:`flatten_binary_column`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)


def find_word_bounds(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and ends of the ``in_word`` runs within each text, and the index of each text's first run."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1 : len(in_word)])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Expects short, non-empty ranges."""
    windows = sliding_uint64(data)
    hashes = lengths.astype(np.uint64) * ODD_MULTIPLIER
    pending = np.arange(len(starts))
    while len(pending):
        hashes[pending] = mix64(
            hashes[pending] ^ windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        remaining = np.flatnonzero(lengths > 8)
        pending = pending[remaining]
        starts = starts[remaining] + 8
        lengths = lengths[remaining] - 8
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective avalanche mix to uint64 values, so that every input bit affects all output bits."""
    values = (values ^ values >> np.uint64(31)) * ODD_MULTIPLIER
    values = (values ^ values >> np.uint64(29)) * ODD_MULTIPLIER
    return values ^ values >> np.uint64(32)
