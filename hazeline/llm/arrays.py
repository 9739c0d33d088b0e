"""NumPy helpers for ragged arrays, stored as flat values with row offsets."""

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row as a float, independently of the other rows. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=np.float64
    )
    return sums


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into consecutive, non-empty slices that each total roughly ``target_size``."""
    starts = np.flatnonzero(
        mark_group_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    ).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Pack each row into one binary value to avoid Spark's element-by-element conversion of lists."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string rows into flat values and offsets. Rows must not be null."""
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, byte_offsets, data = blobs.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(blobs) + 1, 8 * blobs.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
