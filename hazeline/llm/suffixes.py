"""Task-local bucketing and fixed-depth sorting of byte string suffixes.

A *window* is the first ``window_size`` bytes of a suffix. Its *minimizer* is the 8-byte substring with the
smallest hash, and its *lead* is the minimizer's offset in the window. Leads are grouped into bands of a given
width, and the *core* is the region around the minimizer shared by every window in a band. All of these depend
only on the window's bytes, so they are identical for equal windows. Adjacent windows usually share a minimizer
and band, and form a *run*.

Strings may also consist of 64-bit symbols, such as word hashes. Sizes and positions are then counted in symbols.
"""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from hazeline.llm.arrays import mark_group_starts, concat_ranges

DIGIT_BYTES = 8


class Runs(NamedTuple):
    """Each run's start position, window count, first window's lead, and bucket (the hash of its band and core)."""

    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    buckets: np.ndarray


def lead_count(window_size: int) -> int:
    """Return the number of possible minimizer offsets in a window."""
    return max(window_size - DIGIT_BYTES, 0) + 1


def split_into_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, band_width: int
) -> Runs:
    """Group the windows of the strings delimited by ``offsets`` into runs. Windows never span two strings."""
    starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    minimizers = _find_minimizers(data, window_size)[starts] if len(starts) else starts
    bands = (minimizers - starts) // band_width
    boundaries = np.flatnonzero(mark_group_starts(minimizers, bands))
    counts = np.diff(boundaries, append=len(starts))
    starts = starts[boundaries]
    minimizers = minimizers[boundaries]
    bands = bands[boundaries]

    core_starts = minimizers - bands * band_width
    core_stops = (
        minimizers
        - np.minimum((bands + 1) * band_width, lead_count(window_size))
        + 1
        + window_size
    )
    content = data.tobytes()
    cores = zip(
        (core_starts * data.itemsize).tolist(),
        (core_stops * data.itemsize).tolist(),
        bands.tolist(),
    )
    buckets = np.fromiter(
        (xxh3_64_intdigest(content[a:b], band) for a, b, band in cores),
        np.uint64,
        len(starts),
    )
    return Runs(starts, counts, minimizers - starts, buckets.view(np.int64))


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Sort suffixes within each group by their first ``window_size`` symbols and return those that remain tied.

    Each pass uses the next 8 bytes as a digit, most significant first, and sorts the groups in which it
    varies. Suffixes in singleton groups are already sorted and are excluded from later passes.
    """
    digits = _compute_radix_digits(data)
    step = DIGIT_BYTES // data.itemsize
    order = np.argsort(group_ids, kind="stable")
    suffixes, is_group_start = _drop_singletons(
        suffixes[order], mark_group_starts(group_ids[order])
    )
    for offset in range(0, window_size, step):
        digit = digits[offset:].take(suffixes) >> 8 * max(
            offset + step - window_size, 0
        )
        is_split = mark_group_starts(digit) & ~is_group_start
        if is_split.any():
            starts = np.flatnonzero(is_group_start)
            needs_sort = np.logical_or.reduceat(is_split, starts)
            starts, sizes = (
                starts[needs_sort],
                np.diff(starts, append=len(is_group_start))[needs_sort],
            )
            indices = concat_ranges(starts, sizes)
            sorted_indices = indices[
                np.lexsort((digit[indices], np.repeat(starts, sizes)))
            ]
            suffixes[indices], digit[indices] = (
                suffixes[sorted_indices],
                digit[sorted_indices],
            )
            suffixes, is_group_start = _drop_singletons(
                suffixes, is_group_start | mark_group_starts(digit)
            )
    return suffixes


def _drop_singletons(
    suffixes: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    non_singleton = ~(is_group_start & np.roll(is_group_start, -1))
    return suffixes[non_singleton], is_group_start[non_singleton]


def _compute_radix_digits(data: np.ndarray) -> np.ndarray:
    """Return the 8 bytes at each position as an order-preserving integer."""
    if data.itemsize == DIGIT_BYTES:
        return data
    padded = np.concatenate((data, np.zeros(DIGIT_BYTES, np.uint8)))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _find_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimizer position (leftmost on ties), using a sliding minimum computed by doubling."""
    position_mask = np.uint64((1 << 32) - 1)
    min_hashes = _compute_radix_digits(data) >> 8 * max(DIGIT_BYTES - window_size, 0)
    min_hashes *= np.uint64(0x9E3779B97F4A7C15)
    min_hashes &= ~position_mask
    min_hashes |= np.arange(len(data), dtype=np.uint64)
    width = 1
    while step := min(width, lead_count(window_size) - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return (min_hashes & position_mask).view(np.int64)
