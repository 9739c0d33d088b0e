"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_BASE = 0x9E3779B97F4A7C15
_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens as a tile, down to ``min_length``.

    Tiles never overlap and may appear in a different order in each sequence. Ties are broken by the earliest
    position in the pattern, then in the text. The search length is halved after each scan, so long tiles are
    marked before short matches are enumerated.
    """
    pattern_marks = bytearray(len(pattern))
    text_marks = bytearray(len(text))
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_length)
    while pattern_marks.count(0) >= min_length:
        heap = sorted(
            _iter_maximal_matches(
                pattern, text, pattern_marks, text_marks, search_length
            )
        )
        while heap:
            negative_length, p, t = heapq.heappop(heap)
            length = -negative_length
            overlap_mask = bytes(
                a | b
                for a, b in zip(
                    pattern_marks[p : p + length], text_marks[t : t + length]
                )
            )
            if any(overlap_mask):
                for start, stop in _find_unmarked_ranges(overlap_mask, search_length):
                    heapq.heappush(heap, (start - stop, p + start, t + start))
            else:
                pattern_marks[p : p + length] = text_marks[t : t + length] = (
                    b"\1" * length
                )
                tiles.append(Tile(p, t, length))
        if search_length == min_length:
            break
        search_length = max(search_length // 2, min_length)
    return tiles


def _iter_maximal_matches(
    pattern: Sequence[int],
    text: Sequence[int],
    pattern_marks: bytearray,
    text_marks: bytearray,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(-length, pattern_start, text_start)`` for maximal unmarked matches of at least ``search_length``."""

    def is_unmarked_match(p: int, t: int) -> bool:
        in_bounds = 0 <= p < len(pattern) and 0 <= t < len(text)
        return (
            in_bounds
            and pattern[p] == text[t]
            and not pattern_marks[p]
            and not text_marks[t]
        )

    positions_by_hash = defaultdict(list)
    for p, fingerprint in _iter_rolling_hashes(pattern, pattern_marks, search_length):
        positions_by_hash[fingerprint].append(p)
    if not positions_by_hash:
        return
    for t, fingerprint in _iter_rolling_hashes(text, text_marks, search_length):
        for p in positions_by_hash.get(fingerprint, ()):
            if not is_unmarked_match(p - 1, t - 1):
                length = 0
                while is_unmarked_match(p + length, t + length):
                    length += 1
                if length >= search_length:
                    yield -length, p, t


def _iter_rolling_hashes(
    tokens: Sequence[int], marks: bytearray, window_size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start position and rolling hash of every window of ``window_size`` unmarked tokens."""
    leading_power = pow(_BASE, window_size - 1, _MODULUS)
    for start, stop in _find_unmarked_ranges(marks, window_size):
        fingerprint = 0
        for last in range(start, stop):
            fingerprint = (fingerprint * _BASE + tokens[last]) % _MODULUS
            if (first := last - window_size + 1) >= start:
                yield first, fingerprint
                fingerprint -= tokens[first] * leading_power


def _find_unmarked_ranges(
    marks: bytes | bytearray, min_length: int
) -> list[tuple[int, int]]:
    return [
        match.span()
        for match in re.finditer(b"\0+", marks)
        if match.end() - match.start() >= min_length
    ]
