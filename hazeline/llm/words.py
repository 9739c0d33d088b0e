"""Vectorized extraction of words and word n-grams as case-insensitive 64-bit hashes."""

from dataclasses import dataclass
from functools import cache
from typing import Literal

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import mix64, lengths_to_offsets, concat_ranges

# Character class that forms a word: non-whitespace, alphanumeric, or neither whitespace nor alphanumeric.
WordKind = Literal["unspaced", "alphanumeric", "punctuation"]

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class WordBatch:
    """Hashed words for a batch of texts. The words of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    # Word and text boundaries, as code point offsets into the batch.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngrams(
        self, size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's hash and starting word index, and the offsets of each text's n-grams.

        With ``keep_short``, a non-empty text with fewer than ``size`` words yields one n-gram of all its words.
        """
        counts = np.maximum(
            self.counts - size + 1, np.minimum(self.counts, int(keep_short))
        )
        start_indices = concat_ranges(self.offsets[:-1], counts)
        remaining_words = np.repeat(self.offsets[1:], counts) - start_indices
        ngram_hashes = np.zeros(len(start_indices), np.uint64)
        for step in range(size):
            ngram_hashes *= np.uint64(_HASH_BASE)
            ngram_hashes += self.hashes.take(start_indices + step, mode="clip") * (
                step < remaining_words
            )
        return mix64(ngram_hashes), start_indices, lengths_to_offsets(counts)


class TextBatch:
    """A batch of non-null texts stored as one code point array, with a space after each text."""

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        self.offsets = lengths_to_offsets([len(string) + 1 for string in strings])

    def words(self, kind: WordKind) -> WordBatch:
        """Split the texts into words and compute each word's polynomial hash using prefix sums."""
        folded = _build_case_fold_table(kind).take(self.code_points)
        boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]

        size = len(folded)
        powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
        sums = np.diff(np.cumsum(powers * folded)[ends], prepend=np.uint64(0))
        hashes = (
            sums
            * powers[size - 1 - starts]
            * np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        )
        return WordBatch(
            mix64(hashes),
            np.searchsorted(starts, self.offsets),
            starts,
            ends,
            self.offsets[:-1],
        )

    def capitals(self) -> np.ndarray:
        """Return a boolean mask of the uppercase code points."""
        return _build_uppercase_table().take(self.code_points)


@cache
def _build_uppercase_table() -> np.ndarray:
    return np.strings.isupper(np.arange(0x110000, dtype=np.uint32).view("U1"))


@cache
def _build_case_fold_table(kind: WordKind) -> np.ndarray:
    """Build a lookup table mapping word separators to 0 and other characters to their lowercase code point plus 1."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    characters = code_points.view("U1")
    folded = code_points + 1
    for upper in np.flatnonzero(_build_uppercase_table()):
        folded[upper] = ord(chr(upper).lower()[0]) + 1
    is_non_space = ~np.strings.isspace(characters)
    is_alnum = np.strings.isalnum(characters)
    return (
        folded
        * {
            "unspaced": is_non_space,
            "alphanumeric": is_alnum,
            "punctuation": is_non_space & ~is_alnum,
        }[kind]
    )
