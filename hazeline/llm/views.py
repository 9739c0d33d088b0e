"""Feature extraction for the two co-training views of a document: text content and page metadata.

A view is a set of hashed features, stored as sorted 32-bit integers in one binary value.
"""

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh3_64_intdigest

from hazeline.llm.arrays import (
    mark_group_starts,
    mix64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    to_blobs,
)
from hazeline.llm.words import TextBatch

VIEWS = ("content", "metadata")
FEATURE_BITS = 20

# Parallel arrays of document indices and 64-bit feature hashes.
Features = tuple[np.ndarray, np.ndarray]


def extract_content_features(batch: pa.RecordBatch) -> pa.Array:
    """Extract words, punctuation runs, and word length, diversity and capitalization features from ``text``."""
    texts = TextBatch(batch["text"])
    words = texts.words("alphanumeric")
    punctuation = texts.words("punctuation")
    word_features = _deduplicate_features(
        [(offsets_to_row_indices(words.offsets), words.hashes)]
    )
    distinct_counts = np.bincount(
        word_features >> FEATURE_BITS, minlength=batch.num_rows
    )
    word_counts = np.maximum(words.counts, 1)
    char_counts = np.maximum(row_sums(words.ends - words.starts, words.offsets), 1)
    uppercase_counts = np.diff(
        np.searchsorted(np.flatnonzero(texts.capitals()), texts.offsets)
    )
    other_features = [
        (offsets_to_row_indices(punctuation.offsets), punctuation.hashes),
        _threshold_features("word length", np.minimum(char_counts / word_counts, 16)),
        _threshold_features(
            "repetition", 2 * np.log2(word_counts / np.maximum(distinct_counts, 1))
        ),
        _threshold_features("different words", np.log2(1 + distinct_counts)),
        _threshold_features("capitals", 8 * uppercase_counts / char_counts),
        _threshold_features(
            "punctuation", 8 * np.minimum(punctuation.counts / word_counts, 2)
        ),
    ]
    return _pack_features(
        np.sort(np.concatenate([word_features, _deduplicate_features(other_features)])),
        batch.num_rows,
    )


def extract_metadata_features(batch: pa.RecordBatch) -> pa.Array:
    """Extract features from each page's hashed ``attributes`` (e.g. source), size, lines and compression ratio."""
    pages = batch["text"].cast(pa.large_binary()).to_pylist()
    compressor = zstandard.ZstdCompressor(level=1)
    sizes = np.array([len(page) + 1 for page in pages])
    line_counts = np.array([page.count(b"\n") + 1 for page in pages])
    compressed_sizes = np.array([len(compressor.compress(page)) for page in pages])
    attributes = batch["attributes"].flatten().to_numpy().view(np.uint64)
    features = [
        (np.repeat(np.arange(len(pages)), len(attributes) // len(pages)), attributes),
        _threshold_features("size", 2 * np.log2(sizes)),
        _threshold_features("lines", np.log2(line_counts)),
        _threshold_features("line length", 2 * np.log2(sizes / line_counts)),
        _threshold_features("compression", 8 * np.log2(sizes / compressed_sizes)),
    ]
    return _pack_features(_deduplicate_features(features), len(pages))


def _threshold_features(name: str, values: np.ndarray) -> Features:
    """Thermometer-encode values, one feature per integer reached, so a linear model can learn thresholds."""
    counts = np.clip(values, 0, 64).astype(np.int64)
    levels = concat_ranges(np.zeros_like(counts), counts).view(np.uint64)
    return np.repeat(np.arange(len(counts)), counts), mix64(
        levels + np.uint64(xxh3_64_intdigest(name.encode()))
    )


def _deduplicate_features(features: list[Features]) -> np.ndarray:
    """Return the sorted, distinct (document, feature) pairs, each packed into a single integer."""
    packed = [
        rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
        for rows, hashes in features
    ]
    pairs = np.sort(np.concatenate(packed))
    return pairs[mark_group_starts(pairs)]


def _pack_features(pairs: np.ndarray, num_documents: int) -> pa.Array:
    pairs = pairs[mark_group_starts(pairs)]
    offsets = np.searchsorted(pairs, np.arange(num_documents + 1) << FEATURE_BITS)
    return to_blobs((pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32), offsets)
