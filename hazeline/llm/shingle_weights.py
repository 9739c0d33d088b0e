"""TF-IDF weights of word shingles, using exact document frequencies over the whole corpus.

Documents are partitioned into chunks of bounded size. Each chunk sends its distinct shingles and their counts
to the owning hash partition (``lane``). The lane sums the counts and returns the totals in request order.
Requests and responses are packed into one row per chunk and lane, so a shingle costs about 7 bytes of shuffle,
and even one that occurs in a third of all documents is sent only once per chunk.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hazeline.llm.arrays import (
    mark_group_starts,
    from_blobs,
    lengths_to_offsets,
    slice_by_size,
    to_blobs,
)
from hazeline.llm.batches import map_groups
from hazeline.llm.words import TextBatch

_TEXT_BATCH_BYTES = 1 << 18
# The high-order bytes of sorted hashes repeat, so they compress very well when shuffled as a separate column.
_SPLIT_HASH_DTYPE = np.dtype([("tail", "V6"), ("head", "<u2")])


class Shingles(NamedTuple):
    """Each document's distinct shingles and their term frequencies, delimited by ``offsets``."""

    hashes: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray


def extract_shingles(texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> Shingles:
    """Extract case-insensitive shingles of ``shingle_size`` whitespace-separated words.

    A text with fewer words produces a single shingle.
    """
    hashes, term_frequencies, counts = [], [], []
    for batch_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + 1, _TEXT_BATCH_BYTES
    ):
        ngrams, _, offsets = (
            TextBatch(texts[batch_slice])
            .words("unspaced")
            .ngrams(shingle_size, keep_short=True)
        )
        for start, stop in zip(offsets, offsets[1:]):
            ngrams[start:stop].sort()
        is_group_start = np.append(mark_group_starts(ngrams), True)
        is_group_start[offsets] = True
        group_starts = np.flatnonzero(is_group_start)
        hashes.append(ngrams[group_starts[:-1]])
        term_frequencies.append(np.diff(group_starts).astype(np.int32))
        counts.append(np.diff(np.searchsorted(group_starts, offsets)))
    return Shingles(
        np.concatenate(hashes),
        np.concatenate(term_frequencies),
        lengths_to_offsets(np.concatenate(counts)),
    )


def compute_idf(doc_frequencies: np.ndarray, num_docs: int) -> np.ndarray:
    """Return ``1 + log(N / df) / log(N)``, from 2 for a shingle in one document to 1 for a shingle in all.

    Dividing by ``log(N)`` makes thresholds independent of corpus size. It also keeps large clusters of
    near-duplicates together: an unscaled logarithm would downweight their shared text in favour of their edits.
    """
    return 2 - np.log(doc_frequencies, dtype=np.float64) / np.log(max(num_docs, 2))


def repartition_evenly(df: DataFrame, group_col: str, num_groups: int) -> DataFrame:
    """Spread ``num_groups`` groups evenly over partitions by the index in ``group_col``.

    Each task processes its groups sequentially.
    """
    return df.repartitionById(
        min(num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        group_col,
    )


def compute_document_frequencies(
    chunks: DataFrame, shingle_size: int, num_lanes: int
) -> DataFrame:
    """Compute shingle document frequencies over rows of ``chunk, text``.

    Returns ``chunk, lane, counts``. Concatenated in lane order, a chunk's ``counts`` are the document
    frequencies of its distinct shingles in hash order, as 32-bit floats.
    """

    def compute_partial_counts(table: pa.Table) -> dict:
        hashes, counts = np.unique(
            extract_shingles(table["text"], shingle_size).hashes, return_counts=True
        )
        lane_ids = (hashes >> 32) * np.uint64(num_lanes) >> 32
        offsets = np.append(np.flatnonzero(mark_group_starts(lane_ids)), len(lane_ids))
        return {
            "chunk": np.full(len(offsets) - 1, table["chunk"][0].as_py()),
            "lane": lane_ids[offsets[:-1]],
            **{
                field: to_blobs(hashes.view(_SPLIT_HASH_DTYPE)[field], offsets)
                for field in _SPLIT_HASH_DTYPE.names
            },
            "counts": to_blobs(counts.astype(np.int32), offsets),
        }

    def merge_counts(table: pa.Table) -> dict:
        counts, offsets = from_blobs(table["counts"], np.int32)
        hashes = np.empty(len(counts), _SPLIT_HASH_DTYPE)
        for field in _SPLIT_HASH_DTYPE.names:
            hashes[field], _ = from_blobs(table[field], _SPLIT_HASH_DTYPE[field])
        shingle_ids = np.unique(hashes.view(np.uint64), return_inverse=True)[1]
        totals = np.bincount(shingle_ids, counts).astype(np.float32)
        key_columns = {name: table[name].to_numpy() for name in ("chunk", "lane")}
        return {**key_columns, "counts": to_blobs(totals[shingle_ids], offsets)}

    partial_counts = map_groups(
        chunks,
        "chunk",
        compute_partial_counts,
        "chunk int, lane int, head binary, tail binary, counts binary",
    )
    return map_groups(
        repartition_evenly(partial_counts, "lane", num_lanes),
        "lane",
        merge_counts,
        "chunk int, lane int, counts binary",
    )


def lookup_document_frequencies(
    shingles: Shingles, frequency_table: pa.Table
) -> np.ndarray:
    """Return the document frequency of each shingle in a chunk, given its ``compute_document_frequencies`` rows."""
    frequencies, _ = from_blobs(frequency_table.sort_by("lane")["counts"], np.float32)
    return frequencies[np.unique(shingles.hashes, return_inverse=True)[1]]
