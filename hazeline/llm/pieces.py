"""SentencePiece encoding with reproducible subword sampling, and lossless decoding."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from hazeline.llm.arrays import (
    from_blobs,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    to_blobs,
    to_lists,
)
from hazeline.llm.batches import with_computed_columns
from hazeline.llm.files import open_file
from hazeline.llm.frames import as_text
from hazeline.llm.lattice import Lattice, Vocabulary

ALPHA = 0.5
MAX_WORD_BYTES = 2048

_LATTICE_BYTES = 3 << 19
_SPACE_BYTE = ord(" ")


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = ALPHA,
    seed: int = 0,
    key_column: str = "doc_id",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full ``text``, and ``lossless``, true if it round-trips.

    Segmentations are sampled in proportion to their probability raised to ``alpha``: 0 samples uniformly, and a
    large value selects only the best. Sampling depends on ``seed``, ``key_column`` and the text, not on
    partitioning or task retries; use a new seed for each epoch. No shuffle is required.

    Text is not normalized. Out-of-vocabulary characters, including a literal word marker, use byte fallback.
    Null or empty text produces no pieces. Duplicate rows get the same pieces, and null is a valid key.
    Runs without spaces are split every ``MAX_WORD_BYTES`` to bound the lattice size.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, model_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary())
        ids = sample_pieces(
            vocabulary.value, texts, batch["stream"].to_numpy().view(np.uint64), alpha
        )
        return {
            "piece_ids": ids,
            "lossless": pc.equal(pieces_to_bytes(vocabulary.value, ids), texts),
        }

    inputs = {
        "text": as_text(),
        "stream": xxhash64(lit(str(seed)), col(key_column).cast("string")),
    }
    return with_computed_columns(
        docs,
        inputs,
        encode_batch,
        "piece_ids array<int>, lossless boolean",
        _LATTICE_BYTES * 7 // 8,
    )


def decode_pieces(
    df: DataFrame, model_file: str, column: str = "piece_ids"
) -> DataFrame:
    """Decode a column of piece ids into a new ``decoded_text`` column.

    A null list decodes to an empty string. Null and control ids are skipped, byte pieces that are invalid UTF-8
    decode to U+FFFD, and an id outside the vocabulary fails the job.
    """
    vocabulary = _broadcast_vocabulary(df.sparkSession, model_file)

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {"decoded_text": pieces_to_bytes(vocabulary.value, batch["ids"])}

    decoded_df = with_computed_columns(
        df, {"ids": col(column).cast("array<int>")}, decode_batch, "decoded_text binary"
    )
    return decoded_df.withColumn("decoded_text", as_text("decoded_text"))


def sample_pieces(
    vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray, alpha: float
) -> pa.ListArray:
    """Sample piece ids for UTF-8 texts, using one random seed per text.

    No piece spans a word and the spaces that follow it, so a text's lattice is the concatenation of its word
    lattices. The forward pass runs once per distinct word, and a path is sampled for each occurrence.
    """
    data, offsets = from_blobs(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE_BYTE)
    offsets = offsets + lengths_to_offsets(is_nonempty)
    boundaries = _find_word_boundaries(data, offsets)
    word_seeds = np.repeat(
        mix64(seeds) - offsets[:-1].view(np.uint64),
        np.diff(np.searchsorted(boundaries, offsets)),
    )

    ids_by_offset = np.full(len(data), -1, np.int32)
    words = to_blobs(data, boundaries)
    for chunk in slice_by_size(np.diff(boundaries), _LATTICE_BYTES):
        encoded_words = words[chunk].dictionary_encode()
        word_bytes, word_offsets = from_blobs(encoded_words.dictionary)
        lattice = Lattice.filtered(vocabulary, word_bytes, word_offsets, alpha)
        lattice.sample(
            word_offsets[1:][encoded_words.indices.to_numpy()],
            boundaries[1:][chunk],
            word_seeds[chunk],
            ids_by_offset,
        )
    piece_starts = np.flatnonzero(ids_by_offset >= 0)
    return to_lists(ids_by_offset[piece_starts], np.searchsorted(piece_starts, offsets))


def pieces_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    """Decode lists of piece ids to bytes, stripping the leading space added during encoding."""
    data, piece_offsets = from_blobs(
        vocabulary.surfaces.take(ids.flatten()).fill_null(b"")
    )
    texts = to_blobs(
        data,
        piece_offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ],
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word offsets, including leading spaces. Overlong words are split at UTF-8 character boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_space = data == _SPACE_BYTE
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    overlong = np.flatnonzero(np.diff(boundaries) > MAX_WORD_BYTES)
    split_counts = (
        boundaries[overlong + 1] - boundaries[overlong] - 1
    ) // MAX_WORD_BYTES
    split_offsets = np.repeat(
        boundaries[overlong], split_counts
    ) + MAX_WORD_BYTES * concat_ranges(np.ones_like(split_counts), split_counts)
    while (is_continuation := data[split_offsets] & 0xC0 == 0x80).any():
        split_offsets -= is_continuation
    return np.insert(
        boundaries, np.searchsorted(boundaries, split_offsets), split_offsets
    )


def _broadcast_vocabulary(spark: SparkSession, model_file: str) -> Broadcast:
    """Load and broadcast the vocabulary. Its size, a few megabytes, scales with the model and not the corpus."""
    with open_file(model_file) as file:
        return spark.sparkContext.broadcast(Vocabulary(file.read()))
