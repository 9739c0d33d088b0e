"""A file format that stores token ids as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are renumbered by descending frequency and split into 8-bit chunks. Level 0 holds every token's lowest chunk,
and each further level the next chunk of the tokens that have one. A level's bitmap has a set bit for each token that
continues, and the number of set bits before a token, its *rank*, is its index in the next level. A rank directory
stores the rank at every 512th bit, so random access takes a few small reads and never decodes a whole block.

The file consists of ``MAGIC``, a 4-byte header length, a JSON header mapping section names to ``[offset, type, count]``,
and the sections, with offsets relative to the end of the header. All numbers are little-endian.

    doc_ids, has_id, doc_ends    each document's id, whether it is non-null, and the end offset of its tokens
    symbols                      the token id for each code
    chunks0, bitmap0, ranks0     level 0, and so on; the last level has only chunks
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from hazeline.llm.arrays import lengths_to_offsets

MAGIC = b"TOKDAC01"
CHUNK_BITS = 8
RANK_BLOCK_BITS = 512


def write_shard(
    stream: pa.NativeFile,
    doc_ids: Sequence[int | None],
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> None:
    """Write a shard from the documents' concatenated ``token_ids`` and per-document ``lengths``."""
    frequencies = np.bincount(token_ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_code = np.zeros(len(frequencies), np.uint32)
    id_to_code[symbols] = np.arange(len(symbols))
    sections = {
        "doc_ids": np.array([doc_id or 0 for doc_id in doc_ids], "<i8"),
        "has_id": np.array([doc_id is not None for doc_id in doc_ids], bool),
        "doc_ends": np.cumsum(lengths, dtype="<i8"),
        "symbols": symbols.astype("<u4"),
    }

    codes, level = id_to_code.take(token_ids), 0
    while True:
        sections[f"chunks{level}"] = codes.astype(np.uint8)
        has_next_chunk = codes >= 1 << CHUNK_BITS
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(codes) % RANK_BLOCK_BITS)),
            bitorder="little",
        )
        block_popcounts = (
            np.bitwise_count(bitmap)
            .reshape(-1, RANK_BLOCK_BITS // 8)
            .sum(axis=1, dtype=np.int64)
        )
        sections[f"bitmap{level}"], sections[f"ranks{level}"] = (
            bitmap,
            lengths_to_offsets(block_popcounts).astype("<u4"),
        )
        codes = codes.compress(has_next_chunk) >> CHUNK_BITS
        level = level + 1

    offsets = lengths_to_offsets(
        [values.nbytes for values in sections.values()]
    ).tolist()
    layout = {
        name: [offset, values.dtype.str, len(values)]
        for (name, values), offset in zip(sections.items(), offsets)
    }
    header = json.dumps(layout).encode()
    stream.write(MAGIC + len(header).to_bytes(4, "little") + header)
    for values in sections.values():
        stream.write(values.tobytes())


class ShardReader:
    """A random-access shard reader that reads only the byte ranges each lookup needs."""

    def __init__(self, file: pa.NativeFile):
        preamble = file.read_at(len(MAGIC) + 4, 0)
        if not preamble.startswith(MAGIC):
            raise ValueError("not a token shard")
        header_size = int.from_bytes(preamble[len(MAGIC) :], "little")
        self._file = file
        self._origin = len(preamble) + header_size
        self._layout = json.loads(file.read_at(header_size, len(preamble)))

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets."""
        doc_ids = pa.array(self._read("doc_ids"), mask=~self._read("has_id"))
        return doc_ids, np.concatenate(([0], self._read("doc_ends")))

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if start == stop:
            return np.zeros(0, "<u4")
        codes = self._codes(0, start, stop)
        min_code = int(codes.min())
        return self._read("symbols", min_code, int(codes.max()) + 1).take(
            codes - min_code
        )

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self._read(f"chunks{level}", start, stop).astype(np.uint32)
        if f"bitmap{level}" in self._layout:
            block, bit_offset = divmod(start, RANK_BLOCK_BITS)
            packed = self._read(
                f"bitmap{level}", block * RANK_BLOCK_BITS // 8, -(-stop // 8)
            )
            bits = np.unpackbits(
                packed, count=bit_offset + stop - start, bitorder="little"
            ).view(bool)
            continuing_idx = np.flatnonzero(bits[bit_offset:])
            if len(continuing_idx):
                rank = int(self._read(f"ranks{level}", block, block + 1)[0]) + int(
                    np.count_nonzero(bits[:bit_offset])
                )
                codes[continuing_idx] |= (
                    self._codes(level + 1, rank, rank + len(continuing_idx))
                    << CHUNK_BITS
                )
        return codes

    def _read(
        self, section: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        offset, dtype, count = self._layout[section]
        stop = count if stop is None else stop
        itemsize = np.dtype(dtype).itemsize
        if not 0 <= start <= stop <= count:
            raise IndexError(
                f"{start}:{stop} is outside the {count} values of {section}"
            )
        buffer = self._file.read_at(
            (stop - start) * itemsize, self._origin + offset + start * itemsize
        )
        return np.frombuffer(buffer, dtype, stop - start)
