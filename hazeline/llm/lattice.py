"""The piece lattice of a SentencePiece vocabulary, sampled by forward filtering and backward sampling.

Follows Kudo, "Subword Regularization" (ACL 2018). All operations work on UTF-8 bytes, with the
SentencePiece word marker replaced by a space.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece

from hazeline.llm.arrays import mark_group_starts, mix64, offsets_to_row_indices

WORD_MARKER = "▁"


class Vocabulary:
    """The pieces of a model with byte fallback: their bytes, their log probabilities, and a trie over them.

    A unigram model stores log probabilities. A BPE model stores merge ranks instead, so its piece
    probabilities are derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        surfaces, normal_pieces, byte_ids = [], {}, {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                surfaces.append(b"")
            else:
                surfaces.append(piece.replace(WORD_MARKER, " ").encode())
                normal_pieces[surfaces[-1]] = piece_id
        if len(byte_ids) < 256:
            raise ValueError("lossless encoding needs a model with byte fallback")

        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces])
        self.byte_ids = np.array([byte_ids[value] for value in range(256)])
        self.log_probabilities = _log_probabilities(
            np.array([processor.get_score(i) for i in range(len(surfaces))])
        )
        self._build_trie(normal_pieces)

    def _build_trie(self, pieces: dict[bytes, int]) -> None:
        """Build a double-array trie: the transition to ``base[state] + byte`` is valid if its parent is ``state``."""
        children: dict[bytes, set[int]] = {}
        for piece in pieces:
            for prefix_len in range(len(piece)):
                children.setdefault(piece[:prefix_len], set()).add(piece[prefix_len])
        states, bases, next_free = {b"": 0}, {}, 256
        for prefix, child_bytes in children.items():
            bases[prefix] = next_free - min(child_bytes)
            states.update(
                {prefix + bytes([byte]): bases[prefix] + byte for byte in child_bytes}
            )
            next_free = bases[prefix] + max(child_bytes) + 1

        self._base, self._parent, self._piece = (
            np.full(next_free + 256, fill_value, np.int32) for fill_value in (0, -1, -1)
        )
        for prefix, state in states.items():
            self._base[state], self._piece[state] = bases.get(prefix, 0), pieces.get(
                prefix, -1
            )
            self._parent[state] = states[prefix[:-1]] if prefix else -1

    def occurrences(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the last byte position and the id of every piece matched in the words delimited by ``offsets``.

        A character without a piece of its own falls back to byte pieces, so every word has a segmentation.
        """
        is_char_start = data & 0xC0 != 0x80
        is_char_end = np.roll(is_char_start, -1)
        is_word_end = np.zeros(len(data), bool)
        is_word_end[offsets[1:] - 1] = True
        char_idx = np.cumsum(is_char_start, dtype=np.int32) - 1
        has_piece = np.zeros(len(data), bool)

        last_positions, piece_ids, depth = [], [], 0
        pos = np.flatnonzero(is_char_start)
        state = np.zeros(len(pos), np.int32)
        while len(pos):
            next_state = self._base.take(state) + data.take(pos)
            valid_idx = np.flatnonzero(self._parent.take(next_state) == state)
            pos = pos.take(valid_idx)
            state = next_state.take(valid_idx)
            piece = self._piece.take(state)
            match_idx = np.flatnonzero(piece >= 0)
            last_positions.append(last_pos := pos.take(match_idx))
            piece_ids.append(piece.take(match_idx))
            if depth < 4:
                is_single_char = is_char_end.take(last_pos) & (
                    char_idx.take(last_pos) == char_idx.take(last_pos - depth)
                )
                has_piece[char_idx.take(last_pos[is_single_char])] = True
            active_idx = np.flatnonzero(~is_word_end.take(pos))
            pos = pos.take(active_idx) + 1
            state = state.take(active_idx)
            depth = depth + 1

        fallback_pos = np.flatnonzero(~has_piece.take(char_idx))
        return np.concatenate([*last_positions, fallback_pos]), np.concatenate(
            [*piece_ids, self.byte_ids[data[fallback_pos]]]
        )


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    if np.any(scores != np.round(scores)):
        return scores
    weights = 1 / np.clip(1 - scores, 1, len(scores))
    return np.log(weights / weights[scores < 0].sum())


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a batch of words. Node ``n`` is the position after byte ``n - 1``; node 0 starts every word.

    A node's incoming edges are stored contiguously from ``first_edge[node]``, and ``probability`` is an edge's
    probability conditional on reaching that node.
    """

    first_edge: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    source: np.ndarray
    probability: np.ndarray

    @classmethod
    def filtered(
        cls, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray, alpha: float
    ) -> "Lattice":
        """Build the lattice by forward filtering: sum over all paths, advancing one byte in every word per step."""
        last_positions, piece = vocabulary.occurrences(data, offsets)
        depth = np.arange(1, len(data) + 1) - offsets[offsets_to_row_indices(offsets)]
        order = np.argsort(last_positions, kind="stable")
        order = order[
            np.argsort(
                depth.astype(np.min_scalar_type(depth.max()))[last_positions[order]],
                kind="stable",
            )
        ]
        target = last_positions[order] + 1
        piece = piece[order]
        length = vocabulary.lengths[piece]
        depth = depth[target - 1]
        source = np.where(length == depth, 0, target - length)

        edge_starts = np.flatnonzero(mark_group_starts(target))
        level_offsets = np.append(np.flatnonzero(mark_group_starts(depth)), len(depth))
        level_nodes = np.searchsorted(edge_starts, level_offsets)
        weight = alpha * vocabulary.log_probabilities[piece]
        forward = np.zeros(len(data) + 1)
        for start, stop, node_start, node_stop in zip(
            level_offsets, level_offsets[1:], level_nodes, level_nodes[1:]
        ):
            weight[start:stop] += forward[source[start:stop]]
            level_edge_starts = edge_starts[node_start:node_stop]
            forward[target[level_edge_starts]] = np.logaddexp.reduceat(
                weight[start:stop], level_edge_starts - start
            )

        probability = np.exp(weight - forward[target])
        probability[edge_starts - 1] = (
            np.inf
        )  # Each node's last edge absorbs any rounding error.
        first_edge = np.zeros(len(data) + 1, np.int64)
        first_edge[target[edge_starts]] = edge_starts
        return cls(first_edge, piece, length, source, probability)

    def sample(
        self, nodes: np.ndarray, ends: np.ndarray, seeds: np.ndarray, out: np.ndarray
    ) -> None:
        """Sample a path backward from each of ``nodes``, writing each piece's id to ``out`` at its start position.

        ``ends`` are the nodes' positions in ``out``. Each random draw depends only on ``seeds`` plus its position.
        """
        while len(nodes):
            edge = self.first_edge.take(nodes)
            residual = (mix64(seeds + ends.view(np.uint64)) >> 11).view(
                np.int64
            ) * 2.0**-53 - self.probability.take(edge)
            pending_idx = np.flatnonzero(residual >= 0)
            residual = residual.take(pending_idx)
            while len(pending_idx):
                edge[pending_idx] = next_edge = edge.take(pending_idx) + 1
                residual -= self.probability.take(next_edge)
                remaining_idx = np.flatnonzero(residual >= 0)
                pending_idx = pending_idx.take(remaining_idx)
                residual = residual.take(remaining_idx)
            ends = ends - self.length.take(edge)
            nodes = self.source.take(edge)
            out[ends] = self.piece.take(edge)
            active_idx = np.flatnonzero(nodes > 0)
            nodes = nodes.take(active_idx)
            ends = ends.take(active_idx)
            seeds = seeds.take(active_idx)
