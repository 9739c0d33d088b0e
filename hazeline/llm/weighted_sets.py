"""Task-local operations on weighted sets: weighted MinHash and exact weighted Jaccard comparison."""

from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import mix64, lengths_to_offsets, concat_ranges, row_sums

# Prevents rounding error from rejecting a similarity exactly at the threshold.
TOLERANCE = 1e-9

_ELEMENT_BATCH_SIZE = 256


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a signature of ``num_hashes`` samples for a non-empty set of hashed elements with positive weights.

    Uses improved consistent weighted sampling (Ioffe, 2010): the probability that two sets agree on a sample
    equals their weighted Jaccard similarity. Each element's random numbers are derived from its hash.
    """
    multipliers = (
        mix64(np.arange(1, 5 * num_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ).reshape(5, num_hashes, 1)
    samples = np.zeros(num_hashes, np.uint64)
    min_log_a = np.full(num_hashes, np.inf, np.float32)
    sample_idx = np.arange(num_hashes)
    for start in range(0, len(elements), _ELEMENT_BATCH_SIZE):
        batch = elements[start : start + _ELEMENT_BATCH_SIZE]
        hash_halves = batch.astype(np.uint32), (batch >> 32).astype(np.uint32)
        u1, u2, u3, u4, beta = (
            _bits_to_uniform(multipliers[index] * hash_halves[index % 2])
            for index in range(5)
        )
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        t = np.floor(
            np.log(weights[start : start + _ELEMENT_BATCH_SIZE], dtype=np.float32) / r
            + beta
        )
        log_a = np.log(c) - r * (t - beta + 1)

        min_idx = log_a.argmin(axis=1)
        is_new_min = log_a[sample_idx, min_idx] < min_log_a
        min_log_a[is_new_min] = log_a[sample_idx, min_idx][is_new_min]
        samples[is_new_min] = (
            batch[min_idx] + t[sample_idx, min_idx].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return mix64(mix64(samples) + sample_idx.view(np.uint64))


def _bits_to_uniform(bits: np.ndarray) -> np.ndarray:
    """Map the high-order bits to a float in the open interval (0, 1)."""
    return (bits >> 8 | 1).view(np.int32).astype(np.float32) * np.float32(2.0**-24)


def required_overlap(left_total, right_total, threshold: float):
    """Return the minimum weight two sets must share to reach ``threshold``. Accepts scalars, arrays and columns."""
    return (left_total + right_total) * (threshold / (1 + threshold) - TOLERANCE)


def can_reach_threshold(
    max_overlap: np.ndarray, total_weight: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether a set of ``total_weight`` can reach ``threshold`` when sharing at most ``max_overlap``."""
    return max_overlap >= required_overlap(total_weight, max_overlap, threshold)


def find_rare_prefixes(
    frequencies: np.ndarray,
    weights: np.ndarray,
    offsets: np.ndarray,
    totals: np.ndarray,
    max_freq: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the rare elements in each set's prefix, and whether each prefix is entirely rare.

    Elements are ranked by frequency and then by input order, which must be consistent across sets. A set's prefix
    ends where the remaining weight fails ``can_reach_threshold``, so the first element shared by two similar sets
    is in both prefixes (Chaudhuri et al., 2006). An element is rare if its frequency is at most ``max_freq``.
    """
    rare_idx = np.flatnonzero(frequencies <= max_freq)
    set_idx = np.searchsorted(offsets, rare_idx, "right") - 1
    rare_idx = rare_idx[np.lexsort((frequencies[rare_idx], set_idx))]
    cum_weights = np.append(0, np.cumsum(weights[rare_idx], dtype=np.float64))
    frequent_weights = row_sums(weights * (frequencies > max_freq), offsets)
    suffix_weights = (
        frequent_weights[set_idx]
        + cum_weights[np.searchsorted(set_idx, set_idx, "right")]
        - cum_weights[:-1]
    )
    return np.sort(
        rare_idx[can_reach_threshold(suffix_weights, totals[set_idx], threshold)]
    ), ~can_reach_threshold(frequent_weights, totals, threshold)


@dataclass
class WeightedSets:
    """Weighted sets delimited by ``offsets``. ``totals`` also includes elements pruned for being unique to one set."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    totals: np.ndarray

    def __post_init__(self):
        distinct, self._columns = np.unique(self.elements, return_inverse=True)
        self._dense = np.zeros(len(distinct), self.weights.dtype)
        self._listed = row_sums(self.weights, self.offsets)

    def similar(
        self, probe: int, candidates: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the ``candidates`` whose weighted Jaccard similarity to ``probe`` is at least ``threshold``."""
        min_overlap = required_overlap(
            self.totals[probe], self.totals[candidates], threshold
        )
        can_match = (
            np.minimum(self._listed[probe], self._listed[candidates]) >= min_overlap
        )
        candidates = candidates[can_match]
        min_overlap = min_overlap[can_match]
        if not len(candidates):
            return candidates
        probe_slice = slice(self.offsets[probe], self.offsets[probe + 1])
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        element_idx = concat_ranges(self.offsets[candidates], sizes)
        self._dense[self._columns[probe_slice]] = self.weights[probe_slice]
        shared_weights = np.minimum(
            self._dense.take(self._columns.take(element_idx)),
            self.weights.take(element_idx),
        )
        self._dense[self._columns[probe_slice]] = 0
        return candidates[
            row_sums(shared_weights, lengths_to_offsets(sizes)) >= min_overlap
        ]

    def connect(
        self,
        labels: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
        threshold: float,
    ) -> None:
        """Merge the component ``labels`` of each probe and its similar targets in place, keeping the smallest.

        Sets already in the same component are skipped, and each pair is compared at most once.
        """
        for probe in probes:
            targets = targets[targets != probe]
            matches = self.similar(
                probe, targets[labels[targets] != labels[probe]], threshold
            )
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[probe])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
