"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from hazeline.llm import near_duplicates, queries
from hazeline.llm.arrays import mix64, lengths_to_offsets
from hazeline.llm.near_duplicates import NearDuplicateConfig, find_near_duplicates
from hazeline.llm.weighted_sets import compute_weighted_minhash, find_rare_prefixes
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Map each document ID to the smallest document ID in its cluster."""
    counts = {}
    for doc_id, text in texts.items():
        words = text.lower().split()
        counts[doc_id] = Counter(
            " ".join(words[pos : pos + 5])
            for pos in range(max(len(words) - 4, min(len(words), 1)))
        )
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    n_docs = len(texts)
    weights = {
        doc_id: {
            s: n * (1 + math.log(n_docs / doc_freq[s]) / math.log(n_docs))
            for s, n in shingle_counts.items()
        }
        for doc_id, shingle_counts in counts.items()
    }
    total_weights = {
        doc_id: sum(shingle_weights.values())
        for doc_id, shingle_weights in weights.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = sum(
            min(weights[a][s], weights[b][s])
            for s in weights[a].keys() & weights[b].keys()
        )
        if texts[a] == texts[b] or (
            overlap and overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8
        ):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("scale", [1.0, 1.3, 4.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(1)
    elements = mix64(np.arange(1, 701, dtype=np.uint64))
    weights = rng.uniform(0.5, 6, 700)
    weights_a = weights * (np.arange(700) < 650)
    weights_b = scale * weights * (np.arange(700) >= 50)
    signatures = [
        compute_weighted_minhash(elements[w > 0], w[w > 0], 4000)
        for w in (weights_a, weights_b)
    ]
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


@pytest.mark.parametrize("limit", [0, 2, 4, 9])
def test_distinctive_set_shares_rare_prefix_element_with_every_similar_set(limit):
    rng = np.random.default_rng(limit)
    sets = rng.choice([0, 1, 2], (600, 7), p=[0.3, 0.5, 0.2])
    frequencies = np.array([3, 1, 8, 2, 2, 9, 4])
    sets = sets[sets.any(axis=1)]
    set_ids, elements = np.nonzero(sets)
    weights = sets[set_ids, elements].astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(set_ids))
    rare, distinctive = find_rare_prefixes(
        frequencies[elements], weights, offsets, sets.sum(axis=1), limit, 0.8
    )

    prefixes = np.zeros_like(sets)
    prefixes[set_ids[rare], elements[rare]] = 1
    similar = 5 * np.minimum(sets[:, None], sets).sum(axis=2) >= 4 * np.maximum(
        sets[:, None], sets
    ).sum(axis=2)
    assert (prefixes @ prefixes.T)[similar & distinctive].all()
    assert distinctive.any() == (limit > 0) and prefixes.sum(axis=1).max() <= 3


def test_shared_passage_does_not_inflate_candidate_counts(spark, monkeypatch):
    rng = random.Random(2)
    passage = generate_text(0, 150)
    candidate_counts = []
    texts = [f"{passage} {generate_text(seed, 70)}" for seed in range(1, 121)]
    texts += [apply_random_edits(rng, text, rng.randint(0, 5)) for text in texts]
    original_verified_links = near_duplicates._verified_links

    def spy_verified_links(candidates_df, *args):
        candidate_counts.extend(
            count for _, count in candidates_df.groupBy("pivot").count().collect()
        )
        return original_verified_links(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", spy_verified_links)
    actual = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(crowd=6)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(
        dict(enumerate(texts))
    )
    assert max(candidate_counts) < 30


def test_small_blocks_and_chunks_preserve_clusters(spark, nothing_is_small):
    rng, texts = random.Random(5), [generate_text(seed, 120) for seed in range(3)]
    for _ in range(110):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randint(0, 4)))
    texts += [apply_random_edits(rng, texts[0], 1) for _ in range(40)] + [
        texts[1][: 600 + 25 * step] for step in range(8)
    ]
    clustered_df = find_near_duplicates(
        documents(spark, texts),
        NearDuplicateConfig(chunk_bytes=50_000, block_shingles=700, crowd=12),
    )
    clusters = {row.doc_id: row.class_id for row in clustered_df.collect()}
    assert (
        clusters == brute_force_clusters(dict(enumerate(texts)))
        and 10 < len(set(clusters.values())) < 100
    )


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    text = generate_text(1, 100)
    long_text = generate_text(2, 60_000)
    rows = [
        (3, text),
        (3, text),
        (None, text.upper()),
        (3, "two words"),
        (4, "Two  words"),
        (5, "two other words"),
    ]
    rows += [
        (6, None),
        (7, ""),
        (None, generate_text(3, 50)),
        (8, long_text),
        (9, long_text[:-9000]),
        (10, long_text[:9000]),
    ]
    actual = collect_and_check_passthrough(
        find_near_duplicates(
            with_conflicting_columns(documents(spark, rows), "KEPT", "class_id")
        )
    )
    clusters = {row.text: (row.class_id, row.class_size) for row in actual}
    expected = (
        [(3, 3)] * 3
        + [(3, 2)] * 2
        + [(5, 1), (6, 2), (6, 2), (None, 1), (8, 2), (8, 2), (10, 1)]
    )
    assert len(actual) == len(rows) and [clusters[text] for _, text in rows] == expected
    assert Counter(
        (row.doc_id, row.class_size) for row in actual if row.kept
    ) == Counter(set(expected))


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).select("class_id").collect() == []


def test_query_matches_brute_force(spark, small_data_dir):
    actual = queries.near_duplicate_classes(spark, small_data_dir).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(
        read_texts_by_id(small_data_dir)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)
