"""Tests for substring deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.arrays import lengths_to_offsets, concat_ranges
from hazeline.llm.repeats import remove_duplicate_substrings
from hazeline.llm.suffixes import split_into_runs, radix_sort
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)


def brute_force_dedup(
    texts: list[str | None], window_size: int
) -> dict[str | None, tuple[list, bytes]]:
    """Map each text to its removed spans and remaining bytes."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(content[pos : pos + window_size])
        for content in contents
        for pos in range(len(content) - window_size + 1)
    )
    results = {}
    for text, content in zip(texts, contents):
        removed = np.zeros(len(content), bool)
        for pos in range(len(content) - window_size + 1):
            if window_counts[hash(content[pos : pos + window_size])] > 1:
                removed[pos : pos + window_size] = True
        spans = [match.span() for match in re.finditer(b"\1+", removed.tobytes())]
        results[text] = spans, np.frombuffer(content, np.uint8)[~removed].tobytes()
    return results


def brute_force_passages(
    texts: list[str | None], window_size: int
) -> dict[str | None, list]:
    """Map each text to the word ranges covered by repeated word n-grams."""
    tokenized = [tuple((text or "").lower().split()) for text in texts]
    window_counts = Counter(
        words[pos : pos + window_size]
        for words in tokenized
        for pos in range(len(words) - window_size + 1)
    )
    results = {}
    for text, words in zip(texts, tokenized):
        covered = np.zeros(len(words), bool)
        for pos in range(len(words) - window_size + 1):
            if window_counts[words[pos : pos + window_size]] > 1:
                covered[pos : pos + window_size] = True
        results[text] = [
            match.span() for match in re.finditer(b"\1+", covered.tobytes())
        ]
    return results


def assert_matches_brute_force(actual: list, texts: list, window_size: int) -> None:
    expected = brute_force_dedup(texts, window_size)
    assert Counter(row.text for row in actual) == Counter(texts)
    for row in actual:
        assert (
            [tuple(span) for span in row.removed_spans],
            row.kept_bytes,
        ) == expected[row.text]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=60), min_size=1, max_size=4),
    st.integers(1, 20),
    st.integers(1, 13),
)
def test_bucketed_radix_sort_finds_exactly_the_repeated_windows(
    texts, depth, band_width
):
    content = "".join(texts).encode()
    data = np.frombuffer(content, np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    runs = split_into_runs(data, offsets, depth, band_width)
    suffixes = concat_ranges(runs.starts, runs.counts)
    assert suffixes.tolist() == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - depth + 1)
    ]

    window_counts = Counter(content[pos : pos + depth] for pos in suffixes)
    repeated = radix_sort(data, suffixes, np.repeat(runs.buckets, runs.counts), depth)
    assert sorted(repeated) == [
        pos for pos in suffixes if window_counts[content[pos : pos + depth]] > 1
    ]
    sorted_windows = [
        content[pos : pos + depth]
        for pos in radix_sort(data, suffixes, np.zeros_like(suffixes), depth)
    ]
    assert sorted_windows == sorted(sorted_windows)


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    at_threshold = generate_text(1, 99).replace("é", "e")[:400]
    below_threshold = generate_text(2, 99)
    long_text = generate_text(3, 50_000)
    below_threshold = below_threshold.replace("é", "e")[:399]
    rows = [
        (1, f"A{at_threshold}B"),
        (2, f"C{at_threshold}D{below_threshold}E"),
        (2, f"F{below_threshold}G"),
        (None, None),
        (None, ""),
        (5, "z" * 401),
        (6, "y" * 400),
        (7, generate_text(4, 90)),
        (7, generate_text(4, 90)),
        (8, long_text),
        (9, long_text[124_000:127_000]),
        (10, "ä" + generate_text(5, 90)),
        (11, "Ĥ" + generate_text(5, 90)),
    ]
    actual = collect_and_check_passthrough(
        remove_duplicate_substrings(
            with_conflicting_columns(
                documents(spark, rows), "KEPT_BYTES", "removed_spans"
            )
        )
    )
    assert_matches_brute_force(actual, [text for _, text in rows], 400)
    assert {row.kept_text for row in actual if row.doc_id in (1, 10)} == {
        "AB",
        "\ufffd",
    }


def test_splitting_skewed_buckets_preserves_results(spark):
    rng = random.Random(0)
    passage = generate_text(0, 12)

    def generate_padding() -> str:
        return "".join(rng.choices("ab", k=30))

    texts = [
        generate_padding() + passage[: rng.randint(20, 80)] + generate_padding()
        for _ in range(150)
    ]
    assert_matches_brute_force(
        remove_duplicate_substrings(
            documents(spark, texts), 40, max_bucket_runs=3
        ).collect(),
        texts,
        40,
    )


@pytest.mark.parametrize("size", [1, 20])
def test_finds_repeated_passages_in_edge_case_rows_and_skewed_buckets(spark, size):
    rng = random.Random(0)
    passage = generate_text(0, 40).split()
    long_text = generate_text(1, 140_000).split()

    def generate_padding() -> list[str]:
        return rng.choices("ab", k=rng.randint(0, 15))

    texts = [
        " ".join(
            generate_padding() + passage[: rng.randint(10, 40)] + generate_padding()
        )
        for _ in range(150)
    ]
    texts += [
        None,
        "",
        " \n",
        "la " * 21,
        generate_text(2, 20),
        generate_text(2, 20).upper().replace(" ", "\n\t"),
        generate_text(3, 19),
    ]
    texts += [" ".join(long_text), " ".join(long_text[131_060:131_100])]
    rows = [
        *enumerate(texts),
        (None, generate_text(3, 19)),
        (7, generate_text(4, 30)),
        (7, generate_text(4, 30)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "repeated_passages")
    actual = collect_and_check_passthrough(
        remove_duplicate_substrings(docs_df, max_bucket_runs=3, passage_words=size)
    )
    texts = [text for _, text in rows]
    expected = brute_force_passages(texts, size)
    assert_matches_brute_force(actual, texts, 400)
    for row in actual:
        assert [tuple(span) for span in row.repeated_passages] == expected[row.text]


def test_query_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    at_threshold, below_threshold = (
        " ".join(f"{letter}{n}" for n in range(size))
        for letter, size in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold}",
        f"four {below_threshold} five",
        f"six {below_threshold}",
        generate_text(1, 200),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.repeated_passages(spark, str(tmp_path)).collect())
    assert [row.kept_sha256 for row in actual] == [
        hashlib.sha256(text.encode()).hexdigest() for text in texts
    ]
    assert [(row.n_repeated_words, row.n_repeated_passages) for row in actual] == [
        (51, 1)
    ] * 2 + [(0, 0)] * 3


def test_passage_detection_handles_empty_table_and_rejects_zero_passage_words(spark):
    assert (
        remove_duplicate_substrings(documents(spark, []), passage_words=5)
        .select("repeated_passages")
        .collect()
        == []
    )
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents(spark, []), passage_words=0)


def test_handles_empty_table_and_rejects_invalid_threshold(spark):
    assert (
        remove_duplicate_substrings(documents(spark, [])).select("kept_text").collect()
        == []
    )
    with pytest.raises(ValueError):
        remove_duplicate_substrings(documents(spark, []), 0)


def test_query_matches_brute_force(spark, small_data_dir):
    texts = read_texts_by_id(small_data_dir)
    results = brute_force_dedup(list(texts.values()), 400)
    passages = brute_force_passages(list(texts.values()), 51)
    expected = set()
    for doc_id, text in texts.items():
        (spans, kept_bytes), n_bytes = results[text], len(text.encode())
        passage_stats = sum(end - start for start, end in passages[text]), len(
            passages[text]
        )
        expected.add(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
                *passage_stats,
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, small_data_dir).collect()))
        == expected
    )
