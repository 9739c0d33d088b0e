"""Tests for greedy string tiling and decontamination against brute-force pairwise tiling."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.decontamination import find_contamination
from hazeline.llm.tiling import find_greedy_tiles
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    table_rows,
    read_texts_by_id,
    with_conflicting_columns,
)


def brute_force_tiles(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern = list(pattern)
    text = list(text)
    tiles = []
    while True:
        best = (0, 0, min_length - 1)
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = 0
                while (
                    p + length < len(pattern)
                    and t + length < len(text)
                    and pattern[p + length] == text[t + length]
                ):
                    length += 1
                best = max(best, (p, t, length), key=lambda match: match[2])
        p, t, length = best
        if length < min_length:
            return tiles
        tiles.append(best)
        pattern[p : p + length], text[t : t + length] = [object()] * length, [
            object()
        ] * length


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def coverage(item: str, text: str, min_tile: int) -> float:
    return sum(
        length
        for _, _, length in brute_force_tiles(tokens(item), tokens(text), min_tile)
    ) / len(tokens(item))


def benchmark(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=30),
    st.lists(st.integers(0, 2), max_size=40),
    st.integers(1, 4),
)
def test_karp_rabin_tiling_matches_brute_force(pattern, text, min_length):
    assert find_greedy_tiles(pattern, text, min_length) == brute_force_tiles(
        pattern, text, min_length
    )


def test_detects_reordered_passages_and_handles_edge_case_rows(spark):
    words = generate_text(1, 24).split()
    item = " ".join(words)
    parts = [" ".join(words[pos : pos + 6]) for pos in range(0, 24, 6)]
    rows = [
        (
            1,
            f"{parts[3]}. {generate_text(2, 9)}, {parts[1].upper()}!\n{parts[0]} x {parts[2]}",
        ),
        (2, f"{generate_text(3, 60_000)} {item}"),
        (3, f"{parts[0]} {parts[1]}"),
        (3, " ".join(words[:11])),
        (4, f"{parts[0]} x " * 5),
        (5, " ".join(reversed(words))),
        (None, item),
        (None, item),
        (6, None),
        (7, ""),
    ]
    items_df = benchmark(
        spark, [(9, item), (8, item.title()), (7, None), (None, "x"), (6, "")]
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "item_id", "Coverage")
    actual = collect_and_check_passthrough(find_contamination(docs_df, items_df))
    results_by_text = {
        row.text: (row.contaminated, row.n_items, row.item_id, row.coverage)
        for row in actual
    }
    no_match = (False, 0, None, None)
    full_match = (True, 1, 8, 1.0)
    expected = [
        full_match,
        full_match,
        (True, 1, 8, 0.5),
        no_match,
        no_match,
        no_match,
        full_match,
        full_match,
        no_match,
        no_match,
    ]
    assert (
        len(actual) == len(rows)
        and [results_by_text[text] for _, text in rows] == expected
    )
    reordered = next(row for row in actual if row.doc_id == 1)
    assert [reordered.text[start:end].lower() for start, end in reordered.tiles] == [
        parts[i] for i in (3, 1, 0, 2)
    ]


def test_pruning_preserves_all_matches_with_shared_template(spark):
    rng = random.Random(3)

    def generate_phrase(n_words: int) -> str:
        return " ".join(rng.choices("abcd", k=n_words))

    items = sorted(
        {
            f"choose the best answer here {generate_phrase(rng.randint(2, 14))}"
            for _ in range(25)
        }
    )
    texts = [
        f"{generate_phrase(15)} {'choose the best answer here' * (index % 2)} {generate_phrase(8)}"
        for index in range(40)
    ]
    actual = find_contamination(
        documents(spark, texts), benchmark(spark, items), 3, 0.6
    ).collect()
    for row in actual:
        match_coverages = [
            item_coverage
            for item in items
            if (item_coverage := coverage(item, row.text, 3)) >= 0.6
        ]
        assert (row.n_items, row.coverage) == (
            len(match_coverages),
            max(match_coverages, default=None),
        )
    assert {row.contaminated for row in actual} == {True, False}


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [generate_text(1, 9)])
        ).collect()
        == []
    )
    assert (
        not find_contamination(
            documents(spark, [generate_text(1, 9)]), benchmark(spark, [])
        )
        .first()
        .contaminated
    )


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = [" ".join(tokens(row["text"])) for row in table_rows(data_dir, "benchmark")]
    normalized_texts = {
        doc_id: " ".join(tokens(text))
        for doc_id, text in read_texts_by_id(data_dir).items()
    }
    verbatim_ids = {
        doc_id
        for doc_id, text in normalized_texts.items()
        if any(item in text for item in items)
    }
    actual = queries.benchmark_contamination(spark, data_dir).collect()
    assert (
        len(actual) == len(normalized_texts)
        and verbatim_ids
        and verbatim_ids <= {row.doc_id for row in actual if row.contaminated}
    )
    for row in actual:
        if row.contaminated and row.doc_id not in verbatim_ids:
            assert (
                row.coverage
                == coverage(items[row.item_id], normalized_texts[row.doc_id], 4)
                >= 0.5
            )
