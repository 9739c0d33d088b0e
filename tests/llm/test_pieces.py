"""Tests for SentencePiece segmentation sampling: distribution, reproducibility and round-trip decoding."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.lattice import Vocabulary
from hazeline.llm.pieces import (
    decode_pieces,
    encode_pieces,
    pieces_to_bytes,
    sample_pieces,
)
from tests.llm.support import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    read_texts_by_id,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model_file():
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file):
    return Vocabulary(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def processor(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def enumerate_segmentations(processor, text: str) -> list[tuple[int, ...]]:
    if not text:
        return [()]
    splits = (
        (processor.piece_to_id(text[:size]), text[size:])
        for size in range(1, len(text) + 1)
    )
    return [
        (piece_id, *rest)
        for piece_id, suffix in splits
        if piece_id
        for rest in enumerate_segmentations(processor, suffix)
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.2])
def test_samples_follow_segmentation_distribution(vocabulary, processor, alpha):
    paths = enumerate_segmentations(processor, "▁tests▁é")
    n_samples = 60_000
    weights = np.array(
        [
            math.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
            for path in paths
        ]
    )
    sampled = sample_pieces(
        vocabulary,
        pa.array(["tests é"] * n_samples),
        np.arange(n_samples, dtype=np.uint64),
        alpha,
    )
    path_counts = Counter(map(tuple, sampled.to_pylist()))
    assert len(paths) > 20 and path_counts.keys() <= set(paths)
    for path, probability in zip(paths, weights / weights.sum()):
        assert (
            abs(path_counts[path] - n_samples * probability)
            <= 5 * math.sqrt(n_samples * probability) + 1
        )


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁a\n<s>é梦"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(vocabulary, processor, texts):
    ids = sample_pieces(
        vocabulary, pa.array(texts), np.arange(len(texts), dtype=np.uint64), 0.1
    )
    assert pieces_to_bytes(vocabulary, ids).to_pylist() == [
        text.encode() for text in texts
    ]
    assert [
        processor.decode(piece_ids) if piece_ids else ""
        for piece_ids in ids.to_pylist()
    ] == texts


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_file):
    rows = [(index, generate_text(index % 5, 80)) for index in range(20)]

    def encode_rows(input_rows: list, n_partitions: int, seed: int) -> dict:
        encoded_df = encode_pieces(
            documents(spark, input_rows, n_partitions), model_file, seed=seed
        )
        return {row.doc_id: tuple(row.piece_ids) for row in encoded_df.collect()}

    baseline = encode_rows(rows, 1, 0)
    assert encode_rows(rows[:6:-1], 4, 0).items() <= baseline.items()
    assert len({*baseline.values(), *encode_rows(rows, 1, 1).values()}) == 40


def test_edge_case_rows_round_trip(spark, model_file):
    rows = [
        (1, None),
        (2, ""),
        (None, " a  b "),
        (3, generate_text(1, 30)),
        (3, generate_text(1, 30)),
        (4, "é梦x" * 3000),
    ]
    rows.append((5, generate_text(2, 1000) * 300))
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, rows), "lossless", "decoded_text"),
        model_file,
    )
    actual = collect_and_check_passthrough(decode_pieces(encoded_df, model_file))
    assert len(actual) == len(rows) and all(
        row.lossless and row.decoded_text == (row.text or "") for row in actual
    )
    assert len({tuple(row.piece_ids) for row in actual if row.doc_id == 3}) == 1
    assert [row.piece_ids for row in actual if not row.text] == [[], []]
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_file), model_file
        ).collect()
        == []
    )


def test_decodes_edge_case_ids(spark, model_file):
    piece_ids_df = spark.createDataFrame(
        [(None,), ([1, None, 2],), ([3 + 0xFF],)], "piece_ids array<int>"
    )
    assert [
        row.decoded_text for row in decode_pieces(piece_ids_df, model_file).collect()
    ] == ["", "", "\ufffd"]


def test_sentencepiece_decodes_query_output(spark, small_data_dir, processor):
    actual = queries.sampled_pieces(spark, small_data_dir).collect()
    assert {
        row.doc_id: processor.decode(row.piece_ids) for row in actual
    } == read_texts_by_id(small_data_dir)
